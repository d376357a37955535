"""Reference SQL (DuckDB dialect) stating what some queries return, for testing the Spark jobs.

Each `<query>.sql` file reads the stored tables as views named after them and returns the
query's rows. Files starting with `_` are shared building blocks, spliced in where a file
names them as `{{name}}`.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _expand(text: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _expand(_read(m.group(1))), text)


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL, for every `.sql` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = _expand(entry.read_text())
    return out
