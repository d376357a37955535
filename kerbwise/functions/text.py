"""Authority-name cleaning and matching keys.

The register spells authorities as `LONDON BOROUGH OF BARNET` while the DfT list says `Barnet`;
these functions reduce both to a comparable key using only built-in string expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around names: ASCII white space plus the no-break space.
WHITESPACE = " \t\n\r\x0b\x0c\xa0"

# Substrings removed from register authority names, case-sensitive, applied in this order with
# the ends trimmed after each removal.
NAME_REMOVALS: tuple[str, ...] = (
    "LONDON BOROUGH OF", "COUNTY COUNCIL", "BOROUGH COUNCIL", "CITY COUNCIL", "COUNCIL",
    "ROYAL BOROUGH OF", "COUNCIL OF THE", "CITY OF", "COUNTY", "BOROUGH", "CITY", "METROPOLITAN",
    "DISTRICT", "CORPORATION", "OF",
)

# Whole-value corrections applied to cleaned, lower-cased names so that they match the DfT list.
NAME_ALIASES: dict[str, str] = {
    "peter": "peterborough",
    "bournemouth, christchurch and poole": "bournemouth christchurch and poole",
    "brighton & hove": "brighton and hove",
    "telford & wrekin": "telford and wrekin",
    "hammersmith & fulham": "hammersmith and fulham",
    "cheshire east": "east cheshire",
    "cheshire west and chester": "west cheshire",
    "east riding  yorkshire": "eastridingyorkshire",
}


def strip_ws(c: Column) -> Column:
    """Trim white space (no-break space included) at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_authority_name(name: Column) -> Column:
    """Remove the designation words from a register name, trim, and lower-case. NULL stays NULL."""
    stripped = reduce(
        lambda acc, word: strip_ws(F.replace(acc, F.lit(word), F.lit(""))), NAME_REMOVALS, name
    )
    return F.lower(stripped)


def apply_name_aliases(name: Column) -> Column:
    """Replace whole cleaned names that are spelt differently in the DfT list."""
    mapping = F.create_map(*[F.lit(x) for kv in NAME_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, name), name)


def name_match_key(name: Column) -> Column:
    """Join key of an authority name: trim, lower-case, and collapse only the first inner white-space run."""
    return F.regexp_replace(F.lower(strip_ws(name)), r"^(\S*)\s+", "$1 ")
