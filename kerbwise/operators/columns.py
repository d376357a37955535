"""Column-shape helpers for landed data: flattening, renaming, header normalisation, stringifying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs at any depth into `parent{sep}child` columns; arrays and maps stay leaves."""
    cols: list[Column] = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(sep.join(path)))

    for f in df.schema.fields:
        walk(f.dataType, [f.name])
    return df.select(*cols)


def strip_column_prefix(df: DataFrame, prefix: str = "object_data.") -> DataFrame:
    """Remove `prefix` wherever it occurs in a column name."""
    return df.toDF(*[c.replace(prefix, "") for c in df.columns])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case column names; each space and `/` becomes `_`."""
    return df.toDF(*[c.lower().replace(" ", "_").replace("/", "_") for c in df.columns])


def stringify_with_nulls(df: DataFrame) -> DataFrame:
    """Every cell as text; a cell exactly `nan` (or a floating NaN) becomes NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        s = c.cast("string")
        out.append(F.nullif(s, F.lit("nan")).alias(f.name))
    return df.select(*out)


def union_months(frames) -> DataFrame:
    """Stack monthly frames by column name (`UNION ALL`); a partitioned table makes this a scan."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
