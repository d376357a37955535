"""Code and identifier conversions shared by every join on organisation codes and street numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_form(code: Column) -> Column:
    """Organisation code as an INT: the text read as a number and rounded half away from zero.

    `030` gives 30, `7.0` gives 7 and `7.5` gives 8. Text that is not a number (including `nan`)
    and NULL give NULL, so such codes match nothing. Reading through a wide decimal keeps the
    rounding exact.
    """
    return F.round(code.try_cast("decimal(38,18)"), 0).try_cast("int")


def street_number(usrn: Column) -> Column:
    """Street number (USRN) as a BIGINT when the trimmed text is only digits, else NULL."""
    trimmed = F.trim(usrn)
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))


def nan_to_null(c: Column) -> Column:
    """A cell that is exactly the text `nan` (a stringified missing spreadsheet cell) becomes NULL."""
    return F.nullif(c, F.lit("nan"))
