"""Scalar helpers over text columns.

Enrollment data carries every value as text, dates included, and nothing
upstream checks them. These helpers keep all checks inside Spark's own
expressions so that whole-stage code generation covers them and a bad value
never raises: an unusable date turns into null, never into a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A valid date is a real calendar date written exactly as yyyy-MM-dd.
DATE_LAYOUT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def suffix(col: Column | str, spaces: int) -> Column:
    """Append exactly ``spaces`` trailing spaces; a null stays null.

    A suffix, not a fixed width: nothing is cut (``rpad`` would truncate).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(c, F.lit(" " * spaces))


def valid_date(col: Column) -> Column:
    """The value as a DATE when it is a valid date, else null."""
    return F.when(col.rlike(DATE_LAYOUT), F.try_to_date(col, "yyyy-MM-dd"))


def is_valid_date(col: Column) -> Column:
    """True when the value is a real calendar date written exactly yyyy-MM-dd; false on null."""
    return F.coalesce(valid_date(col).isNotNull(), F.lit(False))


def _format_date(d: Column) -> Column:
    # As text, years past 9999 begin with '+', which is left out, and the sign of a year before 0 counts as one of four places.
    return F.regexp_replace(d.cast(StringType()), "^[+]|(?<=^-)0", "")


def add_days(col: Column, days: int) -> Column:
    """The value as a date plus ``days`` days, written yyyy-MM-dd; null unless a valid date."""
    return _format_date(F.date_add(valid_date(col), F.lit(days)))


def first_char(col: Column) -> Column:
    """The first character; null stays null and an empty value stays empty."""
    return F.substring(col, 1, 1)


def join_fields(cols: list[Column], sep: str = "-") -> Column:
    """Join values with ``sep``; null when any of them is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)


def is_blank(col: Column) -> Column:
    """True for a non-null value that is empty or made only of spaces (U+0020)."""
    return col.isNotNull() & (F.rtrim(col) == F.lit(""))


def blank_struct(fields: list[str]) -> Column:
    """A struct whose text fields are all null."""
    return F.struct(*[F.lit(None).cast(StringType()).alias(f) for f in fields])
