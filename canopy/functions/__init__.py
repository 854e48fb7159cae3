"""Scalar column functions. All are built-in Spark expressions (JVM-side)."""

from canopy.functions.scalar import (
    add_days,
    blank_struct,
    first_char,
    is_blank,
    is_valid_date,
    join_fields,
    suffix,
    valid_date,
)

__all__ = [
    "add_days",
    "blank_struct",
    "first_char",
    "is_blank",
    "is_valid_date",
    "join_fields",
    "suffix",
    "valid_date",
]
