"""Helpers for safely handling columns in user-supplied DataFrames."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a prefix of any existing column name."""
    existing = [name.lower() for name in df.columns]
    candidates = (f"_{base_name}{suffix}" for suffix in count())
    return next(
        name for name in candidates if not any(col.startswith(name) for col in existing)
    )


def clean_text(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))
