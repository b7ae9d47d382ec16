"""Test corpus builders. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gpumeter.runtime import create_dataframe

_SYLLABLES = "ka lo mi ne su ta ri vo be du ge pa".split()
WORDS = [
    "".join(parts)
    for size in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

# Operator output and temporary column names that could collide with a user's input columns.
CONFLICTING_COLUMNS = (
    "doc row key score savings spans redacted leaks contaminated fingerprint document lang_pred "
    "n_words kept_text host path rule verdict site group bin offset sequence_id _results0 _doc0 "
    "_spans0 _row0 _site0 _site1_salt _document0 _leaks0 _found0"
).split()


def prose(seed: int, words: int) -> str:
    """Generate random text with Zipf-distributed words to mimic natural language."""
    return " ".join(
        random.Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return create_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add :data:`CONFLICTING_COLUMNS` and a column with a dotted name, all set to ``"mine"``."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching :func:`tests.builders.collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
