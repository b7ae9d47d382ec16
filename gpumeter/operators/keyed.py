"""Deduplication by key and change detection between snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, xxhash64

from gpumeter.operators.joins import find_hot_keys


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in sort order.

    Uses an aggregate instead of a ranking window, so hot keys are partially aggregated before the
    shuffle.

    Args:
        df: Rows that may have duplicate keys.
        keys: Columns to deduplicate on.
        order_by: Columns to sort by, ascending with nulls last. The remaining columns break ties,
            so the result does not depend on input order.
        count_as: Name of an optional output column holding each key's input row count.
    """
    sort_fields = [
        field
        for name in _sort_columns(df, keys, order_by)
        for field in (isnull(name), name)
    ]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*sort_fields)).alias("chosen"), count("*").alias("rows")
    )
    count_columns = [col("rows").alias(count_as)] if count_as else []
    return first_rows.select(*_unpack_columns(df, keys), *count_columns)


def first_per_key_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_by: Sequence[Column | str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, optimized for large tables with few duplicates.

    On such tables, partial aggregation costs a sort and removes few rows, and partitioning by key
    separates similar adjacent rows that compress well. Rows are therefore repartitioned by block
    before aggregation. Only hot blocks are partially aggregated and shuffled by key. Detecting
    them requires a pass over ``df``, which should be materialized or cheap to compute.

    Args:
        df: Rows that may have duplicate keys.
        keys: Columns to deduplicate on.
        block_by: Expressions whose values adjacent rows share. They must depend only on the keys.
        order_by: See :func:`first_per_key`.
        count_as: See :func:`first_per_key`.
    """
    block_col = "_".join([*keys, "block"])
    rows = df.withColumn(block_col, xxhash64(*block_by))
    hot_blocks = find_hot_keys(rows, block_col)
    is_hot = col(block_col).isin(hot_blocks) if hot_blocks else lit(False)
    unskewed = rows.filter(~is_hot).repartition(block_col)
    deduplicated = first_per_key(unskewed, [block_col, *keys], order_by, count_as).drop(
        block_col
    )
    return deduplicated.union(
        first_per_key(rows.filter(is_hot).drop(block_col), keys, order_by, count_as)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's last row, sorted by ``order_by`` and then the other columns, nulls first."""
    last_row = F.max(struct(*_sort_columns(df, keys, order_by))).alias("chosen")
    return df.groupBy(*keys).agg(last_row).select(*_unpack_columns(df, keys))


def _sort_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]


def _unpack_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name if name in keys else f"chosen.{name}" for name in df.columns]


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row's change type between two snapshots of a table with unique keys.

    Returns:
        The rows of ``after`` with two added columns: ``previous``, a struct of the row's previous
        values, and ``outcome``, which is ``inserted``, ``updated`` or ``unchanged``.
    """
    values = struct(*(name for name in after.columns if name not in keys))
    previous = before.select(*keys, values.alias("previous"))
    outcome = (
        when(isnull("previous"), "inserted")
        .when(col("previous").eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, list(keys), "left").withColumn("outcome", outcome)
