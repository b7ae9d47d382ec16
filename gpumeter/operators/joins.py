"""Lookup joins that handle key skew with broadcasting and salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from gpumeter.runtime import shuffle_partitions

# Lookup tables hold a key and a few short values, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Number of salt values per key when the lookup table is too large to broadcast.
SALTS = 64

# Maximum number of keys to salt. Any key beyond this limit holds under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Keys with fewer rows than this cannot overload a task, regardless of their share.
MIN_HOT_ROWS = 200

# Salts are hash partitioned, so with one per task some tasks would get several and others none.
_SALTS_PER_TASK = 8


def align_join_key_type(lookup: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Cast the lookup's join key to its type in ``rows``, dropping ids whose text would change."""
    target_type = rows.schema[key].dataType
    if lookup.schema[key].dataType == target_type:
        return lookup
    cast_key = col(key).try_cast(target_type)
    is_lossless = cast_key.cast("string") == col(key).cast("string")
    return lookup.filter(is_lossless).withColumn(key, cast_key)


def look_up(
    rows: DataFrame, lookup: DataFrame, key: str, column: str, default: str
) -> DataFrame:
    """Add ``column`` from a lookup table with one row per key, falling back to ``default``.

    Intended for already aggregated rows. Spark picks the join strategy from runtime statistics.
    """
    values = align_join_key_type(lookup.select(key, column), rows, key)
    value_or_default = coalesce(column, lit(default)).alias(column)
    return rows.join(values, key, "left").select(*rows.columns, value_or_default)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, lookup_rows: int, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table.

    A small lookup is broadcast to avoid a shuffle. For a larger one, the rows are salted by their
    input partition id. This also works where adaptive query execution does not, such as in a
    stateful stream or next to an aggregate.

    Args:
        rows: The large side of the join.
        lookup: Lookup table with at most one narrow row per key.
        key: The join key.
        lookup_rows: The row count of ``lookup``, or an upper bound on it.
        how: ``inner`` or ``left``.
    """
    if lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    salted = rows.withColumn("salt", spark_partition_id() % SALTS)
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return salted.join(replicated_lookup, [key, "salt"], how).drop("salt")


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the top keys, including null, with more rows than an average shuffle partition."""
    top_counts = (
        rows.select(col(key).alias("key"))
        .rollup("key")
        .agg(count("*").alias("rows"), grouping("key").alias("is_total"))
        .filter(col("rows") > MIN_HOT_ROWS)
        .orderBy(desc("is_total"), desc("rows"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    threshold = (
        top_counts[0].rows / shuffle_partitions(rows.sparkSession) if top_counts else 0
    )
    return [row.key for row in top_counts[1:] if row.rows > threshold]


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join rows to a lookup table of any size, salting hot keys to spread them across all tasks.

    Only the lookup rows for hot keys are replicated. Detecting those keys requires a pass over
    ``rows``, which should therefore be materialized or cheap to compute.

    Args:
        rows: The potentially skewed side of the join.
        lookup: Lookup table with few rows per key.
        key: The join key.
        salt_by: Columns hashed into the salt. They should vary among rows with the same key.
        how: ``inner`` or ``left``.
        hot: Precomputed result of :func:`find_hot_keys`, if available.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, key, how)
    salt = f"{key}_salt"
    num_salts = _SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    is_hot = col(key).isin([value for value in hot if value is not None])
    row_salt = pmod(F.hash(spark_partition_id(), *salt_by), lit(num_salts))
    salted = rows.withColumn(salt, when(is_hot | isnull(key), row_salt).otherwise(0))
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return salted.join(
        lookup.withColumn(salt, explode(all_salts)), [key, salt], how
    ).drop(salt)


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Filter rows to the keys in ``lookup`` with a broadcast semi join, when possible.

    This is only an optimization. If ``size``, the row count of ``lookup``, exceeds the broadcast
    limit, all rows are returned, so downstream logic must be correct with or without the filter.
    """
    if size > MAX_BROADCAST_ROWS:
        return rows
    return rows.join(broadcast(lookup.select(*keys)), list(keys), "left_semi")
