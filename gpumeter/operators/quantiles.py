"""Exact quantiles for a few very large groups, without sorting or collecting their values.

Spark's ``percentile`` keeps all distinct values of a group in one task, and a ranking window
sorts the group in one task. This module uses a histogram to locate the bucket containing each
target rank, then refines only those buckets until the value is known. Each pass is a map-side
aggregation with a bounded number of buckets. Two or three passes are typical.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, floor, lit, log2, sign
from pyspark.sql.types import ArrayType

from gpumeter.operators.facts import filter_not_null
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import DOUBLE, LONG, TEXT, build_schema

# The search state of every group is collected to the driver between passes.
MAX_GROUPS = 1_000

# The initial histogram uses logarithmic buckets, so it does not need the value range in advance.
_BUCKETS_PER_DOUBLING = 256

_SEARCH = build_schema(
    group=TEXT, start=DOUBLE, stop=DOUBLE, before=LONG, ranks=ArrayType(LONG)
)


class Quantiles(NamedTuple):
    """A group's row count and its quantile for each requested probability."""

    count: int
    values: tuple[float, ...]


class _Bucket(NamedTuple):
    """A group's histogram bucket, covering values ``low`` to ``high`` and ranks ``first`` to ``last``."""

    group: str
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise ``None``."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: Sequence[float],
    num_buckets: int = 16_384,
) -> dict[str, Quantiles]:
    """Compute each group's quantiles, interpolating linearly at sorted position ``(n - 1) * p``.

    Args:
        df: The input rows. Evaluated once per pass, so use a scan or a materialized result.
        group: A string column with at most :data:`MAX_GROUPS` distinct values, such as the workload type.
        value: A column of finite doubles. Rows with a null group or value are excluded.
        probabilities: Quantile probabilities ``p``, from 0 (the minimum) to 1 (the maximum).
        num_buckets: The number of sub-buckets a bucket is split into in each refinement pass.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("levels must lie between 0 and 1")
    values = (
        filter_not_null(df, group, value).select(group, value).toDF("group", "value")
    )
    counts, candidates = _build_initial_histogram(values, probabilities)
    positions = {
        name: [p * (count - 1) for p in probabilities] for name, count in counts.items()
    }
    ranks = {
        name: {*map(math.floor, pos), *map(math.ceil, pos)}
        for name, pos in positions.items()
    }
    rank_values = _find_values_at_ranks(values, ranks, candidates, num_buckets)

    def interpolate(name: str, position: float) -> float:
        lower = rank_values[name, math.floor(position)]
        upper = rank_values[name, math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    return {
        name: Quantiles(
            count, tuple(interpolate(name, position) for position in positions[name])
        )
        for name, count in counts.items()
    }


def _find_values_at_ranks(
    values: DataFrame,
    ranks: Mapping[str, set[int]],
    candidates: list[_Bucket],
    num_buckets: int,
) -> dict[tuple[str, int], float]:
    """Refine the candidate buckets until every target rank in each group resolves to a value."""
    rank_values = {}
    while candidates:
        unresolved_ranks = defaultdict(list)
        for bucket in candidates:
            for rank in ranks[bucket.group]:
                if not bucket.first <= rank <= bucket.last:
                    continue
                if (value := bucket.value_at(rank)) is None:
                    unresolved_ranks[bucket].append(rank)
                else:
                    rank_values[bucket.group, rank] = value
        candidates = (
            _refine_buckets(values, unresolved_ranks, num_buckets)
            if unresolved_ranks
            else []
        )
    return rank_values


def _build_initial_histogram(
    values: DataFrame, probabilities: Sequence[float]
) -> tuple[dict[str, int], list[_Bucket]]:
    """Count the rows in each group and find the buckets that bracket its quantiles."""
    magnitude = floor(log2(F.abs("value")) * _BUCKETS_PER_DOUBLING)
    values_with_offset = values.withColumn("before", lit(0))
    histogram = _build_histogram(
        values_with_offset, sign("value"), magnitude
    ).withColumn("total", F.sum("size").over(Window.partitionBy("group", "before")))

    def is_candidate(probability: Column) -> Column:
        position = probability * (col("total") - 1)
        return (position > col("first") - 1) & (position < col("last") + 1)

    # A position lies in one bucket or between two, so exceeding this limit means too many groups.
    max_rows = MAX_GROUPS * 2 * len(probabilities)
    rows = histogram.filter(
        exists(lit(list(map(float, probabilities))), is_candidate)
    ).take(max_rows + 1)
    counts = {row.group: row.total for row in rows}
    if len(counts) > MAX_GROUPS:
        raise ValueError(
            f"more than {MAX_GROUPS} groups; use percentile() for many small groups"
        )
    return counts, _rows_to_buckets(rows)


def _refine_buckets(
    values: DataFrame, unresolved_ranks: Mapping[_Bucket, list[int]], num_buckets: int
) -> list[_Bucket]:
    """Split each bucket into equal-width sub-buckets and return those with unresolved ranks."""
    rows = [
        (b.group, b.low, b.high, b.first, ranks)
        for b, ranks in unresolved_ranks.items()
    ]
    search_ranges = broadcast(create_dataframe(values.sparkSession, rows, _SEARCH))
    value = col("value")
    start = col("start")
    stop = col("stop")
    values_in_range = values.join(search_ranges.drop("ranks"), "group").filter(
        value.between(start, stop)
    )
    candidates = (
        _build_histogram(
            values_in_range, floor((value - start) / (stop - start) * num_buckets)
        )
        .join(search_ranges, ["group", "before"])
        .filter(exists("ranks", lambda rank: rank.between(col("first"), col("last"))))
    )
    return _rows_to_buckets(candidates.collect())


def _build_histogram(values: DataFrame, *bucket: Column) -> DataFrame:
    """Build a histogram per group and value range, where ``before`` counts the values below the range."""
    window = Window.partitionBy("group", "before").orderBy("low")
    return (
        values.groupBy("group", "before", *bucket)
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("last", col("before") + F.sum("size").over(window) - 1)
        .withColumn("first", col("last") - col("size") + 1)
    )


def _rows_to_buckets(rows: Sequence[Row]) -> list[_Bucket]:
    return [_Bucket(*(row[name] for name in _Bucket._fields)) for row in rows]
