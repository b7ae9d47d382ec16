"""Usage report filters and their available options."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, time
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when
from pyspark.sql.types import StringType

from gpumeter.functions.periods import utc_literal
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.joins import align_join_key_type
from gpumeter.operators.summaries import summarize

# Ids to include: a small collection, or a DataFrame of any size that has the id column.
Selection = Collection[int | str] | DataFrame | None


@dataclass(frozen=True)
class UsageFilter:
    """Criteria for selecting the samples in a report.

    An unset filter matches all rows. A set filter excludes rows where its column is null, and an
    empty selection matches no rows. Both dates are inclusive and cover the whole day.
    """

    first_date: date | None = None
    last_date: date | None = None
    job_types: Collection[str] | None = None
    nodes: Selection = None
    jobs: Selection = None

    def apply(self, enriched: DataFrame) -> DataFrame:
        """Return matching samples, pushing date filters down to prune partitions and row groups."""
        filtered = enriched
        if self.first_date is not None:
            filtered = _filter_by_time_bound(
                filtered, ge, datetime.combine(self.first_date, time.min)
            )
        if self.last_date is not None:
            filtered = _filter_by_time_bound(
                filtered, le, datetime.combine(self.last_date, time.max)
            )
        filtered = _filter_by_selection(filtered, "job_type", self.job_types)
        filtered = _filter_by_selection(filtered, "node_id", self.nodes)
        return _filter_by_selection(filtered, "job_id", self.jobs)


def _filter_by_time_bound(
    facts: DataFrame, compare: Callable[[Column, Column], Column], bound: datetime
) -> DataFrame:
    if "event_date" in facts.columns:
        facts = facts.filter(compare(col("event_date"), to_date(utc_literal(bound))))
    return facts.filter(compare(col("ts"), utc_literal(bound)))


def _filter_by_selection(
    facts: DataFrame, column: str, selection: Selection
) -> DataFrame:
    if selection is None:
        return facts
    if isinstance(selection, DataFrame):
        selected_ids = align_join_key_type(selection.select(column), facts, column)
        return facts.join(selected_ids, column, "left_semi").select(facts.columns)
    convert = str if facts.schema[column].dataType == StringType() else int
    return facts.filter(col(column).isin([convert(value) for value in selection]))


def filter_domains(enriched: DataFrame) -> DataFrame:
    """Return the date range and the distinct workload types and nodes, using a single scan."""
    candidates = (
        summarize(enriched, ["node_id", "job_type"], ["first_ts", "last_ts"])
        .select(
            col("node_id").cast("string"),
            "job_type",
            to_date("first_ts").cast("string").alias("first_date"),
            to_date("last_ts").cast("string").alias("last_date"),
        )
        .unpivot([], None, "dimension", "value")
    )
    # Group ids and types by value to deduplicate them. Each date bound reduces to one min or max.
    dimension = col("dimension")
    group_key = when(dimension.isin("node_id", "job_type"), col("value"))
    domain_value = when(dimension == "first_date", F.min("value")).otherwise(
        F.max("value")
    )
    return (
        filter_not_null(candidates, "value")
        .groupBy(dimension, group_key)
        .agg(domain_value.alias("domain_value"))
        .select(dimension, "domain_value")
    )
