"""Edge case tests for usage rollups, filters and sessionization."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from gpumeter.config import WorkloadRules
from gpumeter.operators import activity, joins, quality, rollups, timeseries, workloads
from gpumeter.operators.facts import enrich
from gpumeter.operators.filters import UsageFilter
from gpumeter.operators.topology import linked_node_groups
from tests.builders import time_at, enriched, facts, collect_sorted, sample, samples


def test_empty_periods_have_zero_sums_and_null_means(spark):
    rows = [sample(ts=datetime(2024, 1, 31, 23, 59)), sample(ts=datetime(2024, 3, 1))]
    monthly_df = timeseries.usage_by_period(facts(spark, rows), "monthly")
    columns = (
        "time_period",
        "job_id_nunique",
        "memory_used_gb_sum",
        "memory_used_gb_mean",
    )
    assert collect_sorted(monthly_df, *columns) == [
        (datetime(2024, 1, 31), 1, 8.0, 8.0),
        (datetime(2024, 2, 29), 0, 0.0, None),
        (datetime(2024, 3, 31), 1, 8.0, 8.0),
    ]


def test_gap_filling_from_epoch_timestamp_emits_each_hour_once(spark):
    hourly_df = timeseries.usage_by_period(
        facts(spark, [sample(ts=datetime(1970, 1, 1)), sample()])
    )
    expected_hours = (time_at() - datetime(1970, 1, 1)) // timedelta(hours=1) + 1
    counts_df = hourly_df.selectExpr(
        "count(*)", "count(DISTINCT time_period)", "sum(job_id_nunique)"
    )
    assert counts_df.first() == (expected_hours, expected_hours, 2)


def test_dominant_job_type_breaks_ties_alphabetically(spark):
    usage_by_job = {1: [90.0, 50.0], 2: [1.0, 10.0], 3: [90.0, 90.0, 1.0], 4: [None]}
    rows = [
        sample(job=job, usage=usage)
        for job, values in usage_by_job.items()
        for usage in values
    ]
    assert collect_sorted(
        rollups.job_lifespans(enriched(spark, rows)), "job_id", "job_type"
    ) == [
        (1, "Inference"),
        (2, "Data Processing"),
        (3, "Training"),
        (4, "Unknown"),
    ]


def test_thresholds_and_work_hours_are_configurable(spark):
    rules = WorkloadRules(training_from=50, first_work_hour=0)
    row = enrich(facts(spark, [sample(usage=50.0)]), rules).first()
    assert (row.job_type, row.is_work_hours, row.day_of_week) == (
        "Training",
        True,
        "Monday",
    )


def test_top_jobs_break_ties_numerically_for_string_ids(spark):
    enriched_df = enriched(spark, [sample(job=job) for job in (10, 9, 100, 100, 11)])
    top_jobs_df = workloads.top_jobs(
        enriched_df.withColumn("job_id", enriched_df.job_id.cast("string")), 3
    )
    assert collect_sorted(top_jobs_df, "job_rank", "job_id") == [
        (1, "100"),
        (2, "9"),
        (3, "10"),
    ]


@pytest.mark.parametrize(
    ("chosen", "jobs"),
    [
        (UsageFilter(), [1, 2, 3, 4]),
        (UsageFilter(first_date=date(2026, 1, 6)), [3]),
        (UsageFilter(last_date=date(2026, 1, 5)), [1, 2]),
        (UsageFilter(job_types=["Training"]), [2]),
        (UsageFilter(nodes=["2"]), [3]),
        (UsageFilter(nodes=[1], jobs=[2, 3]), [2]),
        (UsageFilter(jobs=[]), []),
    ],
)
def test_unset_filters_keep_all_rows_and_set_filters_exclude_nulls(spark, chosen, jobs):
    rows = [
        sample(job=1),
        sample(job=2, usage=95.0, ts=time_at(days=1, microseconds=-1)),
        sample(job=3, node=2, ts=time_at(days=1)),
        sample(job=4, node=None, usage=None, ts=None),
    ]
    assert collect_sorted(chosen.apply(enriched(spark, rows)), "job_id") == [
        (job,) for job in jobs
    ]


def test_job_run_splits_only_when_gap_exceeds_ten_minutes(spark):
    times = [time_at(), time_at(minutes=10), time_at(minutes=20, microseconds=1)]
    runs_df = activity.job_runs(
        facts(spark, [sample(ts=ts, gpu=i) for i, ts in enumerate(times)])
    )
    assert collect_sorted(runs_df, "run_start", "run_end") == [
        (times[0], times[1]),
        (times[2], times[2]),
    ]


def test_idle_streaks_span_hours_and_end_at_active_or_missing_minute(spark):
    def make_idle_samples(minutes, job=0):
        return [
            sample(job=job, usage=1.0, ts=time_at(minutes=minute, seconds=30))
            for minute in minutes
        ]

    rows = [
        *make_idle_samples(range(-10, 130)),
        *make_idle_samples(range(55, 65), job=7),
        *make_idle_samples(range(131, 146)),
        *make_idle_samples(range(150, 179)),
        sample(usage=5.0, ts=time_at(minutes=164)),
    ]
    assert [
        row[2:] for row in collect_sorted(activity.idle_streaks(facts(spark, rows)))
    ] == [
        (time_at(minutes=-10), time_at(minutes=130), 140, 10),
        (time_at(minutes=131), time_at(minutes=146), 15, 0),
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_longest_gap_is_exact_for_random_timestamps(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(3)
    offsets_by_node = {
        node: sorted(rng.sample(range(span), count))
        for node, (span, count) in enumerate(
            [(50_000, 9), (4_000_000, 5), (12_000_000, 300)] * 15
        )
    }
    rows = [
        sample(node=node, ts=time_at(milliseconds=ms))
        for node in offsets_by_node
        for ms in offsets_by_node[node]
    ]
    completeness_df = quality.device_completeness(samples(spark, rows * 2))
    assert dict(collect_sorted(completeness_df, "node_id", "longest_gap_seconds")) == {
        node: max(next_ms - ms for ms, next_ms in pairwise(offsets)) / 1000
        for node, offsets in offsets_by_node.items()
    }


def test_linked_node_groups_handle_long_chains_and_wide_jobs(spark):
    chain = random.Random(5).sample(range(1000, 1200), 200)
    edges = enumerate(pairwise(chain), 1)
    rows = [sample(job=job, node=node) for job, pair in edges for node in pair]
    rows += [sample(job=500, node=node) for node in range(2000, 2300)]
    rows += [sample(job=0, node=node) for node in (1, 2, 1000, 2000)] + [
        sample(job=9, node=None)
    ]
    groups_df = linked_node_groups(samples(spark, rows))
    assert collect_sorted(
        groups_df.groupBy("group_id", "group_nodes", "group_jobs").count()
    ) == [
        (1, 1, 0, 1),
        (2, 1, 0, 1),
        (1000, 200, 199, 200),
        (2000, 300, 1, 300),
    ]
