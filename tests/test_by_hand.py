"""Tests for the built-in queries on small inputs with hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from gpumeter.queries.catalog import QUERIES
from tests.builders import MONDAY, time_at, collect_sorted, sample, write_dataset

DAY = MONDAY.date()
WEST_NODES = [(1, "alpha", "West")] * 2


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, samples, **tables):
        return QUERIES[name](
            spark, write_dataset(tmp_path, gpu_samples=samples, **tables)
        )

    return run_query


def make_jobs_with_lifespans(*hours):
    """Build start and end samples for jobs 0, 1, ... with the given lifespans in hours."""
    return [
        sample(job=job_id, ts=ts)
        for job_id, h in enumerate(hours)
        for ts in (MONDAY, time_at(hours=h))
    ]


def test_cube_counts_distinct_jobs_and_devices_per_subtotal(query):
    rows = [sample(usage=30.0), sample(usage=90.0), sample(job=2, node=9, usage=30.0)]
    cube_df = query("usage_cube", rows, nodes_dim=WEST_NODES)
    expected_cells = [
        (None, None, 3 / 60, 150 / 6000, 2, 2),
        (None, "high", 1 / 60, 90 / 6000, 1, 1),
        (None, "medium", 2 / 60, 60 / 6000, 2, 2),
        ("West", None, 2 / 60, 120 / 6000, 1, 1),
        ("West", "high", 1 / 60, 90 / 6000, 1, 1),
        ("West", "medium", 1 / 60, 30 / 6000, 1, 1),
        ("unknown", None, 1 / 60, 30 / 6000, 1, 1),
        ("unknown", "medium", 1 / 60, 30 / 6000, 1, 1),
    ]
    assert collect_sorted(cube_df) == [
        (month, *cell) for month in (None, "2026-01") for cell in expected_cells
    ]


def test_gpu_and_job_concurrency_can_peak_in_different_minutes(query):
    rows = [
        sample(gpu=gpu_id, ts=time_at(minutes=minute))
        for gpu_id in (0, 1, 2, 2)
        for minute in (5.5, 70)
    ]
    rows += [sample(job=job_id, ts=time_at(minutes=9)) for job_id in (0, None, 2, 3)]
    assert collect_sorted(query("peak_concurrency", rows, nodes_dim=WEST_NODES)) == [
        ("West", DAY, 3, time_at(minutes=5), 2)
    ]


def test_dedup_keeps_entire_earliest_loaded_row(query):
    rows = [
        sample(job=1, loaded=time_at(hours=1)),
        sample(job=None),
        sample(job=5, usage=math.nan),
    ]
    assert collect_sorted(query("dedup_by_key", [*rows, sample(gpu=None)])) == [
        (1, 0, MONDAY, 5, None, 8192, "a.csv", MONDAY, 3)
    ]


def test_usage_is_attributed_to_earliest_submitter_or_unknown(query):
    jobs = [
        (1, "bo", "idle", time_at(days=1)),
        (1, "ada", "idle", MONDAY),
        (2, "ada", "idle", MONDAY),
    ]
    rows = [
        sample(usage=10.0),
        sample(job=2, gpu=1, usage=20.0),
        sample(job=3),
        sample(job=None),
    ]
    metric_columns = (
        "gpu_utilization_percent_mean",
        "job_id_nunique",
        "device_count",
        "gpu_hours",
    )
    assert collect_sorted(
        query("usage_by_user", rows, jobs_dim=jobs), "user_name", *metric_columns
    ) == [
        ("ada", 15, 2, 2, 2 / 60),
        ("unknown", 50, 1, 1, 2 / 60),
    ]


def test_rolling_week_uses_calendar_days_and_weights_samples_equally(query):
    readings = [(0, 10.0), (0, 20.0), (6, 60.0), (7, 80.0)]
    rows = [sample(ts=time_at(days=day), usage=usage) for day, usage in readings]
    assert collect_sorted(query("rolling_node_utilization", rows)) == [
        (1, DAY, 2 / 60, 15, 2 / 60, 15),
        (1, date(2026, 1, 11), 1 / 60, 60, 3 / 60, 30),
        (1, date(2026, 1, 12), 1 / 60, 80, 2 / 60, 70),
    ]


def test_quality_report_attributes_duplicate_to_later_load(query):
    rows = [
        sample(loaded=time_at(hours=2)),
        sample(job=None, gpu=1, usage=101.0, mb=None),
    ]
    rows += [sample(file="b.csv", loaded=time_at(days=1))]
    assert collect_sorted(query("data_quality_report", rows)) == [
        (DAY, 1, 2, 1, 1, 1, 0, 0),
        (date(2026, 1, 6), 1, 1, 0, 0, 0, 1, 1),
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(query):
    histogram_df = query(
        "job_duration_histogram", make_jobs_with_lifespans(40, 0, 1, 20)
    )
    assert collect_sorted(histogram_df.drop("job_type")) == [
        ("all", 1, 0, 2, 2),
        ("all", 11, 20, 22, 1),
        ("all", 20, 38, 40, 1),
        ("real", 1, 0, 1, 1),
        ("real", 2, 1, 2, 1),
        ("real", 20, 19, 20, 1),
    ]


def test_whiskers_include_values_at_exactly_one_and_a_half_iqr(query):
    box_stats_df = query("job_duration_box", make_jobs_with_lifespans(1, 4, 5, 6, 10))
    assert collect_sorted(box_stats_df) == [("Inference", 5, 1, 4, 5, 6, 10, 1, 6, 1)]


def test_queue_wait_box_counts_jobs_with_unknown_wait(query):
    rows = [
        sample(job=job_id, ts=time_at(minutes=10 * job_id))
        for job_id in (0, 1, 3, 4, 5)
    ]
    jobs = [(job_id, "ada", "idle", MONDAY) for job_id in (0, 1, 3)] + [
        (4, "bo", "idle", time_at(days=1))
    ]
    assert collect_sorted(
        query("queue_wait_box", [*rows, sample(job=6, usage=1.0)], jobs_dim=jobs)
    ) == [
        ("Idle", 0, *[None] * 7, 0, 1),
        ("Inference", 2, 10, 15, 20, 25, 30, 10, 30, 0, 2),
    ]


def test_idle_time_counts_real_job_samples_below_five_percent(query):
    rows = (
        [sample(usage=4.99)] * 30
        + [sample(usage=5.0)] * 90
        + [sample(job=0, usage=0.0)]
    )
    assert collect_sorted(
        query("idle_time_by_user", rows, job_owners=[(1, "ada")])
    ) == [("ada", 1, 2, 0.5, 0.25, 1.25)]


def test_load_delays_are_bucketed_by_inclusive_upper_bound(query):
    rows = [sample(loaded=time_at(hours=hours)) for hours in (0, 1, 6.5, 169)] + [
        sample(ts=None)
    ]
    assert collect_sorted(query("load_delay_profile", rows)) == [
        (None, 1, 1),
        (1, 2, 0.5),
        (24, 1, 0.75),
    ]
