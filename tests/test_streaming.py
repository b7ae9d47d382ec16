"""Compare streaming output with batch and brute-force results under crashes, restarts and late data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from gpumeter.operators import joins
from gpumeter.operators.activity import job_runs
from gpumeter.operators.billing import bill_jobs
from gpumeter.operators.kpis import fleet_kpis
from gpumeter.operators.timeseries import usage_by_period
from gpumeter.runtime import create_dataframe
from gpumeter.session import LISTING_PARALLELISM_KEY, apply_default_configs
from gpumeter.sources.dataset import TABLE_SCHEMAS
from gpumeter.streaming import billing, dedup, usage
from gpumeter.streaming.base import stream_samples
from tests.builders import (
    time_at,
    make_edge_case_samples,
    enriched,
    collect_sorted,
    sample,
    samples,
)

SAMPLE_ROWS = make_edge_case_samples()
LIVE_KPIS = ("total_gpu_hours", "avg_utilization", "active_jobs", "total_cost")


def ingest_rows(job, rows):
    """Append rows to the job's input directory and process all available data."""
    input_dir = f"{job.folder}/inbox"
    samples(job.spark, rows).coalesce(2).write.mode("append").parquet(input_dir)
    job.catch_up(stream_samples(job.spark, input_dir))


def run_with_crash_and_replay(job_factory):
    """Stream all rows in two micro-batches. The second fails after writing and is replayed."""
    ingest_rows(job_factory(), SAMPLE_ROWS[:200])
    failing_job = job_factory()
    original_store = failing_job._store

    def store_then_crash(batch_df, batch):
        original_store(batch_df, batch)
        raise ConnectionError("the application died")

    failing_job._store = store_then_crash
    with pytest.raises(StreamingQueryException, match="the application died"):
        ingest_rows(failing_job, SAMPLE_ROWS[200:])
    resumed_job = job_factory()
    resumed_job.catch_up(
        stream_samples(resumed_job.spark, f"{resumed_job.folder}/inbox")
    )
    return resumed_job.read()


def finite_or_none(usage_percent):
    return (
        usage_percent
        if usage_percent is not None and math.isfinite(usage_percent)
        else None
    )


@pytest.mark.parametrize(
    ("job", "batch"),
    [
        (usage.HourlyUsageStream, usage_by_period),
        (usage.JobRunStream, job_runs),
        (billing.JobBillingStream, bill_jobs),
        (
            billing.FleetKpiStream,
            lambda facts_df: fleet_kpis(facts_df).select(*LIVE_KPIS),
        ),
    ],
)
def test_stream_matches_batch_exactly(spark, tmp_path, job, batch):
    streamed_df = run_with_crash_and_replay(lambda: job(spark, str(tmp_path)))
    assert collect_sorted(streamed_df) == collect_sorted(
        batch(enriched(spark, SAMPLE_ROWS))
    )


def test_session_with_defaults_keeps_overrides_and_resumes_from_rocksdb(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(LISTING_PARALLELISM_KEY, 3)
    assert apply_default_configs(session).conf.get(LISTING_PARALLELISM_KEY) == "3"
    bills_df = run_with_crash_and_replay(
        lambda: billing.JobBillingStream(session, str(tmp_path))
    )
    assert collect_sorted(bills_df) == collect_sorted(
        bill_jobs(enriched(spark, SAMPLE_ROWS))
    )
    assert any(tmp_path.glob("checkpoint/state/**/*.changelog"))


def test_dedup_emits_each_sample_once(spark, tmp_path):
    emitted = collect_sorted(
        run_with_crash_and_replay(lambda: dedup.DedupStream(spark, str(tmp_path)))
    )
    expected = {
        (*row[:4], finite_or_none(row[4]), row[5])
        for row in SAMPLE_ROWS
        if row[3] is not None
    }
    assert len(emitted) == len(expected) and set(emitted) == expected


def test_device_status_keeps_latest_sample_per_device(spark, tmp_path):
    readings = defaultdict(list)
    for job, node, gpu, ts, usage_percent, mb, _, loaded_at in SAMPLE_ROWS:
        if None not in (node, gpu, ts):
            readings[node, gpu].append(
                (ts, loaded_at, job, finite_or_none(usage_percent), mb)
            )
    latest = {
        device: max(
            device_readings,
            key=lambda row: [(value is not None, value) for value in row],
        )
        for device, device_readings in readings.items()
    }
    stale_cutoff = max(row[0] for row in latest.values()) - timedelta(minutes=10)
    status_df = run_with_crash_and_replay(
        lambda: usage.DeviceStatusStream(spark, str(tmp_path))
    )
    assert collect_sorted(status_df) == [
        (*device, ts, *reading, ts < stale_cutoff)
        for device, (ts, _, *reading) in sorted(latest.items())
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_cluster_utilization_counts_each_sample_in_three_sliding_windows(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    nodes_df = create_dataframe(
        spark,
        [(node, "n", "West") for node in [*range(9), 3]],
        TABLE_SCHEMAS["nodes_dim"],
    )
    windows = defaultdict(list)
    for _, node, _, ts, usage_percent, *_ in SAMPLE_ROWS:
        for offset_minutes in (0, 5, 10) if ts else ():
            start = ts.replace(second=0, microsecond=0) - timedelta(
                minutes=ts.minute % 5 + offset_minutes
            )
            windows["West" if node in range(9) else "unknown", start].append(
                finite_or_none(usage_percent)
            )

    result_df = run_with_crash_and_replay(
        lambda: usage.ClusterUtilizationStream(spark, str(tmp_path), nodes_df)
    )
    rows = collect_sorted(result_df)
    assert [row[:2] for row in rows] == sorted(windows)
    for cluster, start, count, mean_usage, max_usage, high_usage_count in rows:
        values = [value for value in windows[cluster, start] if value is not None]
        assert count == len(windows[cluster, start])
        assert mean_usage == (pytest.approx(fmean(values)) if values else None)
        assert (max_usage, high_usage_count) == (
            max(values, default=None),
            sum(value >= 80 for value in values),
        )


def test_watermark_drops_only_rows_beyond_allowed_lateness(spark, tmp_path):
    nodes_df = create_dataframe(spark, [], TABLE_SCHEMAS["nodes_dim"])
    job = usage.ClusterUtilizationStream(
        spark, str(tmp_path), nodes_df, "1 hour", "1 hour", "2 hours"
    )
    ingest_rows(job, [sample(), sample(ts=time_at(hours=9))])
    ingest_rows(job, [sample(), sample(ts=time_at(hours=8))])
    assert collect_sorted(job.read(), "window_start", "samples") == [
        (time_at(), 1),
        (time_at(hours=8), 1),
        (time_at(hours=9), 1),
    ]


def test_late_sample_merges_two_runs(spark, tmp_path):
    job = usage.JobRunStream(spark, str(tmp_path))
    ingest_rows(job, [sample(), sample(ts=time_at(minutes=20)), sample(job=2)])
    assert job.read().count() == 3
    ingest_rows(job, [sample(ts=time_at(minutes=10))])
    assert [row[:3] for row in collect_sorted(job.read())] == [
        (1, time_at(), time_at(minutes=20)),
        (2, time_at(), time_at()),
    ]
