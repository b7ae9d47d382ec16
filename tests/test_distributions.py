"""Tests for exact and approximate quantiles, sketches and sampling against brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from gpumeter.operators import quantiles, sketches
from gpumeter.queries import distributions, usage
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import DOUBLE, TEXT, build_schema
from gpumeter.sources.dataset import Dataset
from tests.builders import time_at, collect_sorted, sample, samples, write_dataset

QUANTILE_LEVELS = [0, 0.01, 0.25, 0.5, 0.75, 1]


@pytest.mark.parametrize("buckets", [16, 16_384])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(2)
    groups = {
        "signed": rng.normal(0, 50, 2000),
        "crowded": 1 + rng.random(3000) * 1e-9,
        "mostly equal": np.r_[
            np.full(1500, 7.25), 7.25 + rng.normal(0, 1e-6, 1500), 0.0, -0.0
        ],
        "wide": 10.0 ** rng.uniform(-300, 300, 500),
        "two": np.array([1.0, 2.0]),
        "one": np.array([-3.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_dataframe(
        spark, [*rows, ("one", None), (None, 1.0)], build_schema(kind=TEXT, x=DOUBLE)
    )
    actual = quantiles.exact_quantiles(df, "kind", "x", QUANTILE_LEVELS, buckets)
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].count == len(values)
        np.testing.assert_allclose(
            actual[name].values, np.quantile(values, QUANTILE_LEVELS), rtol=1e-14
        )


def test_exact_quantiles_reject_too_many_groups(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_GROUPS", 3)
    df = spark.range(40).selectExpr("string(id % 4) AS kind", "double(id) AS x")
    with pytest.raises(ValueError, match="more than 3 groups"):
        quantiles.exact_quantiles(df, "kind", "x", [0.5])


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approximate_quartile_rank_error_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    efficiency_df = (
        Dataset(spark, data_dir).enriched().select("job_type", "memory_per_utilization")
    )
    values_by_type = dict(
        list(
            efficiency_df.dropna().toPandas().groupby("job_type").memory_per_utilization
        )
    )
    estimates = distributions.memory_efficiency_quartiles_approx(
        spark, data_dir
    ).collect()
    assert {row.job_type for row in estimates} == values_by_type.keys()
    for job_type, count, min_value, *quartiles, max_value in estimates:
        values = values_by_type[job_type]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for level, estimate in zip([0.25, 0.5, 0.75], quartiles):
            assert (values < estimate).sum() <= (level + 0.001) * count + 1
            assert (values <= estimate).sum() >= (level - 0.001) * count - 1


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_sketches_estimate_distinct_jobs_and_devices_within_five_percent(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    samples_df = Dataset(spark, data_dir).samples().where("ts IS NOT NULL")
    activity_df = samples_df.selectExpr(
        "date(ts) AS day", "job_id", "node_id", "gpu_id"
    )
    sample_counts = Counter()
    jobs = defaultdict(set)
    devices = defaultdict(set)
    for day, job_id, node_id, gpu_id, count in (
        activity_df.groupBy(activity_df.columns).count().collect()
    ):
        week_end = day + timedelta(days=6 - day.weekday())
        month_end = (day.replace(day=28) + timedelta(days=4)).replace(
            day=1
        ) - timedelta(days=1)
        for period in [("daily", day), ("weekly", week_end), ("monthly", month_end)]:
            sample_counts[period] += count
            jobs[period] |= {job_id} - {None}
            devices[period] |= (
                set() if None in (node_id, gpu_id) else {(node_id, gpu_id)}
            )
    estimates = {
        row[:2]: row for row in usage.active_jobs_approx(spark, data_dir).collect()
    }
    assert {period: row.samples for period, row in estimates.items()} == sample_counts
    for period, row in estimates.items():
        assert row.jobs_approx == pytest.approx(len(jobs[period]), rel=0.05, abs=2)
        assert row.devices_approx == pytest.approx(
            len(devices[period]), rel=0.05, abs=2
        )


def test_sketches_merge_across_loads_and_can_be_empty(spark):
    loads = [
        [sample(job=1), sample(job=2), sample(job=None, node=None, ts=time_at(days=1))],
        [sample(job=2), sample(job=3, gpu=1)],
    ]
    first_df, second_df = (
        sketches.build_daily_sketches(samples(spark, load)) for load in loads
    )
    daily_df = sketches.estimate_activity(first_df.union(second_df)).where(
        "grain = 'daily'"
    )
    assert [row[2:] for row in collect_sorted(daily_df)] == [(4, 3, 2), (1, 0, 0)]


def test_stratified_sample_is_deterministic_and_unbiased_with_duplicates(
    spark, tmp_path
):
    distinct_rows = [
        sample(usage=20 + i / 200, mb=i, ts=time_at(seconds=i)) for i in range(8000)
    ]
    duplicate_rows = [sample(usage=70.0)] * 4000
    training_rows = [sample(usage=90.0, job=None, ts=None)] * 3
    data_dir = write_dataset(
        tmp_path,
        gpu_samples=[*distinct_rows, *duplicate_rows, *training_rows, sample(mb=None)],
    )
    sampled_df = distributions.scatter_sample(spark, data_dir)
    assert collect_sorted(sampled_df) == collect_sorted(
        distributions.scatter_sample(spark, data_dir)
    )
    assert collect_sorted(sampled_df.groupBy("job_type").count()) == [
        ("Inference", 1000),
        ("Training", 3),
    ]

    eligible_df = Dataset(spark, data_dir).enriched().dropna(subset="memory_used_gb")
    population_df = eligible_df.select(sampled_df.columns)
    assert sampled_df.exceptAll(population_df).isEmpty()
    inference_sample = sampled_df.where("job_type = 'Inference'").toPandas()
    inference_population = population_df.where("job_type = 'Inference'").toPandas()
    for column in ("gpu_utilization_percent", "memory_used_gb", "ts"):
        for threshold in inference_population[column].iloc[::200]:
            expected_fraction = (inference_population[column] <= threshold).mean()
            assert (inference_sample[column] <= threshold).mean() == pytest.approx(
                expected_fraction, abs=0.06
            )


def test_row_ids_are_unique_when_partitions_share_file_names(spark, tmp_path):
    samples_df = samples(spark, [sample(node=i % 4) for i in range(20)]).coalesce(1)
    samples_df.write.parquet(f"{tmp_path}/gpu_samples.parquet", partitionBy="node_id")
    result_df = Dataset(spark, str(tmp_path)).read_with_row_ids("gpu_samples")
    assert result_df.select("row_id").distinct().count() == 20
