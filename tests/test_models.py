"""Tests for model fit on held-out data and on synthetic data with known patterns."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gpumeter.models import anomalies, faults, forecast, job_types, profiles, sizing
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import DOUBLE, TIME, build_schema
from gpumeter.sources.dataset import TABLE_SCHEMAS, Dataset
from tests.builders import MONDAY, time_at, enriched, facts, collect_sorted, sample


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_profiles_converge_and_fit_no_worse_than_thresholds(spark, request, data):
    facts_df = Dataset(spark, request.getfixturevalue(data)).facts()
    profiles_df = profiles.assign_job_profiles(facts_df)
    assert collect_sorted(profiles_df) == collect_sorted(
        profiles.assign_job_profiles(facts_df.repartition(5))
    )

    jobs = profiles_df.toPandas()
    features = jobs[["util_share", "memory_share"]]
    centroids = jobs.groupby("profile_id")[["center_util", "center_memory"]].first()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        np.abs(features.groupby(jobs.profile_id).mean().values - centroids.values).max()
        <= 0.001
    )
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assert (distances.argmin(axis=1) == jobs.profile_id).all()
    bin_means = features.groupby(
        np.digitize(jobs.util_share, [0.05, 0.2, 0.8])
    ).transform("mean")
    assert (distances.min(axis=1) ** 2).sum() <= (
        (features - bin_means) ** 2
    ).values.sum()


@pytest.mark.parametrize("distinct", [1, 3, 4, 9])
def test_single_workload_type_yields_up_to_four_profiles(spark, distinct):
    rows = [
        sample(job=job, usage=33.3, mb=1000 + job % distinct) for job in range(1, 30)
    ]
    profiles_df = profiles.assign_job_profiles(
        facts(spark, [*rows, sample(job=0), sample(job=99, mb=None)])
    )
    assert profiles_df.count() == 29
    assert collect_sorted(profiles_df.select("profile_id").distinct()) == [
        (profile_id,) for profile_id in range(min(distinct, 4))
    ]


def test_classifier_outperforms_thresholds_without_test_label_leakage(
    spark, medium_data
):
    dataset = Dataset(spark, medium_data)
    jobs = dataset.read("jobs_dim")
    classified = job_types.classify_jobs(dataset.facts(), jobs)
    metrics = job_types.held_out_accuracy(classified).first()
    assert metrics.test_jobs >= 200 and metrics.predictor == "regression"
    assert metrics.model_accuracy > metrics.threshold_accuracy

    relabelled = jobs.withColumn(
        "job_type", expr("if(job_id % 5 = 0, 'idle', job_type)")
    )
    reclassified = job_types.classify_jobs(dataset.facts(), relabelled)
    assert collect_sorted(reclassified, "job_id", "predicted_type") == collect_sorted(
        classified, "job_id", "predicted_type"
    )


def test_classifier_learns_types_separable_only_by_memory(spark):
    labels = {job: "training" if job % 2 else "inference" for job in range(1, 81)}
    rows = [sample(job=job, mb=(20_000 if job % 2 else 4_000) + job) for job in labels]
    rows += [
        sample(job=1, usage=1e300, mb=None),
        sample(job=0),
        sample(job=99, usage=math.nan),
    ]
    job_rows = [
        (job, "ada", f"{label.title()} ", MONDAY)
        for job, label in labels.items()
        if job > 4
    ]
    classified = job_types.classify_jobs(
        facts(spark, rows), create_dataframe(spark, job_rows, TABLE_SCHEMAS["jobs_dim"])
    )
    assert dict(collect_sorted(classified, "job_id", "predicted_type")) == labels


@pytest.mark.parametrize(
    ("declared", "predicted"), [("other", "inference"), ("idle", "idle")]
)
def test_classifier_handles_zero_or_one_label(spark, declared, predicted):
    jobs = create_dataframe(
        spark, [(1, "ada", declared, MONDAY)], TABLE_SCHEMAS["jobs_dim"]
    )
    classified = job_types.classify_jobs(
        facts(spark, [sample(job=1), sample(job=5)]), jobs
    )
    predictions = collect_sorted(classified, "is_test", "predicted_type")
    assert predictions == [(False, predicted), (True, predicted)]


def test_memory_regressions_handle_perfect_fit_and_zero_variance(spark):
    linear = [
        sample(usage=usage, mb=int(1024 * (2 + usage / 8)))
        for usage in (24.0, 40.0, 64.0)
    ]
    constant_memory = [sample(usage=usage, mb=3072) for usage in (81.0, 99.0)]
    constant_usage = [sample(usage=0.1, mb=mb) for mb in (100, 200, 400)]
    fits = sizing.fit_memory_regressions(
        enriched(spark, linear + constant_memory + constant_usage)
    )
    idle, inference, training = collect_sorted(fits)
    assert idle == ("Idle", 3, None, None, None, None)
    assert inference[1:] == pytest.approx((3, 0.125, 2, 1, 0), abs=1e-7)
    assert training == ("Training", 2, 0, 3, None, 0)


def create_demand_df(spark, values):
    rows = [(time_at(hours=hour), value) for hour, value in enumerate(values, 104)]
    return create_dataframe(spark, rows, build_schema(period=TIME, demand=DOUBLE))


@pytest.mark.parametrize("data", ["small_data", "medium_data", "awkward_data"])
def test_forecast_rmse_is_within_tolerance_of_weekly_mean_baseline(
    spark, request, data
):
    demand = forecast.hourly_demand(
        Dataset(spark, request.getfixturevalue(data)).facts()
    )
    series = np.array([value for _, value in collect_sorted(demand)])
    train, holdout = series[:-168], series[-168:]
    baseline = [train[(len(train) + hour) % 168 :: 168].mean() for hour in range(168)]

    backtest_df = forecast.backtest(demand)
    _, actual, predicted, _ = map(np.array, zip(*collect_sorted(backtest_df)))
    error = forecast.backtest_error(backtest_df).first()
    assert (actual == holdout).all() and (predicted >= 0).all()
    assert error.baseline_rmse == pytest.approx(
        math.dist(baseline, holdout) / math.sqrt(168)
    )
    assert error.model_rmse == pytest.approx(
        math.dist(predicted, holdout) / math.sqrt(168)
    )
    assert error.model_rmse <= 1.15 * error.baseline_rmse


def test_holdout_week_does_not_leak_into_forecast(spark):
    rng = random.Random(4)
    history = [rng.uniform(0, 9) for _ in range(500)]
    low_demand_df, high_demand_df = (
        forecast.backtest(create_demand_df(spark, history + [level] * 168))
        for level in (0.0, 99.0)
    )
    columns = ("time_period", "predicted_gpu_hours")
    assert collect_sorted(low_demand_df, *columns) == collect_sorted(
        high_demand_df, *columns
    )


def test_forecast_requires_two_weeks_and_reproduces_weekly_seasonality(spark):
    week = [float(hour % 31) for hour in range(168)]
    assert forecast.backtest(create_demand_df(spark, (week * 2)[:-1])).isEmpty()
    backtest_df = forecast.backtest(create_demand_df(spark, week * 2))
    assert forecast.backtest_error(backtest_df).first() == (168, 0, 0)
    forecast_df = forecast.forecast_next_week(create_demand_df(spark, week * 3))
    assert [value for _, value in collect_sorted(forecast_df)] == week


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(6)
    injected = {
        (3, 2): {"usage": 2.0},
        (5, 4): {"mb": 24_000},
        (8, 1): {"usage": 1.0, "mb": 200},
    }
    rows = [sample(node=None), sample(node=77, usage=0.0, mb=12_000), sample(ts=None)]
    for node in range(12):
        usage, mb = (90, 12_000) if node < 10 else (2, 500)
        for minute in range(0, 6 * 60, 4):
            normal = {
                "usage": usage + rng.uniform(-2, 2),
                "mb": mb + rng.randrange(-300, 300),
            }
            readings = normal | injected.get((node, minute // 60), {})
            rows.append(
                sample(job=node + 1, node=node, ts=time_at(minutes=minute), **readings)
            )
    flagged = anomalies.detect_device_anomalies(enriched(spark, rows))
    assert collect_sorted(flagged, "node_id", "time_period", "job_type", "finding") == [
        (3, time_at(hours=2), "Training", "low_utilization"),
        (5, time_at(hours=4), "Training", "high_memory"),
        (8, time_at(hours=1), "Training", "low_utilization,low_memory"),
        (77, time_at(), "Training", "low_utilization"),
    ]


def test_scores_hours_with_few_samples_or_missing_values(spark):
    rng = random.Random(7)

    def make_samples(node, hour, count, job=1, usage=90, mb=12_000):
        times = (time_at(hours=hour, minutes=minute) for minute in range(count))
        return [
            sample(job, node, 0, ts, usage + rng.uniform(-9, 9), mb) for ts in times
        ]

    rows = [row for hour in range(60) for row in make_samples(1, hour, 60)]
    rows += [row for hour in range(30) for row in make_samples(2, hour, 1 + hour % 3)]
    rows += make_samples(1, 0, 1, job=None) + make_samples(3, 0, 9, usage=9)
    rows += make_samples(4, 0, 60, usage=9, mb=None) + make_samples(
        6, 0, 60, job=2, usage=50, mb=None
    )
    rows += make_samples(5, 0, 60, job=None) + make_samples(5, 1, 20, job=None, usage=9)
    enriched_df = enriched(spark, rows)
    assert (
        anomalies.score_hours(enriched_df)
        .where("utilization_score IS NOT NULL")
        .count()
        == 96
    )
    assert collect_sorted(
        anomalies.detect_device_anomalies(enriched_df), "node_id", "job_id", "finding"
    ) == [
        (3, 1, "low_utilization"),
        (4, 1, "low_utilization"),
        (5, None, "low_utilization"),
    ]


def test_unassigned_gpus_are_excluded_from_idle_job_baseline(spark):
    node_specs = {node: (0, 300) for node in range(8)} | {
        8: (5, 4000),
        9: (6, 4000),
        10: (0, 4000),
    }
    rows = [
        sample(job=job, node=node, ts=time_at(minutes=minute), usage=1.0, mb=mb)
        for node, (job, mb) in node_specs.items()
        for minute in range(10)
    ]
    flagged = anomalies.detect_device_anomalies(enriched(spark, rows))
    assert collect_sorted(flagged, "node_id", "job_type", "finding") == [
        (10, "Unassigned", "high_memory")
    ]


def test_detects_injected_fault_intervals_and_ignores_isolated_outliers(spark):
    rng = random.Random(8)
    injected = [
        {"usage": 1.0, "mb": None},
        {"usage": 40.0},
        {"usage": 99.0},
        {"mb": 20_000},
    ]
    injected += [{"mb": 900, "usage": None}, {"usage": None, "mb": None}]
    rows = [sample(node=5, ts=time_at(minutes=30), usage=6553.5, mb=-1)] * 2
    rows += [
        sample(node=5, ts=time_at(minutes=minute), usage=0.0, mb=0)
        for minute in (60, 999)
    ]
    for node, fault in enumerate(injected):
        for minute in set(range(300)) - set(range(105, 110)):
            healthy = {"usage": rng.gauss(60, 3), "mb": rng.randrange(9_700, 10_300)}
            readings = healthy | fault if 100 <= minute < 120 else healthy
            rows.append(sample(node=node, ts=time_at(minutes=minute), **readings))
    findings = ["stall", "throttled", "runaway", "memory_leak", "memory_unloaded"]
    intervals = faults.detect_fault_intervals(facts(spark, rows))
    assert collect_sorted(
        intervals, "node_id", "finding", "spell_start", "spell_end", "samples"
    ) == [
        (*node_finding, time_at(minutes=100), time_at(minutes=120), 15)
        for node_finding in enumerate(findings)
    ]
