"""Tests for billing, job ownership, invoices and cost reports against hand-computed amounts."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from gpumeter.config import Fleet, Tariff
from gpumeter.operators.billing import bill_jobs
from gpumeter.operators.costs import compare_tariffs, cost_trend, find_overbilled_jobs
from gpumeter.plans.invoicing import Invoices
from gpumeter.runtime import create_dataframe
from gpumeter.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    time_at,
    make_edge_case_samples,
    facts,
    collect_sorted,
    sample,
)

HOURLY_FLEET = Fleet(sample_seconds=3600)
MB_PER_GB = 1024

# Four GPU hours averaging 50% utilization and 20 GB cost 5.00 GPU + 1.60 memory + 0.33 overhead.
JOB_SAMPLES = [
    sample(usage=20.0, mb=12 * MB_PER_GB),
    sample(usage=20.0, mb=12 * MB_PER_GB, gpu=1),
    sample(usage=70.0, mb=28 * MB_PER_GB, ts=time_at(days=2)),
    sample(usage=90.0, mb=28 * MB_PER_GB, ts=time_at(days=2), node=2),
]


def test_bill_includes_all_line_items(spark):
    assert bill_jobs(facts(spark, JOB_SAMPLES, HOURLY_FLEET)).first().asDict() == {
        "job_id": 1,
        "duration_seconds": 14400.0,
        "gpu_utilization_percent": 50.0,
        "memory_used_gb": 20.0,
        "gpu_id": 2,
        "gpu_hours": 4.0,
        "effective_gpu_hours": 2.0,
        "gpu_cost": 5.0,
        "memory_overage_gb": 4.0,
        "memory_overage_cost": 1.6,
        "subtotal": 6.6,
        "cluster_overhead": 0.33,
        "total_cost": 6.93,
        "user_id": "demo_user",
    }


def test_rates_and_allowance_are_configurable(spark):
    tariff = Tariff(
        1, memory_overage_rate=0.5, memory_allowance_gb=19, cluster_overhead_rate=0.25
    )
    facts_df = facts(spark, JOB_SAMPLES, HOURLY_FLEET)
    assert bill_jobs(facts_df, tariff).first().total_cost == 5.0
    assert collect_sorted(
        compare_tariffs(facts_df, {"a": tariff, "b": Tariff(memory_allowance_gb=20)})
    ) == [
        ("a", 1, 1, 5.0, 5.0),
        ("b", 1, 0, 5.25, 5.25),
    ]


def test_null_mean_yields_null_cost_instead_of_zero(spark):
    bills_df = bill_jobs(
        facts(spark, [sample(job=1, usage=None), sample(job=2, mb=None)], HOURLY_FLEET)
    )
    assert collect_sorted(
        bills_df, "job_id", "gpu_cost", "memory_overage_cost", "total_cost"
    ) == [
        (1, None, 0.0, None),
        (2, 1.25, None, None),
    ]


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_resolves_owners_from_dict_or_dataframe(spark, id_type):
    facts_df = facts(spark, [sample(job=1), sample(job=2)])
    facts_df = facts_df.withColumn("job_id", facts_df.job_id.cast(id_type))

    def get_billed_users(owners):
        return [
            user
            for _, user in collect_sorted(
                bill_jobs(facts_df, owners=owners), "job_id", "user_id"
            )
        ]

    owners_df = create_dataframe(
        spark, [(1, None), (2, "bo"), (3, "cy")], TABLE_SCHEMAS["job_owners"]
    )
    assert get_billed_users({1: "ada", "02": "other job", "adhoc": "cy"}) == [
        "ada",
        "unknown",
    ]
    assert get_billed_users(owners_df) == ["unknown", "bo"]
    assert (
        get_billed_users({})
        == get_billed_users(owners_df.limit(0))
        == ["demo_user", "demo_user"]
    )


def test_bills_are_identical_regardless_of_partitioning(spark):
    facts_df = facts(spark, make_edge_case_samples())
    assert collect_sorted(bill_jobs(facts_df.coalesce(1))) == collect_sorted(
        bill_jobs(facts_df.repartition(13))
    )


def test_cost_trend_allocates_gpu_cost_by_utilization_and_overage_by_time(spark):
    daily_costs = collect_sorted(cost_trend(facts(spark, JOB_SAMPLES, HOURLY_FLEET)))
    assert [day for day, _, _ in daily_costs] == [
        date(2026, 1, 5),
        date(2026, 1, 6),
        date(2026, 1, 7),
    ]
    assert [cost for _, cost, _ in daily_costs] == pytest.approx(
        [1.05 * 1.8, 0, 1.05 * 4.8]
    )
    assert daily_costs[-1][2] == pytest.approx(6.93)


def test_only_exact_duplicates_are_refunded(spark):
    duplicate = sample(
        usage=20.0, mb=12 * MB_PER_GB, file="again.csv", loaded=time_at(days=9)
    )
    conflicting = [sample(job=2, usage=10.0), sample(job=2, usage=11.0)]
    refunds_df = find_overbilled_jobs(
        facts(spark, [*JOB_SAMPLES, duplicate, duplicate, *conflicting], HOURLY_FLEET)
    )
    assert collect_sorted(refunds_df) == [(1, 6, 4, 7.14, 6.93, 0.21)]


def test_reissuing_invoices_overwrites_only_target_month(spark, tmp_path):
    january_end = datetime(2026, 1, 31, 23, 59, 59, 999999)
    february_start = datetime(2026, 2, 1)
    rows = [sample(usage=80.0, ts=january_end), sample(usage=80.0, ts=february_start)]
    invoices = Invoices(spark, f"{tmp_path}/invoices")
    issued_months = invoices.issue(facts(spark, rows, HOURLY_FLEET), {1: "ada"})
    assert issued_months == [date(2026, 1, 1), date(2026, 2, 1)]

    invoices.issue(
        facts(spark, rows * 2, HOURLY_FLEET), {1: "ada"}, month=date(2026, 1, 15)
    )
    assert invoices.lines.read().count() == 2
    assert collect_sorted(invoices.totals()) == [
        ("ada", date(2026, 1, 1), 1, 2.0, 4.2),
        ("ada", date(2026, 2, 1), 1, 1.0, 2.1),
    ]


def test_deduplicates_owner_rows_and_rejects_conflicting_owners(spark):
    def collect_bills(*owners):
        owners_df = create_dataframe(spark, owners, TABLE_SCHEMAS["job_owners"])
        return collect_sorted(
            bill_jobs(facts(spark, JOB_SAMPLES, HOURLY_FLEET), owners=owners_df),
            "user_id",
            "total_cost",
        )

    assert collect_bills((1, "ada"), (1, "ada"), (1, None)) == [("ada", 6.93)]
    with pytest.raises(PySparkException, match="job 1 has more than one owner"):
        collect_bills((1, "ada"), (1, "bo"))
