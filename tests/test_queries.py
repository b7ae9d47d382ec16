"""Tests that compare catalog queries with their DuckDB reference SQL and check their query plans."""

from __future__ import annotations

import pytest

from gpumeter.queries.catalog import QUERIES, get_reference_sql
from tests.background import prefetch_query_results
from tests.compare import assert_same, run_sql

QUERIES_WITH_SQL = sorted(name for name in QUERIES if get_reference_sql(name))
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(QUERIES_WITH_SQL))

DATASETS = ["small_data", "awkward_data", "empty_data"]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "collect_list",
)


@pytest.fixture(scope="module")
def outcome(request):
    yield from prefetch_query_results(request, QUERIES, DATASETS)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcome, name, data):
    _, rows, data_dir = outcome(name, data)
    assert_same(rows, run_sql(get_reference_sql(name), data_dir))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_preserves_column_types_on_empty_input(outcome, name):
    small, edge_case, empty = (
        outcome(name, data).rows.schema.types for data in DATASETS
    )
    assert small == edge_case == empty


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_cross_join_python_udf_or_collect_list(outcome, capsys, name):
    outcome(name, "small_data").frame.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "job_billing",
        "hourly_usage",
        "time_usage_enriched",
        "fleet_kpis",
        "cost_trend",
        "filter_domains",
        "sample_filters",
        "memory_vs_utilization",
        "usage_cube",
        "peak_concurrency",
    ],
)
def test_samples_are_scanned_once_with_column_pruning(spark, small_data, capsys, name):
    QUERIES[name](spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("gpu_samples.parquet") == 1
    assert "loaded_at" not in plan


def test_date_filter_is_pushed_down(spark, small_data, capsys):
    QUERIES["usage_slice"](spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan


def test_table_stats_counts_known_tables_and_skips_unknown_ones(
    spark, awkward_data, empty_data
):
    names = ["nodes_dim", "no_such_table"]
    for data_dir, count in [(awkward_data, 45), (empty_data, 0)]:
        assert QUERIES["table_stats"](spark, data_dir, names).collect() == [
            (
                "nodes_dim",
                count,
                "node_id,node_name,cluster_name",
                f"{data_dir}/nodes_dim.parquet",
            )
        ]
