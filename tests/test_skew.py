"""Tests for data skew handling: hot keys must be pre-aggregated before any shuffle."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import sign, spark_partition_id

from gpumeter.operators import components, dimensions, joins, topology
from gpumeter.queries.catalog import QUERIES, get_reference_sql
from tests.builders import time_at, make_edge_case_tables, sample, write_dataset
from tests.compare import assert_same, run_sql

HOT_KEY_ROW_COUNT = 60_000


def write_skewed_dataset(folder, hot_samples):
    tables = make_edge_case_tables()
    tables["gpu_samples"] += hot_samples
    return write_dataset(folder, **tables)


@pytest.fixture(scope="module")
def hot_device(tmp_path_factory):
    """Dataset skewed toward one job, node, GPU and file, with ten distinct samples per second."""
    rows = [
        sample(ts=time_at(seconds=i / 10), usage=i % 9999 / 100, mb=i)
        for i in range(HOT_KEY_ROW_COUNT)
    ]
    return write_skewed_dataset(tmp_path_factory.mktemp("hot-device"), rows)


@pytest.fixture(scope="module")
def hot_copies(tmp_path_factory):
    """Dataset skewed by many exact duplicates of one sample."""
    return write_skewed_dataset(
        tmp_path_factory.mktemp("hot-copies"), [sample()] * HOT_KEY_ROW_COUNT
    )


def get_max_shuffle_rows(df, capsys):
    """Return the largest row count of any shuffle stage in the DataFrame's executed plan."""
    df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    return max(map(float, counts))


@pytest.mark.parametrize(
    ("name", "data"),
    [
        ("job_billing", "hot_device"),
        ("hourly_usage", "hot_device"),
        ("usage_by_user", "hot_device"),
        ("cost_trend", "hot_device"),
        ("job_runs", "hot_device"),
        ("idle_streaks", "hot_device"),
        ("peak_concurrency", "hot_device"),
        ("rolling_node_utilization", "hot_device"),
        ("ledger_reconciliation", "hot_device"),
        ("dedup_by_key", "hot_copies"),
        ("duplicate_overbilling", "hot_copies"),
        ("data_completeness", "hot_copies"),
        ("data_quality_report", "hot_copies"),
    ],
)
def test_hot_key_is_aggregated_before_shuffle(spark, request, capsys, name, data):
    data_dir = request.getfixturevalue(data)
    result_df = QUERIES[name](spark, data_dir)
    assert_same(result_df, run_sql(get_reference_sql(name), data_dir))
    assert get_max_shuffle_rows(result_df, capsys) < HOT_KEY_ROW_COUNT / 10


def test_deduplication_partitions_by_node_hour_and_splits_only_hot_keys(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    rows = [
        sample(node=node, gpu=i % 2, ts=time_at(seconds=i))
        for node in range(20)
        for i in range(50 if node else 3000)
    ]
    rows += [sample(node=node, job=None, loaded=time_at(days=-1)) for node in range(20)]
    rows += [
        sample(node=node, usage=None, loaded=time_at(days=-1)) for node in range(20)
    ]
    data_dir = write_dataset(tmp_path, gpu_samples=rows)

    result_df = QUERIES["dedup_by_key"](session, data_dir)
    assert_same(result_df, run_sql(get_reference_sql("dedup_by_key"), data_dir))
    node_partition_pairs = set(
        result_df.select("node_id", spark_partition_id()).collect()
    )
    partitions_per_node = Counter(node for node, _ in node_partition_pairs)
    assert partitions_per_node.pop(0) >= 4
    assert set(partitions_per_node.values()) == {1}


@pytest.fixture(scope="module")
def wide_jobs(tmp_path_factory):
    """Dataset with a 4,000-node connected component, each node with job 0, a null job and one real job."""
    rows = [
        sample(job=job, node=node) for job in (0, None, 77) for node in range(100, 4100)
    ]
    return write_skewed_dataset(tmp_path_factory.mktemp("wide-jobs"), rows)


@pytest.mark.parametrize(
    ("name", "column"),
    [("usage_by_user", "node_id_nunique"), ("linked_node_groups", "group_nodes")],
)
def test_wide_jobs_and_large_components_are_spread_across_partitions(
    spark, monkeypatch, wide_jobs, name, column
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    max_partition_shares = []

    def join_and_record_skew(*args, **kwargs):
        joined_df = joins.join_spread(*args, **kwargs)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    for module in (components, dimensions, topology):
        monkeypatch.setattr(module, "join_spread", join_and_record_skew)
    assert QUERIES[name](session, wide_jobs).agg(F.max(column)).first()[0] >= 4000
    assert max_partition_shares and max(max_partition_shares) < 1 / 4


def test_skewed_join_spreads_hot_key_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(6400, numPartitions=64).select(
        sign("id").cast("long").alias("id")
    )
    joined_df = joins.join_skewed(skewed_df, session.range(10), "id", lookup_rows=10)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 3
