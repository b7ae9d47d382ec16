"""Run small test queries concurrently, since sequential execution leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


class QueryResult(NamedTuple):
    """An executed query's DataFrame, collected rows and input dataset directory."""

    frame: DataFrame
    rows: pa.Table
    data_dir: str


def prefetch_query_results(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    datasets: list[str],
) -> Iterator[Callable[[str, str], QueryResult]]:
    """Run queries in the background and yield a result lookup by query and dataset fixture name.

    Intended as a fixture body. Only runs queries named by the ``name`` parameter of selected tests
    that use the fixture. A query's exception is raised in the test that requests its result.
    """
    spark = request.getfixturevalue("spark")
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in datasets}
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = sorted({item.callspec.params["name"] for item in test_items})

    def run_query(name: str, data_dir: str) -> QueryResult:
        df = queries[name](spark, data_dir)
        return QueryResult(df, df.toArrow(), data_dir)

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, dataset): pool.submit(run_query, name, data_dir)
            for name in query_names
            for dataset, data_dir in data_dirs.items()
        }
        yield lambda name, dataset: futures[name, dataset].result()
        pool.shutdown(cancel_futures=True)
