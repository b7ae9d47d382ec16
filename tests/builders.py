"""Test data builders. All users, jobs and readings are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gpumeter.config import Fleet
from gpumeter.operators.facts import enrich, to_facts
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import SAMPLE_SCHEMA
from gpumeter.sources.dataset import TABLE_SCHEMAS

MONDAY = datetime(2026, 1, 5)
HEADER = "timestamp,node_id,gpu_id,usage_percent,memory_mb,job_id"


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from :data:`MONDAY`."""
    return MONDAY + timedelta(**offset)


def sample(
    job=1, node=1, gpu=0, ts=MONDAY, usage=50.0, mb=8192, file="a.csv", loaded=MONDAY
):
    """Build a row matching the sample schema."""
    return job, node, gpu, ts, usage, mb, file, loaded


def samples(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, SAMPLE_SCHEMA)


def facts(
    spark: SparkSession, rows: Iterable[tuple], fleet: Fleet = Fleet()
) -> DataFrame:
    return to_facts(samples(spark, rows), fleet)


def enriched(
    spark: SparkSession, rows: Iterable[tuple], fleet: Fleet = Fleet()
) -> DataFrame:
    return enrich(facts(spark, rows, fleet))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_landing_file(
    folder: Path, name: str, *lines: str, header: str = HEADER
) -> Path:
    """Write a CSV file to a landing directory."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in (header, *lines)).encode())
    return path


def csv_line(job="1", node="1", minute=0, usage="50", mb="8192") -> str:
    """Build a CSV line matching :data:`HEADER`."""
    return f"{time_at(minutes=minute).isoformat()},{node},0,{usage},{mb},{job}"


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write every dataset table as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_samples(seed: int = 7) -> list[tuple]:
    """Generate shuffled samples with nulls, ties, threshold values, duplicates and date boundaries.

    One run falls in the daylight saving gap of the test session's time zone, and a third of the
    rows are duplicates of a single sample.
    """
    rng = random.Random(seed)
    boundary_times = [
        datetime(2025, 12, 31, 23, 40),
        datetime(2026, 1, 9, 18, 45),
        datetime(2026, 1, 11, 23, 50),
        datetime(2026, 1, 27, 23, 50),
        datetime(2026, 3, 8, 1, 50),
    ]
    usages = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.0,
        4.99,
        5.0,
        20.0,
        79.99,
        80.0,
        255.0,
    ]

    def randomly_nullify(value):
        return None if rng.random() < 0.02 else value

    rows = []
    for run_index in range(60):
        job = rng.choice([0, rng.randrange(1, 30), rng.randrange(1, 30)])
        node, gpu = rng.randrange(1, 25), rng.randrange(3)
        start = rng.choice(boundary_times) + timedelta(
            minutes=rng.choice([0, 10, 11, 45])
        )
        baseline = rng.choice([2, 2, 12, 50, 90, None])
        for minute in range(rng.choice([1, 2, 20, 75])):
            ts = start + timedelta(
                minutes=minute, milliseconds=rng.choice([0, 0, 1, 59_999])
            )
            usage = (
                rng.choice(usages)
                if baseline is None
                else baseline + rng.randrange(-200, 200) / 100
            )
            mb = rng.choice(
                [-1, 16384, 65535, *(rng.randrange(100, 24577) for _ in range(9))]
            )
            values = [
                randomly_nullify(value) for value in (job, node, gpu, ts, usage, mb)
            ]
            for _ in range(rng.choice([1, 1, 1, 1, 2])):
                loaded_at = ts + timedelta(hours=rng.choice([1, 2, 2.001, 500]))
                rows.append(
                    (*values, f"f{run_index}-{rng.randrange(2)}.csv", loaded_at)
                )
    rows += [
        sample(job=90, usage=None),
        sample(job=91, mb=None),
        sample(job=92, node=92, ts=None),
    ]
    rows += [
        sample(job=93, usage=-0.1),
        sample(job=93, usage=0.1, ts=time_at(days=1), mb=40000),
    ]
    rows += [sample(job=5, node=3, usage=33.33)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build a dataset from :func:`make_edge_case_samples` with duplicate, missing and orphan keys."""
    rng = random.Random(seed)
    users = [
        "ada",
        "Ada",
        "ada ",
        "émile",
        "émile",
        'lab "x", west',
        "研究",
        "unknown",
    ]
    job_types = ["training", "Inference ", "idle", "data_processing", "other"]
    # Deliberately malformed fields, mixed with valid ones.
    times = ["1767571200000", " 1767571200000.9 ", "2026-03-08T02:30Z", "2026-01-05"]
    times += ["1/5/2026 9:05", "2026-01-05 00:10:00.5-08:00"]
    times += ["2026-02-30", "13/1/2026 0:00", "9000000000000", ""]
    numbers = [
        "41.5",
        " -1 ",
        "4.25e1",
        "+.5",
        "80",
        "41,5",
        "NaN",
        "inf",
        "1e999",
        "87%",
        None,
    ]
    ids = ["0", "7", " 7", "007", "adhoc-ü", " ", None]
    return {
        "gpu_samples": make_edge_case_samples(seed),
        "monitored_samples": make_edge_case_samples(seed + 1),
        "raw_samples": [
            (
                f"r{i % 7}.csv",
                i,
                *map(rng.choice, (times, ids, ids, numbers, numbers, ids)),
            )
            for i in range(1, 400)
        ],
        "ingestion_log": [
            (
                f"f{rng.randrange(70)}-0.csv",
                time_at(days=rng.randrange(2)),
                rng.choice([0, 1, 2, 12]),
            )
            for _ in range(90)
        ],
        "nodes_dim": [
            (node, f"n{node}", f"Cluster-{(node or 0) % 3}")
            for node in rng.choices([None, *range(1, 30)], k=45)
        ],
        "jobs_dim": [
            (
                job,
                rng.choice(users),
                rng.choice(job_types),
                time_at(days=rng.randrange(2)),
            )
            for job in rng.choices([None, *range(35)], k=70)
        ],
        "job_submissions": [
            (
                i,
                job,
                rng.choice([None, *users]),
                rng.choice(job_types),
                time_at(days=rng.randrange(2)),
            )
            for i, job in enumerate(rng.choices([None, *range(20, 50)], k=80))
        ],
        "job_owners": [(job, rng.choice([None, "", *users])) for job in range(3, 40)],
        "tariffs": [
            (f"plan's {i}", 0.5 * i, 0.01 * i, 24.0 - i, 0.02) for i in range(20)
        ],
    }
