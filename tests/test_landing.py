"""Tests for listing and reading the landing folder. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from gpumeter.schemas import RECORD_HEADERS
from gpumeter.sources.landing import SPLIT_BYTES, LandingFolder, _ListingDataSource
from tests.builders import HEADER, write_landing_file, csv_line, collect_sorted

READ_MODES = pytest.mark.parametrize("piece_bytes", [SPLIT_BYTES, 1, 60])


def test_reads_only_visible_top_level_csv_files(spark, tmp_path):
    folder = tmp_path / "landing [a] 100%"
    names = [
        "a.csv",
        "copy (1).csv",
        "x+y%20z#?.csv",
        "it's [b]{c}*${d}.csv",
        "prüf.csv",
    ]
    names += ["_b.csv", "_day=1.csv", "gpu_2026-02-04T09:00.csv"]
    ignored = [
        ".hidden.csv",
        "old.CSV",
        "a.csv.tmp",
        "sub/a.csv",
        "day=1/b.csv",
        "dir.csv/c.csv",
    ]
    size = (
        [write_landing_file(folder, name, csv_line()) for name in names + ignored][0]
        .stat()
        .st_size
    )
    (folder / "empty.csv").touch()
    landing = LandingFolder(spark, str(folder))
    files = landing.files()
    assert dict(collect_sorted(files)) == {"empty.csv": 0, **dict.fromkeys(names, size)}
    assert collect_sorted(landing.records(files), "file_name") == [
        (name,) for name in sorted(names)
    ]
    subset_df = landing.records(files.filter(files.file_name.isin(names[2:])))
    assert collect_sorted(subset_df, "file_name") == [
        (name,) for name in sorted(names[2:])
    ]
    assert landing.records(files.limit(0)).isEmpty()


@READ_MODES
def test_columns_are_mapped_by_per_file_header(spark, tmp_path, piece_bytes):
    contents = {
        "crlf.csv": f"{HEADER}\r\nt,n,g,u,m,j\r\n\r\nt,n\r\n",
        "foreign.csv": "status,Timestamp\nok,t",
        "header_only.csv": HEADER,
        "late_header.csv": f"\n{HEADER}\n",
        "marked.csv": f"\N{BYTE ORDER MARK}{HEADER}\n t ,,g,u,m,j,surplus\n{HEADER}\n",
        "quoted.csv": '"job_id",note,"timestamp"\n"a ""b"", c","x,y",""\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    landing = LandingFolder(spark, str(tmp_path), piece_bytes)
    assert collect_sorted(landing.records(landing.files())) == [
        ("crlf.csv", "t", "n", None, None, None, None),
        ("crlf.csv", "t", "n", "g", "u", "m", "j"),
        ("foreign.csv", *[None] * 6),
        ("late_header.csv", *[None] * 6),
        ("marked.csv", " t ", None, "g", "u", "m", "j"),
        ("marked.csv", *HEADER.split(",")),
        ("quoted.csv", *[None] * 5, 'a "b", c'),
    ]


def test_large_file_is_split_across_partitions_and_round_trips(spark, tmp_path):
    rng = random.Random(8)
    columns = list(RECORD_HEADERS.values())
    records = [
        {
            column: "".join(rng.choices('ab ,"ü\\', k=rng.randrange(6)))
            for column in columns
        }
        for _ in range(3000)
    ]
    repeated_header = dict(zip(columns, columns), note="note")
    records[1] = records[2000] = repeated_header
    records.append(dict.fromkeys(columns, 'long, "quoted" ' * 3000))
    content = io.StringIO()
    writer = csv.DictWriter(content, ["note", *reversed(columns)])
    writer.writeheader()
    writer.writerows(records)
    (tmp_path / "large.csv").write_bytes(content.getvalue().encode())

    landing = LandingFolder(spark, str(tmp_path), piece_bytes=20_000)
    records_df = landing.records(landing.files())
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert collect_sorted(records_df.drop("file_name").fillna("")) == sorted(
        tuple(record[column] for column in columns) for record in records
    )


def test_streaming_source_works_without_package_installed(tmp_path):
    write_landing_file(tmp_path, "a.csv")
    source = cloudpickle.dumps(_ListingDataSource({"folder": tmp_path.as_uri()}))
    script = """
import pickle, sys
sys.modules["gpumeter"] = None
reader = pickle.load(sys.stdin.buffer).streamReader(None)
print(next(reader.read(*reader.partitions({}, {})))["file_name"][0])"""
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=source)
        == b"a.csv\n"
    )
