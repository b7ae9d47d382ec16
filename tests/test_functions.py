"""Tests for rounding, exact sums, parsing, time periods and labels."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, struct

from gpumeter.config import Fleet, Tariff, WorkloadRules
from gpumeter.functions import ids, numeric, periods, timestamps, workload
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import DOUBLE, LONG, TEXT, TIME, build_schema


def evaluate(spark, column_fn, data_type, values):
    """Apply a column function to the input values and return the results in order."""
    df = create_dataframe(
        spark, ([value] for value in values), build_schema(x=data_type)
    )
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_round2_rounds_scaled_double_half_to_even(spark):
    values = [0.125, 1.015, 0.545, -0.125, None]
    assert evaluate(spark, numeric.round2, DOUBLE, values) == [
        0.12,
        1.01,
        0.55,
        -0.12,
        None,
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_rational_arithmetic_regardless_of_partitioning(
    spark, partitions
):
    rng = random.Random(1)
    groups = [
        [Fraction(rng.randrange(-limit, 3 * limit), denominator) for _ in range(40)]
        for denominator, limit in [
            (100, 10**4),
            (1024, 24576),
            (100, 10**9),
            (1024, 10**12),
        ]
        * 50
    ]
    rows = [
        (key, i % 3, float(x))
        for key, group in enumerate(groups)
        for i, x in enumerate(group)
    ]
    totals = (
        create_dataframe(spark, rows, build_schema(no=LONG, part=LONG, x=DOUBLE))
        .repartition(partitions)
        .groupBy("no", "part")
        .agg(numeric.exact_sum(col("x")).alias("partial"))
        .groupBy("no")
        .agg(numeric.exact_sum_to_double(numeric.merge_sums(col("partial"))))
    )
    # Spark receives doubles, whose representation error reaches the tenth decimal at about 1e6.
    expected = [sum(round(Fraction(float(x)), 10) for x in group) for group in groups]
    assert dict(totals.collect()) == dict(enumerate(map(float, expected)))


def test_exact_sum_handles_trillions_of_rows_and_extreme_values(spark):
    def mean_of_copies(value):
        return numeric.mean_of(numeric.exact_sum(value, copies=lit(20 * 10**12)))

    assert evaluate(spark, mean_of_copies, DOUBLE, [99.49]) == [99.49]
    assert evaluate(spark, numeric.exact_mean, DOUBLE, [1e300, 1.5]) == [5e299]


def test_all_null_input_gives_zero_sum_and_null_mean(spark):
    def sum_as_double(value):
        return numeric.exact_sum_to_double(numeric.exact_sum(value))

    assert evaluate(spark, sum_as_double, DOUBLE, [None]) == [0.0]
    assert evaluate(spark, numeric.exact_mean, DOUBLE, [None]) == [None]


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    valid = {"41.5": 41.5, "-1": -1.0, "+.5": 0.5, "7.": 7.0, "4.25E+1": 42.5}
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "41,5",
        "87%",
        "1d",
        "0x1p3",
        "1\n",
        ".",
        "",
        "٣",
    ]
    parsed = evaluate(spark, numeric.parse_number, TEXT, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_time_handles_all_supported_formats(spark):
    cases = {
        "1770194002370": (datetime(2026, 2, 4, 8, 33, 22, 370000), "epoch"),
        "1770194002370.99999": (datetime(2026, 2, 4, 8, 33, 22, 370000), "epoch"),
        "-1500.7": (datetime(1969, 12, 31, 23, 59, 58, 500000), "epoch"),
        "0": (datetime(1970, 1, 1), "epoch"),
        "8999999999999": (datetime(2255, 3, 14, 15, 59, 59, 999000), "epoch"),
        "2026-02-05": (datetime(2026, 2, 5), "iso"),
        "2026-03-08T02:30Z": (datetime(2026, 3, 8, 2, 30), "iso"),
        "2026-03-08 02:30:01.000007": (datetime(2026, 3, 8, 2, 30, 1, 7), "iso"),
        "2026-01-01T01:00:00+02:00": (datetime(2025, 12, 31, 23), "iso"),
        "2026-01-01T01:00-00:30": (datetime(2026, 1, 1, 1, 30), "iso"),
        "2/5/2026 9:22": (datetime(2026, 2, 5, 9, 22), "slash"),
        "02/29/2024 19:22:05": (datetime(2024, 2, 29, 19, 22, 5), "slash"),
    }

    def parse_and_detect_format(field):
        parsed = timestamps.parse_time(field)
        return struct(parsed, timestamps.detect_time_format(field, parsed))

    assert evaluate(spark, parse_and_detect_format, TEXT, cases) == list(cases.values())


def test_parse_time_returns_null_for_unsupported_or_invalid_input(spark):
    texts = [
        None,
        "",
        "now",
        "9000000000000",
        "1770194002370000000",
        "2026-02",
        "2026-2-5",
    ]
    texts += [
        "2026-02-30",
        "0000-01-01",
        "2026-02-05Z",
        "2026-02-05T24:00",
        "2026-02-05T10:00:60",
    ]
    texts += [
        "2026-02-05T10:00:00.1234567",
        "2026-02-05T10:00+24:00",
        "2026-02-05T10:00 UTC",
    ]
    texts += ["13/1/2026 0:00", "2/29/2026 0:00", "2/5/26 9:22", "2/5/2026"]
    assert evaluate(spark, timestamps.parse_time, TEXT, texts) == [None] * len(texts)


def test_period_labels_match_calendar(spark):
    bases = [datetime(1969, 11, 20), datetime(2024, 1, 25), datetime(2026, 2, 20)]
    times = [
        base + timedelta(hours=7 * step, seconds=-1)
        for base in bases
        for step in range(250)
    ]

    def month_end(day):
        return date(day.year + day.month // 12, day.month % 12 + 1, 1) - timedelta(
            days=1
        )

    label_fns = {
        "daily": lambda day: day,
        "weekly": lambda day: day + timedelta(days=6 - day.weekday()),
        "monthly": month_end,
    }
    expected = {"hourly": [ts.replace(minute=0, second=0) for ts in times]} | {
        name: [
            datetime.combine(label_fn(ts.date()), datetime.min.time()) for ts in times
        ]
        for name, label_fn in label_fns.items()
    }
    for name, grain in periods.GRAINS.items():
        starts = evaluate(spark, grain.start, TIME, [*times, None])
        assert evaluate(spark, grain.label, TIME, starts) == [*expected[name], None]


def test_day_name_returns_full_name_and_propagates_null(spark):
    times = [datetime(2026, 1, 5), datetime(2026, 1, 11, 23, 59), None]
    assert evaluate(spark, periods.day_name, TIME, times) == ["Monday", "Sunday", None]


def test_get_grain_rejects_unknown_interval():
    with pytest.raises(ValueError, match="fortnightly"):
        periods.get_grain("fortnightly")


def test_labels_change_exactly_at_their_thresholds(spark):
    values = [None, -1.0, 4.99, 5.0, 19.99, 20.0, 79.99, 80.0]
    categories = [None, "low", "low", "low", "low", "medium", "medium", "high"]
    types = [
        None,
        "Idle",
        "Idle",
        *["Data Processing"] * 2,
        *["Inference"] * 2,
        "Training",
    ]
    assert evaluate(spark, workload.usage_category, DOUBLE, values) == categories
    classify_workload = partial(workload.workload_type, rules=WorkloadRules())
    assert evaluate(spark, classify_workload, DOUBLE, values) == types


def test_work_hours_include_all_of_the_last_hour(spark):
    friday = datetime(2026, 1, 9)
    epsilon = timedelta(microseconds=1)
    start = friday.replace(hour=9)
    end = friday.replace(hour=19)
    times = [
        start - epsilon,
        start,
        end - epsilon,
        end,
        start + timedelta(days=1),
        None,
    ]
    flags = evaluate(
        spark, partial(workload.is_work_hours, rules=WorkloadRules()), TIME, times
    )
    assert flags == [False, True, True, False, False, False]


def test_is_real_job_is_false_only_for_null_and_zero(spark):
    assert evaluate(spark, ids.is_real_job, LONG, [None, 0, -1, 7]) == [
        False,
        False,
        True,
        True,
    ]
    string_ids = [None, "0", "00", "adhoc"]
    assert evaluate(spark, ids.is_real_job, TEXT, string_ids) == [
        False,
        False,
        True,
        True,
    ]


def test_utc_literal_ignores_session_time_zone(spark):
    aware_ts = datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    dst_gap_ts = datetime(2026, 3, 8, 2, 30)
    row = (
        spark.range(1)
        .select(periods.utc_literal(aware_ts), periods.utc_literal(dst_gap_ts))
        .first()
    )
    assert row == (datetime(2026, 1, 1), dst_gap_ts)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Tariff(gpu_hourly_rate=math.nan),
        lambda: Fleet(sample_seconds=0),
        lambda: WorkloadRules(inference_from=90),
        lambda: WorkloadRules(last_work_hour=24),
    ],
)
def test_invalid_config_raises_value_error(build):
    with pytest.raises(ValueError):
        build()
