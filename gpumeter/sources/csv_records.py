"""Parse CSV sample files into records, resolving columns by each file's own header.

Spark's CSV reader binds columns by position, and would silently swap values if a collector used
a different column order. Reading each layout separately would take one scan per layout. Instead,
the files are read as text in a single scan, and each line is tagged with its file's field positions.

Values are unquoted but otherwise unchanged. Fields that are empty, or missing from a line or its
header, become null. Extra columns and empty lines are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    left,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from gpumeter.schemas import RECORD_FIELDS, RECORD_HEADERS

# Matches one field and its trailing comma. Quoted fields may contain commas and doubled quotes.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse files or chunks into records. Each row needs ``file_name`` and ``text`` with a header."""
    header = _strip_carriage_return(substring_index("text", "\n", 1))
    with_header = files.withColumn("header", ltrim(header, lit(_BYTE_ORDER_MARK)))
    lines = (
        _with_field_positions(with_header)
        .select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line_no") > 0)
        .withColumn("line", _strip_carriage_return(col("line")))
    )
    return _extract_fields(lines)


def _with_field_positions(files: DataFrame) -> DataFrame:
    """Add each field's zero-based index in the file's ``header``, or -1 if it is missing."""
    positions = {
        f"{field}_at": array_position("titles", header_name).cast("int") - 1
        for field, header_name in RECORD_HEADERS.items()
    }
    parsed_df = files.withColumn(
        "titles", transform(_split_fields(col("header")), _unquote)
    )
    return parsed_df.withColumns(positions).drop("titles")


def _extract_fields(lines: DataFrame) -> DataFrame:
    """Extract the record fields from each non-empty line using its file's field positions."""
    field_cols = [get("fields", f"{field}_at").alias(field) for field in RECORD_FIELDS]
    return (
        lines.filter(col("line") != "")
        .withColumn("fields", _split_fields(col("line")))
        .select("file_name", *field_cols)
        .withColumns({field: _unquote(col(field)) for field in RECORD_FIELDS})
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _split_fields(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )
