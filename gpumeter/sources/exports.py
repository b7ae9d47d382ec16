"""CSV reports for consumers outside Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, row_number
from pyspark.sql.types import StringType, StructType

from gpumeter.functions.ids import id_sort_keys
from gpumeter.sources.tables import WriteResult, Table

# Use RFC 4180 quoting and disable trimming so that strings round-trip exactly.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark reads an empty field as ``nullValue``, then converts that sentinel to null. The default
# sentinel is the empty string, which would also turn quoted empty strings into null.
_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": "\0",
}


class CsvExport(Table):
    """A sorted CSV report that is replaced on each export.

    An export is a set of part files, each with a header, globally sorted in file name order. It is
    published in its own folder once complete, so consumers never see partial output.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema)

    def export(self, report: DataFrame, sort_by: Sequence[str]) -> WriteResult | None:
        """Replace the export, unless ``report`` is empty.

        Args:
            report: Rows to export. Sorting scans them more than once, so materialize them first.
            sort_by: Columns to sort by. IDs stored as strings are sorted numerically.
        """
        if report.isEmpty():
            return None
        return self.replace(
            report.orderBy([key for name in sort_by for key in self._keys(name)])
        )

    def read_numbered(self) -> DataFrame:
        """Read the export with ``record_no``, a 1-based row number across files in name order.

        Rows are numbered per file, so only the per-file counts go through a global window.
        """
        if (folder := self.location()) is None:
            return self.read().withColumn("record_no", lit(None).cast("long"))
        records = self._scan([folder]).withColumn("part", col("_metadata.file_name"))
        row_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
        offsets = (
            records.groupBy("part").count().select("part", row_offset.alias("offset"))
        )
        file_row_number = row_number().over(
            Window.partitionBy("part").orderBy("position")
        )
        return (
            records.withColumn("position", monotonically_increasing_id())
            .join(offsets, "part")
            .select(
                *self.schema.names, (col("offset") + file_row_number).alias("record_no")
            )
        )

    def _keys(self, name: str) -> list[Column]:
        is_string = self.schema[name].dataType == StringType()
        return id_sort_keys(col(name)) if is_string else [col(name)]

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.options(**_DIALECT).csv(folder)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("csv").options(**_DIALECT, **_READ_OPTIONS)
