"""Issue and store monthly invoices, and correct them with credit and debit notes."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when
from pyspark.sql.types import DateType

from gpumeter.config import Tariff
from gpumeter.functions.numeric import sum_money
from gpumeter.functions.periods import month_start
from gpumeter.operators.billing import (
    MONEY_COLUMNS,
    Owners,
    build_invoice_lines,
    aggregate_bills,
)
from gpumeter.operators.filters import UsageFilter
from gpumeter.runtime import union_all
from gpumeter.schemas import DEVICE_KEY, DOUBLE, MEMORY, TEXT, UTILIZATION, build_schema
from gpumeter.sources.scratch import materialize
from gpumeter.sources.tables import Table

INVOICE_LINE_SCHEMA = build_schema(
    user_id=TEXT,
    invoice_month=DateType(),
    job_id=TEXT,
    **dict.fromkeys(("duration_seconds", "gpu_hours", *MONEY_COLUMNS), DOUBLE),
)

_LINE_KEYS = ("user_id", "invoice_month", "job_id")

NOTE_LINE_SCHEMA = build_schema(
    **{name: INVOICE_LINE_SCHEMA[name].dataType for name in _LINE_KEYS},
    **dict.fromkeys(("billed_cost", "corrected_cost", "amount"), DOUBLE),
)


class Invoices:
    """A table with one invoice line per job and month. Writes overwrite entire months."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.lines = Table(spark, path, INVOICE_LINE_SCHEMA)

    def issue(
        self,
        facts: DataFrame,
        owners: Owners,
        tariff: Tariff = Tariff(),
        month: date | None = None,
    ) -> list[date]:
        """Write the invoices for one month, or for every month that has samples.

        Reissuing a month, e.g. after late-arriving samples, overwrites only that month.

        Args:
            facts: Facts to bill. If ``month`` is set, only that month's partitions are read.
            owners: Job-to-owner mapping used for billing.
            tariff: Pricing configuration.
            month: Any date in the month to invoice.

        Returns:
            The start date of each invoiced month.
        """
        if month is None:
            lines = materialize(
                build_invoice_lines(facts, tariff, owners), "invoice-lines"
            )
            months = sorted(
                row[0] for row in lines.select("invoice_month").distinct().collect()
            )
        else:
            months = [month.replace(day=1)]
            lines = build_invoice_lines(
                _filter_by_months(facts, months), tariff, owners
            )
        return self._store(lines, months)

    def close(
        self, facts: DataFrame, owners: Owners, tariff: Tariff = Tariff()
    ) -> list[date]:
        """Invoice each ended month that has no invoices yet, using facts loaded before month end.

        ``facts`` must include ``loaded_at``, whose maximum determines which months have ended.

        Returns:
            The start date of each newly invoiced month.
        """
        event_month = month_start(col("ts"))
        latest_load_months = (
            facts.groupBy(event_month)
            .agg(F.max(month_start(col("loaded_at"))))
            .collect()
        )
        current_month = max(
            (load_month for _, load_month in latest_load_months if load_month),
            default=date.min,
        )
        ended_months = {
            month for month, _ in latest_load_months if month and month < current_month
        }
        on_time_facts = facts.filter(month_start(col("loaded_at")) <= event_month)
        lines = build_invoice_lines(on_time_facts, tariff, owners)
        return self._store(lines, sorted(ended_months.difference(self.months())))

    def months(self) -> list[date]:
        """Return the start date of each invoiced month."""
        return sorted(date.fromisoformat(f"{name}-01") for name in self.lines.writes())

    def totals(self) -> DataFrame:
        """Return one invoice per user and month, with its job count, GPU hours and cost."""
        return aggregate_bills(self.lines.read(), ["user_id", "invoice_month"])

    def _store(self, lines: DataFrame, months: list[date]) -> list[date]:
        if months:
            self.lines.append_each(
                lines, "invoice_month", {month: str(month)[:7] for month in months}
            )
        return months


class InvoiceCorrections:
    """Credit and debit notes that adjust :class:`Invoices` without modifying the originals.

    Notes have one line per changed job. Invoices and notes sum to the corrected bills.
    """

    def __init__(self, invoices: Invoices, path: str) -> None:
        self.invoices = invoices
        self.lines = Table(invoices.lines.spark, path, NOTE_LINE_SCHEMA)

    def issue(self, facts: DataFrame, owners: Owners, tariff: Tariff = Tariff()) -> int:
        """Recompute the bills for invoiced months and issue notes for any differences.

        Late-arriving samples are included and duplicates are removed. Earlier notes count as
        billed, so rerunning on the same facts is a no-op. If a job's owner has changed, the
        previous owner is credited and the new owner is debited.

        Returns:
            The number of note lines written.
        """
        if not (months := self.invoices.months()):
            return 0
        dedup_cols = (
            "job_id",
            *DEVICE_KEY,
            "ts",
            UTILIZATION,
            MEMORY,
            "duration_seconds",
        )
        corrected_lines = build_invoice_lines(
            _filter_by_months(facts, months).select(*dedup_cols).distinct(),
            tariff,
            owners,
        )
        adjustments = self._by_line(
            corrected_lines.select(*_LINE_KEYS, col("total_cost").alias("due"))
        ).agg(
            sum_money(coalesce("invoiced", "noted")).alias("billed_cost"),
            sum_money(col("due")).alias("corrected_cost"),
            sum_money(coalesce("due", -col("invoiced"), -col("noted"))).alias("amount"),
        )
        note_lines = materialize(adjustments.filter(col("amount") != 0), "note-lines")
        return 0 if note_lines.isEmpty() else self.lines.append(note_lines).rows

    def totals(self) -> DataFrame:
        """Return the net credit or debit per user and month, omitting those that net to zero."""
        job_totals = self._by_line().agg(
            *(sum_money(col(c)).alias(c) for c in ("invoiced", "noted"))
        )
        amount = sum_money(col("noted"))
        note_totals = job_totals.groupBy("user_id", "invoice_month").agg(
            when(amount > 0, "debit").otherwise("credit").alias("note_type"),
            count_if(col("noted") != 0).alias("jobs_changed"),
            sum_money(col("invoiced")).alias("invoiced_cost"),
            sum_money(col("invoiced") + col("noted")).alias("corrected_cost"),
            amount.alias("amount"),
        )
        return note_totals.filter(col("amount") != 0)

    def _by_line(self, *extra_dfs: DataFrame) -> GroupedData:
        invoice_lines = self.invoices.lines.read().withColumnRenamed(
            "total_cost", "invoiced"
        )
        note_lines = self.lines.read().withColumnRenamed("amount", "noted")
        return union_all([invoice_lines, note_lines, *extra_dfs]).groupBy(*_LINE_KEYS)


def _filter_by_months(facts: DataFrame, months: list[date]) -> DataFrame:
    """Filter facts to ``months``, which must be sorted, pruning partitions outside their range."""
    end_date = months[-1].replace(
        day=calendar.monthrange(months[-1].year, months[-1].month)[1]
    )
    return (
        UsageFilter(months[0], end_date)
        .apply(facts)
        .filter(month_start(col("ts")).isin(months))
    )
