"""Billing, chargeback, invoice and cost queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gpumeter.operators import billing, costs
from gpumeter.plans.invoicing import InvoiceCorrections, Invoices
from gpumeter.queries.fragments import (
    BILL,
    DOMINANT_TYPE,
    GPU_COST,
    GPU_HOURS,
    OVERAGE_COST,
    OVERAGE_GB,
    PAYER,
    SAMPLES_CTE,
    SUBTOTAL,
    mean,
    round2_sql,
    total,
)
from gpumeter.sources.dataset import Dataset
from gpumeter.sources.exports import CsvExport
from gpumeter.sources.scratch import materialize, create_scratch_folder

_BILL_COLUMNS = f"""
    job_id, count(*) * 60e0 AS duration_seconds, {mean('util')} AS gpu_utilization_percent,
    {mean('mem')} AS memory_used_gb, count(DISTINCT gpu_id) AS gpu_id, {GPU_HOURS} AS gpu_hours,
    {GPU_HOURS} * ({mean('util')} / 100) AS effective_gpu_hours, {round2_sql(GPU_COST)} AS gpu_cost,
    {OVERAGE_GB} AS memory_overage_gb, {round2_sql(OVERAGE_COST)} AS memory_overage_cost,
    {round2_sql(SUBTOTAL)} AS subtotal, {round2_sql(f'{SUBTOTAL} * 5e-2')} AS cluster_overhead,
    {BILL} AS total_cost, 'demo_user' AS user_id"""
_PER_JOB = "FROM samples WHERE job_id IS NOT NULL GROUP BY job_id"


def job_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's charges for effective GPU hours, memory overage and cluster overhead."""
    return billing.bill_jobs(Dataset(spark, data_dir).facts())


JOB_BILLING_SQL = f"WITH {SAMPLES_CTE} SELECT {_BILL_COLUMNS} {_PER_JOB}"


def billing_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's bill and dominant workload type, for plotting cost against utilization."""
    return billing.bill_jobs(Dataset(spark, data_dir).enriched(), extra=["job_type"])


BILLING_ENRICHED_SQL = f"""
WITH {SAMPLES_CTE} SELECT {_BILL_COLUMNS}, {DOMINANT_TYPE} AS job_type {_PER_JOB}"""


def billing_user_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's GPU hours, cost and billed user."""
    dataset = Dataset(spark, data_dir)
    bills = billing.with_owner(
        costs.job_costs(dataset.facts()), dataset.read("job_owners")
    )
    return bills.select("job_id", "user_id", "gpu_hours", "total_cost")


BILLING_USER_MAPPING_SQL = f"""
WITH {SAMPLES_CTE}
SELECT job_id, {PAYER} AS user_id, gpu_hours, total_cost
FROM (SELECT job_id, {GPU_HOURS} AS gpu_hours, {BILL} AS total_cost {_PER_JOB})
LEFT JOIN job_owners USING (job_id)"""


def aggregate_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bills to CSV, sorted by job ID, and read them back with record numbers."""
    bills = materialize(billing_user_mapping(spark, data_dir), "bills")
    csv_export = CsvExport(
        spark, f"{create_scratch_folder(spark, 'exports')}/billing", bills.schema
    )
    csv_export.export(bills, ["job_id"])
    return csv_export.read_numbered().select("job_id", "record_no", *bills.columns[1:])


AGGREGATE_CSV_EXPORT_SQL = f"""
SELECT job_id, row_number() OVER (ORDER BY job_id) AS record_no, user_id, gpu_hours, total_cost
FROM ({BILLING_USER_MAPPING_SQL})"""


def user_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job count, GPU hours and cost charged back to each user."""
    dataset = Dataset(spark, data_dir)
    return costs.cost_by_user(dataset.facts(), dataset.read("job_owners"))


USER_COST_ALLOCATION_SQL = f"""
SELECT user_id, count(*) AS jobs, sum(gpu_hours) AS gpu_hours, {total('total_cost')} AS total_cost
FROM ({BILLING_USER_MAPPING_SQL}) GROUP BY user_id"""


def idle_time_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed user's allocated but idle GPU hours and their value at list price."""
    dataset = Dataset(spark, data_dir)
    return costs.idle_time_by_user(dataset.enriched(), dataset.read("job_owners"))


IDLE_TIME_BY_USER_SQL = f"""
WITH {SAMPLES_CTE}, owned AS (
    SELECT job_id, util, {PAYER} AS user_id
    FROM samples LEFT JOIN job_owners USING (job_id) WHERE job_id != 0)
SELECT user_id, count(DISTINCT job_id) AS jobs, {GPU_HOURS} AS gpu_hours,
    count(*) FILTER (util < 5) / 60 AS idle_gpu_hours, idle_gpu_hours / gpu_hours AS idle_share,
    {round2_sql('idle_gpu_hours * 25e-1')} AS forgone_revenue
FROM owned GROUP BY user_id"""


def monthly_user_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue invoice lines for every month and return one invoice per user and month."""
    dataset = Dataset(spark, data_dir)
    invoices = Invoices(
        spark, f"{create_scratch_folder(spark, 'invoicing')}/invoice_lines"
    )
    invoices.issue(dataset.facts(), dataset.read("job_owners"))
    return invoices.totals()


MONTHLY_USER_INVOICES_SQL = f"""
WITH {SAMPLES_CTE}, lines AS (
    SELECT job_id, date_trunc('month', ts)::DATE AS invoice_month, {GPU_HOURS} AS hours, {BILL} AS bill
    FROM samples WHERE job_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
owned AS (SELECT lines.*, {PAYER} AS user_id FROM lines LEFT JOIN job_owners USING (job_id))
SELECT user_id, invoice_month, count(*) AS jobs, sum(hours) AS gpu_hours,
    {total('bill')} AS total_cost
FROM owned GROUP BY 1, 2"""


def invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue credit and debit notes for late-arriving and duplicate samples in closed months."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "invoicing")
    facts = dataset.facts()
    owners = dataset.read("job_owners")
    invoices = Invoices(spark, f"{scratch_dir}/invoice_lines")
    invoices.close(facts, owners)
    corrections = InvoiceCorrections(invoices, f"{scratch_dir}/note_lines")
    corrections.issue(facts, owners)
    return corrections.totals()


INVOICE_CORRECTIONS_SQL = f"""
WITH {SAMPLES_CTE}, closed AS (
    SELECT *, date_trunc('month', ts)::DATE AS invoice_month,
        invoice_month + INTERVAL 1 MONTH AS closes
    FROM samples WHERE job_id IS NOT NULL AND closes <= (SELECT max(loaded_at) FROM samples)),
issued AS (
    SELECT job_id, invoice_month, {BILL} AS old FROM closed WHERE loaded_at < closes GROUP BY 1, 2),
due AS (
    SELECT job_id, invoice_month, {BILL} AS new
    FROM (SELECT DISTINCT job_id, invoice_month, node_id, gpu_id, ts, util, mem FROM closed)
    GROUP BY 1, 2),
notes AS (
    SELECT {PAYER} AS payer, invoice_month,
        count(*) FILTER (coalesce(old, 0) != coalesce(new, 0)) AS jobs_changed,
        {total('old')} AS invoiced_cost, {total('new')} AS corrected_cost,
        {round2_sql('corrected_cost - invoiced_cost')} AS amount
    FROM due LEFT JOIN issued USING (job_id, invoice_month) LEFT JOIN job_owners USING (job_id)
    GROUP BY 1, 2)
SELECT payer AS user_id, invoice_month, if(amount > 0, 'debit', 'credit') AS note_type,
    * EXCLUDE (payer, invoice_month)
FROM notes WHERE amount != 0"""


def cost_by_job_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cost by workload type, attributing each job's entire bill to its dominant type."""
    return costs.cost_by_job_type(Dataset(spark, data_dir).enriched())


COST_BY_JOB_TYPE_SQL = f"""
SELECT *, total_cost / nullif(sum(total_cost) OVER (), 0) AS share
FROM (
    SELECT job_type, count(*) AS jobs, {total('total_cost')} AS total_cost
    FROM ({BILLING_ENRICHED_SQL}) GROUP BY job_type)"""


def cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative cost, prorating each job's bill over the days it ran."""
    return costs.cost_trend(Dataset(spark, data_dir).facts())


COST_TREND_SQL = f"""
WITH {SAMPLES_CTE},
jobs AS (
    SELECT job_id, count(*) AS n, {total('util')} AS summed, {GPU_COST} AS gpu,
        {OVERAGE_COST} AS overage {_PER_JOB}),
shares AS (
    SELECT ts::DATE AS usage_date,
        105e-2 * (gpu * coalesce(util / nullif(summed, 0), 0) + overage / n) AS share
    FROM samples JOIN jobs USING (job_id)),
days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS usage_date
    FROM samples)
SELECT usage_date, coalesce(sum(share), 0) AS cost,
    sum(coalesce(sum(share), 0)) OVER (ORDER BY usage_date) AS cumulative_cost
FROM days LEFT JOIN shares USING (usage_date) GROUP BY usage_date"""


def tariff_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cost of all jobs under each tariff."""
    dataset = Dataset(spark, data_dir)
    return costs.compare_tariffs(dataset.facts(), dataset.tariffs())


TARIFF_COMPARISON_SQL = f"""
WITH {SAMPLES_CTE},
jobs AS (SELECT job_id, {GPU_HOURS} AS h, {mean('util')} AS u, {mean('mem')} AS m {_PER_JOB}),
priced AS (
    SELECT *, h * (u / 100) * gpu_hourly_rate
            + greatest(0, m - memory_allowance_gb) * memory_overage_rate * h AS s,
        {round2_sql('s + s * cluster_overhead_rate')} AS bill
    FROM tariffs LEFT JOIN jobs ON u IS NOT NULL AND m IS NOT NULL)
SELECT tariff_name, count(job_id) AS jobs,
    count(*) FILTER (m > memory_allowance_gb) AS jobs_with_overage,
    {total('bill')} AS total_cost, max(bill) AS max_job_cost
FROM priced GROUP BY tariff_name"""


def duplicate_overbilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs billed for duplicate samples and compute the refund due for each."""
    return costs.find_overbilled_jobs(Dataset(spark, data_dir).facts())


DUPLICATE_OVERBILLING_SQL = f"""
WITH {SAMPLES_CTE},
billed AS (SELECT job_id, count(*) AS samples, {BILL} AS billed_cost {_PER_JOB}),
due AS (
    SELECT job_id, count(*) AS distinct_samples, {BILL} AS corrected_cost
    FROM (SELECT DISTINCT job_id, node_id, gpu_id, ts, util, mem FROM samples) GROUP BY job_id)
SELECT job_id, samples, distinct_samples, billed_cost, corrected_cost,
    {round2_sql('billed_cost - corrected_cost')} AS refund
FROM billed JOIN due USING (job_id) WHERE samples > distinct_samples"""
