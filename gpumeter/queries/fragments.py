"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def round2_sql(expr: str) -> str:
    """Return SQL that rounds to two decimals: scale by 100, round half to even, scale back."""
    return f"(round_even(CAST({expr} AS DOUBLE) * 100, 0) / 100)"


def total(expr: str) -> str:
    """Return SQL that sums ``expr`` at ten decimal places and casts the result to a double.

    Casting via VARCHAR ensures the result is the nearest double.
    """
    return f"coalesce(sum(CAST({expr} AS DECIMAL(38, 10)))::VARCHAR::DOUBLE, 0)"


def mean(expr: str) -> str:
    return f"({total(expr)} / nullif(count({expr}), 0))"


def number(field: str) -> str:
    """Return SQL that parses a trimmed text field as a finite number, or NULL if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    parsed = f"TRY_CAST({field} AS DOUBLE)"
    return f"if(regexp_full_match({field}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def usage_category_sql(util: str) -> str:
    return (
        f"CASE WHEN {util} < 20 THEN 'low' WHEN {util} < 80 THEN 'medium'"
        f" WHEN {util} >= 80 THEN 'high' END"
    )


SAMPLES_CTE = """samples AS (
    SELECT *,
        if(isfinite(usage_percent), usage_percent, NULL) AS util,
        memory_mb / 1024 AS mem,
        mem / nullif(util, 0) * 100 AS mem_per_util,
        CASE WHEN util >= 80 THEN 'Training' WHEN util >= 20 THEN 'Inference'
            WHEN util >= 5 THEN 'Data Processing' WHEN util < 5 THEN 'Idle' END AS row_type,
        coalesce(isodow(ts) <= 5 AND hour(ts) BETWEEN 9 AND 18, false) AS at_work
    FROM gpu_samples)"""

CLUSTERED_CTE = """clustered AS (
    SELECT samples.*, coalesce(cluster_name, 'unknown') AS cluster_name
    FROM samples
    LEFT JOIN (SELECT DISTINCT node_id, cluster_name FROM nodes_dim) USING (node_id))"""

REGISTERED_JOBS_CTE = """registered_jobs AS (
    SELECT * FROM jobs_dim WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_id ORDER BY submission_time, user_name, job_type) = 1)"""

PAYER = "coalesce(user_id, if(EXISTS (FROM job_owners), 'unknown', 'demo_user'))"

GPU_HOURS = "(count(*) / 60)"

DEVICE_COUNT = "count(DISTINCT (node_id, gpu_id)) FILTER (node_id IS NOT NULL AND gpu_id IS NOT NULL)"

DOMINANT_TYPE = """coalesce(list_sort(list_transform(map_entries(histogram(row_type)),
    lambda entry: {'rarity': -entry.value::BIGINT, 'label': entry.key}))[1].label, 'Unknown')"""

READING_COLUMNS = f"""
    {round2_sql(mean('util'))} AS gpu_utilization_percent_mean,
    {round2_sql('max(util)')} AS gpu_utilization_percent_max,
    {round2_sql('min(util)')} AS gpu_utilization_percent_min,
    {round2_sql(mean('mem'))} AS memory_used_gb_mean,
    {round2_sql('max(mem)')} AS memory_used_gb_max,
    {round2_sql(total('mem'))} AS memory_used_gb_sum,
    count(file_name) * 60e0 AS duration_seconds_sum"""

USAGE_HOURS = """
    count(file_name) / 60 AS gpu_hours,
    gpu_hours * (gpu_utilization_percent_mean / 100) AS effective_gpu_hours"""

OVERAGE_GB = f"if({mean('mem')} < 16, 0, {mean('mem')} - 16)"
GPU_COST = f"({GPU_HOURS} * ({mean('util')} / 100) * 25e-1)"
OVERAGE_COST = f"({OVERAGE_GB} * 1e-1 * {GPU_HOURS})"
SUBTOTAL = f"({GPU_COST} + {OVERAGE_COST})"
BILL = round2_sql(f"{SUBTOTAL} + {SUBTOTAL} * 5e-2")


def typed_records_cte(source: str) -> str:
    """Return CTEs defining ``typed``: the raw records in ``source`` with their fields parsed."""
    fields = ("ts_text", "node_id", "gpu_id", "usage_percent", "memory_mb", "job_id")
    trim_exprs = ", ".join(
        f"nullif(trim({name}, ' '), '') AS {name}" for name in fields
    )
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""
    trimmed AS (SELECT * REPLACE ({trim_exprs}) FROM {source}),
    typed AS (
        SELECT *,
            CASE
                WHEN regexp_full_match(ts_text, '[+-]?(\d+\.?\d*|\.\d+)') THEN 'epoch'
                WHEN regexp_full_match(ts_text,
                    '\d{{4}}-\d\d-\d\d([T ]{time_pattern}(:[0-5]\d(\.\d{{1,6}})?)?(Z|[+-]{time_pattern})?)?')
                    THEN 'iso'
                WHEN regexp_full_match(ts_text, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d(:\d\d)?')
                    THEN 'slash'
            END AS shape,
            CASE
                WHEN shape = 'epoch' AND abs(TRY_CAST(ts_text AS DOUBLE)) < 9e12
                    THEN epoch_ms(trunc(TRY_CAST(ts_text AS DECIMAL(38, 20)))::BIGINT)
                WHEN shape = 'iso'
                    THEN TRY_CAST(regexp_replace(ts_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                        - coalesce(TRY_CAST(ltrim(regexp_extract(ts_text, '[+-]\d\d:\d\d$'), '+')
                            || ':00' AS INTERVAL), INTERVAL 0 HOUR)
                WHEN shape = 'slash'
                    THEN try_strptime(ts_text, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
            END AS ts,
            {number('usage_percent')} AS util,
            {number('memory_mb')} / 1024 AS mem,
            concat_ws(',', if(ts IS NULL, 'ts_text', NULL), if(node_id IS NULL, 'node_id', NULL),
                if(gpu_id IS NULL, 'gpu_id', NULL), if(util IS NULL, 'usage_percent', NULL),
                if(mem IS NULL, 'memory_mb', NULL), if(job_id IS NULL, 'job_id', NULL)) AS reasons
        FROM trimmed)"""


FACT_COLUMNS = f"""
    job_id, node_id, gpu_id, ts, util AS gpu_utilization_percent, mem AS memory_used_gb,
    24e0 AS memory_total_gb, 60e0 AS duration_seconds, {usage_category_sql('util')} AS usage_category,
    mem / 24 AS memory_efficiency, util / 100 AS gpu_efficiency_ratio"""
