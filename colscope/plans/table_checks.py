"""Checks on the business tables' rows, and schema-wide scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.functions.columns import is_temporal, is_text, qcol
from colscope.functions.times import as_instant, ts_literal, whole_hours
from colscope.operators import checks
from colscope.operators.common import literal_frame
from colscope.operators.percentiles import exact_percentiles
from colscope.operators.suggest import outlier_bounds
from colscope.plans.profiling import BUSINESS_TABLES
from colscope.sources.tables import discover_tables, read_table

NOW = "2024-07-05 00:00:00"


def check_null_rate_email(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_null_rate(read_table(spark, folder, "customer_orders"), "email", 0.1, 3)


def check_empty_strings_phone(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_empty_strings(read_table(spark, folder, "customers"), "phone", 30)


def check_outliers_amount(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_outliers(read_table(spark, folder, "customer_orders"), "amount", -110, 210)


def check_orphans_customer(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_orphans(read_table(spark, folder, "customer_orders"), "customer_id",
                                read_table(spark, folder, "customers"), "id")


def check_unique_order_id(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(read_table(spark, folder, "customer_orders"), "id")


def check_not_null_order_id(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(read_table(spark, folder, "customer_orders"), "id")


def check_accepted_signup_source(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_accepted_values(read_table(spark, folder, "customers"), "signup_source",
                                        ["web", "mobile", "referral", "organic"])


def check_email_patterns(spark: SparkSession, folder: str) -> DataFrame:
    parts = [checks.check_patterns(read_table(spark, folder, t), ["email"], 0.8, table_name=t)
             for t in ("customers", "customer_orders")]
    return reduce(DataFrame.unionByName, parts)


def check_data_freshness_readings(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_data_freshness(read_table(spark, folder, "sensor_readings"), "ts", NOW, 48)


def iqr_outliers(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Values outside 1.5 IQR of the column's own quartiles, with the bounds."""
    bounds = outlier_bounds(exact_percentiles(df, table_name, [column])).collect()
    if not bounds:
        return literal_frame(
            df.sparkSession, [], "outlier_value double, violation_type string, lower_bound double, "
                "upper_bound double")
    lo, hi = bounds[0].lower_bound, bounds[0].upper_bound
    return checks.check_outliers(df, column, lo, hi).select(
        "outlier_value", "violation_type", F.lit(lo).alias("lower_bound"),
        F.lit(hi).alias("upper_bound"))


def iqr_outliers_amount(spark: SparkSession, folder: str) -> DataFrame:
    return iqr_outliers(read_table(spark, folder, "customer_orders"), "customer_orders", "amount")


def freshness_scan(tables: dict[str, DataFrame], now, max_hours: int = 48) -> DataFrame:
    """Age of the newest value of every date and timestamp column."""
    now_ts = ts_literal(now)
    parts = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if is_temporal(f.dataType)]
        if not fields:
            continue
        wide = df.agg(*[as_instant(F.max(qcol(f.name)), f.dataType).alias(f"m{i}")
                        for i, f in enumerate(fields)])
        entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("latest_value"))
                   for i, f in enumerate(fields)]
        parts.append(wide.select(F.inline(F.array(*entries)))
                     .select(F.lit(name).alias("table_name"), "column_name", "latest_value"))
    if not parts:
        return literal_frame(
            next(iter(tables.values())).sparkSession, [], "table_name string, column_name string, latest_value timestamp, "
                "hours_since long, is_stale boolean")
    hours = whole_hours(F.col("latest_value"), now_ts).cast("long")
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "latest_value", hours.alias("hours_since"),
        (hours > max_hours).alias("is_stale"))


def data_freshness_scan(spark: SparkSession, folder: str) -> DataFrame:
    return freshness_scan(discover_tables(spark, folder=folder, include=BUSINESS_TABLES), NOW, 48)


def pattern_scan(tables: dict[str, DataFrame], min_match: float = 0.8) -> DataFrame:
    """Values breaking the detected pattern of every text column of a schema."""
    parts = [checks.check_patterns(df, [f.name for f in df.schema.fields if is_text(f.dataType)],
                                   min_match, table_name=name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def pattern_scan_all_text(spark: SparkSession, folder: str) -> DataFrame:
    return pattern_scan(discover_tables(spark, folder=folder, include=BUSINESS_TABLES), 0.8)


# Reference SQL (DuckDB) for the checks above.
CHECK_NULL_RATE_EMAIL_SQL = """
SELECT 'email' AS column_name, count(*) AS total_rows, count(*) - count(email) AS null_count,
       ((20000 * (count(*) - count(email)) + count(*)) // (2 * count(*))) / 100.0 AS null_pct,
       0.1 AS baseline_pct, 0.3 AS threshold_pct
FROM customer_orders
HAVING count(*) > 0 AND (20000 * (count(*) - count(email)) + count(*)) // (2 * count(*)) > 30
"""

CHECK_EMPTY_STRINGS_PHONE_SQL = """
SELECT 'phone' AS column_name, count(phone) AS non_null_count,
       count(*) FILTER (WHERE phone = '') AS empty_count,
       ((20000 * count(*) FILTER (WHERE phone = '') + count(phone)) // (2 * count(phone)))
         / 100.0 AS empty_pct
FROM customers
HAVING count(phone) > 0
   AND (20000 * count(*) FILTER (WHERE phone = '') + count(phone)) // (2 * count(phone)) > 3000
"""

CHECK_OUTLIERS_AMOUNT_SQL = """
SELECT amount AS outlier_value,
       CASE WHEN amount < -110 THEN 'below_lower_bound' ELSE 'above_upper_bound' END
FROM customer_orders WHERE amount < -110 OR amount > 210
"""

CHECK_ORPHANS_CUSTOMER_SQL = """
SELECT o.customer_id AS orphaned_value, count(*) AS orphaned_count
FROM customer_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
GROUP BY o.customer_id
"""

CHECK_UNIQUE_ORDER_ID_SQL = """
SELECT id AS value, count(*) AS n_records FROM customer_orders
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

CHECK_NOT_NULL_ORDER_ID_SQL = "SELECT * FROM customer_orders WHERE id IS NULL"

CHECK_ACCEPTED_SIGNUP_SOURCE_SQL = """
SELECT signup_source AS value, count(*) AS n_records FROM customers
WHERE signup_source IS NOT NULL
  AND signup_source NOT IN ('web', 'mobile', 'referral', 'organic')
GROUP BY signup_source
"""

CHECK_DATA_FRESHNESS_READINGS_SQL = """
SELECT 'ts' AS column_name, max(ts) AS latest_value,
       CAST(date_diff('hour', date_trunc('hour', max(ts)), TIMESTAMP '2024-07-05 00:00:00')
            AS BIGINT) AS hours_since
FROM sensor_readings
HAVING max(ts) IS NOT NULL
   AND date_diff('hour', date_trunc('hour', max(ts)), TIMESTAMP '2024-07-05 00:00:00') > 48
"""

_EMAIL_RE = r"[^@\s]+@[^@\s]+\.[^@\s]+"
_UUID_RE = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
_URL_RE = r"https?://\S+"


def pattern_violations_sql(columns) -> str:
    """Values breaking each listed (table, column)'s dominant pattern."""
    cand = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS t, '{c}' AS c, \"{c}\" AS v FROM {t} WHERE \"{c}\" IS NOT NULL "
        f"AND \"{c}\" <> ''" for t, c in columns)
    return f"""
WITH cand AS ({cand}),
m AS (SELECT t, c, v, regexp_full_match(v, '{_EMAIL_RE}') AS e,
             regexp_full_match(v, '{_UUID_RE}') AS u, regexp_full_match(v, '{_URL_RE}') AS l
      FROM cand),
s AS (SELECT t, c, count(*) AS n, count(*) FILTER (WHERE e) AS ne,
             count(*) FILTER (WHERE u) AS nu, count(*) FILTER (WHERE l) AS nl
      FROM m GROUP BY t, c),
p AS (SELECT t, c, n, greatest(ne, nu, nl) AS best,
             CASE WHEN ne >= nu AND ne >= nl THEN 'email' WHEN nu >= nl THEN 'uuid'
                  ELSE 'url' END AS pattern
      FROM s)
SELECT m.t AS table_name, m.c AS column_name, p.pattern, m.v AS value, count(*) AS n_records
FROM m JOIN p ON m.t = p.t AND m.c = p.c
WHERE p.best >= 0.8 * p.n
  AND NOT (CASE p.pattern WHEN 'email' THEN m.e WHEN 'uuid' THEN m.u ELSE m.l END)
GROUP BY ALL
"""


CHECK_EMAIL_PATTERNS_SQL = pattern_violations_sql([("customers", "email"),
                                                   ("customer_orders", "email")])
PATTERN_SCAN_ALL_TEXT_SQL = pattern_violations_sql([
    ("customers", "name"), ("customers", "email"), ("customers", "phone"),
    ("customers", "signup_source"), ("customer_orders", "status"),
    ("customer_orders", "email"), ("customer_orders", "note"),
    ("sensor_readings", "firmware"), ("sensor_readings", "zone_code"),
    ("sensor_readings", "legacy_code")])

IQR_OUTLIERS_AMOUNT_SQL = """
WITH q AS (SELECT quantile_cont(amount, 0.25) FILTER (WHERE NOT isnan(amount)) AS p25,
                  quantile_cont(amount, 0.75) FILTER (WHERE NOT isnan(amount)) AS p75
           FROM customer_orders),
b AS (SELECT round_even(p25 - 1.5 * (p75 - p25), 2) AS lo, round_even(p75 + 1.5 * (p75 - p25), 2) AS hi
      FROM q WHERE p75 - p25 > 0)
SELECT amount AS outlier_value,
       CASE WHEN amount < lo THEN 'below_lower_bound' ELSE 'above_upper_bound' END,
       lo AS lower_bound, hi AS upper_bound
FROM customer_orders, b WHERE amount < lo OR amount > hi
"""

DATA_FRESHNESS_SCAN_SQL = """
WITH v AS (
  SELECT 'customers' AS table_name, 'created_at' AS column_name, max(created_at) AS latest_value
  FROM customers
  UNION ALL SELECT 'customer_orders', 'created_at', max(created_at) FROM customer_orders
  UNION ALL SELECT 'sensor_readings', 'ts', CAST(max(ts) AS VARCHAR) || '+00' FROM sensor_readings
  UNION ALL SELECT 'sensor_readings', 'reading_date', CAST(max(reading_date) AS VARCHAR) || ' 00:00:00+00'
  FROM sensor_readings)
SELECT table_name, column_name, CAST(latest_value AS TIMESTAMPTZ) AS latest_value,
       CAST(date_diff('hour', date_trunc('hour', CAST(latest_value AS TIMESTAMPTZ)),
                      TIMESTAMPTZ '2024-07-05 00:00:00+00') AS BIGINT) AS hours_since,
       date_diff('hour', date_trunc('hour', CAST(latest_value AS TIMESTAMPTZ)),
                 TIMESTAMPTZ '2024-07-05 00:00:00+00') > 48 AS is_stale
FROM v
"""
