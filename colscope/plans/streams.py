"""Streaming jobs over the business tables, run until all rows have arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from colscope.plans.profiling import RUN_TIME
from colscope.session import run_dir
from colscope.sources.tables import list_folder_tables, read_table
from colscope.streaming import jobs


def _path(spark: SparkSession, folder: str, name: str) -> str:
    return list_folder_tables(spark, folder)[name]


def stream_profile_orders(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_profile(spark, _path(spark, folder, "customer_orders"), "customer_orders",
                               run_dir(spark, "stream_profile"), RUN_TIME)


def stream_daily_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_daily_null_rate(spark, _path(spark, folder, "customer_orders"),
                                       "created_at", "email", run_dir(spark, "stream_null_rate"))


def stream_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_orphans")
    return jobs.stream_orphans(spark, _path(spark, folder, "customer_orders"), "customer_id",
                               read_table(spark, folder, "customers"), "id",
                               base + "/quarantine", base)


def stream_findings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_findings")
    return jobs.stream_findings(spark, _path(spark, folder, "raw_findings"), base + "/findings",
                                base)


def stream_profile_runs(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_runs")
    return jobs.stream_profile_runs(spark, _path(spark, folder, "customer_orders"),
                                    "customer_orders", base + "/history", base + "/drift", base,
                                    dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))


# Reference SQL (DuckDB) for the streamed daily null rate.
STREAM_DAILY_NULL_RATE_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS row_count,
       count(*) - count(email) AS null_count,
       CAST(((20000 * (count(*) - count(email)) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(5,2)) AS null_pct
FROM customer_orders GROUP BY 1
"""

STREAM_ORPHAN_ORDERS_SQL = """
SELECT o.* FROM customer_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
"""
