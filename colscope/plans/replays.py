"""Replaying load states of a table and comparing them run by run."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colscope.functions.columns import qcol
from colscope.functions.rates import pct
from colscope.functions.times import ts_literal, utc_date
from colscope.operators import drift
from colscope.operators.profile import column_catalog, long_value_counts, profile_table
from colscope.operators.snapshots import baseline_profile, latest_profile
from colscope.plans.history_checks import catch_all_sql, replay_history
from colscope.plans.profiling import ORDERS_COLUMNS, column_profile_sql
from colscope.schemas import PCT
from colscope.session import run_dir
from colscope.sources.history import read_history, store_snapshot
from colscope.sources.tables import read_table


def snapshot_drift(df: DataFrame, table_name: str, time_column: str, cutoff, current_at,
                   history_path: str) -> DataFrame:
    """Catch-all drift between the rows loaded before ``cutoff`` and all rows.

    Both states are profiled into the history first, so the comparison reads
    stored profiles and never rescans the table.
    """
    before = df.where(qcol(time_column).isNotNull() & (qcol(time_column) < ts_literal(cutoff)))
    store_snapshot(profile_table(before, table_name, cutoff), history_path)
    store_snapshot(profile_table(df, table_name, current_at), history_path)
    history = read_history(df.sparkSession, history_path)
    return drift.compare_snapshots(latest_profile(history), baseline_profile(history))


def snapshot_drift_orders(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_drift(read_table(spark, folder, "customer_orders"), "customer_orders",
                          "created_at", "2024-05-01 00:00:00", "2024-07-01 00:00:00",
                          run_dir(spark, "snapshot_history"))


def cumulative_daily_profiles(df: DataFrame, table_name: str, time_column: str,
                              first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Profiles of the states S_D (rows with ``time_column`` before day D) for
    every day D from ``first_day`` to ``last_day``, with ``profiled_at = D``.

    Rather than profiling each state, each row gets the first day it belongs
    to (the day after its own date, at least ``first_day``); counts become
    running sums over days, ranges running minima and maxima, and distinct
    counts running sums of the values first seen on each day. One pass over
    the rows covers every day.
    """
    spark = df.sparkSession
    d0, d1 = F.lit(first_day), F.lit(last_day)
    entry = F.greatest(F.date_add(utc_date(qcol(time_column)), 1), d0)
    rows = df.where(qcol(time_column).isNotNull()).withColumn("__entry", entry) \
        .where(F.col("__entry") <= d1)
    rows = rows.select(F.col("__entry").alias("day"), *[qcol(c) for c in df.columns])
    counts = long_value_counts(rows, keys=("day",))
    k = F.col("key")
    added = counts.groupBy("col", "day").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(k.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(k["s"] == "", F.col("n")).otherwise(0)).alias("empties"),
        F.min("num").alias("lo"), F.max("num").alias("hi"))
    firsts = counts.where(k.isNotNull()).groupBy("col", "key").agg(F.min("day").alias("day")) \
        .groupBy("col", "day").agg(F.count(F.lit(1)).alias("new_values"))
    catalog = column_catalog(spark, rows.schema, skip=("day",))
    # One row per column and day: bounded by the schema and the date range.
    grid = catalog.withColumn("day", F.explode(F.sequence(d0, d1)))
    per_day = grid.join(added, ["col", "day"], "left").join(firsts, ["col", "day"], "left")
    w = Window.partitionBy("col").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
    running = per_day.select(
        "col", "day", "column_name", "data_type", "is_text", "is_numeric",
        F.sum(F.coalesce("rows", F.lit(0))).over(w).alias("row_count"),
        F.sum(F.coalesce("nulls", F.lit(0))).over(w).alias("null_count"),
        F.sum(F.coalesce("new_values", F.lit(0))).over(w).alias("distinct_count"),
        F.min("lo").over(w).alias("min_value"),
        F.max("hi").over(w).alias("max_value"),
        F.sum(F.coalesce("empties", F.lit(0))).over(w).alias("empty_string_count"))
    return running.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.col("row_count").cast("long"), F.col("null_count").cast("long"),
        pct(F.col("null_count"), F.col("row_count")).cast(PCT).alias("null_pct"),
        F.col("distinct_count").cast("long"),
        F.when(F.col("is_numeric"), F.col("min_value")).alias("min_value"),
        F.when(F.col("is_numeric"), F.col("max_value")).alias("max_value"),
        F.when(F.col("is_text"), F.col("empty_string_count")).otherwise(F.lit(0))
        .cast("long").alias("empty_string_count"),
        F.col("day").cast("timestamp").alias("profiled_at"))


def daily_drift(df: DataFrame, table_name: str, time_column: str, first_day: dt.date,
                last_day: dt.date, history_path: str) -> DataFrame:
    """Store each day's state profile in the history (days already stored are
    skipped, so a restart resumes where it stopped) and report the catch-all
    drift of each day against the day before."""
    spark = df.sparkSession
    stored = read_history(spark, history_path).where(F.col("table_name") == table_name) \
        .select("profiled_at").distinct()
    profiles = cumulative_daily_profiles(df, table_name, time_column, first_day, last_day)
    missing = profiles.join(stored, "profiled_at", "left_anti")
    store_snapshot(missing, history_path)
    start, end = ts_literal(dt.datetime.combine(first_day, dt.time())), \
        ts_literal(dt.datetime.combine(last_day, dt.time()))
    history = read_history(spark, history_path).where(
        (F.col("table_name") == table_name) & F.col("profiled_at").between(start, end))
    return replay_history(history).select(
        utc_date(F.col("run_at")).alias("as_of"), "table_name", "column_name", "check_type", "message")


def daily_drift_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return daily_drift(read_table(spark, folder, "customer_orders"), "customer_orders",
                       "created_at", dt.date(2024, 1, 1), dt.date(2024, 7, 1),
                       run_dir(spark, "daily_history"))


# Reference SQL (DuckDB) for the replay jobs, profiling every state directly.

SNAPSHOT_DRIFT_ORDERS_SQL = (
    "WITH c AS (" + column_profile_sql("customer_orders", ORDERS_COLUMNS) + "),\n"
    "b AS (" + column_profile_sql(
        "customer_orders", ORDERS_COLUMNS, at="2024-05-01 00:00:00",
        source="(SELECT * FROM customer_orders WHERE created_at IS NOT NULL "
               "AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00')") + ")\n"
    + catch_all_sql())

_STATES = ("(SELECT o.*, d.day AS state_day FROM customer_orders o JOIN "
           "(SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-07-01', "
           "INTERVAL 1 DAY)) AS DATE) AS day) d "
           "ON o.created_at IS NOT NULL AND o.created_at < CAST(d.day AS TIMESTAMPTZ))")
_DAILY = column_profile_sql("customer_orders", ORDERS_COLUMNS, source=_STATES,
                            group="state_day")
DAILY_DRIFT_BACKFILL_SQL = f"""
WITH p AS ({_DAILY}),
prof AS (SELECT p.*, 'customer_orders' AS table_name,
                CASE column_name WHEN 'status' THEN 'string' WHEN 'email' THEN 'string'
                     WHEN 'note' THEN 'string' WHEN 'amount' THEN 'double'
                     WHEN 'created_at' THEN 'timestamp' ELSE 'bigint' END AS data_type FROM p),
c AS (SELECT *, day AS run_at FROM prof WHERE day >= DATE '2024-01-02'),
b AS (SELECT *, day + 1 AS run_at FROM prof WHERE day < DATE '2024-07-01')
SELECT CAST(run_at AS DATE) AS as_of, table_name, column_name, check_type, message FROM (
""" + catch_all_sql("run_at") + ")"
