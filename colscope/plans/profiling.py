"""Profiling jobs over the monitored business tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.functions.times import ts_literal, utc_date
from colscope.operators.common import small_frame
from colscope.operators.profile import (profile_by_key, profile_sampled, profile_table,
                                        profile_table_approx)
from colscope.session import run_dir
from colscope.sources.history import read_history, store_snapshot
from colscope.sources.jdbc import lower_case_columns, read_jdbc_table
from colscope.sources.tables import discover_tables, read_table

BUSINESS_TABLES = ("customers", "customer_orders", "sensor_readings")
RUN_TIME = "2024-07-01 00:00:00"


def profile_schema(tables: dict[str, DataFrame], profiled_at, approx: bool = False) -> DataFrame:
    """Profile every table of a schema at one run time, tables in the given order."""
    parts = [(profile_table_approx if approx else profile_table)(df, name, profiled_at)
             for name, df in tables.items()]
    if not parts:
        raise ValueError("profile_schema needs at least one table")
    return reduce(DataFrame.unionByName, parts)


def profile_schema_into_history(spark: SparkSession, folder: str, history_path: str,
                                profiled_at, include=None, exclude=()) -> DataFrame:
    """Discover, profile and store one snapshot; return the stored snapshot.

    With no tables the snapshot is empty but keeps the profile columns.
    """
    tables = discover_tables(spark, folder=folder, include=include, exclude=exclude)
    if tables:
        store_snapshot(profile_schema(tables, profiled_at), history_path)
    stored = read_history(spark, history_path)
    return stored.where(F.col("profiled_at") == ts_literal(profiled_at))


def profile_table_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of ``customer_orders``."""
    return profile_table(read_table(spark, folder, "customer_orders"), "customer_orders", RUN_TIME)


def profile_wide_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of the wide, mixed-type ``sensor_readings`` feed."""
    return profile_table(read_table(spark, folder, "sensor_readings"), "sensor_readings", RUN_TIME)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Single-aggregate profile of the business tables with estimated distinct counts."""
    tables = discover_tables(spark, folder=folder, include=BUSINESS_TABLES)
    return profile_schema(tables, RUN_TIME, approx=True)


def profile_sampled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quick profile of ``customer_orders`` from a 10% sample."""
    return profile_sampled(read_table(spark, folder, "customer_orders"), "customer_orders",
                           fraction=0.1, seed=17)


def profile_schema_quick(spark: SparkSession, folder: str) -> DataFrame:
    """Quick profile of all business tables, each from its own 10% sample."""
    tables = discover_tables(spark, folder=folder, include=BUSINESS_TABLES)
    parts = [profile_sampled(df, name, fraction=0.1, seed=17) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).withColumn("profiled_at", ts_literal(RUN_TIME))


def daily_profile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day profile of ``customer_orders`` by the UTC date of ``created_at``."""
    df = read_table(spark, folder, "customer_orders")
    return profile_by_key(df, utc_date(F.col("created_at")), "day")


def profile_schema_history(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the business tables and store the snapshot in a fresh history."""
    history = run_dir(spark, "profile_history")
    return profile_schema_into_history(spark, folder, history, RUN_TIME, include=BUSINESS_TABLES)


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored history, then apply a new snapshot twice; return the history."""
    history = run_dir(spark, "profile_history")
    store_snapshot(read_table(spark, folder, "column_profiles"), history)
    tables = discover_tables(spark, folder=folder, include=BUSINESS_TABLES)
    # The snapshot is one row per column: computed once, stored twice (a retry).
    snapshot = small_frame(profile_schema(tables, RUN_TIME))
    store_snapshot(snapshot, history)
    store_snapshot(snapshot, history)
    return read_history(spark, history)


def profile_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                       staging_path: str, table_name: str, profiled_at,
                       num_partitions: int = 8, properties: dict[str, str] | None = None,
                       lower_case: bool = False) -> DataFrame:
    """Profile a database table read over JDBC in parallel ranges.

    The table is read once, range by range, into a parquet copy at
    ``staging_path`` (in the shared folder); the per-column profile then reads
    the copy, so the database sees a single scan and lost executors recompute
    from the copy rather than from the database.
    """
    df = read_jdbc_table(spark, url, table, partition_column, num_partitions, properties)
    if lower_case:
        df = lower_case_columns(df)
    df.write.mode("overwrite").parquet(staging_path)
    return profile_table(spark.read.parquet(staging_path), table_name, profiled_at)


# Reference SQL (DuckDB) for the profiling jobs. Columns are listed with their
# Spark type names and kind: 'num' gets a range, 'text' an empty-string count.
ORDERS_COLUMNS = [("id", "bigint", "num"), ("customer_id", "bigint", "num"),
                  ("amount", "double", "num"), ("status", "string", "text"),
                  ("email", "string", "text"), ("note", "string", "text"),
                  ("created_at", "timestamp", "other")]
CUSTOMERS_COLUMNS = [("id", "bigint", "num"), ("name", "string", "text"),
                     ("email", "string", "text"), ("phone", "string", "text"),
                     ("signup_source", "string", "text"), ("created_at", "timestamp", "other")]
READINGS_COLUMNS = [
    ("reading_id", "bigint", "num"), ("device_id", "bigint", "num"),
    ("ts", "timestamp_ntz", "other"), ("reading_date", "date", "other"),
    ("temperature", "float", "num"), ("humidity", "decimal(7,3)", "num"),
    ("pressure_hpa", "double", "num"), ("battery_pct", "smallint", "num"),
    ("signal_dbm", "tinyint", "num"), ("is_online", "boolean", "other"),
    ("firmware", "string", "text"), ("payload", "binary", "other"),
    ("tags", "array<string>", "other"), ("location", "struct<lat:double,lon:double>", "other"),
    ("sample_mode", "int", "num"), ("zone_code", "string", "text"),
    ("duty_ratio", "double", "num"), ("size_mm", "int", "num"),
    ("legacy_code", "string", "text"), ("schema_version", "int", "num"),
    ("counter", "bigint", "num")]


def _rate_sql(num: str, den: str) -> str:
    return (f"CASE WHEN {den} > 0 THEN CAST(((20000 * ({num}) + ({den})) // (2 * ({den})))"
            f" / 100.0 AS DECIMAL(5,2)) END")


def column_profile_sql(table: str, columns, source: str | None = None,
                       at: str = "2024-07-01 00:00:00", group: str | None = None) -> str:
    """One SELECT per column, joined by UNION ALL, for the eleven-column profile."""
    parts = []
    for name, dtype, kind in columns:
        c = f'"{name}"'
        rng = (f"CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE)" if kind == "num"
               else "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)")
        empty = f"count(*) FILTER (WHERE {c} = '')" if kind == "text" else "0"
        head = f"{group} AS day, " if group else f"'{table}' AS table_name, "
        tail = "" if group else f", TIMESTAMPTZ '{at}+00' AS profiled_at"
        parts.append(
            f"SELECT {head}'{name}' AS column_name, "
            + ("" if group else f"'{dtype}' AS data_type, ")
            + f"count(*) AS row_count, count(*) - count({c}) AS null_count, "
            f"{_rate_sql(f'count(*) - count({c})', 'count(*)')} AS null_pct, "
            f"count(DISTINCT {c}) AS distinct_count, {rng}, {empty} AS empty_string_count"
            f"{tail} FROM {source or table}" + (f" GROUP BY {group}" if group else ""))
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLE_ORDERS_SQL = column_profile_sql("customer_orders", ORDERS_COLUMNS)
PROFILE_WIDE_READINGS_SQL = column_profile_sql("sensor_readings", READINGS_COLUMNS)
PROFILE_JDBC_CUSTOMERS_SQL = column_profile_sql("customers", CUSTOMERS_COLUMNS)
PROFILE_SCHEMA_HISTORY_SQL = "\nUNION ALL\n".join([
    column_profile_sql("customers", CUSTOMERS_COLUMNS),
    column_profile_sql("customer_orders", ORDERS_COLUMNS),
    column_profile_sql("sensor_readings", READINGS_COLUMNS)])
HISTORY_UPSERT_SQL = ("SELECT * FROM column_profiles\nUNION ALL\n" + PROFILE_SCHEMA_HISTORY_SQL)
DAILY_PROFILE_ORDERS_SQL = column_profile_sql(
    "customer_orders", ORDERS_COLUMNS,
    source="(SELECT *, CAST(created_at AS DATE) AS day FROM customer_orders)", group="day")
