"""Jobs that learn what tables look like from their values: keys, links, formats
and how distributions move."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.functions.times import utc_date
from colscope.operators import distributions, formats, key_search
from colscope.plans.profiling import BUSINESS_TABLES
from colscope.session import run_dir
from colscope.sources.tables import discover_tables, read_table

KEYED_TABLES = ("customers", "customer_orders", "sensor_readings", "column_profiles", "business_profiles",
                "check_suite", "raw_findings", "lineitem", "events", "conversations")
LINKED_TABLES = ("customers", "customer_orders", "sensor_readings", "customer", "supplier", "part", "orders",
                 "lineitem", "nation", "region", "events", "documents", "labels", "conversations", "pages",
                 "embeddings")


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every smallest set of up to three columns that identifies the rows of a table."""
    out = run_dir(spark, "composite_keys")
    tables = discover_tables(spark, folder=folder, include=KEYED_TABLES)
    return reduce(DataFrame.unionByName, [
        key_search.composite_keys(df, name, f"{out}/{name}") for name, df in tables.items()])


def foreign_keys_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Possible foreign keys between all tables, whatever their columns are called."""
    return key_search.foreign_keys_by_value(discover_tables(spark, folder=folder, include=LINKED_TABLES),
                                            run_dir(spark, "foreign_keys"))


def format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values that follow none of the usual formats of their column."""
    tables, out = discover_tables(spark, folder=folder, include=BUSINESS_TABLES), run_dir(spark, "formats")
    reduce(DataFrame.unionByName, [formats.learn_formats(df, name) for name, df in tables.items()]).write.parquet(out)
    return formats.format_violations(tables, spark.read.parquet(out))


FORMAT_VIOLATIONS_SQL = r"""
WITH v AS ({values}),
s AS (SELECT *, regexp_replace(regexp_replace(value, '\p{{L}}[\p{{L}}\p{{M}}]*', 'A', 'g'), '\p{{Nd}}+', '9', 'g') AS shape
      FROM v WHERE value <> ''),
t AS (SELECT table_name, column_name, count(*) AS total FROM s GROUP BY ALL),
f AS (SELECT table_name, column_name, shape, count(*) AS n, any_value(total) AS total
      FROM s JOIN t USING (table_name, column_name) GROUP BY ALL HAVING count(*) * 100 >= any_value(total) * 3),
r AS (SELECT table_name, column_name FROM f GROUP BY ALL HAVING count(*) <= 5 AND sum(n) * 100 >= any_value(total) * 80)
SELECT table_name, column_name, value, shape, count(*) AS n_records
FROM s JOIN r USING (table_name, column_name)
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.table_name = s.table_name AND f.column_name = s.column_name AND f.shape = s.shape)
GROUP BY ALL
""".format(values=" UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value FROM {table}"
    for table, columns in (("customers", ("name", "email", "phone", "signup_source")),
                           ("customer_orders", ("status", "email", "note")),
                           ("sensor_readings", ("firmware", "zone_code", "legacy_code")))
    for column in columns))


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each numeric column moved from month to month, from stored summaries."""
    out = run_dir(spark, "distributions")
    month = lambda day: F.trunc(day, "month")
    for name, when in (("customer_orders", month(utc_date(F.col("created_at")))),
                       ("sensor_readings", month(F.col("ts").cast("date")))):
        distributions.summarize_distributions(read_table(spark, folder, name), name, when) \
            .write.mode("append").parquet(out)
    return distributions.distribution_drift(spark.read.parquet(out))
