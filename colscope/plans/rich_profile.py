"""Rich profiling jobs: cardinality, percentiles, top values, keys, rule suggestions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.operators.cardinality import declared_keys, infer_keys, with_cardinality
from colscope.operators.checks import distinct_keys, value_counts
from colscope.operators.common import literal_frame, small_frame
from colscope.operators.percentiles import approx_percentiles, exact_percentiles
from colscope.operators.snapshots import baseline_profile, latest_profile
from colscope.operators.suggest import (suggest_accepted_values, suggest_from_history,
                                        suggest_outlier_rules)
from colscope.operators.top_values import approx_top_values, top_values
from colscope.plans.profiling import (BUSINESS_TABLES, CUSTOMERS_COLUMNS, ORDERS_COLUMNS,
                                      PROFILE_SCHEMA_HISTORY_SQL, READINGS_COLUMNS, RUN_TIME,
                                      profile_schema)
from colscope.session import run_dir
from colscope.sources.tables import discover_tables, read_table

WAREHOUSE_TABLES = ("customer", "orders", "lineitem", "part", "supplier", "nation", "region")


def _tables(spark, folder, names):
    return discover_tables(spark, folder=folder, include=names)


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    prof = profile_schema(_tables(spark, folder, BUSINESS_TABLES), RUN_TIME)
    return with_cardinality(prof).select("table_name", "column_name", "distinct_pct",
                                         "is_unique", "empty_string_pct")


def _per_table(spark, folder, names, fn) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [fn(df, name) for name, df in _tables(spark, folder, names).items()])


def profile_percentiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    return _per_table(spark, folder, ("customer_orders", "sensor_readings"), exact_percentiles)


def profile_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return _per_table(spark, folder, ("customer_orders", "sensor_readings"), approx_percentiles)


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return _per_table(spark, folder, ("customers", "customer_orders"), top_values)


def approx_top_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return _per_table(spark, folder, ("customers", "customer_orders"), approx_top_values)


def _profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The tables' profile, computed once (one row per column)."""
    return small_frame(profile_schema(tables, RUN_TIME))


def keys_of(spark: SparkSession, folder: str, names) -> DataFrame:
    tables = _tables(spark, folder, names)
    return infer_keys(tables, _profile(tables))


def infer_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return keys_of(spark, folder, BUSINESS_TABLES)


def infer_keys_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return keys_of(spark, folder, WAREHOUSE_TABLES)


def orphan_counts(tables: dict[str, DataFrame], keys: DataFrame) -> DataFrame:
    """Orphaned values and rows for every foreign key in ``keys``."""
    fks = keys.where(F.col("is_foreign_key")).collect()
    parts = []
    for fk in fks:
        counts = value_counts(tables[fk.table_name], fk.column_name)
        target = distinct_keys(tables[fk.fk_target_table], fk.fk_target_column)
        orphans = counts.join(target, "value", "left_anti").agg(
            F.count(F.lit(1)).alias("n_orphan_values"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_orphan_rows"))
        parts.append(orphans.select(
            F.lit(fk.table_name).alias("table_name"), F.lit(fk.column_name).alias("column_name"),
            F.lit(fk.fk_target_table).alias("target_table"),
            F.lit(fk.fk_target_column).alias("target_column"),
            F.col("n_orphan_values").cast("long"), F.col("n_orphan_rows").cast("long")))
    if not parts:
        return literal_frame(
            keys.sparkSession, [], "table_name string, column_name string, target_table string, "
                "target_column string, n_orphan_values long, n_orphan_rows long")
    return reduce(DataFrame.unionByName, parts)


def orphan_summary(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder, BUSINESS_TABLES)
    return orphan_counts(tables, infer_keys(tables, _profile(tables)))


#: Foreign keys that neither names nor values give away.
DECLARED_KEYS = (("customer_orders", "email", "customers", "email"),
                 ("raw_findings", "table_name", "column_profiles", "table_name"),
                 ("events", "user_id", "customer", "c_custkey"))


def orphan_summary_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned values and rows of foreign keys that are declared, not inferred."""
    names = sorted({name for key in DECLARED_KEYS for name in (key[0], key[2])})
    return orphan_counts(_tables(spark, folder, names), declared_keys(spark, DECLARED_KEYS))


def outlier_rules(tables: dict[str, DataFrame], prof: DataFrame,
                  percentiles: DataFrame | None = None) -> DataFrame:
    return reduce(DataFrame.unionByName, [suggest_outlier_rules(df, name, prof, percentiles)
                                          for name, df in tables.items()])


def suggest_outlier_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder, ("customer_orders", "sensor_readings"))
    return outlier_rules(tables, _profile(tables))


def outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder, ("customer_orders", "sensor_readings"))
    return outlier_counts(tables, _profile(tables))


def outlier_counts(tables: dict[str, DataFrame], prof: DataFrame,
                   percentiles: DataFrame | None = None) -> DataFrame:
    """Rows below and above each suggested outlier range; ``prof`` is the tables' profile."""
    rules = outlier_rules(tables, prof, percentiles).collect()
    parts = []
    for name, df in tables.items():
        mine = [r for r in rules if r.table_name == name]
        if not mine:
            continue
        aggs = []
        for i, r in enumerate(mine):
            v = F.col(f"`{r.column_name}`").cast("double")
            aggs += [F.count_if(v < F.lit(r.lower_bound)).alias(f"b{i}"),
                     F.count_if(v > F.lit(r.upper_bound)).alias(f"a{i}")]
        wide = df.agg(*aggs)
        entries = [F.struct(F.lit(r.column_name).alias("column_name"),
                            F.lit(r.lower_bound).alias("lower_bound"),
                            F.lit(r.upper_bound).alias("upper_bound"),
                            F.col(f"b{i}").alias("n_below"), F.col(f"a{i}").alias("n_above"))
                   for i, r in enumerate(mine)]
        parts.append(wide.select(F.inline(F.array(*entries))).select(
            F.lit(name).alias("table_name"), "column_name", "lower_bound", "upper_bound",
            F.col("n_below").cast("long"), F.col("n_above").cast("long")))
    if not parts:
        return literal_frame(prof.sparkSession, [], "table_name string, column_name string, lower_bound "
                                         "double, upper_bound double, n_below long, n_above long")
    return reduce(DataFrame.unionByName, parts)


def suggest_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder, BUSINESS_TABLES)
    prof = _profile(tables)
    return reduce(DataFrame.unionByName,
                  [suggest_accepted_values(df, name, prof) for name, df in tables.items()])


def suggest_checks_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rules from the newest stored run, stored as a table and read back."""
    history = read_table(spark, folder, "column_profiles")
    rules = suggest_from_history(latest_profile(history), baseline_profile(history))
    out = run_dir(spark, "suggested_rules")
    rules.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) for the rich-profile jobs.

_CARD = f"""
WITH p AS ({PROFILE_SCHEMA_HISTORY_SQL})
SELECT table_name, column_name,
       CASE WHEN row_count > 0 THEN CAST(((20000 * distinct_count + row_count) // (2 * row_count))
            / 100.0 AS DECIMAL(5,2)) END AS distinct_pct,
       distinct_count > 0 AND distinct_count = row_count - null_count AS is_unique,
       CASE WHEN row_count - null_count > 0 THEN
         CASE WHEN data_type = 'string' THEN CAST(((20000 * empty_string_count + row_count - null_count)
              // (2 * (row_count - null_count))) / 100.0 AS DECIMAL(5,2)) ELSE 0.00 END END
         AS empty_string_pct,
       row_count > 0 AND null_count = 0 AND distinct_count = row_count AS is_key,
       data_type, row_count, null_count, distinct_count
FROM p
"""
ORPHAN_SUMMARY_DECLARED_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_table,
       '{key}' AS target_column, count(DISTINCT {column}) AS n_orphan_values,
       count(*) AS n_orphan_rows
FROM {table} AS t
WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} AS u WHERE u.{key} = t.{column})
""" for table, column, target, key in DECLARED_KEYS)

PROFILE_CARDINALITY_SQL = f"""
SELECT table_name, column_name, distinct_pct, is_unique, empty_string_pct FROM ({_CARD})
"""


def _percentile_sql(table: str, columns) -> str:
    parts = []
    for name, _dtype, kind in columns:
        if kind != "num":
            continue
        v = f'CAST("{name}" AS DOUBLE)'
        qs = ", ".join(f"quantile_cont({v}, {q}) FILTER (WHERE NOT isnan({v}))"
                       for q in (0.25, 0.5, 0.75, 0.95))
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, {qs} FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_PERCENTILES_EXACT_SQL = (_percentile_sql("customer_orders", ORDERS_COLUMNS)
                                 + "\nUNION ALL\n"
                                 + _percentile_sql("sensor_readings", READINGS_COLUMNS))

def _outlier_rules_sql() -> str:
    rows = []
    for table, columns in (("customer_orders", ORDERS_COLUMNS),
                           ("sensor_readings", READINGS_COLUMNS)):
        for name, _dtype, kind in columns:
            if kind != "num":
                continue
            v = f'CAST("{name}" AS DOUBLE)'
            rows.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                f"quantile_cont({v}, 0.25) FILTER (WHERE NOT isnan({v})) AS p25, "
                f"quantile_cont({v}, 0.75) FILTER (WHERE NOT isnan({v})) AS p75, "
                f"count(*) > 0 AND count(\"{name}\") = count(*) "
                f"AND count(DISTINCT \"{name}\") = count(*) AS is_key FROM {table}")
    quartiles = "\nUNION ALL\n".join(rows)
    return f"""
WITH q AS ({quartiles})
SELECT table_name, column_name, round_even(p25 - 1.5 * (p75 - p25), 2) AS lower_bound,
       round_even(p75 + 1.5 * (p75 - p25), 2) AS upper_bound
FROM q WHERE NOT is_key AND p75 - p25 > 0
"""


SUGGEST_OUTLIER_RULES_SQL = _outlier_rules_sql()


def _outlier_counts_sql() -> str:
    rows = []
    for table, columns in (("customer_orders", ORDERS_COLUMNS),
                           ("sensor_readings", READINGS_COLUMNS)):
        for name, _dtype, kind in columns:
            if kind != "num":
                continue
            v = f'CAST("{name}" AS DOUBLE)'
            rows.append(
                f"SELECT r.table_name, r.column_name, r.lower_bound, r.upper_bound, "
                f"count(*) FILTER (WHERE {v} < r.lower_bound) AS n_below, "
                f"count(*) FILTER (WHERE {v} > r.upper_bound) AS n_above "
                f"FROM {table}, rules r WHERE r.table_name = '{table}' AND r.column_name = '{name}' "
                f"GROUP BY ALL")
    return f"WITH rules AS ({SUGGEST_OUTLIER_RULES_SQL})\n" + "\nUNION ALL\n".join(rows)


OUTLIER_SUMMARY_SQL = _outlier_counts_sql()


def _value_text_sql(name: str, dtype: str) -> str:
    c = f'"{name}"'
    if dtype == "timestamp":
        return (f"strftime({c}, '%Y-%m-%d %H:%M:%S') || CASE WHEN rtrim(strftime({c}, '%f'), '0') = ''"
                f" THEN '' ELSE '.' || rtrim(strftime({c}, '%f'), '0') END")
    return f"CAST({c} AS VARCHAR)"


def _top_values_sql(table: str, columns, k: int = 20) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
             f"{_value_text_sql(name, dtype)} AS value, count(*) AS value_count "
             f"FROM {table} WHERE \"{name}\" IS NOT NULL GROUP BY \"{name}\""
             for name, dtype, _kind in columns]
    counted = "\nUNION ALL\n".join(parts)
    return f"""
SELECT table_name, column_name, value_rank, value, value_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, column_name
                                    ORDER BY value_count DESC, value) AS INTEGER) AS value_rank
  FROM ({counted})) WHERE value_rank <= {k}
"""


PROFILE_TOP_VALUES_SQL = (_top_values_sql("customers", CUSTOMERS_COLUMNS) + "\nUNION ALL\n"
                          + _top_values_sql("customer_orders", ORDERS_COLUMNS))


def _accepted_values_sql() -> str:
    parts = []
    for table, columns in (("customers", CUSTOMERS_COLUMNS), ("customer_orders", ORDERS_COLUMNS),
                           ("sensor_readings", READINGS_COLUMNS)):
        for name, dtype, _kind in columns:
            if dtype in ("binary", "array<string>", "struct<lat:double,lon:double>"):
                continue
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                         f"{_value_text_sql(name, dtype)} AS value, count(*) AS n "
                         f"FROM {table} WHERE \"{name}\" IS NOT NULL GROUP BY \"{name}\"")
    counted = "\nUNION ALL\n".join(parts)
    return f"""
WITH card AS ({_CARD}), v AS ({counted})
SELECT v.table_name, v.column_name, list(v.value ORDER BY v.n DESC, v.value) AS accepted_values
FROM v JOIN card USING (table_name, column_name)
WHERE card.distinct_count BETWEEN 1 AND 20 AND card.distinct_pct < 5 AND NOT card.is_unique
GROUP BY v.table_name, v.column_name
"""


SUGGEST_ACCEPTED_VALUES_SQL = _accepted_values_sql()
