"""End-to-end runs: profile to findings, profile to a rule suite, and both."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.columns import qcol
from colscope.functions.times import ts_literal
from colscope.operators import drift
from colscope.operators.cardinality import declared_keys, infer_keys
from colscope.operators.common import small_frame
from colscope.operators.findings import findings_from_drift, make_findings, publish_report
from colscope.operators.percentiles import exact_percentiles
from colscope.operators.rules import run_rules
from colscope.operators.snapshots import newest_runs
from colscope.operators.suggest import suggest_accepted_values, suggest_checks
from colscope.plans.profiling import BUSINESS_TABLES, RUN_TIME, profile_schema
from colscope.plans.rich_profile import orphan_counts, outlier_counts
from colscope.plans.table_checks import NOW, freshness_scan, pattern_scan
from colscope.session import run_dir
from colscope.sources.history import read_history, store_snapshot
from colscope.sources.tables import discover_tables, read_table

FOREIGN_KEYS = (("customer_orders", "customer_id", "customers", "id"),)
#: When a row of a table came into being. Customers have no such limit.
EVENT_TIMES = {"customer_orders": "created_at", "sensor_readings": "ts"}
MEASURED_TABLES = ("customer_orders", "sensor_readings")
END_OF_MAY = "2024-06-01 00:00:00"


def tables_before(tables: dict[str, DataFrame], times: dict[str, str],
                  moment: str) -> dict[str, DataFrame]:
    """The rows that each table held before ``moment`` (UTC), by its column in
    ``times``. Rows without a time are left out; tables without such a column
    stay whole."""
    def earlier(name: str, df: DataFrame) -> DataFrame:
        if name not in times:
            return df
        zoneless = isinstance(df.schema[times[name]].dataType, T.TimestampNTZType)
        limit = F.lit(moment).cast("timestamp_ntz") if zoneless else ts_literal(moment)
        return df.where(qcol(times[name]) < limit)

    return {name: earlier(name, df) for name, df in tables.items()}


def all_percentiles(tables: dict[str, DataFrame]) -> DataFrame:
    """The exact percentiles of every numeric column of ``tables``."""
    return reduce(DataFrame.unionByName,
                  [exact_percentiles(df, name) for name, df in tables.items()])


def derive_rules(tables: dict[str, DataFrame], profile: DataFrame, baseline: DataFrame,
                 keys: DataFrame, percentiles: DataFrame | None = None) -> DataFrame:
    """The rule suite of ``tables`` from their profile, percentiles, keys and
    accepted values, with null rates measured against ``baseline``."""
    percentiles = all_percentiles(tables) if percentiles is None else percentiles
    accepted = reduce(DataFrame.unionByName,
                      [suggest_accepted_values(df, name, profile) for name, df in tables.items()])
    rich = profile.join(keys, ["table_name", "column_name"], "left") \
        .join(percentiles, ["table_name", "column_name"], "left")
    return suggest_checks(rich, baseline, accepted)


def _finding(severity: str, category: str, message: Column, current: Column) -> list[Column]:
    return ["table_name", "column_name", F.lit(severity).alias("severity"),
            F.lit(category).alias("category"), message.alias("message"),
            F.lit(category).alias("detail"), current.cast("string").alias("current_value"),
            F.lit(None).cast("string").alias("baseline_value")]


def table_findings(tables: dict[str, DataFrame], current: DataFrame, baseline: DataFrame,
                   keys: DataFrame, now, measured: tuple[str, ...] | None = None,
                   percentiles: DataFrame | None = None) -> DataFrame:
    """Everything wrong with ``tables``: one row per table, column and category.

    ``current`` and ``baseline`` hold one profile run of each table. Tables that
    are not in ``tables`` are ignored and tables without a baseline have no
    drift. ``keys`` are foreign keys whose orphans count; outliers are looked for
    in the ``measured`` tables (all by default).
    """
    baseline = baseline.where(F.col("table_name").isin(list(tables)))
    known = current.join(baseline.select("table_name").distinct(), "table_name", "left_semi")
    added = drift.schema_drift(known, baseline).where("drift_type = 'column_added'").select(
        "table_name", "column_name", F.lit("schema_drift").alias("check_type"),
        F.concat(F.lit("Column added (type: "), "current_type", F.lit(")")).alias("message"))
    drifted = findings_from_drift(drift.compare_snapshots(current, baseline).unionByName(added))

    orphans = orphan_counts(tables, keys).where("n_orphan_values > 0").select(*_finding(
        "HIGH", "fk_mismatch", F.concat("n_orphan_values", F.lit(" values are missing from "),
                                        "target_table", F.lit("."), "target_column"),
        F.col("n_orphan_rows")))
    outside = F.col("n_below") + F.col("n_above")
    numeric = {name: df for name, df in tables.items() if measured is None or name in measured}
    outliers = outlier_counts(numeric, current, percentiles).where(outside > 0).select(*_finding(
        "LOW", "outlier", F.concat(outside, F.lit(" rows outside "), "lower_bound", F.lit(" to "),
                                   "upper_bound"), outside))
    stale = freshness_scan(tables, now).where("is_stale").select(*_finding(
        "MEDIUM", "freshness", F.concat(F.lit("Newest value is "), "hours_since",
                                        F.lit(" hours old")), F.col("latest_value")))
    broken = pattern_scan(tables).groupBy("table_name", "column_name", "pattern").agg(
        F.sum("n_records").alias("n")).select(*_finding(
            "LOW", "pattern_violation", F.concat("n", F.lit(" rows break the pattern "), "pattern"),
            F.col("n")))
    return reduce(DataFrame.unionByName, [drifted, orphans, outliers, stale, broken])


def findings_run(tables: dict[str, DataFrame], history_path: str, report_path: str, run_at,
                 now=None, keys: DataFrame | None = None,
                 measured: tuple[str, ...] | None = None, min_severity: str = "LOW",
                 profile: DataFrame | None = None, percentiles: DataFrame | None = None) -> DataFrame:
    """Profile the tables, store the run, compare each table with its own stored
    run before it, check the rows and publish all findings ranked by severity.

    Foreign keys are inferred unless ``keys`` gives them; so are the tables'
    ``profile`` at ``run_at`` and their ``percentiles``.
    """
    spark = next(iter(tables.values())).sparkSession
    earlier = read_history(spark, history_path).where(F.col("profiled_at") < ts_literal(run_at))
    # One row per column: kept as literal rows, since storing changes the files below.
    baseline = small_frame(newest_runs(earlier.where(F.col("table_name").isin(list(tables)))))
    current = small_frame(profile_schema(tables, run_at)) if profile is None else profile
    store_snapshot(current, history_path)
    keys = infer_keys(tables, current) if keys is None else keys
    found = table_findings(tables, current, baseline, keys, now or run_at, measured, percentiles)
    return publish_report(make_findings(found, now or run_at), report_path, min_severity)


def generate_suite(tables: dict[str, DataFrame], history_path: str, run_at,
                   keys: DataFrame | None = None, percentiles: DataFrame | None = None) -> DataFrame:
    """Rules from the tables' stored run at ``run_at``, which is added if the
    history has none, and each table's own run before it. ``keys`` and
    ``percentiles`` are computed unless they are given."""
    spark = next(iter(tables.values())).sparkSession
    mine = F.col("table_name").isin(list(tables))
    at = F.col("profiled_at")
    if read_history(spark, history_path).where(mine & (at == ts_literal(run_at))).isEmpty():
        store_snapshot(profile_schema(tables, run_at), history_path)
    history = read_history(spark, history_path).where(mine)
    current = small_frame(history.where(at == ts_literal(run_at)))
    return derive_rules(tables, current, newest_runs(history.where(at < ts_literal(run_at))),
                        infer_keys(tables, current) if keys is None else keys, percentiles)


def _stored(rules: DataFrame, path: str) -> DataFrame:
    rules.write.parquet(path)
    return rules.sparkSession.read.parquet(path)


def profile_findings_run(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the business tables against their state at the end of May."""
    tables = discover_tables(spark, folder=folder, include=BUSINESS_TABLES)
    base = run_dir(spark, "findings_run")
    store_snapshot(profile_schema(tables_before(tables, EVENT_TIMES, END_OF_MAY), END_OF_MAY),
                   base + "/history")
    return findings_run(tables, base + "/history", base + "/report", RUN_TIME)


def findings_since_stored_run(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the business tables against their last stored profile run."""
    tables = discover_tables(spark, folder=folder, include=BUSINESS_TABLES)
    base = run_dir(spark, "findings_since_run")
    store_snapshot(read_table(spark, folder, "business_profiles"), base + "/history")
    return findings_run(tables, base + "/history", base + "/report", RUN_TIME, now=NOW,
                        keys=declared_keys(spark, FOREIGN_KEYS), measured=MEASURED_TABLES)


def generate_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Rules for the business tables, stored as a table; other tables share the history."""
    tables = discover_tables(spark, folder=folder, include=BUSINESS_TABLES)
    base = run_dir(spark, "check_suite")
    store_snapshot(read_table(spark, folder, "column_profiles"), base + "/history")
    return _stored(generate_suite(tables, base + "/history", RUN_TIME), base + "/rules")


def generated_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    """What has changed since the end of May: rules derived from the business
    tables as they stood then, run on all rows of today."""
    tables = discover_tables(spark, folder=folder, include=BUSINESS_TABLES)
    then = tables_before(tables, EVENT_TIMES, END_OF_MAY)
    rules = derive_rules(then, small_frame(profile_schema(then, END_OF_MAY)),
                         newest_runs(read_table(spark, folder, "business_profiles")),
                         declared_keys(spark, FOREIGN_KEYS))
    return run_rules(_stored(rules, run_dir(spark, "generated_suite")), tables, NOW)


def run_all_command(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and publish findings, then generate the rule suite; returns the suite."""
    tables = discover_tables(spark, folder=folder, include=BUSINESS_TABLES)
    base = run_dir(spark, "run_all")
    store_snapshot(read_table(spark, folder, "column_profiles"), base + "/history")
    # One row per column each; both steps use them.
    profile = small_frame(profile_schema(tables, RUN_TIME))
    keys, percentiles = small_frame(infer_keys(tables, profile)), small_frame(all_percentiles(tables))
    findings_run(tables, base + "/history", base + "/report", RUN_TIME, keys=keys, profile=profile,
                 percentiles=percentiles)
    return _stored(generate_suite(tables, base + "/history", RUN_TIME, keys, percentiles), base + "/rules")
