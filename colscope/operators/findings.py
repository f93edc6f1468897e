"""Findings: typing, severity-ranked reports, totals, and findings from checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions.times import ts_literal, utc_text, utc_date
from colscope.operators.common import with_scalars
from colscope.schemas import FINDING_COLUMNS


def severity_rank(col: Column) -> Column:
    """0 for exactly 'HIGH', 1 for 'MEDIUM', 2 for 'LOW', 3 for anything else."""
    return (F.when(col == "HIGH", 0).when(col == "MEDIUM", 1).when(col == "LOW", 2)
            .otherwise(3))


def report_order() -> list[Column]:
    return [severity_rank(F.col("severity")), F.asc("table_name"),
            F.asc_nulls_last("column_name")]


def findings_report(findings: DataFrame, min_severity: str = "LOW") -> DataFrame:
    """Findings at or above ``min_severity``, ordered by severity, table, column.

    'HIGH' keeps exactly 'HIGH'; 'MEDIUM' keeps 'HIGH' and 'MEDIUM'; anything
    else keeps every row, odd severities included. Matching is exact.
    """
    if min_severity == "HIGH":
        kept = findings.where(F.col("severity") == "HIGH")
    elif min_severity == "MEDIUM":
        kept = findings.where(F.col("severity").isin("HIGH", "MEDIUM"))
    else:
        kept = findings
    return kept.orderBy(*report_order())


def publish_report(findings: DataFrame, path: str, min_severity: str = "LOW") -> DataFrame:
    """Write the report as a table at ``path``, replacing the previous one, and
    return it read back in report order."""
    findings_report(findings, min_severity).select(*FINDING_COLUMNS) \
        .write.mode("overwrite").parquet(path)
    return findings.sparkSession.read.parquet(path).orderBy(*report_order())


def findings_totals(findings: DataFrame) -> DataFrame:
    """Rows, distinct findings and distinct named columns per table and severity."""
    named = F.when((F.col("column_name").isNotNull()) & (F.col("column_name") != ""),
                   F.col("column_name"))
    return findings.groupBy("table_name", "severity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("finding_id").alias("n_findings"),
        F.count_distinct(named).alias("n_columns"))


def finding_id(*parts: Column) -> Column:
    """A stable id: a digest of the finding's identity and detection time."""
    return F.sha2(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]),
                  256).substr(1, 32)


def make_findings(rows: DataFrame, detected_at: dt.datetime | str) -> DataFrame:
    """Shape ``table_name, column_name, severity, category, message, detail,
    current_value, baseline_value`` rows into findings with one detection time."""
    at = ts_literal(detected_at)
    return rows.select(
        finding_id(F.col("table_name"), F.col("column_name"), F.col("category"),
                   F.col("message"), utc_text(at)).alias("finding_id"),
        *[F.col(c).cast("string").alias(c) for c in FINDING_COLUMNS[1:-1]],
        at.alias("detected_at"))


def findings_from_drift(drift_rows: DataFrame) -> DataFrame:
    """Finding rows from the catch-all drift report."""
    sev = (F.when(F.col("check_type") == "schema_drift", "HIGH").otherwise("MEDIUM"))
    cat = (F.when(F.col("check_type") == "schema_drift", "schema_change")
           .when(F.col("check_type") == "null_drift", "null_anomaly")
           .when(F.col("check_type") == "row_count_anomaly", "row_count_anomaly")
           .otherwise("empty_strings"))
    return drift_rows.select("table_name", "column_name", sev.alias("severity"),
                             cat.alias("category"), "message",
                             F.col("check_type").alias("detail"),
                             F.lit(None).cast("string").alias("current_value"),
                             F.lit(None).cast("string").alias("baseline_value"))


def findings_diff(findings: DataFrame) -> DataFrame:
    """Findings new, resolved and persisting between the two latest detection days.

    A problem is identified by (table, column, category); the same problem gets
    a new id on every day it is detected, so ids cannot be compared. Days are
    UTC dates of ``detected_at``; rows without a detection time are left out.
    The two days are found by aggregating distinct days, never by ranking rows.
    """
    dated = findings.where(F.col("detected_at").isNotNull()).select(
        "table_name", F.coalesce("column_name", F.lit("")).alias("column_key"), "column_name",
        "category", utc_date(F.col("detected_at")).alias("day"))
    days = dated.select("day").distinct()
    latest = days.agg(F.max("day").alias("latest_day"))
    previous = with_scalars(days, latest).where(F.col("day") < F.col("latest_day")) \
        .agg(F.max("day").alias("previous_day"))
    marked = with_scalars(with_scalars(dated, latest), previous)
    key = ["table_name", "column_key", "category"]
    per_key = marked.groupBy(*key).agg(
        F.max("column_name").alias("column_name"),
        F.count_if(F.col("day") == F.col("latest_day")).alias("current_findings"),
        F.count_if(F.col("day") == F.col("previous_day")).alias("previous_findings"))
    status = (F.when((F.col("current_findings") > 0) & (F.col("previous_findings") > 0),
                     "persisting")
              .when(F.col("current_findings") > 0, "new")
              .when(F.col("previous_findings") > 0, "resolved"))
    return per_key.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "table_name", "column_name", "category", "status", "current_findings",
        "previous_findings")


def finding_incidents(findings: DataFrame) -> DataFrame:
    """When each problem began, how long it lasted and whether it is still open.

    A problem is one (table, column, category); '' is no column name. An incident is a
    series of successive detection days that each hold a finding of the problem, where
    detection days are the UTC days of all findings. Days without any finding don't end it.
    Each ``finding_id`` counts once, and findings without a time are left out.

    Findings are counted by problem and day first, so windows only span days.
    """
    problem = ["table_name", "column_name", "category"]
    dated = (findings.where("detected_at is not null").dropDuplicates(["finding_id"]).groupBy(
        "table_name", F.nullif("column_name", F.lit("")).alias("column_name"), "category",
        utc_date(F.col("detected_at")).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    numbered = dated.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("day_no"))
    newest = numbered.agg(F.max("day").alias("newest"))
    by_problem = Window.partitionBy(*problem)
    # Within a series, day numbers grow as fast as the problem's own count of days.
    series = dated.join(numbered, "day").withColumn(
        "series", F.col("day_no") - F.row_number().over(by_problem.orderBy("day")))
    incidents = series.groupBy(*problem, "series").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
        F.sum("n").alias("n_findings"))
    return with_scalars(incidents, newest).select(
        *problem, F.row_number().over(by_problem.orderBy("first_day")).alias("occurrence"), "first_day", "last_day",
        "n_days", "n_findings", (F.col("last_day") == F.col("newest")).alias("is_open"))
