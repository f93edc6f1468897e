"""Checks on table rows. Each returns its violating rows; no rows means pass.

Grouped checks (unique, orphans, accepted values, patterns) count rows per
distinct value, which Spark partially aggregates on the map side, so a value
carried by a third of the rows costs one row per task in the shuffle. Where
the optimizer moves an anti-join below that count (orphans), adaptive
execution broadcasts a small key set or splits a skewed join partition.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.functions.columns import qcol
from colscope.functions.rates import pct
from colscope.functions.text import PATTERNS, value_text
from colscope.functions.times import as_instant, ts_literal, whole_hours
from colscope.operators.common import literal_frame, small_frame


def check_null_rate(df: DataFrame, column: str, baseline_pct: float,
                    threshold_multiplier: float = 3) -> DataFrame:
    """At most one row: the column's rounded null rate exceeds ``baseline × m``."""
    stats = df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(qcol(column).isNull()).alias("null_count"))
    threshold = (F.lit(str(baseline_pct)).cast("decimal(10,4)")
                 * F.lit(str(threshold_multiplier)).cast("decimal(10,4)"))
    rate = pct(F.col("null_count"), F.col("total_rows"))
    return stats.where(rate > threshold).select(
        F.lit(column).alias("column_name"), "total_rows", "null_count",
        rate.cast("double").alias("null_pct"),
        F.lit(float(baseline_pct)).alias("baseline_pct"),
        threshold.cast("double").alias("threshold_pct"))


def check_empty_strings(df: DataFrame, column: str, max_pct: float = 30) -> DataFrame:
    """At most one row: the rounded share of '' among non-null values exceeds ``max_pct``."""
    c = qcol(column)
    stats = df.agg(F.count(c).alias("non_null_count"), F.count_if(c == "").alias("empty_count"))
    rate = pct(F.col("empty_count"), F.col("non_null_count"))
    return stats.where(rate > F.lit(str(max_pct)).cast("decimal(10,4)")).select(
        F.lit(column).alias("column_name"), "non_null_count", "empty_count",
        rate.cast("double").alias("empty_pct"))


def outlier_flag(value, lower_bound: float, upper_bound: float):
    """'below_lower_bound', 'above_upper_bound' or NULL. NaN ranks above all."""
    return (F.when(value < F.lit(lower_bound), "below_lower_bound")
            .when(value > F.lit(upper_bound), "above_upper_bound"))


def check_outliers(df: DataFrame, column: str, lower_bound: float,
                   upper_bound: float) -> DataFrame:
    """Every non-null value outside the closed range, one row per input row."""
    v = qcol(column).cast("double")
    return df.select(v.alias("outlier_value"),
                     outlier_flag(v, lower_bound, upper_bound).alias("violation_type")) \
        .where(F.col("violation_type").isNotNull())


def value_counts(df: DataFrame, column: str, name: str = "value") -> DataFrame:
    """``(value, n)`` for each distinct non-null value of a column."""
    c = qcol(column)
    return df.where(c.isNotNull()).groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def distinct_keys(df: DataFrame, column: str, name: str = "value") -> DataFrame:
    c = qcol(column)
    return df.where(c.isNotNull()).select(c.alias(name)).distinct()


def check_orphans(df: DataFrame, column: str, target: DataFrame,
                  target_column: str) -> DataFrame:
    """Non-null values with no equal non-null key in the target, with their rows."""
    counts = value_counts(df, column)
    keys = distinct_keys(target, target_column)
    return counts.join(keys, on="value", how="left_anti").select(
        F.col("value").alias("orphaned_value"), F.col("n").alias("orphaned_count"))


def orphan_rows(df: DataFrame, column: str, keys: DataFrame, frequent: int = 100_000) -> DataFrame:
    """The rows whose non-null ``column`` equals none of ``keys``, a table of one column.

    Values with ``frequent`` rows or more are few. They are looked up once each and
    matched by broadcast, so that the rows of such a value stay where they are instead
    of meeting in one task.
    """
    c, key = qcol(column), qcol(keys.columns[0])
    rows = df.where(c.isNotNull())
    often = small_frame(value_counts(df, column, "__often").where(F.col("n") >= frequent).select("__often"))
    lost = small_frame(often.join(keys, F.col("__often") == key, "left_anti"))
    rare = rows.join(F.broadcast(often), c == F.col("__often"), "left_anti").join(keys, c == key, "left_anti")
    return rare.unionByName(rows.join(F.broadcast(lost), c == F.col("__often"), "left_semi"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur in two or more rows."""
    return value_counts(df, column).where(F.col("n") >= 2).select(
        "value", F.col("n").alias("n_records"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose column is NULL, all columns unchanged."""
    return df.where(qcol(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-null values whose exact text is not in ``values``, with their rows.

    Values are compared in the text form that value listings use
    (``value_text``): strings unchanged, integers plain, booleans lower case.
    """
    text = value_text(qcol(column), df.schema[column].dataType)
    return df.where(text.isNotNull() & ~text.isin(list(values))) \
        .groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("n_records"))


def detect_patterns(df: DataFrame, columns: list[str], min_match: float = 0.8) -> DataFrame:
    """``(column_name, pattern)`` for the columns whose values follow a pattern.

    Candidates are non-null, non-'' values. The pattern matched by most
    candidate rows wins (ties go to the earlier pattern) if it covers at least
    ``min_match`` of them. One aggregate over the table counts all matches.
    """
    if not columns:
        return literal_frame(df.sparkSession, [], "column_name string, pattern string")
    aggs = []
    for i, name in enumerate(columns):
        c = qcol(name).cast("string")
        cand = c.isNotNull() & (c != "")
        aggs.append(F.count_if(cand).alias(f"n{i}"))
        for j, (_, regex) in enumerate(PATTERNS):
            aggs.append(F.count_if(cand & c.rlike(regex)).alias(f"m{i}_{j}"))
    stats = df.agg(*aggs)
    entries = []
    for i, name in enumerate(columns):
        best_count = F.greatest(*[F.col(f"m{i}_{j}") for j in range(len(PATTERNS))])
        best = F.lit(None).cast("string")
        for j in reversed(range(len(PATTERNS))):
            best = F.when(F.col(f"m{i}_{j}") == best_count, F.lit(PATTERNS[j][0])).otherwise(best)
        ok = (F.col(f"n{i}") > 0) & (best_count.cast("decimal(38,4)")
                                       >= F.lit(str(min_match)).cast("decimal(10,4)")
                                       * F.col(f"n{i}"))
        entries.append(F.struct(F.lit(name).alias("column_name"),
                                F.when(ok, best).alias("pattern")))
    return stats.select(F.inline(F.array(*entries))).where(F.col("pattern").isNotNull())


def check_patterns(df: DataFrame, columns: list[str], min_match: float = 0.8,
                   table_name: str | None = None) -> DataFrame:
    """Distinct candidate values that break their column's detected pattern."""
    spark = df.sparkSession
    detected = {r.column_name: r.pattern for r in detect_patterns(df, columns, min_match).collect()}
    regex = dict(PATTERNS)
    parts = []
    for name in columns:
        if name not in detected:
            continue
        c = qcol(name).cast("string")
        bad = df.where(c.isNotNull() & (c != "") & ~c.rlike(regex[detected[name]]))
        parts.append(bad.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
                     .select(F.lit(table_name).cast("string").alias("table_name"),
                             F.lit(name).alias("column_name"),
                             F.lit(detected[name]).alias("pattern"), "value", "n_records"))
    if not parts:
        return literal_frame(
            spark, [], "table_name string, column_name string, pattern string, value string, "
                "n_records bigint")
    return reduce(DataFrame.unionByName, parts)


def check_data_freshness(df: DataFrame, column: str, now: dt.datetime | str,
                         max_hours: int = 48) -> DataFrame:
    """At most one row: the newest value is more than ``max_hours`` old."""
    dtype = df.schema[column].dataType
    now_ts = ts_literal(now)
    latest = df.agg(F.max(qcol(column)).alias("latest_value"))
    hours = whole_hours(as_instant(F.col("latest_value"), dtype), now_ts).cast("long")
    return latest.where(F.col("latest_value").isNotNull()).select(
        F.lit(column).alias("column_name"), "latest_value", hours.alias("hours_since")) \
        .where(F.col("hours_since") > max_hours)
