"""Drift checks between two profile snapshots, and freshness of the history.

``c`` is the current snapshot and ``b`` the baseline, both with one row per
(table, column). Every check reads profiles only, never the profiled data.
Thresholds are exact: a value on a threshold passes, and a comparison with a
NULL side is false. Rates are compared unrounded unless a check says
otherwise, and rounded half away from zero for display.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions.rates import cents, decimal_text, pct, rounded_ratio
from colscope.functions.times import ts_literal, whole_hours

ID = ["table_name", "column_name"]


def _pair(c: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    cols = ["data_type", "row_count", "null_count", "null_pct", "distinct_count",
            "min_value", "max_value", "empty_string_count"]
    cur = c.select(*keys, *ID, *[F.col(x).alias("c_" + x) for x in cols])
    base = b.select(*keys, *ID, *[F.col(x).alias("b_" + x) for x in cols])
    return cur.join(base, on=keys + ID, how="inner")


def _null_drift_rows(pairs: DataFrame, multiplier: float) -> DataFrame:
    m = F.lit(multiplier).cast("decimal(10,4)")
    return pairs.where(
        (F.col("c_null_pct") > F.col("b_null_pct") * m)
        & (F.col("c_null_pct") > F.lit(1))
        & (F.col("b_null_pct") > F.lit(0))
    ).withColumn("ratio", rounded_ratio(cents(F.col("c_null_pct")),
                                        cents(F.col("b_null_pct")), 1, 1))


def null_drift(c: DataFrame, b: DataFrame, threshold_multiplier: float = 3) -> DataFrame:
    """Columns whose null rate rose above ``threshold_multiplier`` times the
    baseline rate, above a 1% floor and from a non-zero baseline."""
    rows = _null_drift_rows(_pair(c, b, []), threshold_multiplier)
    return rows.select(*ID, F.col("c_null_pct").alias("current_null_pct"),
                       F.col("b_null_pct").alias("baseline_null_pct"),
                       F.col("ratio").cast("double").alias("multiplier"))


def _table_counts(p: DataFrame, keys: list[str]) -> DataFrame:
    """A table's row count: that of its column first in code point order."""
    return p.groupBy(*keys, "table_name").agg(
        F.min_by("row_count", "column_name").alias("row_count"))


def _changed(cur: Column, base: Column, threshold_pct: float) -> Column:
    """|100 (cur - base) / base| > threshold, compared exactly."""
    t = F.lit(threshold_pct).cast("decimal(20,4)")
    return (base > 0) & (F.abs(cur - base).cast("decimal(38,4)") * 100 > t * base)


def row_count_drift(c: DataFrame, b: DataFrame, threshold_pct: float = 30) -> DataFrame:
    """Tables whose row count changed by more than ``threshold_pct`` percent."""
    cur = _table_counts(c, []).withColumnRenamed("row_count", "current_count")
    base = _table_counts(b, []).withColumnRenamed("row_count", "baseline_count")
    joined = cur.join(base, "table_name", "inner")
    cc, bc = F.col("current_count"), F.col("baseline_count")
    return joined.where(_changed(cc, bc, threshold_pct)).select(
        "table_name", cc.cast("long").alias("current_count"),
        bc.cast("long").alias("baseline_count"),
        rounded_ratio(cc - bc, bc, 100, 1).cast("double").alias("change_pct"))


def empty_string_scan(c: DataFrame, max_pct: float = 30) -> DataFrame:
    """Columns whose rounded share of '' among non-null values exceeds ``max_pct``."""
    non_null = F.col("row_count") - F.col("null_count")
    rate = pct(F.col("empty_string_count"), non_null)
    return c.where((F.col("empty_string_count") > 0) & (rate > F.lit(max_pct))).select(
        *ID, F.col("empty_string_count").cast("long").alias("empty_string_count"),
        non_null.cast("long").alias("non_null_count"),
        rate.cast("double").alias("empty_string_pct"))


def _types(p: DataFrame, keys: list[str]) -> DataFrame:
    return p.select(*keys, *ID, "data_type").distinct()


def schema_drift(c: DataFrame, b: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between ``b`` and ``c``."""
    cur = _types(c, []).withColumnRenamed("data_type", "current_type")
    base = _types(b, []).withColumnRenamed("data_type", "baseline_type")
    joined = cur.join(base, ID, "full_outer")
    kind = (F.when(F.col("current_type").isNull(), "column_removed")
            .when(F.col("baseline_type").isNull(), "column_added")
            .when(F.col("current_type") != F.col("baseline_type"), "type_changed"))
    return joined.withColumn("drift_type", kind).where(F.col("drift_type").isNotNull()) \
        .select(*ID, "drift_type", "baseline_type", "current_type")


def profile_freshness(history: DataFrame, now: dt.datetime | str,
                      max_hours: int = 48) -> DataFrame:
    """One row when the newest profile run is more than ``max_hours`` old."""
    now_ts = ts_literal(now)
    last = history.agg(F.max("profiled_at").alias("last_profiled"))
    return last.where(F.col("last_profiled").isNotNull()).select(
        "last_profiled", now_ts.alias("current_time"),
        whole_hours(F.col("last_profiled"), now_ts).cast("long").alias("hours_since_profile"),
    ).where(F.col("hours_since_profile") > max_hours)


def stale_tables(history: DataFrame, now: dt.datetime | str, max_hours: int = 48) -> DataFrame:
    """Tables whose newest profile run is more than ``max_hours`` old."""
    now_ts = ts_literal(now)
    last = history.groupBy("table_name").agg(F.max("profiled_at").alias("last_profiled"))
    return last.select(
        "table_name", "last_profiled",
        whole_hours(F.col("last_profiled"), now_ts).cast("long").alias("hours_since_profile"),
    ).where(F.col("hours_since_profile") > max_hours)


def range_drift(c: DataFrame, b: DataFrame) -> DataFrame:
    """Numeric columns whose minimum fell below or maximum rose above the baseline."""
    p = _pair(c, b, [])
    return p.where((F.col("c_min_value") < F.col("b_min_value"))
                   | (F.col("c_max_value") > F.col("b_max_value"))).select(
        *ID, F.col("b_min_value").alias("baseline_min"), F.col("b_max_value").alias("baseline_max"),
        F.col("c_min_value").alias("current_min"), F.col("c_max_value").alias("current_max"))


def all_null_columns(c: DataFrame) -> DataFrame:
    """Columns holding only NULLs in a non-empty table."""
    return c.where((F.col("row_count") > 0) & (F.col("null_count") == F.col("row_count"))) \
        .select(*ID, F.col("row_count").cast("long").alias("row_count"))


def compare_snapshots(c: DataFrame, b: DataFrame, keys: list[str] | None = None,
                      null_drift_multiplier: float = 3, row_count_threshold: float = 30,
                      empty_string_max: float = 30) -> DataFrame:
    """The catch-all comparison: null drift, row-count changes, empty strings,
    removed columns and type changes, as ``(keys..., table_name, column_name,
    check_type, message)``.

    ``keys`` pair many snapshots at once (for example ``run_at`` when a whole
    history is replayed): rows of ``c`` and ``b`` compare only when their keys
    are equal. Added columns and freshness are not part of this report.
    """
    keys = list(keys or [])
    pairs = _pair(c, b, keys)
    out = []

    nd = _null_drift_rows(pairs, null_drift_multiplier)
    out.append(nd.select(*keys, *ID, F.lit("null_drift").alias("check_type"), F.concat(
        F.lit("Null rate increased "), decimal_text(F.col("ratio"), 1), F.lit("x ("),
        decimal_text(F.col("b_null_pct"), 2), F.lit("% -> "),
        decimal_text(F.col("c_null_pct"), 2), F.lit("%)")).alias("message")))

    cc, bc = F.col("c_row_count"), F.col("b_row_count")
    rc = pairs.where(_changed(cc, bc, row_count_threshold)).select(
        *keys, "table_name", F.lit(None).cast("string").alias("column_name"),
        F.lit("row_count_anomaly").alias("check_type"),
        F.concat(F.lit("Row count changed "),
                 decimal_text(rounded_ratio(cc - bc, bc, 100, 1), 1),
                 F.lit("%")).alias("message")).distinct()
    out.append(rc)

    non_null = F.col("row_count") - F.col("null_count")
    es = c.where((F.col("empty_string_count") > 0)
                 & (F.col("empty_string_count").cast("decimal(38,4)") * 100
                    > F.lit(empty_string_max).cast("decimal(20,4)") * non_null))
    out.append(es.select(*keys, *ID, F.lit("empty_strings").alias("check_type"), F.concat(
        F.lit("Empty string rate: "),
        decimal_text(rounded_ratio(F.col("empty_string_count"), non_null, 100, 1), 1),
        F.lit("%")).alias("message")))

    cur_cols = c.select(*keys, *ID)
    removed = b.join(cur_cols, on=keys + ID, how="left_anti")
    out.append(removed.select(*keys, *ID, F.lit("schema_drift").alias("check_type"), F.concat(
        F.lit("Column removed (was type: "), F.col("data_type"), F.lit(")")).alias("message")))

    retyped = pairs.where(F.col("c_data_type") != F.col("b_data_type"))
    out.append(retyped.select(*keys, *ID, F.lit("schema_drift").alias("check_type"), F.concat(
        F.lit("Type changed: "), F.col("b_data_type"), F.lit(" -> "),
        F.col("c_data_type")).alias("message")))

    return reduce(DataFrame.unionByName, out)


def schema_changes(c: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Added, removed and retyped columns of many paired snapshots at once."""
    cur = _types(c, keys).withColumnRenamed("data_type", "current_type")
    base = _types(b, keys).withColumnRenamed("data_type", "baseline_type")
    joined = cur.join(base, keys + ID, "full_outer")
    kind = (F.when(F.col("current_type").isNull(), "column_removed")
            .when(F.col("baseline_type").isNull(), "column_added")
            .when(F.col("current_type") != F.col("baseline_type"), "type_changed"))
    return joined.withColumn("drift_type", kind).where(F.col("drift_type").isNotNull())


def null_rate_anomalies(history: DataFrame, window_runs: int = 30, min_runs: int = 5,
                        z_limit: float = 3.0) -> DataFrame:
    """Columns whose newest null rate is far from their own recent runs.

    For each (table, column), the null rate of its newest run is compared with
    the mean and standard deviation of its previous ``window_runs`` runs (at
    least ``min_runs`` of them). A column is reported when the rate differs by
    more than ``z_limit`` standard deviations, or moves at all when the
    previous rates never varied. Windows run per column over its own runs, so
    their size is bounded by the number of runs, not by the data.
    """
    rate = F.col("null_pct").cast("double")
    w = Window.partitionBy("table_name", "column_name").orderBy("profiled_at")
    prev = w.rowsBetween(-window_runs, -1)
    scored = history.where(F.col("null_pct").isNotNull()).select(
        *ID, "profiled_at", rate.alias("rate"),
        F.avg(rate).over(prev).alias("mean"), F.stddev_samp(rate).over(prev).alias("sd"),
        F.count(rate).over(prev).alias("runs"),
        F.row_number().over(w.orderBy(F.desc("profiled_at"))).alias("newest"))
    z = (F.col("rate") - F.col("mean")) / F.col("sd")
    flagged = scored.where((F.col("newest") == 1) & (F.col("runs") >= min_runs)).withColumn(
        "z_score", F.when(F.col("sd") > 0, z))
    return flagged.where(F.when(F.col("sd") > 0, F.abs(F.col("z_score")) > z_limit)
                         .otherwise(F.col("rate") != F.col("mean"))).select(
        *ID, "profiled_at", F.col("rate").alias("null_pct"),
        F.round("mean", 4).alias("mean_null_pct"), F.round("sd", 4).alias("stddev_null_pct"),
        F.col("runs").cast("int").alias("previous_runs"), F.round("z_score", 3).alias("z_score"))
