"""Selecting snapshots from a profile history.

A history holds one row per (table, column, run time), but retried runs store
copies and concurrent runs store conflicting rows. ``dedupe_history`` keeps one
row per key; the selectors below pick runs by time. Run times are few compared
with history rows, so every selector first reduces the history to its
distinct run times (a partially aggregated ``distinct``), ranks those, and
semi-joins the chosen times back: no window ever spans the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colscope.operators.common import with_scalars
from colscope.schemas import PROFILE_COLUMNS

KEY = ["table_name", "column_name", "profiled_at"]
_PREFERENCE = ["row_count", "distinct_count", "null_count", "empty_string_count",
               "min_value", "max_value", "null_pct", "data_type"]


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per (table, column, run time).

    Exact copies collapse; of conflicting rows the one with the greatest
    ``row_count``, then ``distinct_count``, wins (the remaining columns break
    any further tie, so the result is deterministic). Idempotent.
    """
    best = F.max(F.struct(*[F.col(c) for c in _PREFERENCE])).alias("best")
    return (history.groupBy(*KEY).agg(best)
            .select(*KEY, *[F.col("best." + c).alias(c) for c in _PREFERENCE])
            .select(*PROFILE_COLUMNS))


def run_times(history: DataFrame) -> DataFrame:
    """Distinct run times of the history."""
    return history.select("profiled_at").distinct()


def _at_runs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicated rows of the given runs; ``runs`` is a one-row aggregate."""
    return dedupe_history(history.join(F.broadcast(runs), on="profiled_at", how="left_semi"))


def latest_run(history: DataFrame) -> DataFrame:
    """A one-row frame with the greatest run time (no row for an empty history)."""
    return history.agg(F.max("profiled_at").alias("profiled_at")).where(
        F.col("profiled_at").isNotNull())


def baseline_run(history: DataFrame) -> DataFrame:
    """A one-row frame with the second-greatest distinct run time, if any."""
    latest = history.agg(F.max("profiled_at").alias("latest_at"))
    earlier = with_scalars(run_times(history), latest).where(
        F.col("profiled_at") < F.col("latest_at"))
    return earlier.agg(F.max("profiled_at").alias("profiled_at")).where(
        F.col("profiled_at").isNotNull())


def latest_profile(history: DataFrame) -> DataFrame:
    """Rows of the newest run of the whole history, one per (table, column)."""
    return _at_runs(history, latest_run(history))


def baseline_profile(history: DataFrame) -> DataFrame:
    """Rows of the run just before the newest one, across the whole history."""
    return _at_runs(history, baseline_run(history))


def newest_runs(history: DataFrame) -> DataFrame:
    """Rows of each table's own newest run, one per (table, column)."""
    last = history.groupBy("table_name").agg(F.max("profiled_at").alias("profiled_at"))
    return dedupe_history(history.join(last, ["table_name", "profiled_at"], "left_semi"))


def consecutive_runs(history: DataFrame) -> DataFrame:
    """``(profiled_at, previous_at)`` for each distinct run time but the first.

    The window runs over distinct run times only (one row per run), not over
    history rows.
    """
    w = Window.orderBy("profiled_at")
    return (run_times(history)
            .withColumn("previous_at", F.lag("profiled_at").over(w))
            .where(F.col("previous_at").isNotNull()))


def table_runs(history: DataFrame) -> DataFrame:
    """``(table_name, profiled_at, previous_at, run_rank)`` per table.

    ``run_rank`` is 1 for a table's newest run; ``previous_at`` is the table's
    own run before it. Windows are per table over its distinct run times.
    """
    runs = history.select("table_name", "profiled_at").distinct()
    w = Window.partitionBy("table_name").orderBy("profiled_at")
    return (runs.withColumn("previous_at", F.lag("profiled_at").over(w))
            .withColumn("run_rank", F.row_number().over(
                Window.partitionBy("table_name").orderBy(F.desc("profiled_at")))))
