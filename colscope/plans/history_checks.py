"""Jobs over the stored profile history: snapshot selection and drift checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.operators import drift
from colscope.operators.snapshots import (baseline_profile, consecutive_runs, dedupe_history,
                                          latest_profile, table_runs)
from colscope.session import run_dir
from colscope.sources.tables import read_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "column_profiles")


def _pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    h = _history(spark, folder)
    return latest_profile(h), baseline_profile(h)


def history_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the history to one row per key and store it as a table."""
    out = run_dir(spark, "history_dedupe")
    dedupe_history(_history(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def latest_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_profile(_history(spark, folder))


def baseline_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_profile(_history(spark, folder))


def null_drift(spark: SparkSession, folder: str) -> DataFrame:
    c, b = _pair(spark, folder)
    return drift.null_drift(c, b, 3)


def row_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    c, b = _pair(spark, folder)
    return drift.row_count_drift(c, b, 30)


def empty_string_scan(spark: SparkSession, folder: str) -> DataFrame:
    return drift.empty_string_scan(latest_profile(_history(spark, folder)), 30)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    c, b = _pair(spark, folder)
    return drift.schema_drift(c, b)


def profile_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return drift.profile_freshness(_history(spark, folder), "2024-07-03 04:30:00", 48)


def stale_tables(spark: SparkSession, folder: str) -> DataFrame:
    return drift.stale_tables(_history(spark, folder), "2024-07-02 03:00:00", 48)


def range_drift(spark: SparkSession, folder: str) -> DataFrame:
    c, b = _pair(spark, folder)
    return drift.range_drift(c, b)


def all_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    return drift.all_null_columns(latest_profile(_history(spark, folder)))


def check_all_history(spark: SparkSession, folder: str) -> DataFrame:
    """Catch-all drift of the newest run against the run before it."""
    c, b = _pair(spark, folder)
    return drift.compare_snapshots(c, b)


def replay_history(history: DataFrame) -> DataFrame:
    """Catch-all drift of every run against the previous run of the whole history."""
    h = dedupe_history(history)
    runs = consecutive_runs(history)
    # One row per run: small, but growing with the history's age, so the join
    # strategy is left to adaptive execution rather than forced.
    cur = h.join(runs.select("profiled_at"), "profiled_at", "left_semi") \
        .withColumn("run_at", F.col("profiled_at"))
    base = h.join(runs.select(F.col("previous_at").alias("profiled_at"),
                              F.col("profiled_at").alias("run_at")), "profiled_at", "inner")
    return drift.compare_snapshots(cur, base, keys=["run_at"])


def history_drift_replay(spark: SparkSession, folder: str) -> DataFrame:
    return replay_history(_history(spark, folder))


def per_table_drift(history: DataFrame) -> DataFrame:
    """Catch-all drift of each table's newest run against its own previous run."""
    h = dedupe_history(history)
    runs = table_runs(history).where(F.col("run_rank") == 1)
    cur = h.join(runs.select("table_name", "profiled_at"), ["table_name", "profiled_at"],
                 "left_semi")
    base = h.join(runs.select("table_name", F.col("previous_at").alias("profiled_at")),
                  ["table_name", "profiled_at"], "left_semi")
    return drift.compare_snapshots(cur, base)


def per_table_baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    return per_table_drift(_history(spark, folder))


def change_log(history: DataFrame) -> DataFrame:
    """Every column addition, removal and type change, dated by the later run."""
    runs = table_runs(history).where(F.col("previous_at").isNotNull())
    cols = history.select("table_name", "column_name", "data_type", "profiled_at").distinct()
    cur = cols.join(runs.select("table_name", "profiled_at"), ["table_name", "profiled_at"],
                    "left_semi").withColumn("run_at", F.col("profiled_at"))
    base = cols.join(runs.select("table_name", F.col("previous_at").alias("profiled_at"),
                                 F.col("profiled_at").alias("run_at")),
                     ["table_name", "profiled_at"], "inner")
    changes = drift.schema_changes(cur.drop("profiled_at"), base.drop("profiled_at"),
                                   keys=["run_at"])
    return changes.select("table_name", "column_name", F.col("run_at").alias("profiled_at"),
                          "drift_type", "baseline_type", "current_type")


def schema_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return change_log(_history(spark, folder))


# Reference SQL (DuckDB) for the jobs above, over the history table
# ``column_profiles``; the tests compare each job with its statement.

# One row per (table, column, run time): greatest row_count, then
# distinct_count, then the remaining fields, as the Spark dedupe does.
DEDUPED_HISTORY_SQL = """
SELECT table_name, column_name, data_type, row_count, null_count, null_pct, distinct_count,
       min_value, max_value, empty_string_count, profiled_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY table_name, column_name, profiled_at
    ORDER BY row_count DESC NULLS LAST, distinct_count DESC NULLS LAST,
             null_count DESC NULLS LAST, empty_string_count DESC NULLS LAST,
             min_value DESC NULLS LAST, max_value DESC NULLS LAST,
             null_pct DESC NULLS LAST, data_type DESC NULLS LAST) AS rn
  FROM column_profiles)
WHERE rn = 1
"""

_LATEST_AT = "(SELECT max(profiled_at) FROM column_profiles)"
_BASELINE_AT = ("(SELECT max(profiled_at) FROM column_profiles WHERE profiled_at < "
                + _LATEST_AT + ")")
_PAIR = f"""
WITH h AS ({DEDUPED_HISTORY_SQL}),
c AS (SELECT * FROM h WHERE profiled_at = {_LATEST_AT}),
b AS (SELECT * FROM h WHERE profiled_at = {_BASELINE_AT})
"""

LATEST_PROFILE_SQL = f"WITH h AS ({DEDUPED_HISTORY_SQL}) SELECT * FROM h WHERE profiled_at = {_LATEST_AT}"
BASELINE_PROFILE_SQL = f"WITH h AS ({DEDUPED_HISTORY_SQL}) SELECT * FROM h WHERE profiled_at = {_BASELINE_AT}"

NULL_DRIFT_SQL = _PAIR + """
SELECT c.table_name, c.column_name, c.null_pct AS current_null_pct,
       b.null_pct AS baseline_null_pct,
       ((20 * CAST(c.null_pct * 100 AS BIGINT) + CAST(b.null_pct * 100 AS BIGINT))
         // (2 * CAST(b.null_pct * 100 AS BIGINT))) / 10.0 AS multiplier
FROM c JOIN b USING (table_name, column_name)
WHERE c.null_pct > b.null_pct * 3 AND c.null_pct > 1 AND b.null_pct > 0
"""

ROW_COUNT_DRIFT_SQL = _PAIR + """,
cc AS (SELECT table_name, arg_min(row_count, column_name) AS n FROM c GROUP BY table_name),
bc AS (SELECT table_name, arg_min(row_count, column_name) AS n FROM b GROUP BY table_name)
SELECT table_name, cc.n AS current_count, bc.n AS baseline_count,
       sign(cc.n - bc.n) * ((2000 * abs(cc.n - bc.n) + bc.n) // (2 * bc.n)) / 10.0 AS change_pct
FROM cc JOIN bc USING (table_name)
WHERE bc.n > 0 AND 100 * abs(cc.n - bc.n) > 30 * bc.n
"""

EMPTY_STRING_SCAN_SQL = f"""
WITH h AS ({DEDUPED_HISTORY_SQL}),
c AS (SELECT * FROM h WHERE profiled_at = {_LATEST_AT})
SELECT table_name, column_name, empty_string_count,
       row_count - null_count AS non_null_count,
       ((20000 * empty_string_count + (row_count - null_count)) // (2 * (row_count - null_count)))
         / 100.0 AS empty_string_pct
FROM c
WHERE empty_string_count > 0 AND row_count - null_count > 0
  AND (20000 * empty_string_count + (row_count - null_count)) // (2 * (row_count - null_count))
      > 3000
"""

SCHEMA_DRIFT_SQL = _PAIR + """,
ct AS (SELECT DISTINCT table_name, column_name, data_type FROM c),
bt AS (SELECT DISTINCT table_name, column_name, data_type FROM b)
SELECT coalesce(ct.table_name, bt.table_name) AS table_name,
       coalesce(ct.column_name, bt.column_name) AS column_name,
       CASE WHEN ct.data_type IS NULL THEN 'column_removed'
            WHEN bt.data_type IS NULL THEN 'column_added'
            ELSE 'type_changed' END AS drift_type,
       bt.data_type AS baseline_type, ct.data_type AS current_type
FROM ct FULL OUTER JOIN bt ON ct.table_name = bt.table_name AND ct.column_name = bt.column_name
WHERE ct.data_type IS NULL OR bt.data_type IS NULL OR ct.data_type <> bt.data_type
"""

PROFILE_FRESHNESS_SQL = """
WITH l AS (SELECT max(profiled_at) AS last_profiled FROM column_profiles)
SELECT last_profiled, TIMESTAMPTZ '2024-07-03 04:30:00+00' AS current_time,
       CAST(date_diff('hour', date_trunc('hour', last_profiled),
                      TIMESTAMPTZ '2024-07-03 04:00:00+00') AS BIGINT) AS hours_since_profile
FROM l
WHERE last_profiled IS NOT NULL
  AND date_diff('hour', date_trunc('hour', last_profiled), TIMESTAMPTZ '2024-07-03 04:00:00+00') > 48
"""

STALE_TABLES_SQL = """
SELECT table_name, max(profiled_at) AS last_profiled,
       CAST(date_diff('hour', date_trunc('hour', max(profiled_at)),
                      TIMESTAMPTZ '2024-07-02 03:00:00+00') AS BIGINT) AS hours_since_profile
FROM column_profiles GROUP BY table_name
HAVING date_diff('hour', date_trunc('hour', max(profiled_at)), TIMESTAMPTZ '2024-07-02 03:00:00+00') > 48
"""

RANGE_DRIFT_SQL = _PAIR + """
SELECT c.table_name, c.column_name, b.min_value AS baseline_min, b.max_value AS baseline_max,
       c.min_value AS current_min, c.max_value AS current_max
FROM c JOIN b USING (table_name, column_name)
WHERE coalesce(c.min_value < b.min_value, false) OR coalesce(c.max_value > b.max_value, false)
"""

ALL_NULL_COLUMNS_SQL = f"""
WITH h AS ({DEDUPED_HISTORY_SQL}),
c AS (SELECT * FROM h WHERE profiled_at = {_LATEST_AT})
SELECT table_name, column_name, row_count FROM c WHERE row_count > 0 AND null_count = row_count
"""

HISTORY_DEDUPE_SQL = DEDUPED_HISTORY_SQL

# The catch-all comparison of two snapshots ``c`` and ``b`` (CTEs defined by
# the caller), optionally paired by extra key columns.
def catch_all_sql(keys: str = "") -> str:
    k = keys + ", " if keys else ""
    on = " AND ".join([f"c.{x.strip()} = b.{x.strip()}" for x in keys.split(",") if x.strip()]
                      + ["c.table_name = b.table_name", "c.column_name = b.column_name"])
    ck = "".join(f"c.{x.strip()}, " for x in keys.split(",") if x.strip())
    bk = "".join(f"b.{x.strip()}, " for x in keys.split(",") if x.strip())
    return f"""
SELECT {ck}c.table_name, c.column_name, 'null_drift' AS check_type,
       'Null rate increased ' ||
       CAST(CAST(((20 * CAST(c.null_pct * 100 AS BIGINT) + CAST(b.null_pct * 100 AS BIGINT))
                  // (2 * CAST(b.null_pct * 100 AS BIGINT))) AS DECIMAL(18,0)) / 10
            AS DECIMAL(18,1)) ||
       'x (' || CAST(b.null_pct AS VARCHAR) || '% -> ' || CAST(c.null_pct AS VARCHAR) || '%)'
       AS message
FROM c JOIN b ON {on}
WHERE c.null_pct > b.null_pct * 3 AND c.null_pct > 1 AND b.null_pct > 0
UNION ALL
SELECT DISTINCT {ck}c.table_name, CAST(NULL AS VARCHAR), 'row_count_anomaly',
       'Row count changed ' ||
       CAST(CAST(sign(c.row_count - b.row_count)
                 * ((2000 * abs(c.row_count - b.row_count) + b.row_count) // (2 * b.row_count))
                 AS DECIMAL(18,0)) / 10 AS DECIMAL(18,1)) || '%'
FROM c JOIN b ON {on}
WHERE b.row_count > 0 AND 100 * abs(c.row_count - b.row_count) > 30 * b.row_count
UNION ALL
SELECT {ck}c.table_name, c.column_name, 'empty_strings',
       'Empty string rate: ' ||
       CAST(CAST((2000 * c.empty_string_count + (c.row_count - c.null_count))
                 // (2 * (c.row_count - c.null_count)) AS DECIMAL(18,0)) / 10 AS DECIMAL(18,1))
       || '%'
FROM c
WHERE c.empty_string_count > 0 AND 100 * c.empty_string_count > 30 * (c.row_count - c.null_count)
UNION ALL
SELECT {bk}b.table_name, b.column_name, 'schema_drift',
       'Column removed (was type: ' || b.data_type || ')'
FROM b WHERE NOT EXISTS (SELECT 1 FROM c WHERE {on})
UNION ALL
SELECT {ck}c.table_name, c.column_name, 'schema_drift',
       'Type changed: ' || b.data_type || ' -> ' || c.data_type
FROM c JOIN b ON {on}
WHERE c.data_type <> b.data_type
"""


CHECK_ALL_HISTORY_SQL = _PAIR + catch_all_sql()

HISTORY_DRIFT_REPLAY_SQL = f"""
WITH h AS ({DEDUPED_HISTORY_SQL}),
runs AS (SELECT profiled_at AS run_at,
                lag(profiled_at) OVER (ORDER BY profiled_at) AS prev_at
         FROM (SELECT DISTINCT profiled_at FROM column_profiles)),
c AS (SELECT h.*, r.run_at FROM h JOIN runs r ON h.profiled_at = r.run_at
      WHERE r.prev_at IS NOT NULL),
b AS (SELECT h.*, r.run_at FROM h JOIN runs r ON h.profiled_at = r.prev_at)
SELECT run_at, table_name, column_name, check_type, message FROM (
""" + catch_all_sql("run_at") + ")"

PER_TABLE_BASELINE_DRIFT_SQL = f"""
WITH h AS ({DEDUPED_HISTORY_SQL}),
runs AS (SELECT table_name, profiled_at,
                row_number() OVER (PARTITION BY table_name ORDER BY profiled_at DESC) AS r
         FROM (SELECT DISTINCT table_name, profiled_at FROM column_profiles)),
c AS (SELECT h.* FROM h JOIN runs USING (table_name, profiled_at) WHERE r = 1),
b AS (SELECT h.* FROM h JOIN runs USING (table_name, profiled_at) WHERE r = 2)
""" + catch_all_sql()

SCHEMA_CHANGE_LOG_SQL = """
WITH runs AS (
  SELECT table_name, profiled_at,
         lag(profiled_at) OVER (PARTITION BY table_name ORDER BY profiled_at) AS prev_at
  FROM (SELECT DISTINCT table_name, profiled_at FROM column_profiles)),
cols AS (SELECT DISTINCT table_name, column_name, data_type, profiled_at FROM column_profiles),
c AS (SELECT cols.*, runs.profiled_at AS run_at FROM cols JOIN runs USING (table_name, profiled_at)
      WHERE runs.prev_at IS NOT NULL),
b AS (SELECT cols.table_name, cols.column_name, cols.data_type, runs.profiled_at AS run_at
      FROM cols JOIN runs ON cols.table_name = runs.table_name AND cols.profiled_at = runs.prev_at)
SELECT coalesce(c.table_name, b.table_name) AS table_name,
       coalesce(c.column_name, b.column_name) AS column_name,
       coalesce(c.run_at, b.run_at) AS profiled_at,
       CASE WHEN c.data_type IS NULL THEN 'column_removed'
            WHEN b.data_type IS NULL THEN 'column_added' ELSE 'type_changed' END AS drift_type,
       b.data_type AS baseline_type, c.data_type AS current_type
FROM c FULL OUTER JOIN b
  ON c.table_name = b.table_name AND c.column_name = b.column_name AND c.run_at = b.run_at
WHERE c.data_type IS NULL OR b.data_type IS NULL OR c.data_type <> b.data_type
"""

SUGGEST_CHECKS_FROM_HISTORY_SQL = _PAIR + """,
x AS (SELECT c.*, b.null_pct AS b_null_pct,
             c.row_count > 0 AND c.null_count = 0 AND c.distinct_count = c.row_count AS is_key,
             CASE WHEN c.row_count - c.null_count > 0 THEN
               (20000 * c.empty_string_count + (c.row_count - c.null_count))
               // (2 * (c.row_count - c.null_count)) END AS empty_cents
      FROM c LEFT JOIN b USING (table_name, column_name)),
r AS (
  SELECT table_name, column_name, 1 AS k, 'unique' AS check_name, NULL AS bp, NULL AS tm,
         NULL AS mp FROM x WHERE is_key
  UNION ALL SELECT table_name, column_name, 2, 'not_null', NULL, NULL, NULL FROM x WHERE is_key
  UNION ALL SELECT table_name, column_name, 3, 'not_null', NULL, NULL, NULL FROM x
    WHERE NOT is_key AND null_count = 0 AND row_count > 0
  UNION ALL SELECT table_name, column_name, 4, 'no_null_drift', b_null_pct, 3, NULL FROM x
    WHERE NOT is_key AND b_null_pct > 0 AND null_pct > 0
  UNION ALL SELECT table_name, column_name, 5, 'no_empty_strings', NULL, NULL,
         greatest(30, round_even(2 * empty_cents / 100.0, 0)) FROM x
    WHERE NOT is_key AND empty_cents > 0)
SELECT table_name, column_name, check_name,
       CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY k) AS INTEGER)
         AS position,
       CAST(bp AS DECIMAL(5,2)) AS baseline_pct, CAST(tm AS DECIMAL(5,2)) AS threshold_multiplier,
       CAST(mp AS DECIMAL(5,2)) AS max_pct
FROM r
"""


def null_rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Newest null rates far outside each column's own recent history."""
    return drift.null_rate_anomalies(dedupe_history(_history(spark, folder)))


NULL_RATE_ANOMALIES_SQL = f"""
WITH h AS ({DEDUPED_HISTORY_SQL}),
s AS (
  SELECT table_name, column_name, profiled_at, CAST(null_pct AS DOUBLE) AS rate,
         avg(CAST(null_pct AS DOUBLE)) OVER w AS mean,
         stddev_samp(CAST(null_pct AS DOUBLE)) OVER w AS sd,
         count(null_pct) OVER w AS runs,
         row_number() OVER (PARTITION BY table_name, column_name ORDER BY profiled_at DESC) AS newest
  FROM h WHERE null_pct IS NOT NULL
  WINDOW w AS (PARTITION BY table_name, column_name ORDER BY profiled_at
               ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT table_name, column_name, profiled_at, rate AS null_pct, round(mean, 4) AS mean_null_pct,
       round(sd, 4) AS stddev_null_pct, CAST(runs AS INTEGER) AS previous_runs,
       CASE WHEN sd > 0 THEN round((rate - mean) / sd, 3) END AS z_score
FROM s
WHERE newest = 1 AND runs >= 5
  AND CASE WHEN sd > 0 THEN abs((rate - mean) / sd) > 3 ELSE rate <> mean END
"""
