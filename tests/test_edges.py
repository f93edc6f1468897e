"""Boundary cases of profiles and checks, on small frames built here."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from colscope.operators import checks, drift, profile
from colscope.operators.profile import long_value_counts, profile_table
from colscope.operators.snapshots import baseline_profile, dedupe_history, latest_profile
from colscope.schemas import PROFILE_SCHEMA

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)
T3 = dt.datetime(2024, 1, 3)


def prow(table, column, rows, nulls, at, dtype="bigint", distinct=None, empty=0,
         lo=None, hi=None):
    pct = None if rows == 0 or nulls is None else Decimal(round(100 * nulls / rows + 1e-12, 2)) \
        .quantize(Decimal("0.01"))
    return (table, column, dtype, rows, nulls, pct, distinct if distinct is not None else rows,
            lo, hi, empty, at)


def history(spark, rows):
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def with_pct(spark, table, column, b_pct, c_pct):
    schema = PROFILE_SCHEMA
    rows = [(table, column, "bigint", 10000, int(b_pct * 100), Decimal(str(b_pct)), 10, None,
             None, 0, T1),
            (table, column, "bigint", 10000, int(c_pct * 100), Decimal(str(c_pct)), 10, None,
             None, 0, T2)]
    h = spark.createDataFrame(rows, schema)
    return latest_profile(h), baseline_profile(h)


def test_null_drift_thresholds(spark):
    for b, c, fires in [(1.00, 3.00, False), (1.00, 3.01, True), (0.10, 1.00, False),
                        (0.00, 50.00, False), (0.70, 2.10, False), (0.70, 2.11, True)]:
        cur, base = with_pct(spark, "t", "x", b, c)
        assert (drift.null_drift(cur, base).count() == 1) == fires, (b, c)


def test_row_count_thresholds(spark):
    for b, c, fires in [(100, 130, False), (100, 70, False), (100, 131, True), (100, 69, True),
                        (0, 10, False)]:
        h = history(spark, [prow("t", "a", b, 0, T1), prow("t", "a", c, 0, T2)])
        got = drift.row_count_drift(latest_profile(h), baseline_profile(h)).collect()
        assert (len(got) == 1) == fires, (b, c)
    h = history(spark, [prow("t", "a", 100, 0, T1), prow("t", "a", 131, 0, T2)])
    assert drift.row_count_drift(latest_profile(h), baseline_profile(h)).first().change_pct == 31.0


def test_empty_string_rate_is_rounded_only_in_the_scan(spark):
    # 7,501 of 25,000 non-null values: 30.004%, which rounds to 30.00.
    h = history(spark, [prow("t", "s", 25000, 0, T1, "string", empty=7501),
                        prow("t", "s", 25000, 0, T2, "string", empty=7501)])
    c, b = latest_profile(h), baseline_profile(h)
    assert drift.empty_string_scan(c).count() == 0
    rows = drift.compare_snapshots(c, b).collect()
    assert [(r.check_type, r.message) for r in rows] == [("empty_strings",
                                                          "Empty string rate: 30.0%")]


def test_catch_all_messages(spark):
    h = history(spark, [
        prow("orders", "email", 9000, 150, T1, "string"),
        prow("orders", "email", 15000, 1875, T2, "string"),
        prow("orders", "note", 9000, 0, T1, "string"),
        prow("orders", "note", 15000, 0, T2, "string", empty=6000),
        prow("orders", "legacy", 9000, 0, T1, "string"),
        prow("orders", "tier", 9000, 0, T1, "int"),
        prow("orders", "tier", 15000, 0, T2, "string"),
        prow("orders", "channel", 15000, 0, T2, "string"),
    ])
    got = {(r.column_name, r.check_type, r.message) for r in
           drift.compare_snapshots(latest_profile(h), baseline_profile(h)).collect()}
    assert got == {
        ("email", "null_drift", "Null rate increased 7.5x (1.67% -> 12.50%)"),
        (None, "row_count_anomaly", "Row count changed 66.7%"),
        ("note", "empty_strings", "Empty string rate: 40.0%"),
        ("legacy", "schema_drift", "Column removed (was type: string)"),
        ("tier", "schema_drift", "Type changed: int -> string"),
    }


def test_first_run_has_no_baseline(spark):
    h = history(spark, [prow("t", "a", 10, 0, T1, "string", empty=5)])
    assert baseline_profile(h).count() == 0
    kinds = {r.drift_type for r in drift.schema_drift(latest_profile(h), baseline_profile(h))
             .collect()}
    assert kinds == {"column_added"}
    assert [r.check_type for r in drift.compare_snapshots(latest_profile(h),
                                                         baseline_profile(h)).collect()] \
        == ["empty_strings"]


def test_three_runs_take_the_middle_as_baseline(spark):
    h = history(spark, [prow("t", "a", 10, 0, T3), prow("t", "a", 10, 0, T1),
                        prow("t", "a", 10, 0, T2)])
    assert {r.profiled_at for r in baseline_profile(h).collect()} == {T2}


def test_dedupe_is_idempotent_and_prefers_larger_counts(spark):
    h = history(spark, [prow("t", "a", 10, 0, T1), prow("t", "a", 10, 0, T1),
                        prow("t", "a", 12, 1, T1)])
    once = dedupe_history(h)
    assert [r.row_count for r in once.collect()] == [12]
    assert sorted(dedupe_history(once).collect()) == sorted(once.collect())


def test_profile_edge_values(spark):
    df = spark.createDataFrame(
        [(1, " ", 1.0, None), (2, "", float("nan"), None), (2, "", -0.0, None),
         (None, None, 0.0, None)],
        "`select` bigint, `a.b` string, `a b` double, allnull string")
    got = {r.column_name: r for r in profile_table(df, "odd", T1).collect()}
    assert set(got) == {"select", "a.b", "a b", "allnull"}
    assert got["select"].distinct_count == 2 and got["select"].null_count == 1
    assert got["a.b"].empty_string_count == 2 and got["a.b"].distinct_count == 2
    assert got["a b"].distinct_count == 3          # 1.0, NaN, and 0.0 == -0.0
    assert str(got["a b"].max_value) == "nan" and got["a b"].min_value == 0.0
    assert got["allnull"].distinct_count == 0 and got["allnull"].null_pct == Decimal("100.00")
    assert drift.all_null_columns(profile_table(df, "odd", T1)).count() == 1


def test_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "id bigint, s string")
    rows = profile_table(df, "empty", T1).collect()
    assert [(r.row_count, r.null_count, r.null_pct, r.distinct_count) for r in rows] \
        == [(0, 0, None, 0), (0, 0, None, 0)]


def test_outlier_bounds_are_closed_and_nan_is_above(spark):
    df = spark.createDataFrame([(-110.0,), (210.0,), (-110.01,), (210.01,), (float("nan"),),
                                (None,)], "amount double")
    got = sorted((r.violation_type, str(r.outlier_value)) for r in
                 checks.check_outliers(df, "amount", -110, 210).collect())
    assert got == [("above_upper_bound", "210.01"), ("above_upper_bound", "nan"),
                   ("below_lower_bound", "-110.01")]


def test_nulls_are_never_orphans(spark):
    orders = spark.createDataFrame([(1,), (None,), (3,), (3,)], "customer_id bigint")
    customers = spark.createDataFrame([(1,), (None,), (1,)], "id bigint")
    got = [(r.orphaned_value, r.orphaned_count) for r in
           checks.check_orphans(orders, "customer_id", customers, "id").collect()]
    assert got == [(3, 2)]


def test_data_freshness_48_passes_49_fails(spark):
    now = dt.datetime(2024, 7, 5)
    for hours, fires in [(48, False), (49, True)]:
        df = spark.createDataFrame([(now - dt.timedelta(hours=hours, minutes=-30),)],
                                   "ts timestamp_ntz")
        assert (checks.check_data_freshness(df, "ts", now, 48).count() == 1) == fires


def test_profile_freshness_empty_history_passes(spark):
    h = history(spark, [])
    assert drift.profile_freshness(h, "2024-07-03 04:30:00", 48).count() == 0


def test_accepted_values_compare_exact_text(spark):
    df = spark.createDataFrame([("web",), ("Web",), (" referral",), ("",), (None,), ("web",)],
                               "s string")
    got = sorted((r.value, r.n_records) for r in
                 checks.check_accepted_values(df, "s", ["web", "referral"]).collect())
    assert got == [("", 1), (" referral", 1), ("Web", 1)]


def test_pattern_detection_needs_a_dominant_pattern(spark):
    emails = [f"user{i}@example.com" for i in range(8)] + ["bad@@example.com", "x y@z.com"]
    df = spark.createDataFrame([(e,) for e in emails] + [("",), (None,)], "email string")
    got = sorted(r.value for r in checks.check_patterns(df, ["email"], 0.8, "t").collect())
    assert got == ["bad@@example.com", "x y@z.com"]
    assert checks.check_patterns(df, ["email"], 0.9, "t").count() == 0
    assert {r.pattern for r in checks.detect_patterns(
        spark.createDataFrame([("https://a.b/c",)], "u string"), ["u"]).collect()} == {"url"}


def test_rates_round_half_up_exactly(spark):
    from colscope.functions.rates import pct, rounded_ratio
    df = spark.createDataFrame([(1, 200), (1, 8), (20, 1200), (2, 3), (-5, 3)], "a long, b long")
    got = [(r.p, r.r) for r in df.select(pct(F.col("a"), F.col("b")).alias("p"),
                                         rounded_ratio(F.col("a"), F.col("b"), 100, 1)
                                         .alias("r")).collect()]
    assert got == [(Decimal("0.50"), Decimal("0.5")), (Decimal("12.50"), Decimal("12.5")),
                   (Decimal("1.67"), Decimal("1.7")), (Decimal("66.67"), Decimal("66.7")),
                   (Decimal("-166.67"), Decimal("-166.7"))]


def test_wide_table_profiles_every_column(spark):
    # 150 columns: unpivoted in several batches.
    cols = [F.when(F.col("id") % (i + 2) == 0, F.lit(None)).otherwise(F.col("id") % (i + 3))
            .alias(f"c{i}") for i in range(150)]
    df = spark.range(0, 60).select("id", *cols)
    got = {r.column_name: r for r in profile_table(df, "wide", T1).collect()}
    assert len(got) == 151
    for i in range(150):
        values = [None if k % (i + 2) == 0 else k % (i + 3) for k in range(60)]
        r = got[f"c{i}"]
        assert r.null_count == values.count(None)
        assert r.distinct_count == len({v for v in values if v is not None})
        assert r.max_value == max(v for v in values if v is not None)


def test_rows_are_dealt_evenly_before_their_values_are_counted(spark):
    df = spark.range(300_000).selectExpr("id", "concat('v', id) as name", "id % 3 as kind").coalesce(1)
    counts = long_value_counts(df)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"shufflepartitionidpassthrough\(direct_shuffle_partition_id\(__part#\d+\), 8\)", plan)
    assert {r.col: (r["count"], r["sum(n)"]) for r in counts.groupBy("col").agg(F.count("*").alias("count"), F.sum("n")).collect()} == {
        0: (300_000, 300_000), 1: (300_000, 300_000), 2: (3, 300_000)}


def test_no_task_counts_more_values_as_a_table_grows(spark, monkeypatch):
    monkeypatch.setattr(profile, "VALUES_PER_PART", 10_000)
    for rows in (20_000, 80_000):
        df = spark.range(rows).selectExpr("id", "id % 3 as kind", "double(id) as amount").coalesce(1)
        counts = long_value_counts(df)
        entries = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(entries) == 2 * rows + 3
        assert max(entries) < 10_000
