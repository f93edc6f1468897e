"""Which rules a profile leads to, one rule definition at a time."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from colscope.operators.drift import compare_snapshots
from colscope.operators.profile import profile_table
from colscope.operators.suggest import empty_string_limit, suggest_checks
from colscope.sources.tables import read_table
from tests.conftest import data_dir

RUN = dt.datetime(2024, 7, 1)


def suggested(spark, data, keys=None, quartiles=None, before=None):
    """Rules for a small table, from its real profile, as ``{column: {check: rule}}``."""
    df = spark.createDataFrame(*data)
    known = lambda values, name, kind: F.coalesce(*[
        F.when(F.col("column_name") == c, F.lit(v)) for c, v in (values or {}).items()],
        F.lit(None)).cast(kind).alias(name)
    part = lambda pairs, i: {c: v[i] for c, v in (pairs or {}).items()}
    rich = profile_table(df, "parcels", RUN).select(
        "*", F.lit(False).alias("is_primary_key"),
        F.col("column_name").isin(*(keys or {"-": 0})).alias("is_foreign_key"),
        known(part(keys, 0), "fk_target_table", "string"), known(part(keys, 1), "fk_target_column", "string"),
        known(part(quartiles, 0), "p25", "double"), known(part(quartiles, 1), "p75", "double"))
    baseline = before and profile_table(spark.createDataFrame(*before), "parcels", RUN)
    found = {}
    for rule in suggest_checks(rich, baseline).orderBy("position").collect():
        found.setdefault(rule.column_name, {})[rule.check_name] = rule
    return found


def test_every_distinct_and_filled_column_is_a_key_and_nothing_else(spark):
    # ``weight`` is distinct too, and its quartiles would otherwise give bounds.
    rules = suggested(spark, ([(f"P{i}", i * 1.5, "x") for i in range(7)],
                              "code string, weight double, depot string"), quartiles={"weight": (1.0, 7.0)})
    assert {c: list(r) for c, r in rules.items()} == {
        "code": ["unique", "not_null"], "weight": ["unique", "not_null"], "depot": ["not_null"]}


def test_null_drift_needs_nulls_in_both_runs(spark):
    now = ([(None, None)] * 2 + [("a", "b")] * 6, "kept string, fresh string")
    before = ([(None, "b")] + [("a", "b")] * 7, "kept string, fresh string")
    rules = suggested(spark, now, before=before)
    assert list(rules) == ["kept"]
    assert rules["kept"]["no_null_drift"].baseline_pct == Decimal("12.50")
    assert suggested(spark, now) == {}


def test_empty_string_limit_doubles_the_rate_but_not_below_thirty(spark):
    rates = ["3.00", "14.99", "15.26", "62.50"]
    rows = spark.createDataFrame([(Decimal(r),) for r in rates], "rate decimal(5,2)")
    assert [int(r[0]) for r in rows.select(empty_string_limit(F.col("rate"))).collect()] == [30, 30, 31, 125]


def test_bounds_need_a_spread_between_the_quartiles(spark):
    data = ([(i % 3, 4) for i in range(9)], "stops int, wheels int")
    rules = suggested(spark, data, quartiles={"stops": (-2.0, 6.5), "wheels": (4.0, 4.0)})
    bounds = rules["stops"]["no_outliers"]
    assert (bounds.lower_bound, bounds.upper_bound) == (-14.75, 19.25)
    assert "no_outliers" not in rules["wheels"]


def test_references_are_checked_in_their_own_table(spark):
    data = ([(i // 2, i // 3) for i in range(12)], "depot_no int, driver_no int")
    rules = suggested(spark, data, keys={"depot_no": ("depots", "number")})
    orphan = rules["depot_no"]["no_orphans"]
    assert (orphan.target_table, orphan.target_column) == ("depots", "number")
    assert "no_orphans" not in rules["driver_no"]


def test_a_table_without_rows_promises_nothing(spark):
    rules = suggested(spark, ([], "code string, weight double"))
    assert all("not_null" not in r or "unique" in r for r in rules.values())


def test_a_profile_shows_no_drift_against_itself(spark):
    df = read_table(spark, data_dir("odd"), "customer_orders")
    p = profile_table(df, "customer_orders", RUN)
    kinds = {r.check_type for r in compare_snapshots(p, p).collect()}
    assert kinds <= {"empty_strings"}


def test_repartitioning_changes_no_exact_profile(spark):
    df = read_table(spark, data_dir("odd"), "customer_orders")
    a = profile_table(df, "t", RUN).collect()
    b = profile_table(df.repartition(13, F.col("status")), "t", RUN).collect()
    assert [tuple(map(str, r)) for r in a] == [tuple(map(str, r)) for r in b]
