"""End-to-end runs: what they find, what they leave alone, and what they store."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from colscope.operators.cardinality import declared_keys
from colscope.plans import rich_profile, runs
from colscope.plans.profiling import daily_profile_orders, profile_schema, profile_schema_quick
from colscope.schemas import RULE_SCHEMA
from colscope.sources.history import read_history, store_snapshot
from colscope.sources.tables import read_table
from tests.compare import assert_same, duck
from tests.conftest import data_dir

EARLIER, LATER = "2024-03-01 00:00:00", "2024-03-02 00:00:00"


def test_every_kind_of_problem_is_found_once(spark, scratch):
    # All values are made up for the test.
    shops = spark.range(40).select("id", F.lit("x").alias("dropped"))
    sales = spark.range(200).select(
        "id", (F.col("id") % 40).alias("shop_id"), (F.col("id") % 7).cast("double").alias("price"),
        F.concat("id", F.lit("@shop.example")).alias("mail"),
        F.lit(dt.datetime(2024, 3, 1)).cast("timestamp").alias("sold_at"))
    store_snapshot(profile_schema({"shops": shops, "sales": sales, "other": shops}, EARLIER), scratch + "/history")
    odd = F.col("id") == 7
    now = {"shops": shops.drop("dropped").withColumn("added", F.lit(1)),
           "sales": sales.where("id < 100").withColumns({
               "shop_id": F.when(odd, 45).otherwise(F.col("shop_id")),
               "price": F.when(odd, 1e6).otherwise(F.col("price")),
               "mail": F.when(odd, "nobody").otherwise(F.col("mail"))})}
    report = runs.findings_run(now, scratch + "/history", scratch + "/report", LATER, now="2024-03-09 00:00:00",
                               keys=declared_keys(spark, [("sales", "shop_id", "shops", "id")]),
                               measured=("sales",)).collect()
    found = [(r.table_name, r.column_name, r.category) for r in report]
    assert Counter(found) == Counter({
        ("shops", "dropped", "schema_change"): 1, ("shops", "added", "schema_change"): 1,
        ("sales", None, "row_count_anomaly"): 1, ("sales", "shop_id", "fk_mismatch"): 1,
        ("sales", "price", "outlier"): 1, ("sales", "mail", "pattern_violation"): 1,
        ("sales", "sold_at", "freshness"): 1})
    order = {"HIGH": 0, "MEDIUM": 1, "LOW": 2}
    ranks = [(order[r.severity], r.table_name, r.column_name is None, r.column_name or "") for r in report]
    assert ranks == sorted(ranks)
    assert {r.table_name for r in read_history(spark, scratch + "/history").where(
        F.col("profiled_at") == dt.datetime(2024, 3, 2)).collect()} == {"shops", "sales"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [runs.profile_findings_run, runs.findings_since_stored_run])
def test_findings_name_only_tables_of_the_run(spark, folder, job):
    found = job(spark, data_dir(folder)).collect()
    keys = [(r.table_name, r.column_name, r.category) for r in found]
    assert len(set(keys)) == len(keys) == len({r.finding_id for r in found}) > 0
    assert {k[0] for k in keys} <= set(runs.BUSINESS_TABLES)


def test_a_rule_suite_from_the_past_catches_later_changes(spark):
    outcomes = {(r.table_name, r.column_name, r.check_name): r
                for r in runs.generated_suite_run(spark, data_dir("sf0.01")).collect()}
    assert {r.outcome for r in outcomes.values()} == {"pass", "fail"}
    assert outcomes["sensor_readings", "reading_id", "unique"].outcome == "pass"
    # Guest orders without an address became common in June.
    assert ("customer_orders", "email", "no_null_drift") in outcomes
    assert outcomes["customer_orders", "customer_id", "no_orphans"].violations > 0


def test_generated_suites_hold_rules_of_the_profiled_tables(spark):
    for job in (runs.generate_check_suite, runs.run_all_command):
        rules = job(spark, data_dir("sf0.001"))
        assert rules.columns == RULE_SCHEMA.names
        rows = rules.collect()
        assert {r.table_name for r in rows} == set(runs.BUSINESS_TABLES)
        assert [r.check_name for r in rows if r.column_name == "reading_id"] == ["unique", "not_null"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphans_of_declared_keys(spark, folder):
    con = duck(data_dir(folder))
    con.execute(f"CREATE VIEW events AS FROM '{data_dir(folder)}/events.parquet'")
    assert_same(rich_profile.orphan_summary_declared(spark, data_dir(folder)), con,
                rich_profile.ORPHAN_SUMMARY_DECLARED_SQL)


def test_quick_schema_profiles_repeat_their_sample(spark):
    one, two = (sorted(map(str, profile_schema_quick(spark, data_dir("sf0.01")).collect())) for _ in range(2))
    assert one == two and len(one) == 6 + 7 + 21


def test_days_are_utc_in_any_session(spark):
    orders = data_dir("sf0.001")
    want = Counter(r.day for r in daily_profile_orders(spark, orders).collect())
    readings = {"r": read_table(spark, orders, "sensor_readings")}
    before = runs.tables_before(readings, {"r": "ts"}, runs.END_OF_MAY)["r"].count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert Counter(r.day for r in daily_profile_orders(spark, orders).collect()) == want
        assert runs.tables_before(readings, {"r": "ts"}, runs.END_OF_MAY)["r"].count() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
