"""Equal results in sessions of any time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from colscope.functions.times import parse_iso_timestamp, utc_text
from colscope.operators.profile import profile_table
from colscope.operators.top_values import approx_top_values, top_values
from colscope.sources.findings_files import export_findings, load_findings
from colscope.sources.history import read_history, store_snapshot
from colscope.sources.tables import discover_tables
from colscope.schemas import FINDING_COLUMNS

# One falls into the hour that New York's clocks skip, one into the hour they repeat.
TIMES = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-07-01 00:00:00.25", "1969-12-31 23:59:59.999999"]


@pytest.fixture(params=["America/New_York", "Asia/Kolkata"])
def zone(spark, request):
    def switch(name=request.param):
        spark.conf.set("spark.sql.session.timeZone", name)
    switch()
    yield switch
    switch("UTC")


def instants(spark):
    epoch = dt.datetime(1970, 1, 1)
    micros = [((dt.datetime.fromisoformat(t) - epoch) // dt.timedelta(microseconds=1),) for t in TIMES]
    return spark.createDataFrame(micros, "us long").select(F.timestamp_micros("us").alias("at"))


def test_times_print_and_parse_in_utc(spark, zone):
    rows = instants(spark).select(utc_text(F.col("at")).alias("text"), "at")
    assert [r.text for r in rows.collect()] == TIMES
    same = rows.select((parse_iso_timestamp(F.col("text")) == F.col("at")).alias("plain"),
                       (parse_iso_timestamp(F.concat("text", F.lit("+00:00"))) == F.col("at")).alias("offset"))
    assert all(r.plain and r.offset for r in same.collect())


def test_frequent_times_print_in_utc(spark, zone):
    for find in (top_values, approx_top_values):
        assert sorted(r.value for r in find(instants(spark), "t").collect()) == sorted(TIMES)


def test_a_retry_in_another_zone_replaces_its_rows(spark, zone, scratch):
    profile = profile_table(instants(spark), "t", dt.datetime(2024, 3, 10, 2, 30))
    store_snapshot(profile, scratch)
    zone("UTC")
    store_snapshot(profile_table(instants(spark), "t", dt.datetime(2024, 3, 10, 2, 30)), scratch)
    assert read_history(spark, scratch).count() == 1


def test_findings_files_move_between_zones(spark, zone, scratch):
    found = instants(spark).select(*[F.lit("x").alias(c) for c in FINDING_COLUMNS[:-1]], F.col("at").alias("detected_at"))
    export_findings(found, scratch)
    zone("UTC")
    loaded = load_findings(spark, scratch).select(F.unix_micros("detected_at").alias("us")).collect()
    assert sorted(r.us for r in loaded) == sorted(r.us for r in instants(spark).select(F.unix_micros("at").alias("us")).collect())


def test_views_own_tables_and_excluded_names_are_skipped(spark, scratch):
    rows = spark.range(2)
    for name in ("sales", "sales_old", "dq_history", "staging_a"):
        rows.write.parquet(f"{scratch}/{name}")
    assert list(discover_tables(spark, folder=scratch, exclude=["staging_*", "*_old"])) == ["sales"]
    spark.sql("CREATE DATABASE IF NOT EXISTS discovery")
    try:
        for name in ("orders", "dq_runs", "tmp_orders"):
            rows.write.mode("overwrite").saveAsTable(f"discovery.{name}")
        spark.sql("CREATE OR REPLACE VIEW discovery.recent AS SELECT * FROM discovery.orders")
        rows.createOrReplaceTempView("passing")
        assert list(discover_tables(spark, database="discovery", exclude=["tmp_*"])) == ["orders"]
    finally:
        spark.sql("DROP DATABASE discovery CASCADE")
        spark.catalog.dropTempView("passing")
