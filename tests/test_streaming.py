"""Streaming jobs: several micro-batches and restarts give the batch result."""

import datetime as dt

from pyspark.sql import functions as F

from colscope.operators import checks, profile
from colscope.operators.checks import orphan_rows
from colscope.operators.profile import profile_table
from colscope.sources.findings_files import typed_findings
from colscope.sources.history import read_history
from colscope.sources.tables import read_table
from colscope.streaming import jobs
from tests.conftest import data_dir

RUN = "2024-07-01 00:00:00"


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per later micro-batch; returns their paths."""
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1) \
            .write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, source):
    """Copy the given part folders into the stream's source folder."""
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


def test_stream_profile_over_batches_and_restart(spark, scratch):
    orders = read_table(spark, data_dir("odd"), "customer_orders")
    parts = _split(orders, scratch + "/parts", 4)
    source = scratch + "/source"
    _stage(spark, parts[:2], source)
    state = scratch + "/state"
    jobs.stream_profile(spark, source, "customer_orders", state, RUN, max_files_per_trigger=1)
    _stage(spark, parts[2:], source)
    got = jobs.stream_profile(spark, source, "customer_orders", state, RUN,
                              max_files_per_trigger=1)
    assert _rows(got) == _rows(profile_table(orders, "customer_orders", RUN))


def test_no_task_merges_more_stored_counts_as_a_table_grows(spark, monkeypatch):
    monkeypatch.setattr(profile, "VALUES_PER_PART", 10_000)
    df = spark.range(60_000).selectExpr("id", "nullif(id % 3, 0) as kind").coalesce(1)
    counts = jobs.value_partials(df).coalesce(1)
    merged = jobs.merge_partials(counts.union(counts))
    entries = [r["count"] for r in merged.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(entries) == 60_003 and max(entries) < 10_000
    assert {(r.key.l, r.n) for r in merged.where("col = 1 and key is not null").collect()} == {(1, 40_000), (2, 40_000)}
    assert merged.where("key is null").first().n == 40_000


def test_stream_daily_null_rate_counts_every_row_once(spark, scratch):
    orders = read_table(spark, data_dir("odd"), "customer_orders")
    parts = _split(orders, scratch + "/parts", 3)
    source = scratch + "/source"
    _stage(spark, parts[:1], source)
    state = scratch + "/state"
    jobs.stream_daily_null_rate(spark, source, "created_at", "email", state, 1)
    _stage(spark, parts[1:], source)
    got = jobs.stream_daily_null_rate(spark, source, "created_at", "email", state, 1)
    want = orders.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("email").isNull()).alias("n"))
    assert _rows(got.select("day", "row_count", "null_count")) == _rows(want)


def test_stream_orphans_quarantine_each_row_once(spark, scratch):
    folder = data_dir("odd")
    orders, customers = read_table(spark, folder, "customer_orders"), \
        read_table(spark, folder, "customers")
    parts = _split(orders, scratch + "/parts", 2)
    source = scratch + "/source"
    _stage(spark, parts[:1], source)
    jobs.stream_orphans(spark, source, "customer_id", customers, "id", scratch + "/q",
                        scratch + "/state", 1)
    _stage(spark, parts[1:], source)
    got = jobs.stream_orphans(spark, source, "customer_id", customers, "id", scratch + "/q",
                              scratch + "/state", 1)
    orphan_ids = checks.check_orphans(orders, "customer_id", customers, "id") \
        .select(F.col("orphaned_value").alias("customer_id"))
    want = orders.join(orphan_ids, "customer_id", "left_semi").select(*orders.columns)
    assert _rows(got) == _rows(want)


def test_stream_findings_store_each_id_once(spark, scratch):
    raw = read_table(spark, data_dir("odd"), "raw_findings")
    parts = _split(raw, scratch + "/parts", 2)
    source = scratch + "/source"
    # The same rows arrive again in a later file: copies must not be stored twice.
    _stage(spark, parts + parts[:1], source)
    got = jobs.stream_findings(spark, source, scratch + "/table", scratch + "/state", 1)
    assert got.count() == raw.select("finding_id").distinct().count()
    assert _rows(got) == _rows(typed_findings(raw).distinct())


def test_stream_profile_runs_compare_batches(spark, scratch):
    orders = read_table(spark, data_dir("odd"), "customer_orders")
    source = scratch + "/source"
    orders.where("id % 2 = 0").coalesce(1).write.parquet(source)
    nulled = orders.where("id % 2 = 1").withColumn("email", F.lit(None).cast("string"))
    nulled.coalesce(1).write.mode("append").parquet(source)
    first = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    report = jobs.stream_profile_runs(spark, source, "customer_orders", scratch + "/h",
                                      scratch + "/d", scratch + "/s", first,
                                      max_files_per_trigger=1)
    rows = report.where("check_type = 'null_drift'").collect()
    assert [(r.column_name, r.run_at.hour) for r in rows] == [("email", 1)]


def test_larger_batches_are_profiled_in_more_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(profile, "VALUES_PER_PART", 5_000)
    parts, even_parts = [], profile.even_parts
    monkeypatch.setattr(profile, "even_parts", lambda *args: parts.append(even_parts(*args)) or parts[-1])
    for rows in (40_000, 80_000):
        spark.range(rows).selectExpr("id", "id % 3 as kind").coalesce(1).write.mode("append").parquet(scratch + "/source")
    jobs.stream_profile_runs(spark, scratch + "/source", "t", scratch + "/h", scratch + "/d", scratch + "/s",
                             dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), max_files_per_trigger=1)
    assert parts == [16, 32]
    stored = read_history(spark, scratch + "/h").select("column_name", "row_count", "distinct_count")
    assert sorted(map(tuple, stored.collect())) == [
        ("id", 40_000, 40_000), ("id", 80_000, 80_000), ("kind", 40_000, 3), ("kind", 80_000, 3)]


def test_no_task_sums_up_the_parts_of_others(spark):
    df = spark.range(30).selectExpr("id", "id % 3 as kind")
    stored = jobs.value_partials(df)
    for result in (profile_table(df, "t", RUN), profile.profile_sampled(df, "t", 1.0),
                   jobs.profile_from_partials(stored, df.schema, "t", RUN)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Exchange SinglePartition, REPARTITION_BY_NUM" in plan and "Coalesce 1" not in plan
        assert [(r.column_name, r.row_count, r.distinct_count) for r in result.collect()] == [("id", 30, 30), ("kind", 30, 3)]


def test_orphans_with_many_rows_are_matched_apart(spark):
    ids = [1] * 9 + [2] * 7 + [3, 3, 4, None, None]
    rows = spark.createDataFrame(list(enumerate(ids)), "n int, customer long")
    for known in ([1, 4], [2, 3], []):
        keys = spark.createDataFrame([(k,) for k in known], "id long")
        lost = orphan_rows(rows, "customer", keys, frequent=5)
        assert sorted(map(tuple, lost.collect())) == [(n, i) for n, i in enumerate(ids) if i is not None and i not in known]
