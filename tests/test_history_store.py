"""Laws of the stored history: idempotent snapshots and key-level replacement."""

import datetime as dt

from pyspark.sql import functions as F

from colscope.operators.profile import profile_table
from colscope.sources.history import read_history, store_snapshot
from colscope.sources.tables import read_table
from tests.conftest import data_dir

T1 = dt.datetime(2024, 7, 1)


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_storing_twice_equals_storing_once(spark, scratch):
    folder = data_dir("odd")
    history = read_table(spark, folder, "column_profiles")
    store_snapshot(history, scratch)
    snap = profile_table(read_table(spark, folder, "customers"), "customers", T1)
    store_snapshot(snap, scratch)
    once = _rows(read_history(spark, scratch))
    store_snapshot(snap, scratch)
    assert _rows(read_history(spark, scratch)) == once
    stored = read_history(spark, scratch)
    # Existing rows, copies included, are untouched; the snapshot adds one row per key.
    assert stored.count() == history.count() + snap.count()
    assert stored.where(F.col("profiled_at") == F.lit(T1)).count() == snap.count()


def test_a_snapshot_replaces_only_its_own_keys(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, s string")
    store_snapshot(profile_table(df, "t", T1), scratch)
    store_snapshot(profile_table(df, "u", T1), scratch)
    smaller = profile_table(df.where("id = 1"), "t", T1).where(F.col("column_name") == "id")
    store_snapshot(smaller, scratch)
    got = {(r.table_name, r.column_name): r.row_count for r in
           read_history(spark, scratch).collect()}
    assert got == {("t", "id"): 1, ("t", "s"): 2, ("u", "id"): 2, ("u", "s"): 2}


def test_leftover_staging_is_ignored(spark, scratch):
    df = spark.createDataFrame([(1,)], "id bigint")
    store_snapshot(profile_table(df, "t", T1), scratch)
    # A stopped write can leave a staging folder behind; readers skip it.
    df.write.parquet(scratch + "/_staging_left_over")
    assert read_history(spark, scratch).count() == 1
    store_snapshot(profile_table(df, "t", T1), scratch)
    assert read_history(spark, scratch).count() == 1
