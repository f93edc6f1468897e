"""Stopped writes, bad rules and awkward values do no harm."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from colscope.operators.percentiles import exact_percentiles
from colscope.operators.profile import profile_by_key, profile_table
from colscope.sources import history
from colscope.streaming.jobs import stream_orphans

RUN = dt.datetime(2024, 7, 1)


@pytest.mark.parametrize("max_bracket", [2, 250_000])
def test_percentiles_next_to_infinities(spark, max_bracket):
    inf = float("inf")
    rows = spark.createDataFrame([(-inf, 5.0, -inf), (1.0, 5.0, inf), (2.0, 5.0, None), (3.0, 5.0, None)],
                                 "a double, ties double, both double")
    got = {r.column_name: r for r in exact_percentiles(rows, "t", max_bracket=max_bracket).collect()}
    assert (got["a"].p25, got["a"].p50) == (-inf, 1.5)
    assert got["ties"].p25 == got["ties"].p95 == 5.0
    assert got["both"].p50 != got["both"].p50


def test_a_stopped_history_write_loses_no_rows(spark, scratch, monkeypatch):
    one, two = (profile_table(spark.range(n), name, RUN) for n, name in ((3, "one"), (4, "two")))
    history.store_snapshot(one, scratch)
    write = history._write_runs

    def stop(rows, path):
        # The old partition is gone, the new one not yet in place.
        write(rows.where("table_name = 'two'"), path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(history, "_write_runs", stop)
    with pytest.raises(RuntimeError):
        history.store_snapshot(two, scratch)
    monkeypatch.setattr(history, "_write_runs", write)
    history.store_snapshot(two, scratch)
    history.store_snapshot(two, scratch)
    assert sorted(r.table_name for r in history.read_history(spark, scratch).collect()) == ["one", "two"]


def test_a_stopped_key_write_does_not_block_the_stream(spark, scratch):
    spark.range(6).write.parquet(scratch + "/in")
    spark.range(1).limit(0).write.parquet(scratch + "/state/reference_keys/0/_temporary/0")
    got = stream_orphans(spark, scratch + "/in", "id", spark.range(4), "id", scratch + "/bad", scratch + "/state")
    assert sorted(r.id for r in got.collect()) == [4, 5]


def test_a_keyed_profile_allows_a_column_of_the_same_name(spark):
    rows = spark.range(4).select(F.col("id").alias("day"))
    got = profile_by_key(rows, F.col("day") % 2, "day").collect()
    assert sorted((r.day, r.column_name, r.row_count) for r in got) == [(0, "day", 2), (1, "day", 2)]
