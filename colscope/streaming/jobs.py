"""Streaming profiles, null rates, orphan quarantine and findings ingestion."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.columns import qcol
from colscope.functions.rates import pct
from colscope.functions.times import ts_literal, utc_date
from colscope.operators import drift
from colscope.operators.checks import distinct_keys, orphan_rows
from colscope.operators.profile import (KEY_TYPE, even_parts, in_schema_order, key_from_parts,
                                        long_value_counts, metrics_from_counts, profile_table)
from colscope.operators.snapshots import dedupe_history
from colscope.schemas import PCT
from colscope.sources.findings_files import typed_findings
from colscope.sources.history import read_history, store_snapshot
from colscope.streaming.sources import read_batches, stream_table, write_batch


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_set(spark: SparkSession, key: str) -> bool:
    """Whether the session names a value itself, beside Spark's default."""
    return key in spark.conf.getAll


def _run(stream: DataFrame, checkpoint: str, handler=None, sink_path: str | None = None,
         timeout_s: int | None = None) -> None:
    """Run a stream until every available row is processed."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if handler is not None:
        query = writer.foreachBatch(handler).start()
    else:
        query = writer.format("parquet").outputMode("append").start(sink_path)
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def value_partials(batch: DataFrame) -> DataFrame:
    """``(col, key, n, num)``: each column's value counts in one micro-batch."""
    return long_value_counts(batch)


def merge_partials(partials: DataFrame) -> DataFrame:
    """``(col, key, n, num)``: each column's value counts over all batches.

    A batch holds each value once, so its entries go straight to the part that
    sums them.
    """
    value = ["col", "l", "d", "s"]
    return (partials.select("col", "key.*", "n", "num").repartition(even_parts(partials), *value)
            .groupBy(*value).agg(F.sum("n").alias("n"), F.max("num").alias("num"))
            .select("col", key_from_parts(F.col("l"), F.col("d"), F.col("s")).alias("key"), "n", "num"))


def profile_from_partials(partials: DataFrame, schema: T.StructType, table_name: str,
                          profiled_at) -> DataFrame:
    """Merge value partials of all batches into the eleven-column profile."""
    metrics = metrics_from_counts(merge_partials(partials), schema, pad=True)
    return in_schema_order(metrics).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        "null_pct",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "min_value", "max_value",
        F.coalesce("empty_string_count", F.lit(0)).cast("long").alias("empty_string_count"),
        ts_literal(profiled_at).alias("profiled_at"))


def stream_profile(spark: SparkSession, source: str, table_name: str, state_dir: str,
                   profiled_at, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table's profile current as its files arrive; returns the profile so far.

    Each micro-batch's value counts are stored under its batch number; the
    profile merges all stored batches, so batch boundaries and arrival order
    do not change it.
    """
    stream = stream_table(spark, source, max_files_per_trigger)
    partials = f"{state_dir}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(value_partials(batch), partials, batch_id)

    _run(stream, f"{state_dir}/checkpoint", handle)
    stored = read_batches(spark, partials, f"col int, key {KEY_TYPE}, n long, num double")
    return profile_from_partials(stored, stream.schema, table_name, profiled_at)


def stream_daily_null_rate(spark: SparkSession, source: str, time_column: str, column: str,
                           state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day null rate of ``column`` as rows stream in.

    A stateful streaming aggregation keeps each day's running counts (days are
    never dropped, so late rows always count); every micro-batch writes the
    days it changed, and the result takes each day's newest counts.
    """
    stream = stream_table(spark, source, max_files_per_trigger)
    daily = stream.groupBy(utc_date(qcol(time_column)).alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(qcol(column).isNull()).alias("null_count"))
    updates = f"{state_dir}/updates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    writer = daily.writeStream.outputMode("update").option(
        "checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True)
    query = writer.foreachBatch(handle).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    stored = read_batches(spark, updates, "day date, row_count long, null_count long",
                          with_batch_id=True)
    latest = stored.groupBy("day").agg(
        F.max_by(F.struct("row_count", "null_count"), "batch_id").alias("s"))
    return latest.select("day", F.col("s.row_count").alias("row_count"),
                         F.col("s.null_count").alias("null_count"),
                         pct(F.col("s.null_count"), F.col("s.row_count")).cast(PCT)
                         .alias("null_pct"))


def stream_orphans(spark: SparkSession, source: str, column: str, reference: DataFrame,
                   reference_column: str, quarantine: str, state_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine streamed rows whose ``column`` has no match in ``reference``.

    The reference's distinct keys are written once to the state folder; each
    micro-batch is compared with that stored key table as an ordinary batch
    job, frequent values apart from the others, and flagged rows go to the
    batch's own quarantine partition.
    """
    stream = stream_table(spark, source, max_files_per_trigger)
    keys = distinct_keys(reference, reference_column, name="__ref_key")
    attempt = 0
    while not _path_exists(spark, f"{state_dir}/reference_keys/{attempt}/_SUCCESS"):
        # A stopped start left an incomplete table; the next number is free.
        if not _path_exists(spark, f"{state_dir}/reference_keys/{attempt}"):
            keys.write.parquet(f"{state_dir}/reference_keys/{attempt}")
        else:
            attempt += 1
    keys = spark.read.parquet(f"{state_dir}/reference_keys/{attempt}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(orphan_rows(batch, column, keys), quarantine, batch_id)

    _run(stream, f"{state_dir}/checkpoint", handle)
    return read_batches(spark, quarantine, stream.schema)


def stream_findings(spark: SparkSession, source: str, table: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest findings into a typed table, storing each ``finding_id`` once.

    Streaming deduplication remembers every id seen (in the checkpointed state
    store), so a copy in a later batch or after a restart is dropped; the file
    sink commits each batch exactly once. That state grows with the number of
    distinct findings, so unless the session already names a state store the
    RocksDB store is used, which keeps state on local disk instead of the JVM
    heap (the choice is recorded in the checkpoint on the first start).
    """
    stream = stream_table(spark, source, max_files_per_trigger)
    typed = typed_findings(stream).dropDuplicates(["finding_id"])
    chosen = _is_set(spark, STATE_STORE_CONF)
    if not chosen:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        _run(typed, f"{state_dir}/checkpoint", sink_path=table)
    finally:
        if not chosen:
            spark.conf.unset(STATE_STORE_CONF)
    return spark.read.schema(typed.schema).parquet(table)


def stream_profile_runs(spark: SparkSession, source: str, table_name: str, history_path: str,
                        drift_path: str, state_dir: str, first_run: dt.datetime,
                        run_interval: dt.timedelta = dt.timedelta(hours=1),
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Profile each micro-batch as a run, store it and compare it with the previous run.

    Run ``k`` is stamped ``first_run + k × run_interval``, so a replayed batch
    gets the same run time and replaces its own snapshot.
    """
    stream = stream_table(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_at = first_run + batch_id * run_interval
        store_snapshot(profile_table(batch, table_name, run_at), history_path)
        history = read_history(spark, history_path).where(F.col("table_name") == table_name)
        current = dedupe_history(history.where(F.col("profiled_at") == ts_literal(run_at)))
        before = history.where(F.col("profiled_at") < ts_literal(run_at))
        previous = before.agg(F.max("profiled_at").alias("profiled_at"))
        baseline = dedupe_history(before.join(previous, "profiled_at", "left_semi"))
        report = drift.compare_snapshots(current, baseline).withColumn(
            "run_at", ts_literal(run_at))
        write_batch(report, drift_path, batch_id)

    _run(stream, f"{state_dir}/checkpoint", handle)
    return read_batches(spark, drift_path, "table_name string, column_name string, "
                                           "check_type string, message string, run_at timestamp")
