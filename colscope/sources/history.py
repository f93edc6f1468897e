"""The stored profile history.

The history is parquet partitioned by run time, one partition per run.
Storing a snapshot replaces exactly the rows whose (table, column, run time)
the snapshot holds and keeps every other row, copies included:

1. the stored partitions of the snapshot's runs are read (partition pruning
   keeps this to those runs) and rows whose key the snapshot holds dropped;
2. the merged rows are staged as parquet under the history folder;
3. the staged runs replace their partitions with dynamic partition overwrite.

The staged rows are deleted only once they are in place. If a write is stopped
midway, the next one first puts its complete staged rows in place, so no row of
another table is lost, and a rerun of the same snapshot yields the same history. One writer per history is assumed. The
history is read back with an explicit schema, so partition values are never
re-inferred.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.times import utc_text
from colscope.operators.common import literal_frame
from colscope.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA

RUN_PART = "run_id"
_STAGING = "_staging_"
KEY = ["table_name", "column_name", "profiled_at"]
_STORED_SCHEMA = T.StructType(PROFILE_SCHEMA.fields + [T.StructField(RUN_PART, T.StringType())])


def _run_id(instant: Column) -> Column:
    """The UTC run time as a folder name, the same in every session's zone."""
    text = utc_text(instant)
    return F.concat(F.regexp_replace(F.substring(text, 1, 10), "-", ""), F.lit("T"),
                    F.regexp_replace(F.substring(text, 12, 8), ":", ""), F.lit("."),
                    F.lpad(F.pmod(F.unix_micros(instant), F.lit(1_000_000)).cast("string"), 6, "0"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _write_runs(rows: DataFrame, history_path: str) -> None:
    (rows.repartition(RUN_PART).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_PART).parquet(history_path))


def store_snapshot(profile: DataFrame, history_path: str) -> None:
    """Add a snapshot, replacing stored rows with the same (table, column, run time)."""
    spark = profile.sparkSession
    snap = profile.select(*PROFILE_COLUMNS).withColumn(RUN_PART, _run_id(F.col("profiled_at")))
    if not _exists(spark, history_path):
        _write_runs(snap, history_path)
        return
    _recover(spark, history_path)
    staging = f"{history_path}/{_STAGING}{uuid.uuid4().hex}"
    # Staged first: the profile is then computed once, however often it is read.
    snap.write.parquet(staging + "/new")
    snap = spark.read.schema(_STORED_SCHEMA).parquet(staging + "/new")
    runs = snap.select(RUN_PART).distinct()
    stored = spark.read.schema(_STORED_SCHEMA).parquet(history_path) \
        .join(runs, RUN_PART, "left_semi")
    kept = stored.join(snap.select(*KEY).distinct(), KEY, "left_anti")
    kept.unionByName(snap).write.parquet(staging + "/merged")
    _write_runs(spark.read.schema(_STORED_SCHEMA).parquet(staging + "/merged"), history_path)
    p, fs = _fs(spark, staging)
    fs.delete(p, True)


def _recover(spark: SparkSession, history_path: str) -> None:
    """Put the merged rows of a stopped write in place and mark them as done."""
    folder, fs = _fs(spark, history_path)
    for status in fs.listStatus(folder):
        staging = status.getPath().toString()
        if not status.getPath().getName().startswith(_STAGING):
            continue
        done, _ = _fs(spark, staging + "/_RECOVERED")
        if _exists(spark, staging + "/merged/_SUCCESS") and not fs.exists(done):
            _write_runs(spark.read.schema(_STORED_SCHEMA).parquet(staging + "/merged"), history_path)
            fs.create(done).close()


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored history with the profile schema; empty if nothing is stored."""
    if not _exists(spark, history_path):
        return literal_frame(spark, [], PROFILE_SCHEMA)
    return spark.read.schema(_STORED_SCHEMA).parquet(history_path).select(*PROFILE_COLUMNS)
