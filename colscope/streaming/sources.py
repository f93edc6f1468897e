"""Streaming sources over parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from colscope.operators.common import literal_frame


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table (a folder of files, or one file) as a stream.

    The schema is taken from the files once, up front; new files appearing in
    the folder arrive as new rows.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent batch output: the batch's own partition, overwritten."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema, with_batch_id: bool = False) -> DataFrame:
    """All batch outputs under ``path`` (empty when no batch has run yet)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    exists = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
    if isinstance(schema, str):
        schema = T.DataType.fromDDL(schema)
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())])
    df = spark.read.schema(full).parquet(path) if exists else literal_frame(spark, [], full)
    return df if with_batch_id else df.drop("batch_id")
