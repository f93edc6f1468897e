"""Most frequent values of every column, exact and approximate.

Exact: each column's values are counted (partially aggregated on the map
side), then ranked in two levels so that no task ever ranks a whole column:
values are spread over ``salt_buckets`` groups by a hash of the value, each
group keeps its own top ``k``, and only those ``k × salt_buckets`` rows per
column meet in the final ranking.

Approximate: candidates come from counting a bounded random sample of rows;
the candidates (a fixed number per column) are then counted exactly over the
whole table through a broadcast semi-join. Reported counts are exact; only
the choice of candidates is approximate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.columns import groupable, is_nested, qcol
from colscope.functions.text import value_text
from colscope.operators.common import literal_frame
from colscope.operators.profile import lookup, long_value_counts

TOP_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value_rank", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("value_count", T.LongType()),
])


def _column_counts(df: DataFrame, field: T.StructField) -> DataFrame:
    v = groupable(qcol(field.name), field.dataType)
    return (df.select(v.alias("v")).where(F.col("v").isNotNull())
            .groupBy("v").agg(F.count(F.lit(1)).alias("value_count")))


def _text_of(field: T.StructField):
    dtype = field.dataType
    if isinstance(dtype, T.MapType):
        return F.to_json(F.col("v"))
    return value_text(F.col("v"), dtype)


def rank_top(counts: DataFrame, k: int, salt_buckets: int) -> DataFrame:
    """Keep the ``k`` best ``(column_name, value, value_count)`` rows per column.

    Order: count descending, then value text in code point order.
    """
    order = [F.desc("value_count"), F.asc("value")]
    salted = counts.withColumn("salt", F.pmod(F.xxhash64("value"), F.lit(salt_buckets)))
    local = salted.withColumn("r", F.row_number().over(
        Window.partitionBy("column_name", "salt").orderBy(*order))).where(F.col("r") <= k)
    return local.withColumn("value_rank", F.row_number().over(
        Window.partitionBy("column_name").orderBy(*order))).where(F.col("value_rank") <= k) \
        .drop("salt", "r")


def top_values(df: DataFrame, table_name: str, k: int = 20, salt_buckets: int = 64,
               columns: list[str] | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of every column with their counts."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    if not fields:
        return literal_frame(df.sparkSession, [], TOP_SCHEMA)
    picked = df.select(*[qcol(f.name) for f in fields])
    counts = long_value_counts(picked, with_text=True).where(F.col("key").isNotNull())
    names = {i: f.name for i, f in enumerate(picked.schema.fields)}
    named = counts.select(lookup(names, F.col("col")).alias("column_name"),
                          F.col("text").alias("value"), F.col("n").alias("value_count"))
    ranked = rank_top(named, k, salt_buckets)
    return ranked.select(F.lit(table_name).alias("table_name"), "column_name",
                         F.col("value_rank").cast("int"), "value",
                         F.col("value_count").cast("long"))


def approx_top_values(df: DataFrame, table_name: str, k: int = 20, sample_rows: int = 200_000,
                      candidates: int = 50, seed: int = 7) -> DataFrame:
    """Approximate top ``k`` values: sampled candidates, exactly counted."""
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if not is_nested(f.dataType)
              and not isinstance(f.dataType, T.BinaryType)]
    if not fields:
        return literal_frame(spark, [], TOP_SCHEMA)
    total = df.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    sample = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    parts = []
    for f in fields:
        cand = rank_top(_column_counts(sample, f).select(
            F.lit(f.name).alias("column_name"), F.col("v"),
            _text_of(f).alias("value"), "value_count"), candidates, 16).select("v")
        v = groupable(qcol(f.name), f.dataType)
        # At most ``candidates`` keys per column: a bounded broadcast.
        hits = df.select(v.alias("v")).join(F.broadcast(cand), "v", "left_semi")
        parts.append(hits.groupBy("v").agg(F.count(F.lit(1)).alias("value_count"))
                     .select(F.lit(f.name).alias("column_name"), _text_of(f).alias("value"),
                             "value_count"))
    ranked = rank_top(reduce(DataFrame.unionByName, parts), k, 1)
    return ranked.select(F.lit(table_name).alias("table_name"), "column_name",
                         F.col("value_rank").cast("int"), "value",
                         F.col("value_count").cast("long"))
