"""Small relational building blocks shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEY = "__scalar_key"


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting
    it is always safe; the join is a broadcast hash join on a constant key.
    """
    left = df.withColumn(_KEY, F.lit(1))
    right = scalars.withColumn(_KEY, F.lit(1))
    return left.join(F.broadcast(right), on=_KEY, how="inner").drop(_KEY)


def literal_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A small DataFrame of literal rows, built inside the JVM.

    Used for frames bounded by a schema or a parameter list (column catalogs,
    wanted ranks, empty results), so no Python worker is involved in reading
    them and the optimizer knows how small they are.
    """
    if isinstance(schema, str):
        schema = T.DataType.fromDDL(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def small_frame(df: DataFrame) -> DataFrame:
    """Compute a frame bounded by a schema (such as a profile, one row per
    column) once and keep it as literal rows, so later steps that use it
    several times do not recompute it from the data."""
    return literal_frame(df.sparkSession, [tuple(r) for r in df.collect()], df.schema)
