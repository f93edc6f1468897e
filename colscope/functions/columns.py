"""Column references and type classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name (dots, spaces, backticks)."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType))


def groupable(col: Column, dtype: T.DataType) -> Column:
    """A form of the column that Spark can group and compare as a whole value.

    Maps are not comparable, so they become their entries sorted by key;
    variants become their JSON text. Everything else is grouped as it is
    (Spark already treats every NaN as one value and -0.0 as 0.0).
    """
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(col))
    if isinstance(dtype, T.VariantType):
        return F.to_json(col)
    return col
