"""Formats that the values of text columns usually follow, learned from the values.

The shape of a value is its text with every run of letters written as A and every
run of digits as 9. Shapes that many values share are the column's formats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.functions.columns import is_text, qcol
from colscope.operators.common import literal_frame

_FORMATS = "table_name string, column_name string, shape string, n_records bigint, n_candidates bigint"
_VIOLATIONS = "table_name string, column_name string, value string, shape string, n_records bigint"
_LONG = 200


def shape_of(text: Column) -> Column:
    """The text with runs of letters (and their marks) as A and runs of digits as 9."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}[\p{L}\p{M}]*", "A"), r"\p{Nd}+", "9")


def _shape_key(text: Column) -> Column:
    """The shape, or a digest of a long one. No shape has the mixed digits of a digest."""
    shape = shape_of(text)
    return F.when(F.length(shape) > _LONG, F.concat(F.lit("#"), F.sha2(shape, 256))).otherwise(shape)


def learn_formats(df: DataFrame, table_name: str, min_pct: int = 3, max_formats: int = 5,
                  min_covered_pct: int = 80) -> DataFrame:
    """``table_name, column_name, shape, n_records, n_candidates`` of each format.

    Values other than null and '' are candidates. Formats are the shapes of at least
    ``min_pct`` percent of them. Columns with more than ``max_formats``, or whose
    formats cover less than ``min_covered_pct`` percent, are free text and have none.
    Formats of over 200 characters are listed by digest.
    """
    names = [f.name for f in df.schema.fields if is_text(f.dataType)]
    if not names:
        return literal_frame(df.sparkSession, [], _FORMATS)
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), qcol(name).cast("string").alias("value"))
                        for name in names])
    shapes = (df.select(F.inline(entries)).where("value <> ''")
              .groupBy("column_name", _shape_key(F.col("value")).alias("shape")).agg(F.count(F.lit(1)).alias("n_records")))
    totals = shapes.groupBy("column_name").agg(F.sum("n_records").alias("n_candidates"))
    common = shapes.join(totals, "column_name").where(F.col("n_records") * 100 >= F.col("n_candidates") * min_pct)
    # At least min_pct percent each, so a column has few common shapes.
    regular = common.groupBy("column_name").agg(
        F.collect_list(F.struct("shape", "n_records")).alias("formats"), F.sum("n_records").alias("covered"),
        F.first("n_candidates").alias("n_candidates")).where(
        (F.size("formats") <= max_formats) & (F.col("covered") * 100 >= F.col("n_candidates") * min_covered_pct))
    return regular.select(F.lit(table_name).alias("table_name"), "column_name", "n_candidates", F.inline("formats")).select(
        "table_name", "column_name", "shape", "n_records", "n_candidates")


def format_violations(tables: dict[str, DataFrame], formats: DataFrame) -> DataFrame:
    """The distinct values that follow no format of their column, with their rows."""
    known: dict[tuple[str, str], list[str]] = {}
    for r in formats.select("table_name", "column_name", "shape").collect():  # at most a few for each column
        known.setdefault((r.table_name, r.column_name), []).append(r.shape)
    parts = []
    for name, df in tables.items():
        own = {column: shapes for (table, column), shapes in known.items() if table == name}
        if own:
            broken = [F.when((text != "") & ~_shape_key(text).isin(shapes), F.struct(
                F.lit(column).alias("column_name"), text.alias("value")))
                for column, shapes in own.items() for text in [qcol(column).cast("string")]]
            parts.append(df.select(F.inline(F.array_compact(F.array(*broken)))).groupBy("column_name", "value").agg(
                F.count(F.lit(1)).alias("n_records")).select(
                F.lit(name).alias("table_name"), "column_name", "value", shape_of(F.col("value")).alias("shape"), "n_records"))
    if not parts:
        return literal_frame(formats.sparkSession, [], _VIOLATIONS)
    return reduce(DataFrame.unionByName, parts)
