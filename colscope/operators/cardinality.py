"""Cardinality measures derived from a profile, and key inference."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.rates import pct
from colscope.operators.checks import distinct_keys, value_counts
from colscope.operators.common import literal_frame
from colscope.schemas import PCT

TEXT_TYPES = ("string",)


def with_cardinality(profile: DataFrame) -> DataFrame:
    """Add ``distinct_pct``, ``is_unique``, ``empty_string_pct`` and ``is_key``.

    ``distinct_pct`` is over all rows; a column is unique when it has a
    non-null value and none repeats (NULLs do not break uniqueness);
    ``empty_string_pct`` is over non-null values (0.00 for non-text columns,
    NULL when there are none); a key has rows, no NULLs and no repeats.
    """
    rows, nulls = F.col("row_count"), F.col("null_count")
    non_null = rows - nulls
    text = F.col("data_type").isin(*TEXT_TYPES) | F.col("data_type").startswith("varchar") \
        | F.col("data_type").startswith("char")
    return profile.withColumns({
        "distinct_pct": pct(F.col("distinct_count"), rows).cast(PCT),
        "is_unique": (F.col("distinct_count") > 0) & (F.col("distinct_count") == non_null),
        "empty_string_pct": F.when(non_null > 0, F.when(
            text, pct(F.col("empty_string_count"), non_null)).otherwise(F.lit(0))).cast(PCT),
        "is_key": (rows > 0) & (nulls == 0) & (F.col("distinct_count") == rows),
    })


_PREFIX = re.compile(r"^[A-Za-z]{1,2}_(.+)$")


def _strip(name: str) -> str | None:
    m = _PREFIX.match(name)
    return m.group(1) if m else None


def _refers_to(column: str) -> list[tuple[str, str]]:
    """What a column may refer to by its name: ``<x>_id`` to the ``id`` of table
    ``<x>`` or ``<x>s``, and ``o_custkey`` to any ``c_custkey``, whose names are
    equal without their prefix of one or two letters."""
    found = [("id of", column[:-3]), ("id of", column[:-3] + "s")] if column[:-3] and column.endswith("_id") else []
    return found + ([("column", _strip(column))] if _strip(column) else [])


def _referred_as(table: str, column: str) -> list[tuple[str, str]]:
    found = [("id of", table)] if column == "id" else []
    return found + ([("column", _strip(column))] if _strip(column) else [])


def declared_keys(spark: SparkSession, keys: Iterable[tuple[str, str, str, str]]) -> DataFrame:
    """Foreign keys known beforehand, as ``(table, column, target table, target
    column)``, in the shape that ``infer_keys`` returns."""
    return literal_frame(spark, [(t, c, False, True, u, k) for t, c, u, k in keys],
                         "table_name string, column_name string, is_primary_key boolean, "
                         "is_foreign_key boolean, fk_target_table string, fk_target_column string")


def _comparable(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return True
    return a.simpleString() == b.simpleString()


def infer_keys(tables: dict[str, DataFrame], profile: DataFrame, min_share: float = 0.95,
               declared: DataFrame | None = None) -> DataFrame:
    """Primary and foreign keys of a set of tables.

    ``profile`` is the profile of the same tables (one row per column). A
    foreign key needs a name match, a nearly unique target (distinct values at
    least ``min_share`` of its non-null rows) and at least ``min_share`` of the
    column's non-null rows found among the target's values. The best target
    has the higher share, then the smaller table name. ``declared`` keys
    (``table_name, column_name, fk_target_table, fk_target_column``) win.
    """
    spark = profile.sparkSession
    # Column statistics are metadata (one row per column): read once, they rule
    # out targets that are not nearly unique before any inclusion join runs,
    # and later joins use them as a literal frame instead of re-profiling.
    rows = with_cardinality(profile).select(
        "table_name", "column_name", "is_key", "distinct_count",
        (F.col("row_count") - F.col("null_count")).alias("non_null")).collect()
    stats = {(r.table_name, r.column_name): (r.non_null, r.distinct_count) for r in rows}
    card = literal_frame(spark, [(r.table_name, r.column_name, bool(r.is_key), r.distinct_count,
                                  r.non_null) for r in rows],
                         "table_name string, column_name string, is_key boolean, "
                         "distinct_count long, non_null long")

    def nearly_unique(table, column):
        non_null, distinct = stats.get((table, column), (0, 0))
        return bool(non_null) and distinct >= min_share * non_null

    # Looked up by name, so the work grows with the columns, not with their pairs.
    targets = defaultdict(set)
    for u, udf in tables.items():
        for g in udf.schema.fields:
            if nearly_unique(u, g.name):
                for name in _referred_as(u, g.name):
                    targets[name].add((u, g.name))
    candidates = []
    for t, tdf in tables.items():
        for f in tdf.schema.fields:
            if stats.get((t, f.name), (0, 0))[0]:
                named = set().union(*[targets.get(name, ()) for name in _refers_to(f.name)])
                candidates += [(t, f.name, u, k) for u, k in sorted(named) if u != t
                               and _comparable(f.dataType, tables[u].schema[k].dataType)]
    shares = []
    for t, c, u, k in candidates:
        counts = value_counts(tables[t], c)
        keys = distinct_keys(tables[u], k)
        found = counts.join(keys, "value", "left_semi").agg(F.sum("n").alias("found"))
        shares.append(found.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.lit(u).alias("fk_target_table"),
                                   F.lit(k).alias("fk_target_column"),
                                   F.coalesce("found", F.lit(0)).alias("found")))
    base = card.select("table_name", "column_name", F.col("is_key").alias("is_primary_key"))
    if shares:
        cand = reduce(DataFrame.unionByName, shares)
        src = card.select("table_name", "column_name", "non_null")
        tgt = card.select(F.col("table_name").alias("fk_target_table"),
                          F.col("column_name").alias("fk_target_column"),
                          F.col("distinct_count").alias("t_distinct"),
                          F.col("non_null").alias("t_non_null"))
        share = F.lit(min_share).cast("decimal(10,4)")
        ok = cand.join(src, ["table_name", "column_name"]).join(
            tgt, ["fk_target_table", "fk_target_column"]) \
            .where((F.col("t_non_null") > 0) & (F.col("non_null") > 0)
                   & (F.col("t_distinct") >= share * F.col("t_non_null"))
                   & (F.col("found") >= share * F.col("non_null"))) \
            .withColumn("ratio", F.col("found") / F.col("non_null"))
        best = ok.groupBy("table_name", "column_name").agg(F.min(F.struct(
            (-F.col("ratio")).alias("neg"), "fk_target_table", "fk_target_column")).alias("b")) \
            .select("table_name", "column_name", "b.fk_target_table", "b.fk_target_column")
    else:
        best = literal_frame(spark, [], "table_name string, column_name string, "
                                         "fk_target_table string, fk_target_column string")
    if declared is not None:
        keep = best.join(declared, ["table_name", "column_name"], "left_anti")
        best = keep.unionByName(declared.select("table_name", "column_name",
                                                "fk_target_table", "fk_target_column"))
    return base.join(best, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "is_primary_key",
        F.col("fk_target_table").isNotNull().alias("is_foreign_key"),
        "fk_target_table", "fk_target_column")
