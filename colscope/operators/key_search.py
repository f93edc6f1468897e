"""Keys that no single column and no name gives away: sets of columns that identify
rows, and columns whose values come from another table.

Both work on hashes of 128 bits instead of the values, so long texts are read once
and never shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.columns import groupable, is_temporal, is_text, qcol
from colscope.operators.common import literal_frame
from colscope.operators.profile import lookup

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_KEYS = "table_name string, key_columns array<string>, n_columns int"
_LINKS = ("table_name string, column_name string, target_table string, target_column string, "
          "included_pct double, used_pct double")
_ENTRIES = "array<struct<j:int,x:bigint,y:bigint>>"
#: Column sets that are tried in one pass.
BATCH = 60
#: About so many rows are in the first part of a table on which sets are tried.
FIRST_PART = 50_000


def _marked(*values: Column) -> list[Column]:
    """Hashing skips nulls, so these are marked."""
    return [*values, *[v.isNull() for v in values]]


def _hashes(*values: Column) -> Column:
    """Two independent hashes."""
    marked = _marked(*values)
    return F.struct(F.xxhash64(*marked).alias("a"), F.xxhash64(F.lit(1), *marked).alias("b"))


def composite_keys(df: DataFrame, table_name: str, store: str, max_columns: int = 3) -> DataFrame:
    """All smallest sets of up to ``max_columns`` columns that identify the rows.

    Rows equal in every column count once. Whole-number, text, boolean, date and time
    columns without nulls can belong to a key. Hashes of the rows are stored at ``store``.

    Sets grow by one column at a time. A set is passed over if it holds a smaller key,
    or if its columns have too few distinct values. Two different rows that agree in a
    set are enough to rule it out, and most sets have many such rows. So sets are first tried on a
    small part of the values of their most varied column, then on larger parts, and only
    those that pass are tried on all rows.
    """
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (*_WHOLE, T.BooleanType))
              or is_text(f.dataType) or is_temporal(f.dataType)]
    row = F.xxhash64(*_marked(*[groupable(qcol(f.name), f.dataType) for f in df.schema.fields]))
    values = [value for i, f in enumerate(fields) for value in _compact(f, i)]
    df.select(row.alias("row"), *values).write.parquet(store)
    rows = spark.read.parquet(store)
    sketch = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, 12))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), sketch("row").alias("rows"), *[
        f(f"a{i}").alias(f"{name}{i}") for i in range(len(fields)) for name, f in (("n", F.count), ("d", sketch))]).first()
    distinct = {i: counts[f"d{i}"] for i in range(len(fields)) if counts["n"] and counts[f"n{i}"] == counts["n"]}
    keys: list[tuple[int, ...]] = []
    for size in range(1, max_columns + 1):
        # A fifth is more than ten times the error of the sketches.
        sets = [s for s in combinations(distinct, size) if not any(set(k) <= set(s) for k in keys)
                and prod(distinct[i] for i in s) >= 0.8 * counts["rows"]]
        part = counts["n"] // FIRST_PART
        while sets and part > 4:
            sets = _identifying(rows, sets, distinct, part)
            part //= 16
        keys += _identifying(rows, sets, distinct)
    found = [(table_name, [fields[i].name for i in key], len(key)) for key in sorted(keys, key=lambda k: (len(k), k))]
    return spark.createDataFrame(found, _KEYS) if found else literal_frame(spark, [], _KEYS)


def _compact(field: T.StructField, i: int) -> list[Column]:
    """The i-th column as numbers: whole numbers, dates and times as ``a``, others as
    the hashes ``a`` and ``b``."""
    c = qcol(field.name)
    if isinstance(field.dataType, (*_WHOLE, T.BooleanType)):
        return [c.cast("long").alias(f"a{i}")]
    if isinstance(field.dataType, T.DateType):
        return [F.unix_date(c).alias(f"a{i}")]
    if isinstance(field.dataType, T.TimestampType):
        return [F.unix_micros(c).alias(f"a{i}")]
    return [F.when(c.isNotNull(), F.xxhash64(F.lit(seed), c)).alias(f"{name}{i}") for seed, name in enumerate("ab")]


def _identifying(rows: DataFrame, sets: list[tuple[int, ...]], distinct: dict[int, float], part: int = 1) -> list[tuple[int, ...]]:
    """The column sets in whose values no two different rows agree.

    With ``part``, only one in so many values of each set's most varied column is read.
    Rows that agree in the set are then read all or none.
    """
    kept = []
    for start in range(0, len(sets), BATCH):
        batch = sets[start:start + BATCH]
        by_column: dict[int, list[Column]] = {}
        for j, s in enumerate(batch):
            mix = [F.xxhash64(F.lit(seed), *[F.col(c) for i in s for c in (f"a{i}", f"b{i}") if c in rows.columns]).alias(name)
                   for seed, name in enumerate("xy")]
            by_column.setdefault(max(s, key=distinct.get), []).append(F.struct(F.lit(j).alias("j"), *mix))
        chosen = {i: F.pmod(F.xxhash64(f"a{i}"), F.lit(part)) == 0 for i in by_column}
        entries = F.flatten(F.array(*[F.when(chosen[i], F.array(*structs)).otherwise(F.array().cast(_ENTRIES))
                                      for i, structs in by_column.items()]))
        agreeing = rows.where(reduce(Column.__or__, chosen.values())).select("row", F.inline(entries)).groupBy("j", "x", "y").agg(
            F.min("row").alias("least"), F.max("row").alias("greatest")).where("least <> greatest")
        ruled_out = {r.j for r in agreeing.select("j").distinct().collect()}  # one row for each set at most
        kept += [s for j, s in enumerate(batch) if j not in ruled_out]
    return kept


def foreign_keys_by_value(tables: dict[str, DataFrame], store: str, min_pct: int = 95) -> DataFrame:
    """Columns whose values are, for at least ``min_pct`` percent of their non-null
    rows, values of a nearly unique column of the same kind in another table.

    Whole numbers are compared by value and texts exactly. Returns ``table_name,
    column_name, target_table, target_column``, the share of rows with a value of the target
    (``included_pct``) and the share of the target's values in use (``used_pct``).

    Each value's rows are first counted for each column, and the counts stored at ``store``.
    Each distinct value then names the targets that hold it. Few combinations of targets
    occur, so rows are added up for each of these before they are split by target.
    """
    columns, counts = [], []
    for table, df in tables.items():
        entries = []
        for f in df.schema.fields:
            if isinstance(f.dataType, _WHOLE) or is_text(f.dataType):
                text = is_text(f.dataType)
                value = _hashes(qcol(f.name).cast("string")) if text else F.struct(
                    qcol(f.name).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
                entries.append(F.when(qcol(f.name).isNotNull(), F.struct(
                    F.lit(len(columns)).alias("c"), F.lit(text).alias("text"), value.alias("value"))))
                columns.append((table, f.name))
        if entries:
            counts.append(df.select(F.inline(F.array_compact(F.array(*entries)))).groupBy("c", "text", "value").agg(
                F.count(F.lit(1)).alias("n")))
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.active()
    if not counts:
        return literal_frame(spark, [], _LINKS)
    reduce(DataFrame.unionByName, counts).write.parquet(store)
    values = spark.read.parquet(store)
    sizes = {r.c: (r.rows, r.distinct) for r in values.groupBy("c").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct")).collect()}  # one row for each column
    targets = [c for c, (rows, distinct) in sizes.items() if distinct * 100 >= rows * min_pct]
    if not targets:
        return literal_frame(spark, [], _LINKS)
    holders = values.groupBy("text", "value").agg(F.sort_array(F.collect_list(F.struct("c", "n"))).alias("held"))
    inside = F.filter(F.transform("held", lambda h: h["c"]), lambda c: c.isin(targets))
    summed = (holders.select(inside.alias("targets"), F.inline("held")).groupBy("c", "targets").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("shared"))
        .select("c", F.explode("targets").alias("k"), "n", "shared").groupBy("c", "k").agg(
        F.sum("n").alias("n"), F.sum("shared").alias("shared")))
    # As longs: the sizes of small columns would make integers, which overflow in the comparison below.
    rows = lookup({c: s[0] for c, s in sizes.items()}, F.col("c")).cast("long")
    name = lambda part, c: lookup({i: pair[part] for i, pair in enumerate(columns)}, F.col(c))
    return summed.where((F.col("n") * 100 >= rows * min_pct)).select(
        name(0, "c").alias("table_name"), name(1, "c").alias("column_name"),
        name(0, "k").alias("target_table"), name(1, "k").alias("target_column"),
        (F.col("n") * 100.0 / rows).alias("included_pct"),
        (F.col("shared") * 100.0 / lookup({k: sizes[k][1] for k in targets}, F.col("k"))).alias("used_pct")
    ).where("table_name <> target_table")
