"""The eleven-column profile of a table, and its variants.

For each column of a table the profile holds the row, null, distinct and
empty-string counts, the null rate and, for numeric columns, the range.

Exact distinct counts are the costly part. Several ``count(DISTINCT)`` in one
aggregate make Spark copy every row once per column, and one aggregate per
column means one scan and one shuffle per column. Instead the table is read
once: every value is turned into a canonical text key (equal exactly when
Spark's grouping says the values are equal) and the row is unpivoted into
``(column, key)`` entries. They are counted within even parts of the rows and
then summed over all parts, so a value carried by a third of the rows costs one
entry per part, and no task holds more values as the table grows. A last, tiny
aggregate per column turns those counts into metrics. Nested columns (arrays,
maps, structs) keep their own typed grouping so that their equality is Spark's.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.columns import groupable, is_nested, is_numeric, is_text, qcol
from colscope.functions.rates import pct
from colscope.functions.text import value_text
from colscope.functions.times import ts_literal, utc_text
from colscope.operators.common import literal_frame, with_scalars
from colscope.schemas import PCT, PROFILE_SCHEMA


LONG_TEXT = 64
COLUMN_BATCH = 64
VALUES_PER_PART = 1_000_000


def empty_profile(spark: SparkSession) -> DataFrame:
    return literal_frame(spark, [], PROFILE_SCHEMA)


KEY_TYPE = "struct<l:bigint,d:double,s:string>"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def value_key(field: T.StructField) -> Column:
    """A typed key that is equal exactly when two values of the column group together.

    The key is a ``struct<l bigint, d double, s string>`` with one field set:
    integers, booleans, dates (days) and timestamps (microseconds since the
    epoch) as ``l``; floats and doubles as ``d``, which Spark's grouping
    already normalises (every NaN is one value, -0.0 is 0.0); everything else
    as text in ``s``. Text longer than 64 characters is keyed by its SHA-256
    digest after a '#', so long values never cross a shuffle whole; such a
    key is 65 characters long and cannot equal a raw key. NULL values have a
    NULL key.
    """
    c, dtype = qcol(field.name), field.dataType
    none_l, none_d, none_s = (F.lit(None).cast("bigint"), F.lit(None).cast("double"),
                              F.lit(None).cast("string"))
    if isinstance(dtype, _INTEGRAL):
        parts = (c.cast("bigint"), none_d, none_s)
    elif isinstance(dtype, T.DateType):
        parts = (F.unix_date(c).cast("bigint"), none_d, none_s)
    elif isinstance(dtype, T.TimestampType):
        parts = (F.unix_micros(c), none_d, none_s)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        parts = (none_l, c.cast("double"), none_s)
    elif is_text(dtype):
        text = F.when(F.length(c) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(c, 256))) \
            .otherwise(c.cast("string"))
        parts = (none_l, none_d, text)
    elif isinstance(dtype, T.BinaryType):
        parts = (none_l, none_d, F.base64(c))
    elif is_nested(dtype):
        parts = (none_l, none_d, F.to_json(groupable(c, dtype)))
    else:
        parts = (none_l, none_d, c.cast("string"))
    key = F.struct(parts[0].alias("l"), parts[1].alias("d"), parts[2].alias("s"))
    return F.when(c.isNotNull(), key)


def sketch_key(field: T.StructField) -> Column:
    """Input for a distinct-count sketch: a long where the value is integral,
    else text (prefixed, since sketches skip empty strings)."""
    c, dtype = qcol(field.name), field.dataType
    if isinstance(dtype, _INTEGRAL):
        return c.cast("bigint")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("bigint")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = c.cast("double")
        text = F.when(F.isnan(d), F.lit("NaN")).when(d == 0, F.lit("0.0")) \
            .otherwise(d.cast("string"))
    elif isinstance(dtype, T.BinaryType):
        text = F.base64(c)
    elif is_nested(dtype):
        text = F.to_json(groupable(c, dtype))
    else:
        text = c.cast("string")
    return F.concat(F.lit("v"), text)


def _number_from_key(fields: list[T.StructField], positions: dict[str, int], k: dict[str, Column]) -> Column:
    """The value as a double, for numeric columns; decimals are keyed by their text."""
    numeric = [positions[f.name] for f in fields if is_numeric(f.dataType)]
    number = F.coalesce(k["d"], k["l"].cast("double"), k["s"].try_cast("double"))
    return F.when(F.col("col").isin(numeric), number) if numeric else F.lit(None).cast("double")


def even_parts(df: DataFrame, columns: int = 1) -> int:
    """How many parts to deal the rows of ``df`` into to count the values of ``columns`` columns.

    A task keeps every distinct value of its part in memory, so the number of
    parts grows with the number of values. Smaller tables are still dealt to
    all cores.
    """
    values = df.count() * columns
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-values // VALUES_PER_PART), min(cores, 10 * values // VALUES_PER_PART))


def key_from_parts(l: Column, d: Column, s: Column) -> Column:
    """The typed key (see ``value_key``) whose fields were grouped without their struct, which saves memory."""
    key = F.struct(l.alias("l"), d.alias("d"), s.alias("s"))
    return F.when(l.isNotNull() | d.isNotNull() | s.isNotNull(), key)


def long_value_counts(df: DataFrame, keys: tuple[str, ...] = (),
                      with_text: bool = False) -> DataFrame:
    """``(keys..., col, key, n, num[, text])``: rows per distinct value of every column.

    ``col`` is the column's position, ``key`` its typed grouping key (see
    ``value_key``; NULL for NULL values) and ``num`` the value as a double for
    numeric columns. With ``with_text`` the display text of the value is added
    as ``text``.
    """
    fields = [f for f in df.schema.fields if f.name not in keys]
    positions = {f.name: i for i, f in enumerate(df.schema.fields)}
    key_cols = [qcol(k) for k in keys]
    # The display text is a function of the value, so it joins the grouping
    # key: as an aggregate (max) a string buffer would force a sort-based
    # aggregation instead of the hash aggregation.
    text_key = ["text"] if with_text else []
    parts = []
    scalar = [f for f in fields if not is_nested(f.dataType)]
    # Very wide tables are unpivoted in column batches: each batch reads only
    # its own columns, and generated code stays within method size limits.
    for start in range(0, len(scalar), COLUMN_BATCH):
        batch = scalar[start:start + COLUMN_BATCH]
        values, entries = [], []
        for f in batch:
            name = f"__value_{positions[f.name]}"
            members = [F.lit(positions[f.name]).alias("col"), F.col(name).alias("key")]
            values.append(value_key(f).alias(name))
            if with_text:
                # Only long strings need their raw value, as they are keyed by digest.
                raw = F.when(F.length(qcol(f.name)) > LONG_TEXT, qcol(f.name)) if is_text(f.dataType) else F.lit(None)
                values.append(raw.cast("string").alias(name + "_text"))
                members.append(F.col(name + "_text").alias("text"))
            entries.append(F.struct(*members))
        # The values are counted within even parts of the rows first, so that a frequent value
        # leaves each part once, and then in parts that hold all entries of their values.
        n_parts = even_parts(df, len(batch))
        part = F.pmod(F.xxhash64(*values), F.lit(n_parts)).cast("int")
        dealt = df.select(*key_cols, *values, part.alias("__part")).repartitionById(n_parts, "__part")
        # Numbers are read off the key afterwards.
        k = {field: F.col(f"__{field}") for field in "lds"}
        value = [*key_cols, F.col("col"), *k.values(), *map(F.col, text_key)]
        grouped = (dealt.select("__part", *key_cols, F.inline(F.array(*entries)))
                   .select("__part", *key_cols, "col", *text_key,
                           *[F.col(f"key.{field}").alias(f"__{field}") for field in k])
                   .groupBy("__part", *value).agg(F.count(F.lit(1)).alias("n"))
                   .repartition(n_parts, *value).groupBy(*value).agg(F.sum("n").alias("n"))
                   .select(*key_cols, "col", key_from_parts(**k).alias("key"), *text_key, "n",
                           _number_from_key(batch, positions, k).alias("num")))
        if with_text:
            grouped = grouped.withColumn("text", F.coalesce(
                F.col("text"), _text_from_key(batch, positions)))
        parts.append(grouped)
    for f in fields:
        if is_nested(f.dataType):
            typed = df.select(*key_cols, groupable(qcol(f.name), f.dataType).alias("v")) \
                .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("n"))
            key = F.when(F.col("v").isNotNull(), F.struct(
                F.lit(None).cast("bigint").alias("l"), F.lit(None).cast("double").alias("d"),
                F.to_json(F.col("v")).alias("s")))
            cols = [*keys, F.lit(positions[f.name]).alias("col"), key.alias("key"), "n",
                    F.lit(None).cast("double").alias("num")]
            if with_text:
                cols.append(F.to_json(F.col("v")).alias("text"))
            parts.append(typed.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def _text_from_key(fields: list[T.StructField], positions: dict[str, int]) -> Column:
    """Display text of a value, but for long strings, rebuilt from its grouping key, so it
    is computed once per distinct value (see ``functions.text.value_text``)."""
    k = F.col("key")
    text = F.lit(None).cast("string")
    for f in fields:
        dtype = f.dataType
        if isinstance(dtype, T.BooleanType):
            expr = F.when(k["l"] == 1, F.lit("true")).otherwise(F.lit("false"))
        elif isinstance(dtype, _INTEGRAL):
            expr = k["l"].cast("string")
        elif isinstance(dtype, T.DateType):
            expr = F.date_from_unix_date(k["l"].cast("int")).cast("string")
        elif isinstance(dtype, T.TimestampType):
            expr = utc_text(F.timestamp_micros(k["l"]))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            expr = value_text(k["d"], T.DoubleType())
        elif isinstance(dtype, T.BinaryType):
            expr = F.hex(F.unbase64(k["s"]))
        else:
            expr = k["s"]
        text = F.when(F.col("col") == positions[f.name], expr).otherwise(text)
    return F.when(k.isNotNull(), text)


def column_catalog(spark: SparkSession, schema: T.StructType,
                   skip: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: position, name, type name and type class flags."""
    rows = [(i, f.name, f.dataType.simpleString(), is_text(f.dataType), is_numeric(f.dataType))
            for i, f in enumerate(schema.fields) if f.name not in skip]
    return literal_frame(
        spark, rows, "col int, column_name string, data_type string, is_text boolean, "
              "is_numeric boolean")


def lookup(values: dict[int, object], col: Column) -> Column:
    """``values[col]`` as an expression over a literal map (no join)."""
    return F.element_at(F.create_map(*[x for k, v in values.items()
                                       for x in (F.lit(k), F.lit(v))]), col)


def metrics_from_counts(counts: DataFrame, schema: T.StructType,
                        keys: tuple[str, ...] = (), skip: tuple[str, ...] = (),
                        pad: bool = False) -> DataFrame:
    """Per-column metrics from long value counts, with names and types attached.

    Names, types and type classes come from the schema through literal map
    lookups, so no join is needed. With ``pad`` every column gets a zero-count
    entry first, so columns of an empty table still get a row.
    """
    spark = counts.sparkSession
    fields = [(i, f) for i, f in enumerate(schema.fields) if f.name not in skip]
    if pad:
        zero = literal_frame(spark, [(i,) for i, _ in fields], "col int").select(
            "col", F.lit(None).cast(KEY_TYPE).alias("key"), F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("double").alias("num"))
        counts = counts.select("col", "key", "n", "num").unionByName(zero)
    k = F.col("key")
    per_col = counts.groupBy(*keys, "col").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(k).alias("distinct_count"),
        F.min("num").alias("min_value"), F.max("num").alias("max_value"),
        F.coalesce(F.sum(F.when(k["s"] == "", F.col("n"))), F.lit(0)).alias("empties"))
    c = F.col("col")
    numeric = c.isin([i for i, f in fields if is_numeric(f.dataType)] or [-1])
    text = c.isin([i for i, f in fields if is_text(f.dataType)] or [-1])
    return per_col.select(
        *keys, "col",
        lookup({i: f.name for i, f in fields}, c).alias("column_name"),
        lookup({i: f.dataType.simpleString() for i, f in fields}, c).alias("data_type"),
        F.col("row_count").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
        pct(F.col("null_count"), F.col("row_count")).cast(PCT).alias("null_pct"),
        F.col("distinct_count").cast("long").alias("distinct_count"),
        F.when(numeric, F.col("min_value")).alias("min_value"),
        F.when(numeric, F.col("max_value")).alias("max_value"),
        F.when(text, F.col("empties")).otherwise(F.lit(0)).cast("long").alias("empty_string_count"),
        text.alias("is_text"))


def profile_table(df: DataFrame, table_name: str,
                  profiled_at: dt.datetime | str) -> DataFrame:
    """Exact profile of every column of ``df``, one row per column in schema order."""
    spark = df.sparkSession
    if not df.schema.fields:
        return empty_profile(spark)
    metrics = metrics_from_counts(long_value_counts(df), df.schema, pad=True)
    return in_schema_order(metrics).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        "null_pct",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "min_value", "max_value",
        F.coalesce("empty_string_count", F.lit(0)).cast("long").alias("empty_string_count"),
        ts_literal(profiled_at).alias("profiled_at"))


def in_schema_order(metrics: DataFrame) -> DataFrame:
    """One row per column in schema order: so few rows that one partition
    sorts them.

    The rows are shuffled into it. With ``coalesce`` one task would sum up all
    parts itself, and hold memory for each of them until it ends.
    """
    return metrics.repartition(1).sortWithinPartitions("col")


def profile_table_approx(df: DataFrame, table_name: str, profiled_at: dt.datetime | str,
                         lg_config_k: int = 14) -> DataFrame:
    """Profile with HyperLogLog distinct counts, in a single aggregate.

    Every metric of every column comes from one scan and one aggregation with
    map-side partial results (per-task sketches are merged), so no value-level
    shuffle happens at all. Only the distinct counts are estimates: sketches
    of ``2**lg_config_k`` buckets over the canonical value keys, about 0.8%
    standard error at the default and exact for small counts.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    if not fields:
        return empty_profile(spark)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(fields):
        c = groupable(qcol(field.name), field.dataType)
        aggs.append(F.count(c).alias(f"nn{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(field), lg_config_k))
                    .alias(f"dc{i}"))
        if is_numeric(field.dataType):
            aggs.append(F.min(c.cast("double")).alias(f"mn{i}"))
            aggs.append(F.max(c.cast("double")).alias(f"mx{i}"))
        if is_text(field.dataType):
            aggs.append(F.count_if(c == "").alias(f"es{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, field in enumerate(fields):
        numeric = is_numeric(field.dataType)
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"),
            (F.col("rows") - F.col(f"nn{i}")).alias("null_count"),
            F.col(f"dc{i}").alias("distinct_count"),
            (F.col(f"mn{i}") if numeric else F.lit(None).cast("double")).alias("min_value"),
            (F.col(f"mx{i}") if numeric else F.lit(None).cast("double")).alias("max_value"),
            (F.col(f"es{i}") if is_text(field.dataType) else F.lit(0).cast("long"))
            .alias("empty_string_count"),
        ))
    rows = wide.select(F.inline(F.array(*entries)))
    return rows.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
        pct(F.col("null_count"), F.col("row_count")).cast(PCT).alias("null_pct"),
        F.col("distinct_count").cast("long").alias("distinct_count"),
        "min_value", "max_value",
        F.col("empty_string_count").cast("long").alias("empty_string_count"),
        ts_literal(profiled_at).alias("profiled_at"))


def profile_by_key(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Profile every column separately within each value of ``key``.

    Returns ``key_name, column_name`` and the metric columns: the per-group
    series that a daily profile needs. NULL keys form one group.
    """
    # A name of its own, so that the table may have a column called ``key_name``.
    group = "__profile_key"
    keyed = df.select(key.alias(group), *[qcol(c) for c in df.columns])
    metrics = metrics_from_counts(long_value_counts(keyed, keys=(group,)), keyed.schema,
                                  keys=(group,), skip=(group,))
    return metrics.select(F.col(group).alias(key_name), "column_name", "row_count", "null_count", "null_pct",
                          "distinct_count", "min_value", "max_value", "empty_string_count")


def profile_sampled(df: DataFrame, table_name: str, fraction: float = 0.1,
                    seed: int = 17) -> DataFrame:
    """Quick profile from a Bernoulli sample, keeping the exact table size.

    Rates, distinct counts and ranges come from the sample; ``row_count`` is
    the exact size, counted by the same scan that draws the sample. No
    uniqueness is claimed: a sample cannot prove that a value never repeats.
    """
    spark = df.sparkSession
    if not df.schema.fields:
        return literal_frame(spark, [], _SAMPLED_SCHEMA)
    marked = df.withColumn("__kept", F.rand(seed) < F.lit(fraction))
    rows = marked.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_if(F.col("__kept")).alias("sample_rows"))
    sample = marked.where(F.col("__kept")).drop("__kept")
    full = metrics_from_counts(long_value_counts(sample), df.schema, pad=True)
    non_null = F.col("m_rows") - F.col("m_nulls")
    per_column = full.select(
        "col", "column_name", "data_type", "is_text",
        F.coalesce("row_count", F.lit(0)).alias("m_rows"),
        F.coalesce("null_count", F.lit(0)).alias("m_nulls"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        "min_value", "max_value",
        F.coalesce("empty_string_count", F.lit(0)).alias("m_empty"))
    out = with_scalars(per_column, rows)
    return in_schema_order(out).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("sample_rows").cast("long").alias("sample_rows"),
        F.lit(float(fraction)).alias("sample_fraction"),
        pct(F.col("m_nulls"), F.col("m_rows")).cast(PCT).alias("null_pct"),
        F.col("distinct_count").cast("long"), "min_value", "max_value",
        F.when(F.col("is_text"), pct(F.col("m_empty"), non_null))
        .otherwise(F.when(non_null > 0, F.lit(0))).cast(PCT).alias("empty_string_pct"))


_SAMPLED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("sample_rows", T.LongType()),
    T.StructField("sample_fraction", T.DoubleType()),
    T.StructField("null_pct", PCT),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("empty_string_pct", PCT),
])
