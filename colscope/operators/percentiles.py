"""Percentiles of numeric columns: exact (linear interpolation) and approximate.

Values are a column's non-null, non-NaN values as doubles, copies included;
±Infinity are values. Percentile ``q`` of ``n`` sorted values is linear
interpolation at 0-based position ``(n - 1) q``. Between an infinity and a number
it is that infinity, and between both infinities NaN.

Spark's exact ``percentile`` aggregate merges a map of every distinct value
into one buffer, which does not survive very large columns. The exact method
here never holds more than a bounded bracket of values in one task:

1. count the values of each column;
2. for each order statistic needed, ask ``percentile_approx`` (rank error
   ``1/accuracy``) for a bracket ``[lo, hi]`` a few error widths around it;
3. verify the bracket with exact counts (``count(v < lo) <= r < count(v <= hi)``),
   asking with a larger error width if the check fails and narrowing it with another approximate
   pass restricted to the bracket while it holds more than ``max_bracket``
   values;
4. sort only the bracket's distinct values and read the order statistic off
   the cumulative counts. Small columns start with a small enough bracket.

Only bounds and counts (a few numbers per column) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.columns import is_numeric, qcol
from colscope.operators.common import literal_frame

QUANTILES = (0.25, 0.5, 0.75, 0.95)
PERCENTILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("p25", T.DoubleType()),
    T.StructField("p50", T.DoubleType()),
    T.StructField("p75", T.DoubleType()),
    T.StructField("p95", T.DoubleType()),
])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def _valid(name: str) -> Column:
    v = qcol(name).cast("double")
    return F.when(~F.isnan(v), v)


def approx_percentiles(df: DataFrame, table_name: str, columns: list[str] | None = None,
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error ``1/accuracy``) in one aggregate."""
    cols = numeric_columns(df) if columns is None else list(columns)
    if not cols:
        return literal_frame(df.sparkSession, [], PERCENTILE_SCHEMA)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    wide = df.agg(*[F.percentile_approx(_valid(c), qs, accuracy).alias(f"p{i}")
                    for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"p{i}")[j].alias(f"p{int(q * 100)}")
                          for j, q in enumerate(QUANTILES)]) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries))).select(
        F.lit(table_name).alias("table_name"), "column_name", "p25", "p50", "p75", "p95")


def _positions(n: int, q: float) -> tuple[int, float]:
    p = (n - 1) * q
    k = math.floor(p)
    return k, p - k


def exact_order_statistics(df: DataFrame, columns: list[str], targets: dict[str, set[int]],
                           counts: dict[str, int], accuracy: int = 10000,
                           max_bracket: int = 250_000) -> DataFrame:
    """``(column_name, rank, value)``: the value at each 0-based rank of each column."""
    spark = df.sparkSession
    widths = dict.fromkeys(((c, r) for c in columns for r in targets.get(c, ())), 3.0 / accuracy)
    # state per (column, rank): [lo, hi, below, size]; None bounds are open.
    state = {(c, r): [None, None, 0, counts[c]] for c in columns for r in targets.get(c, ())}
    pending = {t for t, s in state.items() if s[3] > max_bracket}
    while pending:
        items = sorted(pending)
        # Ranks whose current brackets coincide share one sketch.
        groups: dict[tuple, list] = {}
        for c, r in items:
            lo, hi, below, size = state[(c, r)]
            local = r - below
            width = widths[(c, r)]
            phis = (max(0.0, local / size - width), min(1.0, (local + 1) / size + width))
            groups.setdefault((c, lo, hi), []).append(((c, r), phis))
        aggs = []
        for g, ((c, lo, hi), members) in enumerate(groups.items()):
            probs = [p for _, phis in members for p in phis]
            aggs.append(F.percentile_approx(_within(c, lo, hi), F.array(*[F.lit(p) for p in probs]),
                                            accuracy).alias(f"g{g}"))
        approx_row = df.agg(*aggs).first()
        approx = {}
        for g, (_key, members) in enumerate(groups.items()):
            values = approx_row[f"g{g}"]
            for m, (target, _phis) in enumerate(members):
                approx[target] = (values[2 * m], values[2 * m + 1])
        proposals = {}
        for j, (c, r) in enumerate(items):
            lo, hi, below, size = state[(c, r)]
            local = r - below
            new_lo, new_hi = approx[(c, r)]
            if local / size - widths[(c, r)] <= 0:
                new_lo = lo
            if (local + 1) / size + widths[(c, r)] >= 1:
                new_hi = hi
            proposals[(c, r)] = (new_lo, new_hi)
        checks = []
        for j, (c, r) in enumerate(items):
            lo, hi = proposals[(c, r)]
            v = _valid(c)
            checks.append((F.count_if(v < F.lit(lo)) if lo is not None else F.lit(0)).alias(f"b{j}"))
            checks.append((F.count_if(v <= F.lit(hi)) if hi is not None else F.count(v)).alias(f"u{j}"))
        verified = df.agg(*checks).first()
        for j, (c, r) in enumerate(items):
            lo, hi = proposals[(c, r)]
            below, upto = verified[f"b{j}"], verified[f"u{j}"]
            if below <= r < upto:
                shrunk = upto - below < state[(c, r)][3]
                state[(c, r)] = [lo, hi, below, upto - below]
                # Done when small enough, or when ties stop the bracket shrinking.
                if upto - below <= max_bracket or not shrunk:
                    pending.discard((c, r))
            else:  # keep the previous, still valid bracket and ask for a wider one
                widths[(c, r)] *= 4
    # Ranks of a column that share a bracket share one scan of its values.
    brackets: dict[tuple, int] = {}
    lookup = []
    for (c, r), (lo, hi, below, _size) in sorted(state.items()):
        bid = brackets.setdefault((c, lo, hi, below), len(brackets))
        lookup.append((c, r, bid, below))
    if not lookup:
        return literal_frame(spark, [], "column_name string, rank long, value double")
    members = [F.when(_within(c, lo, hi).isNotNull(),
                      F.struct(F.lit(bid).alias("bid"), _valid(c).alias("v")))
               for (c, lo, hi, _below), bid in brackets.items()]
    values = df.select(F.explode(F.array_compact(F.array(*members))).alias("e")) \
        .select("e.bid", "e.v")
    counted = values.groupBy("bid", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("bid").orderBy("v").rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    cum = counted.withColumn("cum", F.sum("n").over(w))
    # One row per wanted rank: bounded by the schema, not the data.
    wanted = literal_frame(spark, lookup, "column_name string, rank long, bid int, below long")
    upto = F.col("below") + F.col("cum")
    return cum.join(F.broadcast(wanted), "bid") \
        .where((upto > F.col("rank")) & (upto - F.col("n") <= F.col("rank"))) \
        .select("column_name", "rank", F.col("v").alias("value"))


def _within(c: str, lo, hi) -> Column:
    v = _valid(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return F.when(cond, v)


def exact_percentiles(df: DataFrame, table_name: str, columns: list[str] | None = None,
                      quantiles=QUANTILES, accuracy: int = 10000,
                      max_bracket: int = 250_000) -> DataFrame:
    """Exact linearly interpolated percentiles of numeric columns.

    ``max_bracket`` bounds the values that one task sorts; it doesn't change the
    result.
    """
    cols = numeric_columns(df) if columns is None else list(columns)
    if not cols:
        return literal_frame(df.sparkSession, [], PERCENTILE_SCHEMA)
    row = df.agg(*[F.count(_valid(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    counts = {c: row[f"n{i}"] for i, c in enumerate(cols)}
    return _percentiles_by_brackets(df, cols, counts, quantiles, accuracy, max_bracket) \
        .coalesce(1).sortWithinPartitions("i") \
        .select(F.lit(table_name).alias("table_name"), "column_name", "p25", "p50", "p75", "p95")


def _percentiles_by_brackets(df: DataFrame, cols: list[str], counts: dict[str, int], quantiles,
                             accuracy: int, max_bracket: int) -> DataFrame:
    """Percentiles from exactly located order statistics, with the column's number ``i``."""
    targets: dict[str, set[int]] = {}
    spec = []
    for i, c in enumerate(cols):
        n, places = counts[c], []
        for q in quantiles:
            if n == 0:
                places += [None, None, 0.0]
                continue
            k, frac = _positions(n, q)
            k2 = k + 1 if (frac > 0 and k + 1 < n) else k
            targets.setdefault(c, set()).update({k, k2})
            places += [k, k2, float(frac)]
        spec.append((i, c, *places))
    # At most two ranks per quantile and column are gathered.
    found = exact_order_statistics(df, cols, targets, counts, accuracy, max_bracket) \
        .groupBy("column_name").agg(
            F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    names = [f"p{int(q * 100)}" for q in quantiles]
    wanted = literal_frame(df.sparkSession, spec, "i int, column_name string, " + ", ".join(
        f"{p}_low long, {p}_high long, {p}_part double" for p in names))
    values = [_interpolated(F.col("at")[F.col(f"{p}_low")], F.col("at")[F.col(f"{p}_high")],
                            F.col(f"{p}_part")).alias(p) for p in names]
    return wanted.join(F.broadcast(found), "column_name", "left").select("i", "column_name", *values)


def _interpolated(low: Column, high: Column, part: Column) -> Column:
    return F.when((part == 0) | (low == high), low) \
        .when(F.abs(low) + F.abs(high) == float("inf"), low + high) \
        .otherwise(low + (high - low) * part)
