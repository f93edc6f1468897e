"""Balanced shards from a k-d tree over document metadata.

The corpus is cut in two at a weighted median, again and again, each part along
the metadata dimension in which it is widest, until every leaf is one shard.
Medians come from weight histograms: one pass finds the step of the scale in
which the median lies, a second one the place within that step. Only
histograms are shuffled, so no task gathers a part, however large.

Documents with equal values stand together by a hash of their text, and equal
texts only apart by a hash of their id. Equal texts thus share a shard unless
a median falls within a group that is too large to be moved to one side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.llm.words import checkpointed

#: A place on a dimension: the value's step on a linear scale, then bits of the
#: text's hash, then bits of the id's hash.
STEP_BITS, TEXT_BITS, ID_BITS = 10, 24, 12
_COARSE = STEP_BITS + 6
_FINE = STEP_BITS + TEXT_BITS + ID_BITS - _COARSE
#: A group of equal texts is cut only if that brings the sizes closer to their
#: goal by more than this share of a shard and one of its texts.
SLACK = 0.01
#: Rows of a shard are numbered in this many independent runs.
RUNS = 64


def _places(dimensions: list[str], ranges: dict) -> list[Column]:
    """The place of a row on each dimension, as one whole number each."""
    places = []
    for name in dimensions:
        low, high = ranges[name]
        scale = (1 << STEP_BITS) / (high - low) if low is not None and high > low else 0.0
        step = F.least(F.lit((1 << STEP_BITS) - 1), F.floor((F.coalesce(F.col(name), F.lit(low or 0.0))
                                                         - float(low or 0.0)) * scale))
        place = (F.shiftleft(step.cast("long"), TEXT_BITS + ID_BITS)
                 + F.shiftleft(F.shiftrightunsigned("text_hash", 64 - TEXT_BITS), ID_BITS)
                 + F.shiftrightunsigned("id_hash", 64 - ID_BITS))
        places.append(place)
    return places


def _widest(parts: DataFrame, dimensions: list[str]) -> DataFrame:
    """Per part that is still to be cut, the dimension that it spans most of."""
    step = lambda i: F.shiftright(F.col("places")[i], TEXT_BITS + ID_BITS)
    spread = [F.struct((F.max(step(i)) - F.min(step(i))).alias("width"), F.lit(-i).alias("first"))
              for i in range(len(dimensions))]
    return (parts.groupBy("part", "leaves")
            .agg(F.sum("size").alias("total"), (-F.greatest(*spread, F.struct(
                F.lit(-1).cast("long").alias("width"), F.lit(0).alias("first")))["first"]).alias("axis")))


def _medians(parts: DataFrame, axes: DataFrame) -> DataFrame:
    """The place at which each part is cut, by ``part``.

    A part of k leaves gives the weight of k div 2 leaves to its lower side.
    """
    rows = (parts.join(F.broadcast(axes.select("part", "axis")), "part")
            .select("part", F.get("places", F.col("axis")).alias("place"), "size"))
    goals = axes.select("part", (F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves"))
                        .alias("goal"), (F.col("total") / F.col("leaves") * SLACK).alias("slack"))
    order = Window.partitionBy("part").orderBy("bin")
    upto = F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, 0))
    coarse = (rows.groupBy("part", F.shiftright("place", _FINE).alias("bin"))
              .agg(F.sum("size").alias("weight")).withColumn("upto", upto)
              .join(goals, "part")
              .where((F.col("upto") >= F.col("goal")) & (F.col("upto") - F.col("weight") < F.col("goal")))
              .select("part", "bin", "slack",
                      (F.col("goal") - F.col("upto") + F.col("weight")).alias("left")))
    fine = (rows.join(F.broadcast(coarse), "part").where(F.shiftright("place", _FINE) == F.col("bin"))
            .groupBy("part", "left", "slack", "place")
            .agg(F.sum("size").alias("weight"), F.max("size").alias("one")))
    text = F.shiftright("place", ID_BITS)
    by_place = Window.partitionBy("part").orderBy("place")
    of_text = Window.partitionBy("part", text)
    placed = (fine.withColumn("before", F.sum("weight").over(by_place) - F.col("weight"))
              .withColumn("start", F.min("before").over(of_text)))
    # Cutting before a place costs the distance from the goal; cutting within a
    # group of equal texts is only worth it beyond the slack.
    ends = placed.select("part", "left", "slack", "before", "place",
                         F.when(F.col("before") > F.col("start"), F.col("slack") + F.col("one"))
                         .otherwise(0).alias("extra")).union(
        placed.groupBy("part", "left", "slack").agg(
            F.sum("weight"), F.max("place") + 1, F.lit(0)))
    cost = F.abs(F.col("before") - F.col("left")) + F.col("extra")
    return ends.groupBy("part").agg(F.min_by("place", F.struct(cost, "place")).alias("cut"))


def _measured(docs: DataFrame, dimensions: Mapping[str, Column], *others: Column) -> DataFrame:
    """What places a document: its size, hashes and dimensions, beside ``others``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.lit(1), F.col("doc_id")).alias("id_hash"),
        *[c.cast("double").alias(f"dim_{n}") for n, c in dimensions.items()], *others)


def _whole(measured: DataFrame, ranges: dict, shards: int) -> DataFrame:
    """All documents as one part, which is still to be cut into ``shards`` leaves."""
    return measured.withColumn("places", F.array(*_places(list(ranges), ranges))).withColumn(
        "part", F.lit(0)).withColumn("leaves", F.lit(shards)).drop("text_hash", *ranges)


def _divided(parts: DataFrame, cuts: DataFrame) -> DataFrame:
    """The parts after the ``cuts`` of one level. A part is named by its first shard."""
    lower = F.floor(F.col("leaves") / 2).cast("int")
    above = F.get("places", F.col("axis")) >= F.col("cut")
    return parts.join(F.broadcast(cuts), "part", "left").select(
        *[c for c in parts.columns if c not in ("part", "leaves")],
        F.when(above, F.col("part") + lower).otherwise(F.col("part")).alias("part"),
        F.when(F.col("cut").isNull(), F.col("leaves")).when(above, F.col("leaves") - lower)
        .otherwise(lower).alias("leaves"))


def _tree(docs: DataFrame, dimensions: Mapping[str, Column], shards: int | None,
          target_bytes: int | None) -> tuple[DataFrame, list[DataFrame], dict, int]:
    """The documents in their shards (as ``part``), the cuts of each level, the
    range of each dimension, and the number of shards."""
    units = checkpointed(_measured(docs, dimensions))
    columns = [f"dim_{n}" for n in dimensions]
    facts = units.agg(F.sum("size"), *[f(c) for c in columns for f in (F.min, F.max)]).first()
    if shards is None:
        shards = max(1, -(-(facts[0] or 0) // target_bytes))
    ranges = {c: (facts[1 + 2 * i], facts[2 + 2 * i]) for i, c in enumerate(columns)}
    parts, levels, largest = _whole(units, ranges, shards), [], shards
    # The cuts of a level number less than the shards, which bounds what is broadcast.
    while largest > 1:
        # Stored numbers are not folded into the joins on them, which therefore
        # stay joins by key also while all rows form one part.
        parts = checkpointed(parts)
        uncut = parts.where("leaves > 1")
        axes = checkpointed(_widest(uncut, columns))
        levels.append(checkpointed(_medians(uncut, axes).join(axes.select("part", "axis"), "part")))
        parts = _divided(parts, levels[-1])
        largest = -(-largest // 2)
    return parts, levels, ranges, shards


def assign_shards(docs: DataFrame, dimensions: Mapping[str, Column], shards: int | None = None,
                  target_bytes: int | None = None) -> DataFrame:
    """Place every document in one of the shards 0 to n-1 of nearly equal size.

    ``docs`` has ``doc_id, text``; ``dimensions`` are numeric expressions over its
    columns. Either the number of shards is given or the bytes that a shard
    should hold. A document weighs its UTF-8 bytes plus 8.

    Returns ``doc_id, size, text_crc32, shard, slot``; slots number the documents
    of a shard from 0 without gaps. Null texts weigh 8 bytes, null metadata counts
    as the lowest value, and an empty table gives no rows. Rows that are equal are
    placed together; other columns are ignored.
    """
    parts = _tree(docs, dimensions, shards, target_bytes)[0].withColumnRenamed("part", "shard")
    return with_slots(parts, parts).select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_rows(docs: DataFrame, dimensions: Mapping[str, Column], shards: int | None = None,
               target_bytes: int | None = None) -> DataFrame:
    """The rows of ``docs`` with all their columns, placed as by ``assign_shards``.

    Adds ``size, text_crc32, shard, slot``, which replace columns of these names.
    The text isn't shuffled before the shards are known: a row's shard follows
    from the row itself and the cuts.
    """
    parts, levels, ranges, shards = _tree(docs, dimensions, shards, target_bytes)
    rows = _whole(_measured(docs, dimensions, F.struct("*").alias("row")), ranges, shards)
    for cuts in levels:
        rows = _divided(rows, cuts)
    added = ["size", "text_crc32", "shard", "slot"]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return with_slots(rows.withColumnRenamed("part", "shard"),
                      parts.withColumnRenamed("part", "shard")).select(*kept, *added)


def with_slots(placed: DataFrame, counted: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0, in runs by ``id_hash``.

    ``counted`` holds the same rows, perhaps with fewer columns."""
    run = F.pmod("id_hash", F.lit(RUNS)).alias("run")
    counts = counted.groupBy("shard", run).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "run").orderBy("id_hash", "doc_id", "text_crc32", "size")
    return (placed.withColumn("run", run).join(first, ["shard", "run"])
            .withColumn("slot", F.col("first") + F.row_number().over(inside) - 1))
