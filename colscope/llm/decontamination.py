"""Benchmark passages in training text, found despite replaced words.

A spaced seed is a fixed mask over neighbouring words that ignores some of
them, so a passage still hits where single words were replaced. Seeds of the
benchmark are joined with seeds at every word of the corpus; around each hit
the texts are laid over each other and matching words are counted.

The benchmark side is broadcast in blocks of bounded size, so the corpus is
neither shuffled nor sampled, however large the benchmark is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import checkpointed

#: 1 compares a word, 0 ignores it. The first finds plain runs, the others
#: passages with a replaced word every fourth or every third word. The last two are
#: only used for items under twelve words, in which the others may not fit.
MASKS = ("11111", "1110111", "11011011", "111", "1101")
FOR_SHORT, SHORT = 3, 12
#: At most this many seeds (some 50 MB) are broadcast at once.
SEED_BLOCK = 1_000_000


def _word_hashes(text: Column) -> Column:
    """Lower-case words without punctuation, as hashes."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _pair(words: Column, at: Column) -> Column:
    """The two words at a place, which every mask compares."""
    return F.xxhash64(F.get(words, at), F.get(words, at + 1))


def _seed(mask: int, words: Column, at: Column) -> Column:
    """The words that a mask compares at a place, or null where it doesn't fit."""
    picked = [F.get(words, at + i) for i, use in enumerate(MASKS[mask]) if use == "1"]
    fits = (at >= 0) & (at + len(MASKS[mask]) <= F.size(words))
    return F.when(fits, F.xxhash64(F.lit(mask), *picked))


def _seeds(rows: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """One row per word and mask of ``words`` that fits, with ``at, mask, seed``.

    With ``pairs``, only places whose first two words are one of these."""
    # The outer form keeps the optimizer from computing the words twice.
    words, at = F.col("words"), F.col("at")
    placed = rows.select("*", F.posexplode_outer("words").alias("at", "__word")).drop("__word")
    if pairs is not None:
        placed = placed.join(F.broadcast(pairs), _pair(words, at) == F.col("pair"), "left_semi")
    seeds = F.array(*[_seed(mask, words, at) for mask in range(len(MASKS))])
    return placed.select("*", F.posexplode(seeds).alias("mask", "seed")).where("seed is not null")


def _best_overlap(doc: Column, item: Column, shift: Column, window: int) -> Column:
    """Most equal words in any ``window`` words of the item laid over the text."""
    equal = F.transform(item, lambda w, i: F.coalesce(
        (F.when(i + shift >= 0, F.get(doc, i + shift)) == w).cast("int"), F.lit(0)))
    # Each window's count is a difference of running sums.
    sums = F.aggregate(equal, F.array(F.lit(0)), lambda acc, x: F.concat(
        acc, F.array(F.element_at(acc, -1) + x)))
    span = F.least(F.size(item), F.lit(window))
    ahead = F.transform(F.array(sums), lambda s: F.array_max(F.transform(
        F.slice(s, span + 1, F.size(item) - span + 1), lambda x, i: x - F.get(s, i))))
    return ahead[0]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 20,
               similarity: float = 0.8) -> DataFrame:
    """The benchmark items that documents contain.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. A
    document contains an item if ``window`` successive words of it, or all of a
    shorter item, stand in the text with at least ``similarity`` of the words
    equal in place. Case and punctuation don't count.

    Returns ``doc_id, item_id, matched, compared`` for each such pair, with the
    words of the best window. Null and empty texts and items of fewer than five
    words, which occur anywhere, match nothing. Rows that share an id count as one.
    """
    items = checkpointed(benchmark.select("item_id", _word_hashes(F.col("text")).alias("item"))
                         .where(F.size("item") >= len(MASKS[0])).distinct()
                         .withColumn("entry", F.xxhash64("item_id", "item")))
    seeds = checkpointed(_seeds(items.select("entry", F.col("item").alias("words")))
                         .where((F.col("mask") < FOR_SHORT) | (F.size("words") < SHORT))
                         .select("seed", "entry", F.col("at").alias("item_at"),
                                 _pair(F.col("words"), F.col("at")).alias("pair")))
    blocks = max(1, -(-seeds.count() // SEED_BLOCK))
    corpus = docs.select("doc_id", _word_hashes(F.col("text")).alias("words"))

    # A passage hits at most of its words. Where a mask already hits one word
    # earlier on the same alignment, the passage has been seen.
    doc, item = F.col("words"), F.col("item")
    seen = reduce(Column.__or__, [
        (F.col("mask") == mask) & F.coalesce(
            _seed(mask, doc, F.col("at") - 1) == _seed(mask, item, F.col("item_at") - 1), F.lit(False))
        for mask in range(len(MASKS))])

    def hits(block: int) -> DataFrame:
        inside = F.pmod("entry", F.lit(blocks)) == block
        known, wanted = seeds.where(inside), items.where(inside)
        laid = (_seeds(corpus, known.select("pair").distinct())
                .join(F.broadcast(known.drop("pair")), "seed").join(F.broadcast(wanted), "entry")
                .where(~seen))
        overlap = _best_overlap(doc, item, F.col("at") - F.col("item_at"), window)
        return laid.select("doc_id", "item_id", F.struct(
            overlap.alias("matched"), F.least(F.size(item), F.lit(window)).alias("compared")).alias("best"))

    found = (reduce(DataFrame.unionAll, [hits(b) for b in range(blocks)])
             .groupBy("doc_id", "item_id").agg(F.max("best").alias("best")))
    return (found.where(F.col("best.matched") >= similarity * F.col("best.compared"))
            .select("doc_id", "item_id", F.col("best.matched").cast("long").alias("matched"),
                    F.col("best.compared").cast("long").alias("compared")))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, window: int = 20,
                similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaked = find_leaks(docs, benchmark, window, similarity).select(
        F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(F.col("__leaked")), "left_anti")
