"""Mixing sources to target weights with exact word budgets.

Every document gets a hash-random key, so the documents of a source stand in
a random but repeatable order. Word counts are summed per key range, running
sums over the ranges show in which range a source's budget runs out, and only
the documents of that range are put in order to find the exact cut. A source
whose budget exceeds its size is passed over again, so its documents repeat.

Only sums per (source, key range) are shuffled: a source that holds a third
of the corpus costs no more than any other, and no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.llm.words import checkpointed, word_count

#: Hash keys are cut into this many equal ranges. Each range of the largest
#: source should fit one task: 4,096 ranges hold some ten billion documents.
KEY_RANGES = 4096
_KEY_BITS = 62


def source_key(source: Column) -> Column:
    """A non-null text that identifies a source; null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def order_key(doc_id: Column, text: Column, seed: int) -> Column:
    """A hash-random whole number from 0 below 2^62; equal rows get equal keys."""
    digest = F.xxhash64(F.lit(seed), doc_id, text)
    return F.shiftrightunsigned(digest, 64 - _KEY_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_epochs: float) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code-point order, null last, get the weights in turn. Together they share
    ``share`` times all words by weight. No source gives more than
    ``max_epochs`` times its size; what it can't give goes to the others by
    weight, until none is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"))
    # Raising one common level (words per unit of weight) until the total is
    # reached fills sources up in the order of cap per weight.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * float(share)
    levels = ranked.withColumn("level", (total - before) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (levels.withColumn("common", F.max(fits).over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("common") * F.col("weight")), F.col("cap"))
                    .alias("target")))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget runs out in the order of its keys.

    ``sized`` has ``source, doc_id, size, key``; ``targets`` comes from
    ``source_targets``. Returns per source the number of full passes
    (``epochs``) and, for the last pass, the key and id of the document in
    which the budget ends (``cut_key, cut_id``) and the words that are still
    taken from it (``cut_words``); these are null if the last pass is empty.
    """
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = targets.select(source_key(F.col("source")).alias("sk"), "source", "source_size", "target",
                          epochs.cast("long").alias("epochs"),
                          (budget - epochs * F.col("source_size")).cast("long").alias("rest"))
    span = (1 << _KEY_BITS) // KEY_RANGES
    rows = sized.select(source_key(F.col("source")).alias("sk"), "doc_id", "size", "key",
                        F.expr(f"key div {span}").alias("range"))
    sums = rows.groupBy("sk", "range").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("sk").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (sums.withColumn("upto", F.sum("words").over(upto))
                .join(plan.select("sk", "rest"), "sk")
                .where((F.col("rest") > 0) & (F.col("upto") >= F.col("rest"))
                       & (F.col("upto") - F.col("words") < F.col("rest")))
                .select("sk", "range", (F.col("rest") - F.col("upto") + F.col("words")).alias("left")))
    in_order = (Window.partitionBy("sk").orderBy("key", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, 0))
    ends = (rows.join(crossing, ["sk", "range"])
            .withColumn("upto", F.sum("size").over(in_order))
            .where((F.col("upto") >= F.col("left")) & (F.col("upto") - F.col("size") < F.col("left")))
            .select("sk", F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"),
                    (F.col("left") - F.col("upto") + F.col("size")).alias("cut_words")))
    return plan.join(ends, "sk", "left").drop("rest")


def _last_pass(words: Column) -> Column:
    """Words of a document that the last, partial pass takes."""
    before = (F.col("key") < F.col("cut_key")) | (
        (F.col("key") == F.col("cut_key")) & (F.col("doc_id") < F.col("cut_id")))
    at = (F.col("key") == F.col("cut_key")) & F.col("doc_id").eqNullSafe(F.col("cut_id"))
    return F.when(at, F.least("cut_words", words)).when(before, words).otherwise(0)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       order_key(F.col("doc_id"), F.col("text"), seed).alias("key"))


def _cuts(sized: DataFrame, weights: Sequence[float], share: float,
          max_epochs: float) -> DataFrame:
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source, stored: the final join then knows how small it is.
    return checkpointed(source_cuts(sized, source_targets(sizes, weights, share, max_epochs)))


def mix_plan(docs: DataFrame, weights: Sequence[float], share: float = 1.0,
             max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` has ``doc_id, text, source``; other columns are ignored. Returns
    ``doc_id, size, source_size, target, taken``. The words taken from a source
    add up to its target, rounded: the document in which a budget ends gives
    only its first words. Null texts have size 0 and give nothing; a null
    source is a source; an empty table gives no rows. Rows that are equal are
    taken alike, so a cut that falls on repeated rows may take a little more.
    """
    sized = checkpointed(_sized(docs, seed))
    cuts = _cuts(sized, weights, share, max_epochs).drop("source")
    taken = F.col("epochs") * F.col("size") + _last_pass(F.col("size"))
    return (sized.withColumn("sk", source_key(F.col("source"))).join(cuts, "sk")
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0,
                  max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Documents stay whole: the one in which a budget ends is kept if at least
    half of it fits. Documents without words carry no weight and are kept once.
    All columns of ``docs`` are kept; the text isn't shuffled.
    """
    sized = checkpointed(_sized(docs, seed))
    cuts = _cuts(sized, weights, share, max_epochs)
    cuts = cuts.select(F.struct(*[c for c in cuts.columns if c != "sk"]).alias("__cut"),
                       F.col("sk").alias("__sk"))
    key, words = order_key(F.col("doc_id"), F.col("text"), seed), word_count(F.col("text"))
    cut = F.col("__cut")
    at = (key == cut["cut_key"]) & F.col("doc_id").eqNullSafe(cut["cut_id"])
    before = (key < cut["cut_key"]) | ((key == cut["cut_key"]) & (F.col("doc_id") < cut["cut_id"]))
    last = (F.when(at, (2 * cut["cut_words"] >= words).cast("int"))
            .when(before, 1).otherwise(0))
    copies = F.when(words == 0, 1).otherwise(cut["epochs"].cast("int") + last)
    return (docs.withColumn("__sk", source_key(F.col("source"))).join(cuts, "__sk")
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies)))
            .select(*[docs[c] for c in docs.columns]))
