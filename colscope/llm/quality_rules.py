"""Quality rules whose cutoffs are bounded in how much good text they reject.

A quarter of the labelled documents shows how much each score speaks against a
document. Together the scores make one combined score, and documents above a
cutoff are rejected. Cutoffs are learned from the other labelled documents,
separately for each stratum (such as a language): a cutoff may be used only if
an exact binomial test shows, with the stated confidence, that it rejects at most
the allowed share of good documents. Strata with too few labels for any proof
use the cutoff that is proven on all strata together. The allowed error is
divided among all these tests, so the promises hold together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import SPACES, WORD, checkpointed, let, word_list
from colscope.operators.common import literal_frame

#: One in this many labelled documents is used to weigh the scores.
WEIGHING = 4
#: Scores are counted in this many equal steps from 0 to 1.
STEPS = 200


def _without_spaces(text: Column) -> Column:
    return reduce(lambda t, space: F.replace(t, F.lit(space)), SPACES, text)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs again.

    Each window becomes one number: upper bits of its hash, then its position.
    Sorted, windows with equal upper bits stand side by side; the few that do
    are compared by their whole hashes.
    """
    n = F.size(words)
    pairs = F.zip_with(words, F.slice(words, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice(words, F.lit(3), n), lambda ab, c: F.xxhash64(ab, c))
    # The least power of two that holds every position; hashes give the bits above.
    unit = F.pow(F.lit(2), F.ceil(F.log2(n))).cast("long")

    def in_order(windows: Column, unit: Column) -> Column:
        upper = F.lit((1 << 61) - 1).bitwiseAND(-unit)
        return let(upper, lambda bits: F.sort_array(F.transform(
            windows, lambda h, i: h.bitwiseAND(bits) + i)))

    def covered(windows: Column, keys: Column, unit: Column) -> Column:
        near = let(F.filter(keys, lambda key, j: (
            F.coalesce(key - F.get(keys, j - 1) < unit, F.lit(False))
            | F.coalesce(F.get(keys, j + 1) - key < unit, F.lit(False)))), lambda found: F.transform(
                found, lambda key: key.bitwiseAND(unit - 1).cast("int")))
        at = lambda places, j: F.get(windows, F.get(places, j))
        repeated = let(near, lambda places: F.filter(places, lambda _, j: F.coalesce(
            at(places, j) == at(places, j - 1), F.lit(False)) | F.coalesce(
            at(places, j) == at(places, j + 1), F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            repeated, lambda i: F.array(i, i + 1, i + 2))))).cast("long")

    def count(windows: Column, keys: Column, unit: Column) -> Column:
        # Most texts repeat nothing, which one comparison per window shows.
        some = F.size(F.filter(keys, lambda key, j: F.get(keys, j + 1) - key < unit)) > 0
        return F.when(some, covered(windows, keys, unit)).otherwise(F.lit(0).cast("long"))

    return F.when(n > 3, let(F.slice(triples, F.lit(1), n - 2), lambda w: let(unit, lambda u: let(
        in_order(w, u), lambda keys: count(w, keys, u))))).otherwise(F.lit(0).cast("long"))


def text_counts(text: Column) -> Column:
    """What the rules look at, as one struct: words, their characters, symbol
    characters, lines with a word, those that repeat an earlier line, words in
    repeated three-word windows, capitals and exclamation marks."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    word_counts = let(word_list(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeat")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return F.struct(word_counts.alias("words"), line_counts.alias("lines"),
                    F.length(_without_spaces(text)).cast("long").alias("word_chars"),
                    count("[#*$%&|<>]").alias("n_symbols"), count("[A-Z]").alias("n_capitals"),
                    count("!").alias("n_exclamations"))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials."""
    if k >= n:
        return 1.0
    log_term = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    total, term, i = 1.0, 1.0, k
    while i > 0 and term > total * 1e-17:
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        i -= 1
    return min(1.0, math.exp(min(0.0, log_term + math.log(total))))


def choose_cutoffs(counts: Iterable[tuple], rules: int, max_rejected: float, error: float,
                   cost_of_good: float) -> dict[tuple, int]:
    """The step each rule may cut at, by (stratum, rule).

    ``counts`` has ``(stratum, rule, step, good, bad)``. Among the cutoffs that
    pass the test, the one with the best gain is taken: bad documents rejected,
    less ``cost_of_good`` for each good one. Without any gain, or with too few
    labels to prove anything, a rule stays unused in that stratum.
    """
    steps: dict[tuple, list] = defaultdict(list)
    for stratum, rule, step, good, bad in counts:
        steps[stratum, rule].append((step, good, bad))
    chosen = {}
    for name, found in steps.items():
        total = sum(good for _, good, _ in found)
        rejected_good = rejected_bad = 0
        best = 0.0
        for step, good, bad in sorted(found, reverse=True):
            rejected_good += good
            rejected_bad += bad
            if total == 0 or binomial_at_most(rejected_good, total, max_rejected / rules
                                              ) > error / len(steps):
                break
            gain = rejected_bad - cost_of_good * rejected_good
            if gain > best:
                best, chosen[name] = gain, step
    return chosen


def weigh_scores(counts: Iterable[tuple], rules: int) -> list[list[int]]:
    """How much each step of each rule's score speaks against a document.

    ``counts`` has ``(rule, step, good, bad)``. The weight is the logarithm of how
    much more often bad documents reach the step than good ones; it never falls
    as the score rises. All weights that a document can have add up to ``STEPS``.
    """
    tails = [[[0, 0] for _ in range(STEPS + 2)] for _ in range(rules)]
    for rule, step, good, bad in counts:
        tails[rule][step] = [good, bad]
    weights = []
    for tail in tails:
        for step in range(STEPS, -1, -1):
            tail[step] = [own + above for own, above in zip(tail[step], tail[step + 1])]
        good, bad = tail[0]
        if not good or not bad:
            return [[0] * (STEPS + 1)] * rules
        least = 1 / min(good, bad)
        ratios = [math.log((b / bad + least) / (g / good + least)) for g, b in tail[:-1]]
        weights.append(list(accumulate(ratios, max, initial=0.0))[1:])
    most = sum(w[-1] for w in weights) or 1.0
    return [[int(w * STEPS / most) for w in rule] for rule in weights]


def judge_quality(docs: DataFrame, labels: DataFrame, scores: Mapping[str, Column],
                  base_failed: Column, stratum: str = "lang", max_rejected: float = 0.02,
                  error: float = 0.05, cost_of_good: float = 10.0) -> DataFrame:
    """Keep or reject every document by calibrated rules.

    ``docs`` has ``doc_id, text`` and the stratum column; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad, null not labelled). ``scores`` are
    expressions from 0 to 1 over the fields of ``text_counts``, offered as the
    column ``counts``; ``base_failed`` is a fixed rule over the same fields.

    Returns ``doc_id, counts, base_failed, kept, failed_rules``; the last names the
    scores that speak against a document whose combined score is rejected. Null and blank
    texts have zero counts; a null stratum is a stratum of its own; an empty
    table gives no rows. Without labels only the fixed rule rejects.
    """
    measured = checkpointed(docs.select("doc_id", F.col(stratum).alias("stratum"),
                                        text_counts(F.col("text")).alias("counts")))
    step = lambda score: F.greatest(F.lit(0), F.least(
        F.lit(STEPS), F.floor(F.coalesce(score, F.lit(0.0)) * STEPS))).cast("int")
    steps = measured.withColumn("steps", F.array(*[step(s) for s in scores.values()]))
    good = F.max((F.col("quality") == 1).cast("long")).alias("good")
    marked = labels.where("quality is not null").groupBy("doc_id").agg(good)
    held = checkpointed(steps.where(~base_failed).join(marked, "doc_id").select(
        "stratum", "steps", "good", (F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(WEIGHING)) == 0).alias("weighs")))
    sums = [F.sum("good"), F.sum(1 - F.col("good"))]
    # At most rules x steps rows, then strata x steps, whatever the number of labels.
    weights = weigh_scores([tuple(r) for r in held.where("weighs").select(
        "good", F.posexplode("steps").alias("rule", "step")).groupBy("rule", "step").agg(*sums).collect()],
        len(scores))
    against = F.array(*[F.get(F.lit(w), F.get("steps", F.lit(r))) for r, w in enumerate(weights)])
    combined = F.aggregate(against, F.lit(0), lambda total, w: total + w)
    found = [tuple(r) for r in held.where("not weighs").groupBy("stratum", combined.alias("step")).agg(*sums).collect()]
    own, pooled = 0, 1
    counts = [(s, own, step, good, bad) for s, step, good, bad in found]
    together: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    labelled: dict[str | None, int] = defaultdict(int)
    for s, step, good, bad in found:
        together[step] = [together[step][0] + good, together[step][1] + bad]
        labelled[s] += good
    counts += [(None, pooled, step, good, bad) for step, (good, bad) in together.items()]
    cutoffs = choose_cutoffs(counts, 1, max_rejected, error, cost_of_good)
    proven = [s for s, n in labelled.items()
              if n and binomial_at_most(0, n, max_rejected) <= error / (len(labelled) + 1)]
    table = literal_frame(docs.sparkSession, [
        (s, cutoffs.get((s, own), STEPS + 1)) for s in sorted(proven, key=lambda s: (s is None, s))],
        "known string, cutoff int")
    names = F.array(*[F.lit(n) for n in scores])
    cutoff = F.coalesce("cutoff", F.lit(cutoffs.get((None, pooled), STEPS + 1)))
    failed = F.when(F.col("combined") >= cutoff, F.filter(
        names, lambda name, i: F.get("against", i) > 0)).otherwise(F.array().cast("array<string>"))
    judged = (steps.withColumn("against", against).withColumn("combined", combined)
              .join(F.broadcast(table), F.col("stratum").eqNullSafe(F.col("known")), "left")
              .withColumn("base_failed", base_failed).withColumn("failed_rules", failed))
    return judged.select("doc_id", "counts", "base_failed",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
                         "failed_rules")
