"""Near-duplicate documents by a chosen-path join on word shingles.

Documents are sets of word runs. Paths of randomly sampled tokens split them
recursively: in each run a set goes where its smallest token under a random
order leads, so two sets part with a chance of one minus their similarity.
Groups that are still large are split again by further tokens. Small groups are
compared by brute force on short signatures, and the search is repeated with new
tokens until the wanted recall is reached. What this finds alike is compared
once more, exactly, within each cluster.

Equal sets are joined as one. Clusters of any size are compared in pairs of
blocks, each in a task of its own, and only counts and the links that hold a
class together leave it, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.llm.groups import in_groups
from colscope.llm.shingles import mix, shingle_set
from colscope.llm.words import checkpointed

#: Random orders that are left for splitting large groups.
SPARE = 31
#: Groups of at most this many sets are compared by brute force.
SMALL = 400
#: How often in a row a large group is split by a further token.
SPLITS = 2
#: Sets that stand in one block of a cluster, and the tokens they may have.
BLOCK, BLOCK_TOKENS = 500, 2_000_000


def _signature(tokens: np.ndarray, salts: np.ndarray) -> bytes:
    """The smallest token under each random order, cut to 32 bits."""
    least = np.full(len(salts), ~np.uint64(0))
    for start in range(0, len(tokens), 4096):
        part = tokens[start:start + 4096, None] * (salts | np.uint64(1))
        part ^= part >> np.uint64(32)
        least = np.minimum(least, (part * np.uint64(0xD6E8FEB86659FD93)).min(0))
    return (least >> np.uint64(32)).astype(np.uint32).tobytes()


def _links(ids: np.ndarray, alike: np.ndarray) -> pd.DataFrame:
    """Links from each row to the first row that it reaches through ``alike``."""
    label = np.arange(len(ids))
    while True:
        new = np.where(alike, label[None, :], len(ids)).min(1, initial=len(ids))
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            break
        label = new
    own = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[own], "b": ids[label[own]]})


def _coarse(similarity: float, orders: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links within a small group whose signatures look alike; two sets of the
    wanted similarity fall below the bar with a chance of about one in a million."""
    bar = similarity - 4.9 * math.sqrt(similarity * (1 - similarity) / orders)

    def work(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.vstack([np.frombuffer(s, np.uint32) for s in group["signature"]])
        equal = np.zeros((len(rows), len(rows)), np.uint8)
        for column in rows.T:
            equal += column[:, None] == column[None, :]
        return _links(group["set_id"].to_numpy(), equal >= bar * orders)
    return work


def _exact(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links and link counts of a pair of blocks, from the sets themselves."""
    def work(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        sets = [np.frombuffer(s, np.uint64) for s in group["tokens"]]
        ids, blocks = group["set_id"].to_numpy(), group["block"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, token, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = often[token] > 1
        owner, token = owner[shared], np.unique(token[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        width = 4096
        for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
            a, b = np.searchsorted(token, [start, start + width])
            part = np.zeros((len(sets), width), np.float32)
            part[owner[a:b], token[a:b] - start] = 1
            common += part @ part.T
        alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(alike, False)
        if blocks.min() != blocks.max():  # pairs within a block are counted in its own task
            alike &= blocks[:, None] != blocks[None, :]
        counts = pd.DataFrame({"a": ids, "b": None, "n": alike.sum(1)})
        links = _links(ids, alike).assign(n=0)
        return pd.concat([counts.astype({"b": "Int64"}), links.astype({"b": "Int64"})], ignore_index=True)
    return work


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the
    smallest node that can be reached.

    Each round ties the neighbours of every node to the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .where("u <> v").distinct())
    facts = [F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    state = edges.agg(*facts).first()
    while state[0]:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")
                                                            ).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = checkpointed(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                             .unionAll(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        last, state = state, edges.agg(*facts).first()
        if state == last:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()


def _paths(sets: DataFrame, runs: int) -> tuple[DataFrame, DataFrame]:
    """Groups to compare by brute force (``path, set_id``), and links that
    stand for groups which no further token could split.

    A split gives each set one new path, so rows never grow with a group's size.
    """
    token = lambda order: F.substring("signature", order * 4 + 1, 4)
    rows = sets.select("set_id", F.explode(F.array(*[
        F.xxhash64(F.lit(r), token(F.lit(r))) for r in range(runs)])).alias("path"))
    groups = None
    for split in range(SPLITS + 1):
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("first")
                                         ).where("n > 1")
        rows = checkpointed(rows.join(sizes, "path"))
        small = rows.where(F.col("n") <= SMALL).select("path", "set_id")
        groups = small if groups is None else groups.unionAll(small)
        rows = rows.where(F.col("n") > SMALL)
        if split < SPLITS:
            order = (runs + F.pmod(F.xxhash64("path"), F.lit(SPARE))).cast("int")
            rows = rows.select("set_id", "path").join(sets, "set_id").select(
                "set_id", F.xxhash64("path", token(order)).alias("path"))
    return groups, rows.select(F.col("set_id").alias("a"), F.col("first").alias("b"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5,
                    recall: float = 0.99999) -> DataFrame:
    """The class of similar documents that each document belongs to.

    ``docs`` has ``doc_id, text``. Documents are linked if the Jaccard similarity
    of their sets of ``width`` successive words is at least ``similarity``; a class
    holds all that links connect. Returns ``doc_id, class_id, n_links, n_copies``:
    the smallest id of the class, how many different sets the document is linked
    with, and how many other documents have the same set.

    Texts shorter than ``width`` words are one run. Null and blank texts have no
    words, are alike to nothing and form classes of their own. Rows that share an
    id and a text count as copies; other columns are ignored.
    """
    # Two sets stay together in a run if they share its token, and those of all splits.
    runs = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** (SPLITS + 1))))
    salts = mix(np.arange(1, runs + SPARE + 1, dtype=np.uint64))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "size": [len(s) for s in sets],
                "signature": [_signature(s, salts) for s in sets],
                "digest": [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]})

    signed = checkpointed(docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, size int, signature binary, digest long"))
    sets = checkpointed(signed.where("size > 0").groupBy("digest", "signature").agg(
        F.min("doc_id").alias("set_id"), F.first("size").alias("size"), (F.count(F.lit(1)) - 1).alias("n_copies")))
    groups, unsplit = _paths(sets.where("set_id is not null").select("set_id", "signature"), runs)
    found = in_groups(groups.join(sets.select("set_id", "signature"), "set_id"), "path",
                       _coarse(similarity, len(salts)), "a long, b long")
    clusters = checkpointed(components(found.unionAll(unsplit)))

    # The sets of clustered documents only, each with every pair of blocks it is in.
    sized = clusters.join(sets.select(F.col("set_id").alias("node"), "size"), "node")
    sizes = sized.groupBy("root").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_TOKENS)).cast("int").alias("blocks"))
    members = clusters.join(sizes, "root").withColumn("block", F.pmod(
        F.xxhash64("node"), F.col("blocks")).cast("int"))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(tokens=[shingle_set(t, width).tobytes() for t in batch["text"]]
                               ).drop(columns="text")

    chosen = (docs.select(F.col("doc_id").alias("node"), "text").join(members, "node")
              .select(F.col("node").alias("set_id"), "root", "blocks", "block", "text")
              .mapInPandas(tokens, "set_id long, root long, blocks int, block int, tokens binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    task = F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))
    compared = checkpointed(in_groups(
        chosen.select("*", other.alias("other")).select("set_id", "block", "tokens", task.alias("task")),
        "task", _exact(similarity), "a long, b long, n long"))
    classes = components(compared.where("b is not null").select("a", "b"))
    counts = compared.groupBy("a").agg(F.sum("n").alias("n_links"))
    named = (sets.join(classes, F.col("set_id") == F.col("node"), "left")
             .join(counts, F.col("set_id") == F.col("a"), "left")
             .select("digest", "signature", F.coalesce("root", "set_id").alias("class_id"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))
    return (signed.join(named, ["digest", "signature"], "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies")))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` with exactly one row of each class, one with the smallest id.

    Ids may be missing or repeated: rows without an id come last in their class,
    and of rows that share an id and a text one is left. Null and blank texts
    without an id are alike to nothing and all stay.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"), similarity, width)
    members = checkpointed(
        classes.groupBy(F.col("doc_id").alias("__key")).agg(
            F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("n"), F.max("n_copies").alias("n_copies"))
        .join(keyed.groupBy("__key").agg(F.min("doc_id").alias("doc_id")), "__key"))
    first = members.groupBy("class_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "__key")).alias("first")).select("first.__key")
    extra = members.join(first, "__key", "left_anti").select("__key")
    # Whole rows are only grouped where a row to keep is repeated.
    repeated = members.where("n > 1 and (doc_id is not null or n_copies > 0)").join(
        first, "__key", "left_semi").select("__key")
    single = keyed.join(extra.unionAll(repeated), "__key", "left_anti")
    once = keyed.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])
    return single.unionAll(once).drop("__key")
