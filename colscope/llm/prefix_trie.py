"""The trie of conversation beginnings, with totals over every subtree.

Conversations become paths of turn digests and are dealt out in sorted ranges.
All conversations that share a beginning then stand side by side, so only the
beginnings shared by the conversations on both sides of a border can reach into
another range. These form the skeleton, a small trie that every task gets. Each
range finishes all its other nodes on its own; of skeleton nodes it returns
partial totals, which are added up once all ranges are done.

Copies of a frequent conversation are ordered by id and may fill several ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import checkpointed, word_count

#: Bytes of a turn in a path: a digest of role and text, and the words of the text.
TURN = 20
#: Ids in one piece of the list of conversations that end at a skeleton node.
PIECE = 1000
_NODE = ("skeleton int, parent int, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string")
_COLUMNS = [c.split()[0] for c in _NODE.split(", ")]
_NOTHING = hashlib.sha256().hexdigest()

Skeleton = dict[tuple[int, bytes], int]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path``, one row for each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    item = F.concat(digest, F.lpad(F.hex(word_count(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), item.alias("item")).alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    ordered = F.sort_array(F.collect_list("one"))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["item"]), "")).alias("path"))


def _skeleton(ranges: DataFrame) -> Skeleton:
    """The trie of paths common to both sides of each border between ranges.

    Keys are a node and the turn that leads on from it; the root is node 0. It has
    at most one node for each border and turn of the conversations beside it.
    """
    edges = ranges.groupBy(F.spark_partition_id().alias("part")).agg(
        F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()
    trie: Skeleton = {}
    for left, right in zip(edges, edges[1:]):
        node = 0
        for at in range(0, min(len(left["last"]), len(right["first"])), TURN):
            turn = bytes(left["last"][at:at + TURN])
            if turn != right["first"][at:at + TURN]:
                break
            node = trie.setdefault((node, turn), len(trie) + 1)
    return trie


class _Open:
    """A node of the path that is being read, with its totals so far."""

    __slots__ = ("turn", "skeleton", "n", "first", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, turn: bytes, skeleton: int | None):
        self.turn, self.skeleton = turn, skeleton
        self.n = self.children = self.leaves = self.saved = 0
        self.first: int | None = None
        self.ends: list[int] = []
        self.waiting: list[list] = []  # children that still lack the id of this node


class _Range:
    """Reads the sorted conversations of a range and returns finished rows."""

    def __init__(self, trie: Skeleton):
        self.trie, self.open, self.rows = trie, [_Open(b"", 0)], []

    def add(self, conv_id: int, path: bytes) -> None:
        turns = [path[i:i + TURN] for i in range(0, len(path), TURN)]
        same = 0
        while same < len(turns) and same + 1 < len(self.open) and self.open[same + 1].turn == turns[same]:
            same += 1
        self.close(same + 1)
        for turn in turns[same:]:
            above = self.open[-1].skeleton
            self.open.append(_Open(turn, None if above is None else self.trie.get((above, turn))))
        node = self.open[-1]
        node.n += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        node.ends.append(conv_id)
        if node.skeleton is not None and len(node.ends) == PIECE:
            self.piece(node)

    def piece(self, node: _Open) -> None:
        if node.ends:
            self.rows.append([node.skeleton, None, node.ends[0], None, None, None, None, None, None, None,
                              ",".join(map(str, node.ends))])
            node.ends = []

    def close(self, depth: int) -> None:
        """Finish all open nodes from ``depth`` on."""
        while len(self.open) > depth:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            if node.skeleton is None:
                node.leaves = node.leaves or 1
                node.saved += (node.n - 1) * int.from_bytes(node.turn[16:])
                ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest() if node.ends else _NOTHING
                row = [None, above.skeleton, node.first, len(self.open), None, node.n, node.children,
                       node.leaves, node.saved, ends, None]
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
                (self.rows if above.skeleton is not None else above.waiting).append(row)
            elif node.n:
                self.piece(node)
                self.rows.append([node.skeleton, None, node.first, len(self.open), None, node.n,
                                  node.children, node.leaves, node.saved, None, None])
            for row in node.waiting:
                row[4] = node.first
            self.rows += node.waiting
            if above is not None and node.n:
                above.n += node.n
                above.first = node.first if above.first is None else min(above.first, node.first)

    def finished(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        frame = pd.DataFrame(rows, columns=_COLUMNS)
        numbers = _COLUMNS[:9]
        return frame.astype({c: "Int64" for c in numbers})


def _ends(pieces: DataFrame) -> dict[int, str]:
    """The digest of the ids in all pieces of each skeleton node, read in order."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            for skeleton, ends in zip(batch["skeleton"], batch["ends"]):
                if skeleton == node:
                    digest.update(b",")
                elif node is not None:
                    yield pd.DataFrame({"skeleton": [node], "ends": [digest.hexdigest()]})
                    digest = hashlib.sha256()
                node = skeleton
                digest.update(ends.encode())
        if node is not None:
            yield pd.DataFrame({"skeleton": [node], "ends": [digest.hexdigest()]})

    ordered = pieces.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id")
    return {r.skeleton: r.ends for r in ordered.select("skeleton", "ends").mapInPandas(
        join, "skeleton int, ends string").collect()}


def _finished_skeleton(parts: DataFrame, trie: Skeleton) -> list[tuple]:
    """Rows of the skeleton nodes from their partial totals of all ranges.

    The partial leaves, children and savings of a node leave out the skeleton nodes
    below it and all that these hold; here they are added, deepest nodes first.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    found = {r.skeleton: r.asDict() for r in parts.where("depth is not null").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums).collect()}
    ends = _ends(parts.where("ends is not null").select("skeleton", "conv_id", "ends"))
    above = {node: key for key, node in trie.items()}
    for node in sorted(found, key=lambda i: -found[i]["depth"]):
        row = found[node]
        row["n_leaves"] = row["n_leaves"] or 1
        if node:
            parent, turn = above[node]
            row["saved_tokens"] += (row["n_convs"] - 1) * int.from_bytes(turn[16:])
            row["parent_conv_id"] = found[parent]["conv_id"]
            found[parent]["n_children"] += 1
            found[parent]["n_leaves"] += row["n_leaves"]
            found[parent]["saved_tokens"] += row["saved_tokens"]
    return [(node, r["conv_id"], r["depth"], r.get("parent_conv_id"), r["n_convs"], r["n_children"],
             r["n_leaves"], r["saved_tokens"], ends.get(node, _NOTHING)) for node, r in found.items()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, and the root.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more
    ``conv_id``, those without any turn. Returns

    * ``conv_id, depth``: the smallest conversation that begins so, and the turns of
      the beginning; both together identify a node;
    * ``parent_conv_id``: the ``conv_id`` of the node one turn up, null for the root;
    * ``n_convs, n_children``: conversations that begin so, and nodes one turn on;
    * ``n_leaves, saved_tokens``: over the node and all below it, how many have no
      children, and the words that need not be stored again when every node's last
      text is kept once;
    * ``ends_sha256``: SHA-256 of the ids of conversations that end here, ascending
      and with commas between.

    Turns are ordered by number, nulls first, and then by role and text. Null roles
    and texts are empty. Repeated rows are turns of their own, other columns are
    ignored, and an empty table has no nodes. The digests of one conversation's
    turns (20 bytes each) must fit the memory of a task; texts are never gathered.
    """
    spark = turns.sparkSession
    ranges = checkpointed(_paths(turns, conversations).repartitionByRange("path", "conv_id")
                          .sortWithinPartitions("path", "conv_id"))
    trie = _skeleton(ranges)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Range(trie)
        for batch in batches:
            for conv_id, path in zip(batch["conv_id"].tolist(), batch["path"]):
                reader.add(conv_id, bytes(path))
            yield reader.finished()
        reader.close(0)
        yield reader.finished()

    rows = checkpointed(ranges.mapInPandas(read, _NODE))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    skeleton = spark.createDataFrame(
        _finished_skeleton(rows.where("skeleton is not null"), trie),
        "skeleton int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")
    # The skeleton has at most one node for each border between ranges and turn.
    above = F.broadcast(skeleton.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above")))
    local = rows.where("skeleton is null").join(above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return local.select(out).unionByName(skeleton.select(out))
