"""Token ids of a corpus in compact binary files that can be read from any place.

Ids are stored as patched frames of reference. Each block of 128 ids is lowered
by its smallest id and packed with as many bits as nine tenths of its ids need;
the few larger ones keep their low bits there, and their high bits go to a list of
exceptions. Blocks stand in segments, each with the table of its documents and
an index of where its blocks start, so a range of ids is read without the rest.

Documents are dealt out in ranges of ids, and Spark's writer stores each
range's segments one after another, with a new line after each. Files can be
written to and read from any storage that Spark can use.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colscope.llm.words import GAP, checkpointed

#: Ids of a block, and the place among its sorted ids whose width all are packed with.
BLOCK, INLIERS = 128, 115
#: A segment ends with the document that fills it; so many stand in one file.
SEGMENT, FILE = 1 << 18, 16
#: Distinct words whose ids a Python process remembers before it starts anew.
REMEMBERED = 1 << 20
#: New words that are encoded as one text.
JOINED = 256
_MAGIC = b"frames01"
#: Characters that Python takes for white space, but vocabularies for marks.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _bits(values: np.ndarray) -> np.ndarray:
    """Values of 32 bits as rows of single bits, lowest first."""
    return np.unpackbits(values.astype("<u4")[..., None].view(np.uint8), axis=-1, bitorder="little")


def pack_segment(ids: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray, known: np.ndarray,
                 shard: int = 0, segment: int = 0) -> bytes:
    """A segment that holds ``ids`` and the documents they belong to, in order."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.pad(ids.astype(np.uint32), (0, blocks * BLOCK - len(ids)), "edge" if len(ids) else "constant")
    grid = grid.reshape(blocks, BLOCK)
    least = grid.min(1, initial=0xFFFFFFFF)
    grid = grid - least[:, None]
    common = np.partition(grid, INLIERS, axis=1)[:, INLIERS] if blocks else least
    width = np.frexp(common.astype(np.float64))[1].astype(np.uint8)
    high = (grid.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    block, place = np.nonzero(high)
    exceptions = np.bincount(block, minlength=blocks)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = _bits(grid[rows])[..., :w].reshape(len(rows), -1)
        packed[starts[rows, None] + np.arange(sizes[rows[0]])] = np.packbits(bits, axis=1, bitorder="little")
    body = b"".join(part.astype(kind).tobytes() for part, kind in (
        (doc_ids, "<i8"), (known, "u1"), (lengths, "<u4"), (least, "<u4"), (width, "u1"),
        (starts, "<u4"), (np.cumsum(exceptions) - exceptions, "<u4"),
        (place, "u1"), (high[block, place], "<u4"), (packed, "u1")))
    sizes = [len(body), shard, segment, len(lengths), len(ids), len(place)]
    return _MAGIC + np.array(sizes, "<i8").tobytes() + body


class Segment:
    """A packed segment at a place of ``data``; ids are only unpacked on demand."""

    def __init__(self, data: bytes, at: int = 0):
        head = at + len(_MAGIC)
        if data[at:head] != _MAGIC:
            raise ValueError("no segment of token ids starts here")
        size, self.shard, self.segment, docs, self.n_ids, exceptions = np.frombuffer(data, "<i8", 6, head).tolist()
        blocks = -(-self.n_ids // BLOCK)
        self._at = head + 48
        self.end = self._at + size

        def take(kind: str, n: int) -> np.ndarray:
            part = np.frombuffer(data, kind, n, self._at)
            self._at += part.nbytes
            return part

        self.doc_ids, self.known, self.lengths = take("<i8", docs), take("u1", docs), take("<u4", docs)
        self._least, self._width = take("<u4", blocks), take("u1", blocks)
        self._starts, self._exceptions = take("<u4", blocks), take("<u4", blocks)
        self._place, self._high = take("u1", exceptions), take("<u4", exceptions)
        self._packed = take("u1", self.end - self._at)

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, from the blocks that hold them."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        width, starts = self._width[first:last], self._starts[first:last].astype(np.int64)
        grid = np.zeros((last - first, BLOCK), np.uint32)
        for w in np.unique(width[width > 0]):
            rows = np.flatnonzero(width == w)
            packed = self._packed[starts[rows, None] + np.arange(int(w) * (BLOCK // 8))]
            bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
            bits[..., :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
            grid[rows] = np.packbits(bits, axis=-1, bitorder="little").view("<u4")[..., 0]
        bounds = np.append(self._exceptions, len(self._place)).astype(np.int64)[first:last + 1]
        block = np.repeat(np.arange(last - first), np.diff(bounds))
        some = slice(bounds[0], bounds[-1])
        grid[block, self._place[some]] |= self._high[some] << width[block].astype(np.uint32)
        grid += self._least[first:last, None]
        return grid.ravel()[start - first * BLOCK:stop - first * BLOCK]


class _Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        super().__init__({"": 0})
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class _Encoder:
    """Ids of texts. Where white space only parts words, each word is encoded once."""

    def __init__(self, vocabulary: str, end_id: int, spaces_part_words: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task of its own
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._end = np.array([end_id], np.uint32)
        self._by_word = spaces_part_words
        self._forget()

    def _forget(self) -> None:
        """Know no word but the end of a text, which stands under the empty word."""
        self._places, self._ids = _Places(), self._end
        self._stops = np.array([0, 1])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has.

        Many words are encoded as one text, which is faster than one at a time. An id
        belongs to the word in which its characters start.
        """
        parts = [words[a:a + JOINED] for a in range(0, len(words), JOINED)]
        found = self._tokenizer.encode_batch([" ".join(part) for part in parts], add_special_tokens=False)
        lengths = []
        for part, encoding in zip(parts, found):
            starts = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
            word = np.searchsorted(np.cumsum([len(word) + 1 for word in part]), starts, "right")
            lengths.append(np.bincount(word, minlength=len(part)))
        return np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32), np.concatenate(lengths)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id, and how many each has."""
        if not self._by_word:
            parts = [np.array([*ids, self._end[0]], np.uint32) for ids in self._encode(texts)]
            return np.concatenate(parts), np.array([len(p) for p in parts])
        words: list[str] = []
        for text in texts:
            words += filter(None, re.split(GAP, text)) if _SEPARATORS.search(text) else text.split()
            words.append("")
        if len(self._places) > REMEMBERED:
            self._forget()
        place = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
        if self._places.new:
            found, lengths = self._encode_words(self._places.new)
            self._places.new = []
            self._stops = np.append(self._stops, self._stops[-1] + np.cumsum(lengths))
            self._ids = np.append(self._ids, found)
        starts = self._stops[place]
        lengths = self._stops[place + 1] - starts
        stops = np.cumsum(lengths)
        ids = self._ids[np.repeat(starts - stops + lengths, lengths) + np.arange(stops[-1])]
        return ids, np.diff(stops[place == 0], prepend=0)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, end_id: int, spaces_part_words: bool) -> _Encoder:
    """The encoder of this process, whose words also serve the tasks that follow."""
    return _Encoder(vocabulary, end_id, spaces_part_words)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 spaces_part_words: bool = False) -> None:
    """Store the token ids of all texts under ``path``, in ascending order of ids.

    ``docs`` has ``doc_id, text``; other columns are ignored. ``tokenizer_file`` is a
    JSON file of the tokenizers library; each document ends with ``end_id``.
    Set ``spaces_part_words`` for vocabularies that drop white space and never join
    what it parts: words are then encoded once each, with the same result.

    Null texts are empty, documents without an id come first, and rows that share
    an id are stored one after another. An empty table gives files without segments.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        shard, number, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        encode = _encoder(vocabulary.value, end_id, spaces_part_words)

        def packed() -> pd.DataFrame:
            ids, lengths, doc_ids, known = (np.concatenate(part) for part in zip(*waiting))
            return pd.DataFrame({"value": [pack_segment(ids, lengths, doc_ids, known, shard, number)]})

        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.iloc[a:a + 256]
                known = part["doc_id"].notna().to_numpy()
                ids, lengths = encode(part["text"].fillna("").tolist())
                waiting.append((ids, lengths, part["number"].to_numpy(np.int64), known))
                size += len(ids)
                if size >= SEGMENT:
                    yield packed()
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield packed()

    # Equal ids are spread by their text, so no id is too frequent for a range.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranges = (docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("long").alias("number"))
              .repartitionByRange(*order).sortWithinPartitions(*order))
    (ranges.mapInPandas(segments, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", FILE).text(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored under ``path`` with their ids.

    Returns ``shard, segment, place, doc_id, ids``: the first three give the order of
    documents, ``place`` counts the segment's ids before the document, and ``ids``
    holds little-endian numbers of 32 bits.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                at = 0
                while at < len(data):
                    part = Segment(data, at)
                    at = part.end + 1
                    whole = part.ids().astype("<u4").tobytes()
                    stops = np.cumsum(part.lengths, dtype=np.int64)
                    starts = stops - part.lengths
                    yield pd.DataFrame({
                        "shard": part.shard, "segment": part.segment, "place": starts,
                        "doc_id": pd.array(part.doc_ids, "Int64"),
                        "ids": [whole[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())],
                    }).assign(doc_id=lambda rows: rows["doc_id"].mask(part.known == 0))

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        unpack, "shard long, segment long, place long, doc_id long, ids binary")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document starts among all ids: ``doc_id, start, n_tokens,
    ids_crc32``, with a checksum of its ids."""
    found = checkpointed(read_tokens(spark, path).select(
        "shard", "segment", "place", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")))
    sizes = found.groupBy("shard", "segment").agg(F.sum("n_tokens").alias("n"))
    # Running sums over shards, then over the segments of each, never over documents.
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before_shard"))
    before = sizes.join(shards, "shard").select("shard", "segment", (F.col("before_shard") + F.sum("n").over(
        Window.partitionBy("shard").orderBy("segment")) - F.col("n")).alias("before"))
    return found.join(before, ["shard", "segment"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
