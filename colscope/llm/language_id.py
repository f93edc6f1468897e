"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of letter n-grams, hashed to a fixed number of
dimensions. Each language is described by a few centroids, found by clustering
its sample, since prose, lists and shouting differ within a language. A text
gets the language of the centroid with the highest cosine similarity; texts
that lie farther from it than nearly all texts of that language and of like
length are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
#: Texts are turned into vectors in pieces of about this many bytes.
_PIECE = 1 << 18
#: Texts are of like length if their n-grams count the same power of two, up to this.
_LENGTHS = 32
#: Texts of like length that a language needs for a bar of its own.
_ENOUGH = 20


def _letters(text: str | None) -> bytes:
    """Lower-case letters of a text with single spaces between words."""
    if not text:
        return b""
    if text.isascii():
        return b" ".join(text.lower().encode().translate(_ASCII).split())
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()).encode()


_ASCII = bytes(c if chr(c).isalpha() and c < 128 else 32 for c in range(256))


def count_ngrams(texts: list[str | None]) -> np.ndarray:
    """How often each hashed byte pair and triple occurs, one row per text."""
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(b" " + _letters(text) + b" ", np.uint8)
        for start in range(0, len(data) - 2, _PIECE):
            # Pieces overlap by two bytes, so no triple is lost between them.
            b = data[start:start + _PIECE + 2].astype(np.uint32)
            pairs = b[:-1] * np.uint32(769) + b[1:]
            triples = pairs[:-1] * np.uint32(2654435761) + b[2:] * np.uint32(40503)
            both = np.concatenate([pairs[:len(triples)] * np.uint32(2246822519), triples])
            counts[row] += np.bincount(both >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _length(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(1), 1)).astype(int).clip(0, _LENGTHS - 1)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Centroids of ``rows`` by cosine k-means, started from far apart rows."""
    centres = _unit(rows.mean(0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(1)
        centres = _unit(np.vstack([rows[nearest == i].mean(0) if (nearest == i).any() else centres[i]
                                   for i in range(len(centres))]))
    return centres


@dataclass
class LanguageModel:
    """Learned centroids, their languages and the least similarity accepted, by
    length of the text."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floor: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        if not self.languages:
            return pd.DataFrame({"lang_pred": "und", "score": 0.0, "accepted": False},
                                index=range(len(texts)))
        counts = count_ngrams(texts)
        near = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        best = near.argmax(1)
        score = near[np.arange(len(texts)), best]
        known = np.array([any(c.isalpha() for c in t or "") for t in texts], bool)
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array(self.languages, object)[best], "und"),
            "score": np.where(known, np.clip(score, 0, 1), 0).astype(float),
            "accepted": known & (score >= self.floor[best, _length(counts)])})


def _shortened(text: str) -> Iterator[str]:
    """The text, its first half, the half of that, and so on."""
    size = len(text)
    while size:
        yield text[:size]
        size //= 2


def _floors(scores: pd.DataFrame, languages: list[str], rejected: float) -> dict[str, np.ndarray]:
    """The similarity that all but ``rejected`` of a language's texts reach, by length.

    Few texts don't show so small a share; a normal distribution then does, at a
    bar that is low enough with a confidence of 95 %.
    Lengths with too few texts take the bar of the next shorter ones, languages
    with too few that of all languages together.
    """
    z = -NormalDist().inv_cdf(rejected)

    def by_length(rows: pd.DataFrame) -> np.ndarray:
        floor = np.zeros(_LENGTHS)
        groups = {length: part.to_numpy() for length, part in rows.groupby("length")["score"]}
        for length in range(_LENGTHS):
            found = groups.get(length, np.zeros(0))
            floor[length] = floor[length - 1] if length else 0
            if len(found) >= _ENOUGH:
                wide = z + 1.645 * np.sqrt((1 + z * z / 2) / len(found))
                floor[length] = max(0, min(np.quantile(found, rejected),
                                           found.mean() - wide * found.std()))
        return floor

    overall = by_length(scores)
    own = {name: by_length(scores[scores["lang"] == name]) for name in languages}
    return {name: floor if floor.any() else overall for name, floor in own.items()}


def learn_languages(labelled: DataFrame, per_language: int = 600, clusters: int = 4,
                    rejected: float = 0.001) -> LanguageModel:
    """Fit the model on about ``per_language`` texts of each language.

    ``labelled`` has ``doc_id, text, lang``; rows without a text or language are
    left out. Texts are drawn by the hash of id and text, so reruns agree. The
    sample is the only thing that comes to the driver. Without any labelled text
    the model knows no language. A text is accepted if all but the share
    ``rejected`` of its language's texts of like length are at least as similar.
    That is measured on each half of the sample with centroids of the other half,
    also on shortened texts, so that short ones aren't held to the bar of long ones.
    """
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", "text", "doc_id", (F.xxhash64(F.lit(5), "doc_id", "text") / 2.0**64 + 0.5).alias("draw"))
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS),
                             np.zeros((0, _LENGTHS)))
    share = F.coalesce(*[F.when(F.col("lang") == name, per_language / n) for name, n in sizes.items()])
    half = F.pmod(F.xxhash64(F.lit(6), "doc_id", "text"), F.lit(2)).cast("int").alias("half")
    drawn = rows.where(F.col("draw") < share).select("lang", "text", half)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.minimum(count_ngrams(list(batch["text"])), 65504).astype(np.float16)
            yield pd.DataFrame({"lang": batch["lang"], "half": batch["half"],
                                "counts": [c.tobytes() for c in counts]})

    sample = drawn.mapInPandas(count, "lang string, half int, counts binary").toPandas().sort_values(
        ["lang", "counts"])
    counts = np.vstack([np.frombuffer(c, np.float16) for c in sample["counts"]]).astype(np.float32)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    vectors = _unit(np.log1p(counts) * idf)
    languages, centroids, others = [], [], {}
    for name, part in sample.reset_index(drop=True).groupby("lang"):
        own = vectors[part.index]
        centres = _cluster(own, clusters)
        centroids.append(centres)
        languages += [name] * len(centres)
        for side in (0, 1):
            other = own[part["half"] != side]
            if len(other):
                others[name, side] = _cluster(other, clusters)
    shared = labelled.sparkSession.sparkContext.broadcast((others, idf))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        others, idf = shared.value
        for batch in batches:
            for name, side, text in zip(batch["lang"], batch["half"], batch["text"]):
                counts = count_ngrams(list(_shortened(text)))
                counts = counts[counts.any(1)]
                if (name, side) in others and len(counts):
                    near = _unit(np.log1p(counts) * idf) @ others[name, side].T
                    yield pd.DataFrame({"lang": name, "length": _length(counts),
                                        "score": near.max(1).astype(float)})

    scores = drawn.mapInPandas(compare, "lang string, length int, score double").toPandas()
    floors = _floors(scores, sorted(set(languages)), rejected)
    return LanguageModel(languages, np.vstack(centroids), idf, np.array([floors[n] for n in languages]))


def _judge(docs: DataFrame, model: LanguageModel, piece: int = 256) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([shared.value.predict(list(batch.iloc[i:i + piece]))
                             for i in range(0, max(len(batch), 1), piece)], ignore_index=True)

    return judge(docs["text"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred, score`` and ``accepted`` for every whole text.

    Only ``text`` is looked at. Null texts and texts without a letter get the
    language ``und``, score 0 and are not accepted. Columns of ``docs`` with one
    of the three names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    return docs.select(*[docs[c] for c in kept], _judge(docs, model).alias("__found")).select(
        *kept, "__found.*")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text the model accepts, with all columns."""
    return docs.where(_judge(docs, model)["accepted"])
