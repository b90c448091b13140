"""Identify each document's language by its nearest centroid.

A text becomes a vector of hashed three-byte sequences of its lower-cased letters,
weighted by how rare each is (TF-IDF) and scaled to length one. Labelled texts of
each language are clustered into several centroids, since one language may hold
several kinds of text, and a document gets the language of the centroid with the
highest cosine. A document far from all centroids, by the measure of the texts
learned from, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.spans import slices, text_bytes

DIMENSIONS = 2048
CENTROIDS = 4
ROWS_PER_LANGUAGE = 800
UNKNOWN = "und"
REJECTED_SHARE = 0.5

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:97] = 32
_LETTERS[123:128] = 32


def sequence_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte sequences, one row per text; all but letters counts as space."""
    data, where = text_bytes(pc.utf8_lower(texts.fill_null("")))
    letters = _LETTERS[data]
    if len(letters) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    code = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    slot = (code >> np.uint32(21)).astype(np.int64)
    sizes = np.diff(where)
    slot += np.repeat(np.arange(len(texts)) * DIMENSIONS, sizes)[:-2]
    within = np.ones(len(slot), bool)
    for back in (1, 2):  # sequences that run into the next text
        cut = where[1:-1] - back
        within[cut[(cut >= 0) & (cut < len(slot))]] = False
    within &= ~((letters[:-2] == 32) & (letters[1:-1] == 32))
    return np.bincount(slot[within], minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    names: list[str]        # language of each centroid
    centroids: np.ndarray
    rarity: np.ndarray
    nearest: float          # least cosine that is accepted

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.rarity)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is accepted, for each text."""
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        cosine = self.vectors(sequence_counts(texts)) @ self.centroids.T
        best = cosine.argmax(1)
        score = np.where(lettered, np.clip(cosine.max(1), 0, 1), 0).astype(np.float64)
        names = [self.names[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
        return names, score, lettered & (score >= self.nearest)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of up to ``k`` clusters by cosine; each start is the row farthest from those before."""
    centres = _unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        owner = (vectors @ centres.T).argmax(1)
        centres = np.vstack([_unit(vectors[owner == i].mean(0, keepdims=True)) if (owner == i).any() else centres[i:i + 1] for i in range(len(centres))])
    return centres


def _remainder(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 3


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled rows (doc_id, text, lang) outside the held-out third.

    At most about ``rows_per_language`` texts of each language, picked by a hash of
    doc_id, are learned from; this bound is what the model's centre statistics rest on.
    """
    usable = docs.where("text is not null and lang is not null").where(_remainder() != 1).select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    picked = F.lit(False)
    for lang, n in sizes.items():
        share = int(min(1.0, rows_per_language / n) * (1 << 30))
        picked = picked | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) < share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            rows = np.minimum(sequence_counts(piece.column("text")), 65535).astype(np.uint16)
            yield pa.record_batch({"lang": piece.column("lang"), "counts": pa.array([r.tobytes() for r in rows], pa.binary())})

    rows = usable.where(picked).select("text", "lang").mapInArrow(count, "lang string, counts binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), 1.0)
    counts = np.stack([np.frombuffer(r.counts, np.uint16) for r in rows]).astype(np.float32)
    langs = np.array([r.lang for r in rows])
    model = LanguageModel([], np.zeros((0, DIMENSIONS)), np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1, 0.0)
    vectors, parts = model.vectors(counts), []
    for lang in sorted(sizes):
        if (langs == lang).any():
            parts.append(cluster(vectors[langs == lang], CENTROIDS))
            model.names += [lang] * len(parts[-1])
    model.centroids = np.vstack(parts).astype(np.float32)
    model.nearest = float(REJECTED_SHARE * np.quantile((vectors @ model.centroids.T).max(1), 0.005))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each document (doc_id, text): held_out, lang_pred, score (cosine) and accepted.

    Texts that are null or have no letter get ``und``, score 0 and are not accepted.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            names, score, accepted = model.predict(piece.column("text"))
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "held_out": piece.column("held_out"), "lang_pred": names, "score": score, "accepted": accepted})

    held_out = F.coalesce(_remainder() == 1, F.lit(False)).alias("held_out")
    return (docs.select(F.col("doc_id").cast("long"), held_out, "text")
            .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean"))


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs``, all columns, without the documents whose language is rejected."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            yield piece.filter(pa.array(model.predict(piece.column("text"))[2]))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify(docs, train(docs))
