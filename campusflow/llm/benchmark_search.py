"""Find passages of benchmark items in documents with a multi-pattern search over words.

Every window of consecutive item words is a pattern. A table tells, for each
block of three words, how far the search may jump when it meets that block; only
where the jump is zero can a window end. There, the windows that end in the same
block are compared with the text word by word. The search runs over many stretches
of text at once, so each jump is one numpy step for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.spans import NOT_ALPHANUMERIC, STEP, U64, Spans, find_spans, hash_spans, slices

WINDOW = 10
BLOCK = 3
STRETCH = 512
TABLE_BITS = 20
PATTERN_BYTES = 32 << 20


def _blocks(words: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each given word."""
    total = words[end - size + 1].copy()
    for back in range(size - 2, -1, -1):
        total = total * STEP + words[end - back]
    return total


@dataclass
class Patterns:
    """Windows of one length with their jump table and buckets by last block."""

    size: int
    windows: np.ndarray   # distinct windows as rows of word hashes, ordered by bucket
    buckets: np.ndarray   # each window's last-block hash
    first: np.ndarray     # where each window's items start in ``items``, and the end
    items: np.ndarray
    jump: np.ndarray

    @classmethod
    def build(cls, windows: np.ndarray, owners: np.ndarray) -> "Patterns":
        size = windows.shape[1]
        block = min(BLOCK, size)
        distinct, which = np.unique(windows, axis=0, return_inverse=True)
        flat, ends = distinct.reshape(-1), np.arange(len(distinct)) * size + size - 1
        last = _blocks(flat, ends, block)
        order = np.argsort(last, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        pairs = np.unique(np.stack([rank[which.reshape(-1)], owners], 1), axis=0)
        jump = np.full(1 << TABLE_BITS, size - block + 1, np.int64)
        for back in range(size - block, -1, -1):
            jump[_blocks(flat, ends - back, block) >> U64(64 - TABLE_BITS)] = back
        return cls(size, distinct[order], last[order], np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1], jump)

    def search(self, words: np.ndarray, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence."""
        block = min(BLOCK, self.size)
        low, high = spans.first[:-1] + self.size - 1, spans.first[1:]
        n = np.maximum(0, -(-(high - low) // STRETCH))
        at = np.repeat(low, n) + STRETCH * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
        stop = np.minimum(at + STRETCH, np.repeat(high, n))
        ends = [np.zeros(0, np.int64)]
        while len(at):
            jump = self.jump[_blocks(words, at, block) >> U64(64 - TABLE_BITS)]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        end = np.concatenate(ends)
        last = _blocks(words, end, block)
        low, high = np.searchsorted(self.buckets, last), np.searchsorted(self.buckets, last, side="right")
        n = high - low
        window = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(end - self.size + 1, n)
        for k in range(self.size):
            same = words[start + k] == self.windows[window, k]
            start, window = start[same], window[same]
        return start, window


def build_patterns(texts: list[str | None], size: int = WINDOW) -> list[Patterns]:
    """Patterns of all items, by window length; an item shorter than a window is one window."""
    spans = find_spans(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
    words = hash_spans(spans)
    lengths: dict[int, tuple[list, list]] = {}
    for item, (a, b) in enumerate(zip(spans.first[:-1], spans.first[1:])):
        if b > a:
            windows = np.lib.stride_tricks.sliding_window_view(words[a:b], min(size, b - a))
            found, owners = lengths.setdefault(windows.shape[1], ([], []))
            found.append(windows)
            owners.append(np.full(len(windows), item))
    return [Patterns.build(np.concatenate(found), np.concatenate(owners)) for found, owners in lengths.values()]


def find_items(texts: pa.Array, patterns: list[Patterns]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Per text: its number of words, the words inside an occurrence, and the items that occur."""
    spans = find_spans(texts, NOT_ALPHANUMERIC, lower=True)
    words = hash_spans(spans)
    edge = np.zeros(len(words) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for p in patterns:
        start, window = p.search(words, spans)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + p.size, -1)
        n = p.first[window + 1] - p.first[window]
        item = p.items[np.repeat(p.first[window], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        pairs.append(np.stack([np.repeat(spans.row[start], n), item], 1))
    hit = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    found = np.unique(np.concatenate(pairs), axis=0)
    rows = np.arange(1, len(texts))
    inside = np.split(hit - spans.first[spans.row[hit]], np.searchsorted(spans.row[hit], rows))
    return spans.counts, inside, np.split(found[:, 1], np.searchsorted(found[:, 0], rows))


def _pattern_sets(benchmark: DataFrame, size: int) -> Iterator[tuple[bool, list[str], list[Patterns]]]:
    """Whether it is the last set, item ids and patterns, in as many sets as keep each one's text near ``PATTERN_BYTES``."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = 1 + total // PATTERN_BYTES
    for k in range(sets):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(sets)) == k).collect()
        yield k == sets - 1, [r.id for r in rows], build_patterns([r.text for r in rows], size)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Occurrences of ``benchmark`` items (item_id, text) in ``docs`` (doc_id, text).

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z
    lower-cased. Returns per document doc_id, n_words, n_hit (words inside an occurrence
    of a ``size``-word window of an item), n_items, items_sha256 (of the sorted item ids,
    joined by commas) and contaminated. Null, empty and wordless texts have no words. Items
    without words match nothing, and items that share an id count once. Every row is a
    document of its own, whether or not its doc_id is null or repeated.
    """
    found = docs.select(F.col("doc_id").cast("long"), "text", F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for last, ids, patterns in _pattern_sets(benchmark, size):
        def search(batches: Iterator[pa.RecordBatch], last=last, ids=ids, patterns=patterns) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches):
                counts, inside, items = find_items(piece.column("text"), patterns)
                hits = [[*old, *new] for old, new in zip(piece.column("hits").to_pylist(), inside)]
                items = [[*old, *(ids[i] for i in new)] for old, new in zip(piece.column("items").to_pylist(), items)]
                yield pa.record_batch({"doc_id": piece.column("doc_id"), **({"n_words": counts.astype(np.int64)} if last else {"text": piece.column("text")}),
                                       "hits": pa.array(hits, pa.list_(pa.int64())), "items": pa.array(items, pa.list_(pa.string()))})

        # Each row passes all sets in turn within its task, so none is ever looked up by its id.
        found = found.mapInArrow(search, f"doc_id long, {'n_words long' if last else 'text string'}, hits array<long>, items array<string>")
    items = F.array_sort(F.array_distinct("items"))
    n_hit = F.size(F.array_distinct("hits")).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                            F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs``, all columns, without the documents that hold a window of a benchmark item."""
    schema = docs.schema
    for _, _, patterns in _pattern_sets(benchmark, size):
        def keep(batches: Iterator[pa.RecordBatch], patterns=patterns) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches):
                _, inside, _ = find_items(piece.column("text"), patterns)
                yield piece.filter(pa.array([not len(x) for x in inside]))

        docs = docs.mapInArrow(keep, schema)
    return docs


def document_matches(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
