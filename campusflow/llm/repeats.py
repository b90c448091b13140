"""Remove passages that an earlier document holds already.

A passage repeats where two suffixes of texts, read from any of their words, begin with the
same ``length`` words: in a tree of all suffixes they meet at a node that deep. Longer
passages are runs of such places. The tree is only built where it can have these nodes:
short pieces are compared first by hash, sampled so that each run of ``length`` words holds
one that depends on the run alone.

Suffixes with the same shared piece go to one task, where they are cut off at the depth that
matters and sorted. Sorted suffixes are the leaves of their subtree from left to right: those
below one deep node are neighbours, and their words are compared as they stream by. The
smallest document below a node keeps its passage, and the others lose it. Suffixes that start
at successive words share most of their words, so they travel as one stretch of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.spans import WHITE_SPACE, find_spans, hash_spans, slices, whole_windows, window_hashes

LENGTH = 13
PIECE = 5
LAST = (1 << 63) - 1


def _windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its text, its first word, the hash of its sampled piece and its own."""
    spans = find_spans(texts, WHITE_SPACE)
    words = hash_spans(spans)
    at = whole_windows(spans, length)
    piece = min(PIECE, length)
    least, reach, width = window_hashes(words, piece), 1, length - piece + 1
    while reach < width:  # smallest hash among the pieces inside the window
        step = min(reach, width - reach)
        least = np.minimum(least[:len(least) - step], least[step:])
        reach += step
    return spans.row[at], at - spans.first[spans.row[at]], least[at].view(np.int64), window_hashes(words, length)[at].view(np.int64)


def _distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def _listed(found: DataFrame) -> DataFrame:
    """(doc, hashes) from rows (hash, doc)."""
    return found.groupBy("doc").agg(F.collect_list("hash").alias("hashes"))


def _shared(hashes: DataFrame) -> DataFrame:
    """(doc, hashes): the hashes of each document that other rows of (hash, doc) have too."""
    def met_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted, so equal ones are neighbours; the last row waits for the next batch."""
        held, before = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            value = rows.column("hash").to_numpy()
            same = np.concatenate([[value[0] == before], value[1:] == value[:-1]])
            yield rows.slice(0, len(value) - 1).filter(pa.array(same[:-1] | same[1:]))
            held, before = rows.slice(len(value) - 1), value[-2] if len(value) > 1 else before
        if held is not None and held.column("hash")[0].as_py() == before:
            yield held

    return _listed(hashes.repartition("hash").sortWithinPartitions("hash").mapInArrow(met_twice, "hash long, doc long"))


def _with_hashes(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with their ``hashes``. Always joined with the same columns, so that Spark shuffles the texts only once."""
    return docs.join(found.hint("merge"), "doc", "left").select("doc_id", "doc", "text", "hashes")


def _among(rows: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in its row's list; ``rows`` ascend, and null lists are empty."""
    found, bounds = np.zeros(len(values), bool), np.searchsorted(rows, np.arange(len(lists) + 1))
    for i in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
        here = np.s_[bounds[i]:bounds[i + 1]]
        found[here] = np.isin(values[here], lists[i].values.to_numpy())
    return found


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """(suffix, doc, hash): the first ``length`` words of each suffix that may begin like one of another document.

    Equal suffixes are in one partition.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, _, piece, _ = _windows(part.column("text"), length)
            new = np.ones(len(piece), bool)
            new[1:] = (piece[1:] != piece[:-1]) | (rows[1:] != rows[:-1])
            rows, piece = _distinct(rows[new], piece[new])
            yield pa.record_batch({"hash": piece, "doc": part.column("doc").take(pa.array(rows))})

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Successive suffixes with the same piece, as the words that they begin with."""
        for part in slices(batches):
            part = part.filter(part.column("hashes").is_valid())
            if not part.num_rows:
                continue
            rows, at, piece, _ = _windows(part.column("text"), length)
            use = _among(rows, piece, part.column("hashes"))
            rows, at, piece = rows[use], at[use], piece[use]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(rows))[:len(first)] - 1
            bounds, found = np.searchsorted(rows[first], np.arange(len(part) + 1)), []
            for i, text in enumerate(part.column("text").cast(pa.binary())):
                words, here = text.as_py().split(), np.s_[bounds[i]:bounds[i + 1]]
                found += [b" ".join(words[a:b + length]) for a, b in zip(at[first[here]].tolist(), at[last[here]].tolist())]
            yield pa.record_batch({"piece": piece[first], "doc": part.column("doc").take(pa.array(rows[first])), "words": pa.array(found, pa.binary())})

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "words"):
            spans = find_spans(part.column("words"), WHITE_SPACE)
            at, text = whole_windows(spans, length), spans.data.tobytes()
            found = [text[a:b] for a, b in zip(spans.start[at].tolist(), spans.end[at + length - 1].tolist())]
            yield pa.record_batch({"suffix": pa.array(found, pa.binary()), "doc": part.column("doc").take(pa.array(spans.row[at])),
                                   "hash": window_hashes(hash_spans(spans), length)[at].view(np.int64)})

    near = _shared(docs.select("doc", "text").mapInArrow(pieces, "hash long, doc long"))
    found = _with_hashes(docs, near).mapInArrow(stretches, "piece long, doc long, words binary")
    return found.repartition("piece").mapInArrow(suffixes, "suffix binary, doc long, hash long")


def _repeated(docs: DataFrame, length: int) -> DataFrame:
    """(doc, hashes): each document's windows of ``length`` words that a smaller document holds too."""
    def below_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Under each node the smallest document comes first, and only that is held."""
        last, first_doc = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            suffix, doc = batch.column("suffix").to_numpy(zero_copy_only=False), batch.column("doc").to_numpy()
            new = np.append(suffix[0] != last, suffix[1:] != suffix[:-1]).astype(bool)
            node = np.maximum.accumulate(np.where(new, np.arange(len(doc)), -1))
            smallest = np.where(node < 0, first_doc, doc[node])
            last, first_doc = suffix[-1], smallest[-1]
            yield batch.select(["hash", "doc"]).filter(pa.array(doc > smallest))

    subtrees = _suffixes(docs, length).sortWithinPartitions("suffix", "doc")
    return _listed(subtrees.mapInArrow(below_nodes, "hash long, doc long"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) without the passages of ``length`` words or more that a smaller doc_id holds.

    Words are split at ASCII white space. Returns doc_id, text (the words left, with single
    spaces), n_words and n_removed. Every window is judged on the input. Null text has no words.
    Rows with equal doc_id do not take from each other, and null ids come last.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            texts, repeated = piece.column("text"), piece.column("hashes")
            rows = at = np.zeros(0, np.int64)
            if repeated.null_count < len(piece):
                rows, at, _, window = _windows(texts, length)
                use = _among(rows, window, repeated)
                rows, at = rows[use], at[use]
            bounds, kept, sizes, gone = np.searchsorted(rows, np.arange(len(texts) + 1)), [], [], []
            for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                sizes.append(len(words))
                start = at[bounds[i]:bounds[i + 1]]
                if len(start):
                    edge = np.zeros(len(words) + 1, np.int64)
                    edge[start] += 1
                    edge[start + length] -= 1
                    words = [w for w, inside in zip(words, np.cumsum(edge[:-1]) > 0) if not inside]
                gone.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                                   "n_words": np.array(sizes, np.int64), "n_removed": np.array(gone, np.int64)})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")
    return _with_hashes(rows, _repeated(rows, length)).mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated passages, as word counts and a digest of what is left."""
    found = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
