"""Pack tokenised documents into few training sequences of equal capacity.

Documents are cut only where they are longer than a sequence. Each sequence is
filled greedily with the longest documents that fit; then its smallest document gives
way to two others where these fill the widened gap more tightly.

Which documents fit together depends on their lengths alone. The packing is therefore
planned on the number of pieces of each length, which is never more than ``capacity``
numbers, and one step of the plan covers all sequences of equal make-up. A piece finds
its place from its rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from campusflow.llm.spans import slices
from campusflow.llm.token_files import encoder
from campusflow.session import stored

CAPACITY = 2048
END_OF_DOCUMENT = 0
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def plan_packing(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length n, as runs of pieces of equal length.

    Returns a row for each run, ordered by length and rank: length, rank of its first
    piece, pieces of that length in each sequence, first sequence, offset in the sequence.
    """
    left = counts.astype(np.int64)
    rank = np.zeros_like(left)
    lengths = np.arange(capacity + 1)
    runs, sequence = [], 0
    while left.any():
        spare = left.copy()
        chosen, gap = {}, capacity
        fits = np.maximum.accumulate(np.where(spare > 0, lengths, 0))
        while n := int(fits[gap]):
            take = int(min(gap // n, spare[n]))
            chosen[n] = take
            spare[n] -= take
            gap -= take * n
            if not spare[n]:
                fits = np.maximum.accumulate(np.where(spare > 0, lengths, 0))
        needed = dict(chosen)
        smallest = min(chosen)
        pair = _tightest_pair(spare, fits, gap + smallest) if gap else None
        if pair and sum(pair) > smallest:
            chosen[smallest] -= 1
            for n in pair:
                chosen[n] = chosen.get(n, 0) + 1
                needed[n] = needed.get(n, 0) + 1
        chosen = {n: k for n, k in sorted(chosen.items(), reverse=True) if k}
        # The same choices follow again for as long as every length they looked at lasts.
        times = 1 + min((int(left[n]) - needed[n]) // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((n, rank[n], k, sequence, offset))
            rank[n] += times * k
            left[n] -= times * k
            offset += n * k
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _tightest_pair(spare: np.ndarray, fits: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two spare pieces that leave the least of ``room``, longer one first."""
    first = np.flatnonzero(spare[:room] > 0)
    if not len(first):
        return None
    second = fits[np.minimum(room - first, np.where(spare[first] > 1, first, first - 1))]
    total = np.where(second > 0, first + second, 0)
    best = int(total.argmax())
    return (int(first[best]), int(second[best])) if total[best] else None


def _encoded_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Pieces of all documents; ``nth`` numbers those of equal length within their ``part``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, seen = encoder(vocabulary), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for rows in slices(batches):
            ids, sizes = code.encode(rows.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = np.where(piece > 0, (sizes - n * capacity)[row] + piece * capacity, 0)
            length = np.where(piece > 0, capacity, (sizes - (n - 1) * capacity)[row])
            bounds = np.concatenate([[0], np.cumsum(length)])
            order = np.argsort(length, kind="stable")
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.searchsorted(length[order], length[order])
            nth += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            found = {"doc_id": rows.column("doc_id").take(pa.array(row)), "piece": piece.astype(np.int32), "start": start, "length": length,
                     "ids_crc32": pa.array(sums, pa.int64()), "part": np.full(len(row), part, np.int32), "nth": nth}
            if with_ids:
                found["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch(found)

    schema = StructType([StructField("doc_id", LongType()), StructField("piece", IntegerType()), *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32")),
                         StructField("part", IntegerType()), StructField("nth", LongType()), *([StructField("ids", ArrayType(IntegerType()))] if with_ids else [])])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """Place every piece of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    ``vocabulary`` is a tokenizer file that every executor can read; ``end_id`` follows
    each document. Longer documents are cut into full sequences, with what is left over as
    the first piece. Returns doc_id, piece, start (its document's ids before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers), sequence_id and offset,
    and the ids themselves if ``with_ids``. Null and empty texts are their end id alone.
    Every row is a document of its own, whether or not its doc_id is null or repeated.
    """
    pieces = stored(_encoded_pieces(docs, vocabulary, capacity, end_id, with_ids), "packing-pieces")
    counts = stored(pieces.groupBy("part", "length").count(), "packing-counts")
    total = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        total[row.length] = row.n
    runs = plan_packing(total, capacity)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, length = batch.column("rank").to_numpy(), batch.column("length").to_numpy()
            _, first, each, sequence, offset = runs[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["rank"]).columns, pa.array(sequence + (rank - first) // each), pa.array(offset + length * ((rank - first) % each))],
                                             [*batch.drop_columns(["rank"]).schema.names, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.join(before, ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []), (F.col("before") + F.col("nth")).alias("rank")))
    schema = StructType([*ranked.drop("rank").schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def packed_sequences(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids, and doc_ids and lengths of the pieces in order."""
    pieces = packed_documents(docs, vocabulary, capacity, end_id, with_ids=True)
    inside = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return (pieces.groupBy("sequence_id").agg(inside.alias("pieces"))
            .select("sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.length").alias("lengths")))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
