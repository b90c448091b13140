"""Drop lines that many documents share, with counts that follow added and deleted documents.

An exact table counts for each distinct line the documents that hold it. Lines at or over
the limit are also marked in cuckoo filters, one for each shard of the key space. Adding
documents raises counts and inserts lines that reach the limit; deleting documents lowers
them and removes lines that fall below, so the store is as if they had never been there.
To clean documents, the filters pick the few lines that may be common while the text is
read, and the exact table decides on those. The rare lines that a filter takes for common by
mistake are then sent along with the filters, so that texts are cleaned where they are read.
Where all filters together are too large to send to every task, lines travel to the filter of
their shard instead, and texts to their common lines. A store can be saved and opened again in
another session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.cuckoo import CuckooFilter
from campusflow.llm.spans import WHITE_SPACE, find_spans, hash_ranges, slices
from campusflow.session import stored

MIN_DOCUMENTS = 10
SHARD_KEYS = 180_000
#: Filters are sent to the tasks up to this many bytes; beyond it lines are sent to the filters.
SENT_BYTES = 64 << 20
#: Lines that the filters take for common by mistake, at most about one in 10,000, are sent along up to this number;
#: beyond it texts are joined to their common lines.
SENT_MISTAKES = 1 << 20
#: Tasks that share the lines of one filter's shard, since one line may stand in a large part of all documents.
TASKS_PER_SHARD = 8


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Key of every line of all texts, and the number of lines per text.

    A line's key is a hash of the line without white space at its ends, A-Z lower-cased;
    a line without any other character has key 0.
    """
    words = find_spans(texts, WHITE_SPACE, lower=True)
    breaks = np.flatnonzero(words.data == 10)
    row = np.searchsorted(words.row_start, breaks, side="right") - 1
    counts = np.bincount(row, minlength=len(texts)) + 1
    start = np.sort(np.concatenate([words.row_start[:-1], breaks + 1]), kind="stable")
    # a text that starts where another's last line break ends has the same position twice; the order does not matter
    line_row = np.repeat(np.arange(len(texts)), counts)
    stop = np.minimum(np.append(start[1:], len(words.data)), words.row_start[line_row + 1])
    low, high = np.searchsorted(words.start, start), np.searchsorted(words.start, stop)
    keys = np.zeros(len(start), np.int64)
    full = high > low
    keys[full] = hash_ranges(words.data, words.start[low[full]], words.end[high[full] - 1]).view(np.int64)
    return keys, counts


def _passes(keys: np.ndarray, filters: list[CuckooFilter]) -> np.ndarray:
    """Which keys the filter of their shard lets pass; key 0 never does."""
    use = keys != 0
    shard = keys % len(filters)
    for i in np.unique(shard[use]):
        here = use & (shard == i)
        use[here] = filters[i].contains(keys[here])
    return use


def _document_lines(docs: DataFrame, filters: list[CuckooFilter] | None = None) -> DataFrame:
    """(doc_id, key) for each distinct line of each document, of those the filters let pass."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            keys, counts = line_keys(piece.column("text"))
            rows = np.repeat(np.arange(len(counts)), counts)
            use = keys != 0 if filters is None else _passes(keys, filters)
            pairs = np.unique(np.stack([rows[use], keys[use]], 1), axis=0)
            yield pa.record_batch({"doc_id": piece.column("doc_id").take(pa.array(pairs[:, 0])), "key": pairs[:, 1].copy()})

    return docs.mapInArrow(lines, "doc_id long, key long")


def _passing(lines: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The (doc_id, key) rows that the filter of their shard lets pass, each looked up where that filter is."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows are sorted so that a shard's filter comes before its lines."""
        current, cuckoo = None, None
        for batch in batches:
            shard, cells = batch.column("shard").to_numpy(), batch.column("cells")
            starts = np.flatnonzero(cells.is_valid().to_numpy(zero_copy_only=False) | np.append(True, shard[1:] != shard[:-1])) if len(shard) else []
            for a, b in zip(starts, [*starts[1:], len(shard)]):
                if cells[a].is_valid:
                    current, cuckoo = shard[a], CuckooFilter(cells=cells[a].as_py())
                    a += 1
                if a < b and current == shard[a]:
                    rows = batch.slice(a, b - a).select(["doc_id", "key"])
                    yield rows.filter(pa.array(cuckoo.contains(rows.column("key").to_numpy())))

    routed = lines.select(F.pmod("key", F.lit(shards)).alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(TASKS_PER_SHARD)).alias("part"),
                          "doc_id", "key", F.lit(None).cast("binary").alias("cells"))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(TASKS_PER_SHARD - 1).cast("long")))
    held = filters.select("shard", parts.alias("part"), F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("key"), "cells")
    return (held.union(routed).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("cells").isNull())
            .mapInArrow(look_up, "doc_id long, key long"))


def _without(piece: pa.RecordBatch, counts: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
    """The documents of ``piece`` without the lines marked in ``common``, which follows the lines of all texts."""
    texts, dropped = [], []
    for text, out in zip(piece.column("text").to_pylist(), np.split(common, np.cumsum(counts)[:-1])):
        dropped.append(int(out.sum()))
        texts.append("\n".join(x for x, gone in zip(text.split("\n"), out) if not gone) if dropped[-1] else text or "")
    return pa.record_batch({"doc_id": piece.column("doc_id"), "text": pa.array(texts, pa.string()), "n_lines": counts.astype(np.int64), "n_dropped": np.array(dropped, np.int64)})


@dataclass
class LineStore:
    counts: DataFrame   # key, n_docs
    filters: DataFrame  # shard, cells
    shards: int
    min_docs: int = MIN_DOCUMENTS

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = MIN_DOCUMENTS) -> "LineStore":
        return cls(spark.createDataFrame([], "key long, n_docs long"), spark.createDataFrame([], "shard long, cells binary"), 1, min_docs)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LineStore":
        """The store that ``save`` wrote to ``path``."""
        about = spark.read.parquet(f"{path}/about").first()
        return cls(spark.read.parquet(f"{path}/counts"), spark.read.parquet(f"{path}/filters"), about.shards, about.min_docs)

    def save(self, path: str) -> None:
        """Write the store to a new folder. ``about`` is written last, so that an unfinished store cannot be opened."""
        self.counts.write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")
        self.counts.sparkSession.createDataFrame([(self.shards, self.min_docs)], "shards long, min_docs long").write.parquet(f"{path}/about")

    def add(self, docs: DataFrame) -> "LineStore":
        """The store with the lines of ``docs`` (doc_id, text) added. Each row counts as a document."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> "LineStore":
        """The store without the lines of ``docs``, which must have been added before."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, by: int) -> "LineStore":
        lines = _document_lines(docs.select(F.col("doc_id").cast("long"), "text"))
        change = lines.groupBy("key").agg((F.count("*") * by).alias("change"))
        zero = F.lit(0).cast("long")
        merged = stored(self.counts.join(change, "key", "full").select(
            "key", F.coalesce("n_docs", zero).alias("before"), (F.coalesce("n_docs", zero) + F.coalesce("change", zero)).alias("n_docs")), "line-counts")
        common = merged.where(F.col("n_docs") >= self.min_docs)
        shards = max(self.shards, 1 + common.count() // SHARD_KEYS)
        if shards == self.shards:
            crossed = merged.where((F.col("before") >= self.min_docs) != (F.col("n_docs") >= self.min_docs))
            old = self.filters
        else:  # more shards than before: all filters are built anew from the exact counts
            crossed, old = common, self.filters.limit(0)
        new = crossed.select(F.pmod("key", F.lit(shards)).alias("shard"), "key", (F.col("n_docs") >= self.min_docs).alias("common"))

        def update(key: tuple, have: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
            cuckoo = CuckooFilter(cells=have["cells"].iloc[0]) if len(have) else CuckooFilter()
            cuckoo.delete(changes["key"][~changes["common"]].to_numpy(np.int64))
            if not cuckoo.insert(changes["key"][changes["common"]].to_numpy(np.int64)):
                raise RuntimeError(f"line filter {key[0]} is full")
            return pd.DataFrame({"shard": [key[0]], "cells": [cuckoo.cells.tobytes()]})

        filters = old.groupBy("shard").cogroup(new.groupBy("shard")).applyInPandas(update, "shard long, cells binary")
        return LineStore(merged.where("n_docs > 0").select("key", "n_docs"), stored(filters, "line-filters"), shards, self.min_docs)

    def sent_filters(self) -> list[CuckooFilter] | None:
        """The filters of all shards, or None where they are too large to send to every task."""
        if self.shards * CuckooFilter().cells.nbytes > SENT_BYTES:
            return None
        filters = [CuckooFilter(1) for _ in range(self.shards)]
        for r in self.filters.collect():
            filters[r.shard] = CuckooFilter(cells=bytes(r.cells))
        return filters

    def common_lines(self, docs: DataFrame, mistaken_by: list[CuckooFilter] | None = None) -> DataFrame:
        """(doc_id, keys): the common lines of each document that has any.

        With ``mistaken_by``, instead the lines that these filters take for common although they are not.
        """
        filters = mistaken_by or self.sent_filters()
        lines = _document_lines(docs, filters) if filters else _passing(_document_lines(docs), self.filters, self.shards)
        common = self.counts.where(F.col("n_docs") >= self.min_docs)
        return lines.join(common, "key", "left_anti" if mistaken_by else "inner").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, text) without common lines: doc_id, text, n_lines (before) and n_dropped.

        Null text is one empty line, and lines of white space alone are never dropped.
        """
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        schema = "doc_id long, text string, n_lines long, n_dropped long"
        filters = self.sent_filters()
        if filters:
            mistaken = stored(self.common_lines(docs, mistaken_by=filters).select(F.explode("keys").alias("key")).distinct(), "mistaken-lines")
            if mistaken.count() <= SENT_MISTAKES:
                wrong = mistaken.toPandas()["key"].to_numpy(np.int64)

                def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                    for piece in slices(batches):
                        keys, counts = line_keys(piece.column("text"))
                        common = _passes(keys, filters)
                        common[common] = ~np.isin(keys[common], wrong)
                        yield _without(piece, counts, common)

                return docs.mapInArrow(drop, schema)

        def drop_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches):
                keys, counts = line_keys(piece.column("text"))
                lines = zip(np.split(keys, np.cumsum(counts)[:-1]), piece.column("keys").to_pylist())
                yield _without(piece, counts, np.concatenate([np.isin(own, np.array(common or [], np.int64)) for own, common in lines]))

        found = self.common_lines(docs).withColumnRenamed("doc_id", "found_id")
        return (docs.join(found.hint("merge"), F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select("doc_id", "text", "keys")
                .mapInArrow(drop_found, schema))


def document_lines_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more of them share, as line counts and a digest of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    cleaned = LineStore.empty(spark).add(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
