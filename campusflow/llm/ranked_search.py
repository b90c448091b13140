"""Find the documents that rank highest for each of many search texts.

A document is a vector of impacts, one for each search term it holds: how much the term
counts there, given its repeats and the document's length. Its score is the product of
that vector with the weighted terms of the search text. The product can't pass the product of the two
vectors' lengths. Documents are therefore ordered by vector length and cut into buckets,
and a search ends at the first bucket too short to reach its tenth best score so far.
Inside a bucket, the rare terms give most of each product exactly and the vector lengths
bound the rest. Only documents that could still rank are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from campusflow.llm.spans import NOT_ALPHANUMERIC, U64, find_spans, hash_spans, slices

TOP = 10
SEARCH_BYTES = 4 << 20
BUCKET = 256
BLOCK_DOCUMENTS = 1 << 14
BLOCK_ENTRIES = 1 << 21
#: Products of vector lengths are rounded; whole scores this close to the bound are looked at.
SLACK = 1 + 1e-9
NO_ID = np.iinfo(np.int64).min


@dataclass
class Terms:
    """Distinct terms of a set of search texts, and each text's terms with their repeats."""

    hashes: np.ndarray
    first: np.ndarray    # where each text's terms start in ``term``, and the end
    term: np.ndarray
    repeats: np.ndarray
    likely: np.ndarray   # flags by leading bits of the hash

    @classmethod
    def build(cls, texts: list[str | None]) -> "Terms":
        spans = find_spans(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        hashes, which = np.unique(hash_spans(spans), return_inverse=True)
        pairs, repeats = np.unique(np.stack([spans.row, which.reshape(-1)], 1), axis=0, return_counts=True)
        likely = np.zeros(1 << 16, bool)
        likely[hashes >> U64(48)] = True
        return cls(hashes, np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1)), pairs[:, 1], repeats, likely)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text, and (text, term, occurrences) of every search term in it."""
        spans = find_spans(texts, NOT_ALPHANUMERIC, lower=True)
        words = hash_spans(spans)
        at = np.flatnonzero(self.likely[words >> U64(48)])
        place = np.minimum(np.searchsorted(self.hashes, words[at]), max(len(self.hashes) - 1, 0))
        same = self.hashes[place] == words[at]
        keys, n = np.unique(spans.row[at[same]] * len(self.hashes) + place[same], return_counts=True)
        row, term = np.divmod(keys, max(len(self.hashes), 1))
        return spans.counts.astype(np.int64), row, term, n


class Search:
    """The best documents so far for each search text, over blocks of documents."""

    def __init__(self, terms: Terms, weights: np.ndarray, top: int):
        self.terms, self.weights, self.top, self.root = terms, weights, top, np.sqrt(weights)
        n = len(terms.first) - 1
        self.score, self.doc = [np.zeros(0, np.int64)] * n, [np.zeros(0, np.int64)] * n
        self.needed = np.zeros(n)
        self.queries = []
        for a, b in zip(terms.first[:-1], terms.first[1:]):
            order = a + np.argsort(-weights[terms.term[a:b]], kind="stable")
            value = terms.repeats[order] * self.root[terms.term[order]]
            rest = np.sqrt(np.concatenate([np.cumsum((value ** 2)[::-1])[::-1], [0.0]]))
            focus = int(np.argmax(rest <= 0.5 * rest[0]))
            self.queries.append((terms.term[order[:focus]], value[:focus], rest[focus]))
        self.length = np.sqrt(np.bincount(np.repeat(np.arange(n), np.diff(terms.first)), terms.repeats ** 2 * weights[terms.term], n))

    def add(self, docs: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Search one block; ``row`` (ascending), ``term`` and ``impact`` are its vectors' entries."""
        value = impact * self.root[term]
        length = np.sqrt(np.bincount(row, value ** 2, len(docs)))
        order = np.argsort(-length, kind="stable")
        order = order[:np.count_nonzero(length)]
        first = np.searchsorted(row, np.arange(len(docs) + 1))
        searching = np.arange(len(self.queries))
        for at in range(0, len(order), BUCKET):
            bucket = order[at:at + BUCKET]
            searching = searching[self.length[searching] * length[bucket[0]] * SLACK >= self.needed[searching]]
            if not len(searching):
                break
            n = first[bucket + 1] - first[bucket]
            start = np.cumsum(n) - n
            entries = np.repeat(first[bucket] - start, n) + np.arange(n.sum())
            inside = np.repeat(np.arange(len(bucket)), n)
            by_term = np.argsort(term[entries], kind="stable")
            bounds = np.searchsorted(term[entries][by_term], np.arange(len(self.root) + 1))
            inside_by_term, value_by_term = inside[by_term], value[entries][by_term]
            for query in searching:
                able = self._able(query, length[bucket], bounds, inside_by_term, value_by_term)
                if len(able):
                    self._rescore(query, docs[bucket[able]], first[bucket[able]], n[able], term, impact)

    def _able(self, query: int, length: np.ndarray, bounds: np.ndarray, inside: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Documents of a bucket whose coordinates allow the score that this search needs."""
        if not self.needed[query]:
            return np.arange(len(length))
        terms, wanted, rest = self.queries[query]
        n = bounds[terms + 1] - bounds[terms]
        at = np.repeat(bounds[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        exact = np.bincount(inside[at], value[at] * np.repeat(wanted, n), len(length))
        used = np.bincount(inside[at], value[at] ** 2, len(length))
        # Rounding can leave a little of a vector that has been used up.
        left = np.sqrt(np.maximum(length ** 2 * SLACK - used, 0))
        return np.flatnonzero((exact + rest * left) * SLACK >= self.needed[query])

    def _rescore(self, query: int, docs: np.ndarray, first: np.ndarray, n: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        a, b = self.terms.first[query:query + 2]
        factor = np.zeros(len(self.root), np.int64)
        factor[self.terms.term[a:b]] = self.terms.repeats[a:b] * self.weights[self.terms.term[a:b]]
        start = np.cumsum(n) - n
        at = np.repeat(first - start, n) + np.arange(n.sum())
        score = np.add.reduceat(factor[term[at]] * impact[at], start)
        score, docs = np.concatenate([self.score[query], score[score > 0]]), np.concatenate([self.doc[query], docs[score > 0]])
        best = np.lexsort((docs, -score))[:self.top]
        self.score[query], self.doc[query] = score[best], docs[best]
        if len(best) == self.top:
            self.needed[query] = score[best[-1]]


def _search_sets(items: DataFrame) -> Iterator[tuple[pa.Array, Terms]]:
    """Ids and terms of the search texts, in as many sets as keep each one near ``SEARCH_BYTES``."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = 1 + total // SEARCH_BYTES
    for k in range(sets):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == k).select("item_id", "text").toArrow()
        if rows.num_rows:
            yield rows["item_id"].combine_chunks(), Terms.build(rows["text"].to_pylist())


def _statistics(docs: DataFrame, terms: Terms) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and the documents that hold each search term."""
    size = len(terms.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for piece in slices(batches):
            n, _, term, _ = terms.count(piece.column("text"))
            total += np.bincount(term, minlength=size + 2)
            total[size:] += np.count_nonzero(n), n.sum()
        yield pa.record_batch({"what": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(size + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n").alias("n")).collect():
        total[row.what] = row.n
    return int(total[size]), int(total[size + 1]), total[:size]


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Terms are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z
    lower-cased, compared by 64-bit hashes. A term's weight falls with the number of documents that hold it; its
    impact in a document rises with its repeats there, ever more slowly, and falls with the
    document's length. Returns item_id, rank (from 1), doc_id and score. Documents of equal
    score rank by doc_id, null first. Documents that share no weighted term with an item are left
    out, so null and wordless texts on either side return nothing. Rows that share an id are
    documents, or searches, of their own.

    Each set of search texts reads the documents twice: to count, and to search.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = StructType([StructField("item", LongType()), StructField("item_id", items.schema["item_id"].dataType), StructField("doc_id", LongType()), StructField("score", LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for number, (ids, terms) in enumerate(_search_sets(items)):
        n_docs, n_words, holding = _statistics(docs, terms)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

        def search(batches: Iterator[pa.RecordBatch], number=number, ids=ids, terms=terms, weights=weights, n_docs=n_docs, n_words=n_words) -> Iterator[pa.RecordBatch]:
            best, block, size, entries = Search(terms, weights, top), [], 0, 0
            for piece in slices(batches):
                n, row, term, times = terms.count(piece.column("text"))
                longer = 100 - 75 + 75 * n * n_docs // max(n_words, 1)
                impact = 1_000_000_000 * times // (1000 * times + 8 * longer[row])
                block.append((piece.column("doc_id").fill_null(NO_ID).to_numpy(), row + size, term, impact))
                size, entries = size + len(n), entries + len(row)
                if size >= BLOCK_DOCUMENTS or entries >= BLOCK_ENTRIES:
                    best.add(*map(np.concatenate, zip(*block)))
                    block, size, entries = [], 0, 0
            if block:
                best.add(*map(np.concatenate, zip(*block)))
            item = np.repeat(np.arange(len(ids)), [len(x) for x in best.doc])
            doc = np.concatenate([np.zeros(0, np.int64), *best.doc])
            yield pa.record_batch({"item": item + (number << 32), "item_id": ids.take(pa.array(item)), "doc_id": pa.array(doc, mask=doc == NO_ID),
                                   "score": np.concatenate([np.zeros(0, np.int64), *best.score])})

        found = found.union(docs.mapInArrow(search, schema))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
