"""Line cleaning against plain Python, and deletions that undo additions."""

import hashlib
import re
from collections import Counter
from dataclasses import replace

import numpy as np

import campusflow.llm.line_store as line_store
from campusflow.llm.cuckoo import CuckooFilter
from campusflow.llm.line_store import LineStore, document_lines_cleaned


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))


def expected(rows, least):
    count = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")})
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or count[key(x)] < least]
        out.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def digests(cleaned):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in cleaned.collect()), key=str)


ROWS = [(i, f" Shared LINE \nown {i}\n\n\tshared line") for i in range(6)] + [(7, None), (8, ""), (9, "\n\n"), (9, "shared line"), (None, "x\nshared line\r\n"), (11, "é\n" * 9000), (12, "É\né"), (13, "é")]


def test_adding_deleting_and_odd_rows(spark, monkeypatch):
    frame = lambda rows: spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, key int")
    docs, more = frame(ROWS), frame([(100 + i, f"own 1\nown 2\nnew {i}") for i in range(5)])
    store = LineStore.empty(spark, 3).add(docs)
    assert digests(store.clean(docs)) == expected(ROWS, 3)
    grown = store.add(more)
    assert grown.clean(docs).where("doc_id = 1").first().n_dropped == 3
    back = grown.delete(more)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, store.counts.collect()))
    assert digests(back.clean(docs)) == expected(ROWS, 3)
    monkeypatch.setattr(line_store, "SENT_BYTES", 0)
    assert digests(back.clean(docs)) == expected(ROWS, 3)
    assert LineStore.empty(spark).add(docs.limit(0)).clean(docs.limit(0)).count() == 0


def test_many_filters_and_a_saved_store(spark, monkeypatch, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    monkeypatch.setattr(line_store, "SHARD_KEYS", 1)
    LineStore.empty(spark, 2).add(docs).save(str(tmp_path / "lines"))
    store = LineStore.open(spark, str(tmp_path / "lines"))
    assert store.shards > 2 and digests(store.clean(docs)) == expected(ROWS, 2)
    monkeypatch.setattr(line_store, "SENT_BYTES", 0)
    passing = line_store._passing(line_store._document_lines(docs), store.filters, store.shards)
    frequent = {r.key for r in store.counts.where("n_docs >= 2").collect()}
    assert {r.key for r in passing.collect()} == frequent
    assert digests(store.clean(docs)) == expected(ROWS, 2)
    left = [r for r in ROWS if r[0] not in (12, 13)]
    rest = spark.createDataFrame(left, "doc_id long, text string")
    assert digests(store.delete(docs.where("doc_id in (12, 13)")).clean(rest)) == expected(left, 2) != expected(ROWS, 2)


def test_texts_are_cleaned_where_they_are_read(spark, monkeypatch):
    """No text is shuffled, and lines that a filter takes for common by mistake stay."""
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    store = LineStore.empty(spark, 3).add(docs)
    cuckoo = CuckooFilter(cells=bytes(store.filters.first().cells))
    rare = np.array([r.key for r in store.counts.where("n_docs < 3").collect()], np.int64)
    assert len(rare) and cuckoo.insert(rare)
    store = replace(store, filters=spark.createDataFrame([(0, cuckoo.cells.tobytes())], "shard long, cells binary"))
    cleaned = store.clean(docs)
    assert "Exchange" not in cleaned._jdf.queryExecution().executedPlan().toString()
    assert digests(cleaned) == expected(ROWS, 3)
    monkeypatch.setattr(line_store, "SENT_MISTAKES", 0)
    assert digests(store.clean(docs)) == expected(ROWS, 3)


def test_filter_keeps_inserted_and_forgets_deleted_keys():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 200_000))
    cuckoo = CuckooFilter()
    assert cuckoo.insert(keys[:180_000]) and cuckoo.contains(keys[:180_000]).all()
    assert cuckoo.contains(keys[180_000:]).mean() < 0.001
    cuckoo.delete(keys[:90_000])
    assert cuckoo.contains(keys[90_000:180_000]).all() and cuckoo.contains(keys[:90_000]).mean() < 0.001


def test_every_document(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_lines_cleaned(spark, sf001).collect()), key=str) == expected(rows, 10)
