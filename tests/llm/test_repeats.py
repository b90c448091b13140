"""Repeated passages against a plain dictionary of windows."""

import hashlib
import re

from pyspark.sql import functions as F

from campusflow.llm.repeats import documents_without_repeats, without_repeats


def expected(rows, length=13):
    texts = [(doc, re.findall(r"[^ \t-\r]+", text or "")) for doc, text in rows]
    smallest = {}
    order = lambda doc: (doc is None, doc or 0)
    for doc, words in texts:
        for i in range(len(words) - length + 1):
            w = tuple(words[i:i + length])
            smallest[w] = min(smallest.get(w, order(doc)), order(doc))
    out = []
    for doc, words in texts:
        gone = {i + k for i in range(len(words) - length + 1) if smallest[tuple(words[i:i + length])] < order(doc) for k in range(length)}
        out.append((doc, len(words), len(gone), hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()))
    return sorted(out, key=str)


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(5, f"a b {passage} c"), (3, f"x {passage}\ty é"), (9, passage[:-4]), (9, passage), (None, f"{passage} z"), (1, None), (2, ""), (4, " \n"), (6, "r " * 5000), (7, "r " * 40), (8, " ".join(f"p{i}" for i in range(12)))]
    docs = spark.createDataFrame([(d, t, 1, "w") for d, t in rows], "doc_id long, text string, doc int, windows string")
    digest = F.sha2("text", 256)
    assert sorted(map(tuple, without_repeats(docs).select("doc_id", "n_words", "n_removed", digest).collect()), key=str) == expected(rows)
    assert sorted(map(tuple, without_repeats(docs, 3).select("doc_id", "n_words", "n_removed", digest).collect()), key=str) == expected(rows, 3)
    assert without_repeats(docs.limit(0)).count() == 0
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 2)  # equal pieces and windows now lie in different batches
    try:
        got = without_repeats(docs.where("doc_id <> 6 or doc_id is null")).select("doc_id", "n_words", "n_removed", digest).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, got), key=str) == expected([r for r in rows if r[0] != 6])


def test_every_document(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, documents_without_repeats(spark, sf001).collect()), key=str)
    assert got == expected(rows) and any(r[2] for r in got)
