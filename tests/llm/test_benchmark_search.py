"""Benchmark passages against a plain search over word lists."""

import hashlib
import re
from collections import Counter

import campusflow.llm.benchmark_search as search
from campusflow.llm.benchmark_search import benchmark_matches, document_matches, without_benchmark_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size=10):
    patterns = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            patterns.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in patterns}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in patterns:
                    hit |= set(range(i, i + n))
                    found |= patterns[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return Counter(out)


ITEMS = [(1, "a b c d e f g h i j k l"), (2, "One, two; THREE"), (3, ""), (4, None), (5, "x"), (10, "b c d e f g h i j k"), (11, "é à"), (11, "z z z z z z z z z z z")]
DOCS = [(1, "q a B c d e f g h i J k l q"), (2, None), (3, ""), (4, "... !"), (5, "one two"), (6, "one-two-three one two three x"), (7, "y é,à y " * 400),
        (8, "z " * 900), (9, "a b c d e f g h i"), (10, ("n " * 511 + "a b c d e f g h i j k ") * 3),
        (None, "one two three"), (None, "four five six"), (None, "one two three"), (1, "x y z")]


def test_odd_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(d, t, 0, "h") for d, t in DOCS], "doc_id long, text string, n_words int, hits string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert Counter(map(tuple, benchmark_matches(docs, items).collect())) == expected(DOCS, ITEMS)
    clean = Counter(r[0] for r in expected(DOCS, ITEMS).elements() if not r[-1])
    assert Counter(r.doc_id for r in without_benchmark_passages(docs, items).collect()) == clean
    assert benchmark_matches(docs, items.limit(0)).where("contaminated").count() == 0
    assert benchmark_matches(docs.limit(0), items).count() == 0
    monkeypatch.setattr(search, "PATTERN_BYTES", 20)
    assert Counter(map(tuple, benchmark_matches(docs, items).collect())) == expected(DOCS, ITEMS)


def test_every_document(spark, sf001):
    docs, items = (list(map(tuple, spark.read.parquet(f"{sf001}/{t}.parquet").select(key, "text").collect())) for t, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert Counter(map(tuple, document_matches(spark, sf001).collect())) == expected(docs, items)
