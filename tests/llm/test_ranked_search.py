"""Ranked documents against scores of every document for every item."""

import math
import random
import re
from collections import Counter

import campusflow.llm.ranked_search as search
from campusflow.llm.ranked_search import benchmark_ranking, ranked_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top=10):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, c, c.total()) for doc, c in counted if c]
    n_docs, words, holding = len(counted), sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        weights = {t: k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t, k in Counter(terms(text)).items()}
        scored = []
        for doc, c, n in counted:
            m = 100 - 75 + 75 * n * n_docs // words
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scored.append((-score, doc is not None, doc))
        out += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scored)[:top])]
    return Counter(out)


def got(df):
    return Counter(map(tuple, df.collect()))


def test_odd_rows(spark):
    docs = [(1, "a b c"), (2, "A, b"), (2, "A, b"), (3, None), (None, "a b c"), (4, ""), (5, "...!"), (6, "é à x " * 3000), (7, "a"), (8, "a-b-b c"), (9, "c c c c b")]
    items = [(1, "a B"), (1, "c c b"), (2, None), (3, ""), (4, "à é"), (None, "b"), (5, "nowhere")]
    rows = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, score int, item_id string")
    texts = spark.createDataFrame(items, "item_id int, text string")
    for top in (1, 3, 10):
        assert got(ranked_documents(rows, texts, top)) == expected(docs, items, top)
    assert ranked_documents(rows.limit(0), texts).count() == 0
    assert ranked_documents(rows, texts.limit(0)).count() == 0


def test_many_buckets_and_sets_of_searches(spark, monkeypatch):
    draw = random.Random(5)
    word = lambda: f"w{int(draw.paretovariate(0.7)) % 300}"
    docs = [(i // 2, " ".join(word() for _ in range(draw.choice([1, 5, 40, 200])))) for i in range(1500)]
    items = [(i, " ".join(word() for _ in range(draw.randint(1, 30)))) for i in range(40)]
    rows, texts = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(search, "SEARCH_BYTES", 1000)
    assert got(ranked_documents(rows, texts)) == expected(docs, items)


def test_every_document(spark, sf001):
    docs, items = (list(map(tuple, spark.read.parquet(f"{sf001}/{t}.parquet").select(key, "text").collect())) for t, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert got(benchmark_ranking(spark, sf001)) == expected(docs, items)
