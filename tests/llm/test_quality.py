"""Base figures against plain Python, and verdicts against the quality labels."""

import re

from pyspark.sql import functions as F

from campusflow.llm.quality import divergence, document_quality, judge_quality


def figures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 3000 else None
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), None if inside is None else len(inside)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\n "), (4, "a b c a b c\na b\na b\n # \n #"), (5, "x " * 2000), (6, "é ü　z \x0b w"), (7, "a b a b a"), (7, "a b a b a"), (8, "Und. " + "the of and " * 40)]
    docs = spark.createDataFrame([(d, t, None, "u") for d, t in rows], "doc_id long, text string, lang string, usual string")
    got = sorted(tuple(r[:6]) for r in judge_quality(docs).collect())
    assert got == sorted((d, *figures(t)) for d, t in rows)
    assert judge_quality(docs.limit(0)).count() == 0


def test_divergence(spark):
    a, b = F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))
    assert tuple(spark.range(1).select(divergence(a, b), divergence(a, a)).first()) == (1.0, 0.0)


def test_every_document(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = document_quality(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        want = figures(texts[r.doc_id])
        assert tuple(r[1:5]) == want[:4] and want[4] in (None, r.n_repeat_words)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)
    judged = [(good[r.doc_id], r.kept) for r in got if r.doc_id in good and not r.base_failed]
    assert sum(k for q, k in judged if q) >= 0.99 * sum(q for q, _ in judged)
    assert sum(k for q, k in judged if not q) <= 0.2 * sum(not q for q, _ in judged)
