"""Phrases against counts of every word sequence."""

import random
import re
from collections import Counter, defaultdict

import campusflow.llm.phrases as phrases
from campusflow.llm.phrases import collocations, document_phrases


def expected(docs, least=30, top=2000):
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        candidates, rows, longest = {p: a for p, a in found.items() if len(p) > 1 and a >= least}, [], Counter()
        for p, a in candidates.items():
            for part in {p[i:i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}:
                longest[part] = max(longest[part], a)
        for p, a in candidates.items():
            if 100 * longest[p] < 80 * a:
                score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def got(df):
    return sorted(map(tuple, df.collect()))


def test_odd_rows(spark):
    docs = [("a b c d", "en"), ("A b\tc  d e", "en"), ("a b. c d\ra b;c", None), (None, "en"), ("", None), (" .,! ", "x\ny"), ("é à é à é", "x\ny"), ("b a b a b a", ""), ("a a a a a a", "en"),
            ("a", "en"), ("long " * 5000, "en"), ("a b c d", "en"), ("z z q z z q", "fr")]
    rows = spark.createDataFrame([(t, lang, 1, "x") for t, lang in docs], "text string, lang string, n int, words string")
    for least in (1, 2, 3):
        assert got(collocations(rows, least)) == expected(docs, least)
    assert got(collocations(rows, 1, top=3)) == expected(docs, 1, top=3)
    assert collocations(rows.limit(0)).count() == 0
    assert collocations(rows.where("text is null")).count() == 0


def test_ranges_change_nothing(spark, monkeypatch):
    draw = random.Random(3)
    docs = [(" ".join(f"w{int(draw.paretovariate(0.8)) % 90}" + draw.choice(["", "", "", "."]) for _ in range(60)), draw.choice(["en", "de"])) for _ in range(400)]
    monkeypatch.setattr(phrases, "RANGE_BYTES", 3000)
    assert got(collocations(spark.createDataFrame(docs, "text string, lang string"), 5)) == expected(docs, 5)


def test_every_document(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    assert got(document_phrases(spark, sf001)) == expected(docs)
