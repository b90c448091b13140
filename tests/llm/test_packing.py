"""Packed documents against the tokenizer, a packing made one sequence at a time, and a lower bound."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from campusflow.llm.packing import document_packing, packed_documents, packed_sequences, plan_packing
from campusflow.llm.token_files import WordEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE, BY_WORD = Tokenizer.from_file(VOCABULARY), WordEncoder(VOCABULARY)
ODD = ["It's 20% off, isn't it?  don't!'s", "", None, " \n\t", "É̂tre—déjà, ‘vu’ <|endoftext|> x <|ENDOFTEXT|>", "one\ntwo\n\nthree\r\n four",
       "a  b  c　 d  e\u0085 f", "x" * 5000, "(well-known) 'tis ''s 'd 12,345.67abc İstanbul \U0001f600!!\U0001f600", "same same", "same same", "\x1f a\x1c\nb"]


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aSt'!,.( \n\t\r1é 　 \x85\x1c"), max_size=12))
def test_pieces_encode_as_whole_texts_do(text):
    assert BY_WORD.encode(pa.array([text]))[0].tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def one_by_one(lengths, capacity):
    """The same packing without counts: one sequence after the other from a sorted list."""
    left, out = sorted(lengths, reverse=True), []
    while left:
        chosen, gap = [], capacity
        for n in list(left):
            if n <= gap:
                chosen.append(n)
                left.remove(n)
                gap -= n
        room = gap + chosen[-1]
        pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1:] if a + b <= room]
        if gap and pairs and max(pairs)[0] > chosen[-1]:
            total = max(pairs)[0]
            # Of equally tight pairs, the most even one.
            _, a, b = min(p for p in pairs if p[0] == total)
            left = sorted([*left, chosen.pop()], reverse=True)
            for n in (a, b):
                left.remove(n)
                chosen.append(n)
        out.append(sorted(chosen, reverse=True))
    return sorted(out)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(20, 30))
def test_plan_packs_as_one_sequence_at_a_time_does(lengths, capacity):
    counts = np.bincount(lengths, minlength=capacity + 1)
    runs, got = plan_packing(counts, capacity), defaultdict(list)
    for i, (n, first, each, sequence, offset) in enumerate(runs):
        end = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == n else counts[n]
        for r in range(end - first):
            got[sequence + r // each].append((offset + n * (r % each), n))
    for places in got.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert sorted(sorted((n for _, n in p), reverse=True) for p in got.values()) == one_by_one(lengths, capacity)


def check(rows, packed, capacity):
    """Every piece is right and in its place; returns the number of sequences and of tokens."""
    places, want, total = defaultdict(list), Counter(), 0
    for doc, text in rows:
        ids = WHOLE.encode(text or "", add_special_tokens=False).ids + [0]
        first = (len(ids) - 1) % capacity + 1
        bounds = [0, *range(first, len(ids) + 1, capacity)]
        want.update((doc, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(bounds, bounds[1:])))
        total += len(ids)
    assert Counter(tuple(r)[:5] for r in packed) == want
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    for inside in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(inside))])
        assert [at for at, _ in sorted(inside)] == ends[:-1].tolist() and ends[-1] <= capacity
    return len(places), total


def test_odd_rows(spark):
    rows = [(i // 2 if i else None, t, "x") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    check([r[:2] for r in rows], packed_documents(docs, VOCABULARY, 16).collect(), 16)
    assert packed_documents(docs.limit(0), VOCABULARY).count() == 0


def test_sequences_hold_the_ids(spark):
    docs = spark.createDataFrame([(i, f"number {i} " * (i % 7)) for i in range(50)], "doc_id long, text string")
    found = {}
    for row in packed_sequences(docs, VOCABULARY, 64).collect():
        ends = np.cumsum(row.lengths)
        assert len(row.ids) == ends[-1] <= 64
        found.update(zip(row.doc_ids, (row.ids[b - n:b] for b, n in zip(ends, row.lengths))))
    assert found == {i: WHOLE.encode(f"number {i} " * (i % 7), add_special_tokens=False).ids + [0] for i in range(50)}


def test_every_document(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    sequences, tokens = check(rows, document_packing(spark, sf001).collect(), 2048)
    assert sequences <= 1.01 * tokens / 2048 + 1
