"""Stored token sequences against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from campusflow.llm.token_files import (SEQUENCE_LENGTH, SequenceFile, WordEncoder, document_tokens,
                                        token_sequences, write_token_files)
from campusflow.session import work_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["It's 20% off, isn't it?  don't!'s", "", None, " \n\t", "É̂tre—déjà, ‘vu’ <|endoftext|> x <|ENDOFTEXT|>", "éa̸ ≮ ≠",
       "naïve ΑΣ ΣΑ　x", "a" * 5000, "well-known 'tis 's'd 12,345.67 İstanbul \U0001f600!!\U0001f600", "same same same", "same same same"]


def expected(rows):
    whole, start, out = Tokenizer.from_file(VOCABULARY), 0, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_words_encode_as_whole_texts_do():
    whole = Tokenizer.from_file(VOCABULARY)
    ids, sizes = WordEncoder(VOCABULARY).encode(pa.array(ODD))
    for text, got in zip(ODD, np.split(ids, np.cumsum(sizes)[:-1])):
        assert got.tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_odd_rows_round_trip(spark):
    rows = [(100 - i, t, "x") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    assert [tuple(r) for r in token_sequences(spark, docs).orderBy("start").collect()] == expected([r[:2] for r in rows])
    assert token_sequences(spark, docs.limit(0)).count() == 0


def test_sequences_have_equal_length_and_pad_only_the_end(spark):
    docs = spark.createDataFrame([(i, "one two three " * 700) for i in range(9)], "doc_id long, text string").coalesce(1)
    for row in write_token_files(docs, work_dir(spark, "test-tokens"), VOCABULARY).collect():
        file = SequenceFile(row.path)
        masks = np.concatenate([file.sequences(i)[1] for i in range(file.file.num_record_batches)])
        assert masks.shape[1] == SEQUENCE_LENGTH and masks[:-1].all() and masks.sum() == row.n_ids
        last = file.sequence(len(masks) - 1)
        assert np.array_equal(last[1], masks[-1]) and not any(x.flags.owndata for x in last)


def test_null_and_repeated_ids_keep_their_rows(spark):
    rows = [(None, "one"), (7, "two words"), (None, "three"), (7, "two words"), (3, None)]
    got = token_sequences(spark, spark.createDataFrame(rows, "doc_id long, text string")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 3, 7, 7] and sum(r.n_tokens for r in got) == got[-1].start + got[-1].n_tokens


def test_every_document(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert [tuple(r) for r in document_tokens(spark, sf001).orderBy("doc_id").collect()] == expected(rows)
