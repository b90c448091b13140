"""Encode documents and store their token ids as equal-length sequences in Arrow files.

The documents' ids are laid end to end in ascending order of ``doc_id``. Each
task writes one range of documents as an Arrow file in random-access format:
every row has a fixed-size list of ``length`` ids and an equal list of bytes that
are 1 on ids and 0 on padding. Equal lists of these bytes are stored once for a file. A reader maps the file and takes any sequence without
copying or decoding. Beside it lies an index file with each document's place.
Only the last sequence of a file is padded.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campusflow.llm.spans import NOTHING, WHITE_SPACE, find_spans, hash_spans, slices
from campusflow.session import stored, work_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512
END_OF_DOCUMENT = 2
KEPT_WORDS = 1_500_000

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = True
_APOSTROPHE = 0x27
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
#: First bytes of characters that are not white space. Wide spaces start with C2, E1, E2 or E3.
_SOLID = _VISIBLE.copy()
_SOLID[0xC3:0xF5] = True
_SOLID[0xE1:0xE4] = False
_encoders: dict[str, "WordEncoder"] = {}


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Where an ASCII letter meets an ASCII mark; no token of a word vocabulary spans that."""
    letter, mark = _LETTER[data], _MARK[data]
    return np.flatnonzero((letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])) + 1


def _byte_level_breaks(data: np.ndarray) -> np.ndarray:
    """Places that no token of a byte-level vocabulary spans.

    These are: before a space that leads a word, on both sides of a single line feed,
    and where an ASCII letter meets an ASCII mark, unless an apostrophe comes first.
    """
    letter, mark = _LETTER[data | 0x20] & (data < 0x80), _MARK[data]
    meet = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:] & (data[:-1] != _APOSTROPHE))
    space = (data[:-1] == 0x20) & _SOLID[data[1:]]
    feed = (data[1:-1] == 0x0A) & _VISIBLE[data[:-2]] & _SOLID[data[2:]]
    return np.concatenate([np.flatnonzero(meet) + 1, np.flatnonzero(space), np.flatnonzero(feed) + 1, np.flatnonzero(feed) + 2])


class WordEncoder:
    """Encodes texts by looking up each distinct word once.

    This holds for vocabularies that lower-case, drop white space and encode the
    words between on their own, and for byte-level ones, where a word includes the
    space before it. For any other vocabulary, and for texts that spell out one of
    its special tokens, whole texts go through the tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        kinds = {x["type"] for x in (rules.get("normalizer") or {}).get("normalizers", [])}
        split = next(iter((rules.get("pre_tokenizer") or {}).get("pretokenizers", [])), {})
        lower = "Lowercase" in kinds and split.get("type") == "Split" and split.get("behavior") == "Removed" and split.get("invert") is True
        first = rules.get("pre_tokenizer") or {}
        byte_level = not rules.get("normalizer") and first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space")
        self.by_word = bool(lower or byte_level)
        self.splitting = (WHITE_SPACE, True, _word_breaks) if lower else (NOTHING, False, _byte_level_breaks)
        self.special = [x["content"].lower() for x in rules["added_tokens"]]
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and the number for each string."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), self.dtype, int(sizes.sum())), sizes

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, size = self._encode_strings(words)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.size = keys[order], np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array and the number for each text."""
        texts = texts.fill_null("")
        whole = np.full(len(texts), not self.by_word)
        for token in self.special if self.by_word else ():
            whole |= pc.match_substring(texts, token, ignore_case=True).to_numpy(zero_copy_only=False)
        if whole.all():
            return self._encode_strings(texts.to_pylist())
        rest = pc.if_else(pa.array(whole), "", texts) if whole.any() else texts
        spans = find_spans(rest, *self.splitting)
        keys, first, which = np.unique(hash_spans(spans), return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_WORDS:
            self._forget()
        known = np.isin(keys, self.keys, assume_unique=True)
        if not known.all():
            run, new = spans.data.tobytes(), first[~known]
            self._learn(keys[~known], [run[a:b].decode("utf-8", "replace") for a, b in zip(spans.start[new].tolist(), spans.end[new].tolist())])
        place = np.searchsorted(self.keys, keys)
        size, at = self.size[place][which], self.at[place][which]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(at - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[spans.first]
        if not whole.any():
            return ids, np.diff(bounds)
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(whole):
            parts[i] = self._encode_strings([texts[i].as_py()])[0]
        return np.concatenate(parts), np.array([len(x) for x in parts])


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a vocabulary; its known words serve later tasks too."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _with_ends(ids: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(sizes), end)


def _sequences(ids: np.ndarray, real: int, length: int) -> pa.RecordBatch:
    """Sequences of ``length`` ids, all but the last of them full; the first ``real`` ids are no padding."""
    masks, which = np.ones(length, np.uint8), np.zeros(len(ids) // length, np.int8)
    if real < len(ids):
        masks = np.concatenate([masks, np.arange(len(ids) - length, len(ids)) < real]).astype(np.uint8)
        which[-1] = 1
    return pa.record_batch({"ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                            "mask": pa.DictionaryArray.from_arrays(which, pa.FixedSizeListArray.from_arrays(pa.array(masks), length))})


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, length: int = SEQUENCE_LENGTH,
                      end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) under ``folder``; returns the stored list of files.

    A retried task writes files of new names, and only the files of the attempt
    that Spark committed are listed. Null text counts as empty: such a document has
    its end id alone. Rows with equal or null doc_id are kept, nulls first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(vocabulary)
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}"
        chunk, rest, n_ids, n_docs = length * SEQUENCES_PER_BATCH, np.zeros(0, code.dtype), 0, 0
        doc_ids, doc_sizes, out = [], [], None
        for piece in slices(batches):
            if out is None:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(path + ".arrow")
                out = pa.ipc.new_file(sink, _sequences(rest, 0, length).schema, options=pa.ipc.IpcWriteOptions(emit_dictionary_deltas=True))
            ids, sizes = code.encode(piece.column("text"))
            rest = np.concatenate([rest, _with_ends(ids, sizes, end_id).astype(code.dtype)])
            doc_ids.append(piece.column("doc_id"))
            doc_sizes.append(sizes + 1)
            while len(rest) >= chunk:
                out.write_batch(_sequences(rest[:chunk], chunk, length))
                rest = rest[chunk:]
            n_ids += int(sizes.sum()) + len(sizes)
            n_docs += len(sizes)
        if out is None:
            return
        if len(rest):
            padded = np.zeros(-(-len(rest) // length) * length, code.dtype)
            padded[:len(rest)] = rest
            out.write_batch(_sequences(padded, len(rest), length))
        out.close()
        sink.close()
        index = pa.table({"doc_id": pa.chunked_array(doc_ids), "n_tokens": np.concatenate(doc_sizes)})
        with store.open_output_stream(path + ".docs") as sink, pa.ipc.new_file(sink, index.schema) as out:
            out.write_table(index)
        yield pa.record_batch({"part": [part], "path": [f"{folder}/{path.rpartition('/')[2]}"], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-file-list")


class SequenceFile:
    """Random access to one stored file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name + ".arrow") if local else store.open_input_file(name + ".arrow"))
        self.docs = pa.ipc.open_file(store.open_input_file(name + ".docs")).read_all()
        self.length = self.file.schema.field("ids").type.list_size
        self._at, self._batch = -1, None

    def sequences(self, batch: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one batch, a row for each sequence.

        Both are views of the file, where it is mapped, but for the masks of a batch with padding.
        """
        if batch != self._at:
            self._at, self._batch = batch, self.file.get_batch(batch)
        ids = self._batch.column("ids").flatten().to_numpy()
        masks, which = self._masks()
        mask = masks[which] if which.any() else np.broadcast_to(masks[0], (len(which), self.length))
        return ids.reshape(-1, self.length), mask

    def _masks(self) -> tuple[np.ndarray, np.ndarray]:
        """The file's distinct masks, and which of them each sequence of the current batch has."""
        column = self._batch.column("mask")
        return column.dictionary.flatten().to_numpy().reshape(-1, self.length), column.indices.to_numpy()

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence, counted from 0, as views of the file."""
        batch, row = divmod(number, SEQUENCES_PER_BATCH)
        ids, _ = self.sequences(batch)
        masks, which = self._masks()
        return ids[row], masks[which[row]]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids, in order."""
        left, batch = np.zeros(0, np.uint16), 0
        for doc, size in zip(self.docs["doc_id"].to_pylist(), self.docs["n_tokens"].to_pylist()):
            parts = [left]
            have = len(left)
            while have < size:
                ids, mask = self.sequences(batch)
                parts.append(ids[mask > 0] if not mask[-1, -1] else ids.reshape(-1))
                have += len(parts[-1])
                batch += 1
            left = np.concatenate(parts) if len(parts) > 1 else left
            yield doc, left[:size]
            left = left[size:]


def read_documents(files: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                rows = [(doc, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc, ids in SequenceFile(path).documents()]
                docs, sizes, sums = zip(*rows)
                sizes = np.array(sizes, np.int64)
                yield pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "start": start + np.cumsum(sizes) - sizes,
                                       "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())})

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    return (placed.select("path", "before").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_sequences(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Store the ids of ``docs`` under the session's shared folder and return each document's place.

    ``vocabulary`` is a tokenizer file; by default the word vocabulary in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write_token_files(docs, work_dir(spark, "token-files"), vocabulary))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and store every document; one row per document, read back from the files."""
    return token_sequences(spark, spark.read.parquet(f"{root}/documents.parquet"))
