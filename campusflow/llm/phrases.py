"""Find phrases whose words occur together more often than their parts would suggest.

Each shard of text is turned into weighted acyclic automata over its sorted n-grams:
words lead to states, and every state and arc carries the number of occurrences that pass
through it. The automata are cut into ranges by the hash of their leading words. Those of
one range are united, wherever they come from, with their weights summed, and only what is
frequent leaves the range. A phrase is then composed with the counts of its parts, all of
which are at least as frequent as itself.

Words and pairs are counted first. Longer phrases consist of frequent pairs, so most of the
text needs no states for them. Leading words are two or three of a phrase, never one, so that a very common word
spreads over many ranges. Words of different languages are different symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.spans import STEP, U64, Spans, byte_set, find_spans, hash_ranges, hash_spans, mixed, slices, text_bytes
from campusflow.session import stored

FREQUENT = 30
TOP = 2000
UNKNOWN = "und"
SHARD_WORDS = 1 << 19
RANGE_BYTES = 16 << 20
RANKING_SHARES = 64
#: Frequent pairs are marked in a table of this many flags for each, up to a largest table. A fuller one lets more through, which costs time only.
FLAGS_PER_PAIR = 16
MOST_FLAGS = 1 << 27

PIECE_END = byte_set(*map(ord, ".,;:!?"), (0x0A, 0x0D))
BETWEEN_WORDS = PIECE_END | byte_set(0x20, 0x09)

Automaton = dict[str, np.ndarray]


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts in sorted keys."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))


def _summed(n: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(n, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of ranges given by start and size, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _prefix(*words: np.ndarray) -> np.ndarray:
    """Hash of leading words given as columns."""
    total = words[0].copy()
    for column in words[1:]:
        total *= STEP
        total += column
    return mixed(total)


def _texts(data: np.ndarray, size: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    return pa.Array.from_buffers(pa.large_utf8(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _rows(size: int, columns: list[np.ndarray], n: np.ndarray, text: pa.Array | None = None) -> pa.RecordBatch:
    words = np.stack(columns, 1).reshape(-1).astype(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * len(columns), pa.int32()), pa.array(words))
    return pa.record_batch({"size": np.full(len(n), size, np.int32), "words": lists, "n": n.astype(np.int64), "text": pa.nulls(len(n), pa.string()) if text is None else text.cast(pa.string())})


@dataclass
class Words:
    """The words of some texts as symbols, with the piece of text that each belongs to."""

    spans: Spans
    lang: np.ndarray
    word: np.ndarray
    piece: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array, langs: pa.Array) -> "Words":
        coded = pc.dictionary_encode(langs)
        data, where = text_bytes(coded.dictionary)
        lang = hash_ranges(data, where[:-1], where[1:])[coded.indices.to_numpy()]
        spans = find_spans(texts, BETWEEN_WORDS, lower=True)
        ended = np.cumsum(np.concatenate([[False], PIECE_END[spans.data]]), dtype=np.int32)
        new = np.ones(len(spans.row), bool)
        new[1:] = (spans.row[1:] != spans.row[:-1]) | (ended[spans.start[1:]] > ended[spans.end[:-1]])
        return cls(spans, lang, mixed(hash_spans(spans) * STEP + lang[spans.row]), np.cumsum(new))


class WordsAndPairs:
    """Automata of one and two words."""

    layout = [("word", U64), ("word_n", np.int64), ("lang", U64), ("size", np.int32), ("text", np.uint8), ("first", U64), ("second", U64), ("pair_n", np.int32)]

    def take(self, found: Words, langs: pa.Array) -> tuple:
        """Distinct words with their counts, languages and texts, and all pairs."""
        spans, word = found.spans, found.word
        distinct, first, n = np.unique(word, return_index=True, return_counts=True)
        size, row = spans.end[first] - spans.start[first], spans.row[first]
        text = _texts(spans.data[_runs(spans.start[first], size)], size)
        named = pc.binary_join_element_wise(langs.take(pa.array(row)).cast(pa.large_utf8()), text, pa.scalar("\n", pa.large_utf8()))
        pair = np.flatnonzero(found.piece[:-1] == found.piece[1:])
        data, where = text_bytes(named)
        return distinct, n, found.lang[row], np.diff(where), data, word[pair], word[pair + 1], np.ones(len(pair), np.int32)

    @staticmethod
    def build(word, word_n, lang, size, data, first, second, pair_n) -> Automaton:
        """Sort the words and pairs and sum equal ones."""
        order = np.argsort(word, kind="stable")
        at = _groups(word[order])
        chosen = order[at]
        found = {"word": word[chosen], "word_n": _summed(word_n[order], at), "lang": lang[chosen], "size": size[chosen], "text": data[_runs(np.cumsum(size, dtype=np.int64)[chosen] - size[chosen], size[chosen])]}
        key = _prefix(first, second)
        order = np.argsort(key)
        at = _groups(key[order])
        return found | {"first": first[order[at]], "second": second[order[at]], "pair_n": _summed(pair_n[order], at)}

    @staticmethod
    def leading(found: Automaton) -> list[tuple[list[str], np.ndarray, np.ndarray | None]]:
        """Columns that are cut together, the sorted keys that say where, and the entries of each key if not one."""
        text = np.concatenate([[0], np.cumsum(found["size"], dtype=np.int64)])
        return [(["word", "word_n", "lang", "size"], found["word"], None), (["text"], found["word"], text), (["first", "second", "pair_n"], _prefix(found["first"], found["second"]), None)]

    @staticmethod
    def frequent(found: Automaton, least: int) -> Iterator[pa.RecordBatch]:
        """Frequent words and pairs, and the total of each language as size 0."""
        texts = _texts(found["text"], found["size"])
        langs, first, which = np.unique(found["lang"], return_index=True, return_inverse=True)
        total = np.zeros(len(langs), np.int64)
        np.add.at(total, which.reshape(-1), found["word_n"])
        yield _rows(0, [langs], total, texts.take(pa.array(first)))
        often = np.flatnonzero(found["word_n"] >= least)
        yield _rows(1, [found["word"][often]], found["word_n"][often], texts.take(pa.array(often)))
        often = found["pair_n"] >= least
        yield _rows(2, [found["first"][often], found["second"][often]], found["pair_n"][often])


class LongerPhrases:
    """Automata with a state for each three words and arcs to a fourth; arc zero is for text that goes no further.

    Only runs of pairs that ``flags`` marks as frequent get states.
    """

    layout = [("a", U64), ("b", U64), ("c", U64), ("arcs", np.int32), ("d", U64), ("n", np.int32)]

    def __init__(self, flags: np.ndarray):
        self.flags = flags

    def take(self, found: Words, langs: pa.Array) -> tuple:
        word = np.concatenate([found.word, np.zeros(3, U64)])
        slot = _flag_slot(_prefix(found.word[:-1], found.word[1:]), 8 * len(self.flags))
        often = np.zeros(len(word), bool)
        often[:len(slot)] = (found.piece[:-1] == found.piece[1:]) & ((self.flags[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0)
        at = np.flatnonzero(often[:-1] & often[1:])
        return word[at], word[at + 1], word[at + 2], np.ones(len(at), np.int32), np.where(often[at + 2], word[at + 3], U64(0)), np.ones(len(at), np.int32)

    @staticmethod
    def build(a, b, c, arcs, d, n) -> Automaton:
        """Sort the runs of words, sum equal ones, and link each state with its arcs."""
        state = np.repeat(np.arange(len(arcs)), arcs)
        key = _prefix(a, b, c)[state]
        order = np.lexsort((d, key))
        key, d = key[order], d[order]
        arc, first = _groups(key, d), _groups(key)
        chosen = state[order[first]]
        return {"a": a[chosen], "b": b[chosen], "c": c[chosen], "arcs": np.diff(np.searchsorted(arc, np.append(first, len(key)))), "d": d[arc], "n": _summed(n[order], arc)}

    @staticmethod
    def leading(found: Automaton) -> list[tuple[list[str], np.ndarray, np.ndarray | None]]:
        key = _prefix(found["a"], found["b"], found["c"])
        return [(["a", "b", "c", "arcs"], key, None), (["d", "n"], key, np.concatenate([[0], np.cumsum(found["arcs"])]))]

    @staticmethod
    def frequent(found: Automaton, least: int) -> Iterator[pa.RecordBatch]:
        n = _summed(found["n"], np.cumsum(found["arcs"]) - found["arcs"])
        yield _rows(3, [found[c][n >= least] for c in "abc"], n[n >= least])
        often = (found["n"] >= least) & (found["d"] != 0)
        state = np.repeat(np.arange(len(n)), found["arcs"])[often]
        yield _rows(4, [*(found[c][state] for c in "abc"), found["d"][often]], found["n"][often])


def _flag_slot(key: np.ndarray, flags: int) -> np.ndarray:
    return (key & U64(flags - 1)).astype(np.int64)


def _cut(found: Automaton, shape: type, ranges: int) -> Iterator[tuple[int, bytes]]:
    """The automaton's part in each range, as bytes."""
    cuts = {}
    for columns, key, entries in shape.leading(found):
        at = np.searchsorted((key >> U64(32)) * U64(ranges) >> U64(32), np.arange(ranges + 1, dtype=U64))
        cuts.update(dict.fromkeys(columns, at if entries is None else entries[at]))
    columns = [(found[name].astype(dtype, copy=False), cuts[name].tolist()) for name, dtype in shape.layout]
    for k in range(ranges):
        parts = [column[at[k]:at[k + 1]] for column, at in columns]
        if any(map(len, parts)):
            yield k, b"".join([np.array([len(x) for x in parts], np.int64).tobytes(), *(x.tobytes() for x in parts)])


def _read(data: bytes, shape: type) -> list[np.ndarray]:
    at, found = 8 * len(shape.layout), []
    for (_, dtype), size in zip(shape.layout, np.frombuffer(data, np.int64, len(shape.layout)).tolist()):
        found.append(np.frombuffer(data, dtype, size, at))
        at += found[-1].nbytes
    return found


def _counted(rows: DataFrame, ranges: int, kind: WordsAndPairs | LongerPhrases, least: int) -> DataFrame:
    """What occurs ``least`` times in ``rows`` (lang, text), stored."""
    shape = type(kind)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cut() -> pa.RecordBatch:
            parts = list(_cut(shape.build(*map(np.concatenate, zip(*taken))), shape, ranges))
            return pa.record_batch({"range": pa.array([k for k, _ in parts], pa.int32()), "size": pa.array([len(x) for _, x in parts], pa.int64()),
                                    "data": pa.array([pa.compress(x, "zstd", asbytes=True) for _, x in parts], pa.binary())})

        taken, n = [], 0
        for piece in slices(batches):
            found = Words.read(piece.column("text"), piece.column("lang"))
            if not len(found.word):
                continue
            taken.append(kind.take(found, piece.column("lang")))
            n += len(taken[-1][0]) + len(taken[-1][-1])
            if n >= SHARD_WORDS:
                yield cut()
                taken, n = [], 0
        if taken:
            yield cut()

    def unite(table: pa.Table) -> pa.Table:
        parts = [_read(pa.decompress(data.as_py(), size.as_py(), "zstd", asbytes=True), shape) for data, size in zip(table["data"], table["size"])]
        return pa.Table.from_batches(list(shape.frequent(shape.build(*map(np.concatenate, zip(*parts))), least)))

    cut = rows.mapInArrow(shards, "range int, size long, data binary")
    return stored(cut.groupBy("range").applyInArrow(unite, "size int, words array<long>, n long, text string"), "phrases")


def _pair_flags(pairs: DataFrame) -> np.ndarray:
    """Bits that are set for the hashes of all ``pairs``."""
    flags = 1 << 10
    while flags < min(MOST_FLAGS, FLAGS_PER_PAIR * pairs.count()):
        flags *= 2

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").flatten().to_numpy().view(U64)
            slot = _flag_slot(_prefix(words[::2], words[1::2]), flags)
            yield pa.record_batch({"at": slot >> 3, "bits": (1 << (slot & 7)).astype(np.int32)})

    found = pairs.select("words").mapInArrow(slots, "at long, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(flags // 8, np.uint8)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def frequent_phrases(docs: DataFrame, least: int = FREQUENT) -> DataFrame:
    """Words and phrases of two to four words that occur ``least`` times in a language, stored.

    Returns size, words (a number for each word of a language), n and text: language and
    word, with a line feed between them, for single words; null for phrases. Rows of size 0
    hold the number of all words of the language that their text starts with.
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    short = _counted(rows, ranges, WordsAndPairs(), least)
    return short.union(_counted(rows, ranges, LongerPhrases(_pair_flags(short.where("size = 2"))), least))


def _exact(column: str, factor: int = 1) -> Column:
    return F.col(column).cast("decimal(19,0)") * F.lit(factor).cast("decimal(7,0)")


def _scored(phrases: DataFrame) -> DataFrame:
    """Each phrase with the counts of the two parts that explain it best."""
    parts = phrases.where("size >= 1")
    cuts = phrases.where("size >= 2").select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words) - k)")})
    cuts = cuts.join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumns({"above": _exact("a", 2_000_000), "below": _exact("l") + _exact("r")}).withColumn("score", F.expr("above div below"))
    return cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = FREQUENT, top: int = TOP, share: int = 80) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang).

    Texts are cut at punctuation and line breaks, and what lies between into words at
    spaces and tabs, with A-Z lower-cased. A phrase has two to four words and occurs ``least``
    times or more. Its score compares its count with those of its two parts, at the cut where
    that comes out lowest. A phrase is left out if one longer phrase accounts for ``share``
    percent of its occurrences. Returns lang, rank, phrase, a (its count), l and r (those of
    its parts), n (all words of the language) and score. Phrases of equal score rank by count,
    then by text. A null language is ``und``; null and empty texts have no words, and repeated
    rows count each time.
    """
    phrases = frequent_phrases(docs, least)
    inside = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> slice(words, i, n))))")
    longer = phrases.where("size >= 3").select("n", F.explode(inside).alias("words")).groupBy("words").agg(F.max("n").alias("longer"))
    kept = _scored(phrases).join(longer, "words", "left").where(F.col("longer").isNull() | (_exact("longer", 100) < _exact("a", share)))
    # No word holds a line feed, so the last one in a text parts language and word.
    language, word = F.expr("substring(text, 1, length(text) - length(substring_index(text, '\n', -1)) - 1)"), F.substring_index("text", "\n", -1)
    spelling = phrases.where("size = 1").select(F.col("words")[0].alias("word"), language.alias("lang"), word.alias("spelled"))
    spelled = (kept.select("words", F.posexplode("words").alias("at", "word")).join(spelling, "word").groupBy("words")
               .agg(F.first("lang").alias("lang"), F.concat_ws(" ", F.array_sort(F.collect_list(F.struct("at", "spelled")))["spelled"]).alias("phrase")))
    total = phrases.where("size = 0").groupBy(language.alias("lang")).agg(F.sum("n").alias("n"))
    found = kept.join(spelled, "words").withColumn("share", F.pmod(F.hash("words"), F.lit(RANKING_SHARES)))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "share"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return found.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The leading phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
