"""Find and hash the words or lines of many texts at once with numpy.

An Arrow column of strings is one long run of bytes with row offsets. Working on
that run directly, instead of splitting each text into Python strings, makes the
per-word cost a few nanoseconds, which is what lets the document operators read
whole texts. All functions treat null as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
STEP = U64(0xD6E8FEB86659FD93)

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {BASE: np.ones(1, U64), BASE_INVERSE: np.ones(1, U64)}


def byte_set(*parts: int | tuple[int, int]) -> np.ndarray:
    """256 flags that are set for the given byte values and inclusive ranges."""
    flags = np.zeros(256, bool)
    for part in parts:
        low, high = part if isinstance(part, tuple) else (part, part)
        flags[low:high + 1] = True
    return flags


WHITE_SPACE = byte_set(0x20, (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LINE_BREAK = byte_set(0x0A)
NOTHING = byte_set()


@dataclass
class Spans:
    """Words (or other pieces) of a run of texts, in order."""

    data: np.ndarray      # bytes of all texts
    row_start: np.ndarray  # where each text starts in data; one more entry for the end
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray       # text that each span belongs to
    first: np.ndarray     # index of each text's first span; one more entry for the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = values.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and each text's start in it (and the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    run = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return run[where[0]:where[-1]], where - where[0]


def find_spans(texts: pa.Array, separators: np.ndarray, lower: bool = False, breaks=None) -> Spans:
    """Longest pieces of each text without a separator byte; ``lower`` folds A-Z first.

    ``breaks`` gets the bytes and may return positions where a new piece begins as well.
    """
    data, where = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = np.empty(n + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~separators[data]
    cut = np.zeros(n + 1, bool)
    cut[where] = True
    if breaks is not None:
        cut[breaks(data)] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    first = np.searchsorted(start, where)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Spans(data, where, start, end, row, first)


def word_counts(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """Number of words of each text."""
    return find_spans(texts, separators).counts.astype(np.int64)


def _power(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    if len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, U64)
        have[0] = 1
        np.cumprod(have, out=have)
        _powers[base] = have
    return have


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal ranges give equal hashes wherever they stand."""
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_VALUES[data] * _power(BASE, len(data))[:len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * _power(BASE_INVERSE, len(data) + 1)[start])


def hash_spans(spans: Spans) -> np.ndarray:
    return hash_ranges(spans.data, spans.start, spans.end)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word; windows cross texts, callers mask them."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = words[:n].copy()
    for j in range(1, size):
        total *= STEP
        total += words[j:j + n]
    return mixed(total)


def whole_windows(spans: Spans, size: int) -> np.ndarray:
    """Words at which a window of ``size`` words of one text starts."""
    n = len(spans.row) - size + 1
    return np.flatnonzero(spans.row[:n] == spans.row[size - 1:]) if n > 0 else np.zeros(0, np.int64)
