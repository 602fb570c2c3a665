"""Find and hash the words of many texts at once.

Text operators here share one need: split whole texts into words and compare
runs of words.  A column of texts arrives in a task as one Arrow buffer of
UTF-8 bytes, so word limits and word hashes are computed with a few numpy
passes over that buffer instead of a Python loop over words.  The hash of a
word depends only on its bytes, so equal words hash alike in every task, run
and Python version.

Separators are ASCII, and no byte of a multi-byte UTF-8 character is ASCII, so
working on bytes gives exactly the words that working on characters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; the numpy passes need about 40 times as much memory.
SLICE_BYTES = 2 * 1024 * 1024

_LOWER = {b: b + 32 for b in range(ord("A"), ord("Z") + 1)}


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """A 256-entry table: separators map to 0, other bytes to themselves (A-Z in lower case if asked)."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        for upper, low in _LOWER.items():
            table[upper] = low
    table[list(separators)] = 0
    return table


SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
# Words between white space, as written.
AS_WRITTEN = byte_table(SPACES, lower=False)
# Words between white space, A-Z in lower case.
LOWERED = byte_table(SPACES, lower=True)
# Runs of letters, digits and non-ASCII characters, A-Z in lower case.
ALPHANUMERIC = byte_table(
    bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)), lower=True
)


@dataclass(frozen=True)
class Words:
    """Words of a run of texts: text ``t`` has words ``first[t]`` up to ``first[t + 1]``."""

    data: np.ndarray  # bytes of all texts, as written
    first: np.ndarray
    start: np.ndarray  # byte range of each word in data
    end: np.ndarray
    hashes: np.ndarray
    text_start: np.ndarray  # byte position of each text in data, and the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTE_VALUES = seeds(256, 1)
_BASE = int(seeds(1, 2)[0])
_INVERSE = pow(_BASE, -1, 1 << 64)
_RUN_FACTOR = seeds(1, 3)[0]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _PowerTables:
    """Powers of the hash base and of its inverse, kept for the longest slice so far."""

    up = down = np.ones(0, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up[:n], cls.down[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text starts (with the end); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def find_words(texts: pa.Array, table: np.ndarray, hashed: bool = True) -> Words:
    """The words of each text under a byte table, with a 64-bit hash of each word's mapped bytes."""
    data, text_start = text_bytes(texts)
    n = len(data)
    mapped = table[data]
    inside = np.zeros(n + 2, dtype=bool)  # one separator before and after
    inside[1:-1] = mapped != 0
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = text_start[(text_start > 0) & (text_start < n)]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.zeros(0, np.uint64)
    if hashed:
        up, down = _PowerTables.of(n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[mapped] * up, out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, np.searchsorted(start, text_start), start, end, hashes, text_start)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive word hashes, by position of the first; runs may cross texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, length):
        total *= _RUN_FACTOR
        total += hashes[i : i + n]
    return mix(total)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Positions from which ``length`` words follow within the same text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    skipped = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(counts.sum()) + skipped


def text_parts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string array with about ``max_bytes`` of text each; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(at, upto - at)
        at = upto
