"""Words of many texts at once, as numpy arrays over their joined UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Multi-byte characters hold no such byte, so looking
at bytes and looking at characters find the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
HASH_SPAN = 1 << 20

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
STARTS_CHARACTER = (_BYTES & 0xC0) != 0x80
LOWER_CASE = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``limit`` bytes.

    A text longer than that makes a piece of its own; no text is divided.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


class Words:
    """Byte positions of the words of several texts; a missing text counts as empty."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        joined = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.bytes = joined[at[0] : at[-1]]
        self.offsets = at - at[0]
        inside = np.concatenate([[False], ~IS_SPACE[self.bytes], [False]])
        first = np.zeros(len(self.bytes) + 1, bool)
        first[self.offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
        self.word_offsets = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.word_offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.offsets])

    def per_word(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each word."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.ends] - total[self.starts]

    def per_text_of_words(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(total[self.word_offsets])

    def text_of_words(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit fingerprints of the words, optionally with A-Z in lower case.

        Each is a polynomial in the word's bytes, taken from running sums over
        stretches of about a megabyte; a longer word makes a longer stretch.
        """
        out = np.empty(len(self.starts), np.uint64)
        done = 0
        while done < len(out):
            base = self.starts[done]
            stop = max(done + 1, int(np.searchsorted(self.ends, base + HASH_SPAN, side="right")))
            part = self.bytes[base : self.ends[stop - 1]]
            powers, inverses = _powers(len(part) + 1)
            terms = ((LOWER_CASE[part] if lower else part).astype(np.uint64) + np.uint64(1)) * powers[: len(part)]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
            starts, ends = self.starts[done:stop] - base, self.ends[done:stop] - base
            out[done:stop] = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
            done = stop
        return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_MULTIPLIER) + hashes[k : k + n]
        out = out ^ (out >> np.uint64(29))
    return mix(out)


_cache: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _cache or len(_cache[0]) < n:
        size = max(n, HASH_SPAN + 1)
        tables = []
        for factor in (_MULTIPLIER, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n > 4 * HASH_SPAN:
            return tables[0], tables[1]
        _cache[:] = tables
    return _cache[0], _cache[1]
