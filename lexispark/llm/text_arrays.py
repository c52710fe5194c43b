"""Words of many texts at once: byte positions, hashes and word windows as numpy arrays.

Texts are read as the UTF-8 bytes of an Arrow string column. A word is a run of characters other
than space and U+0009 to U+000D. Those separators are single bytes, so words are found on bytes,
whatever the language. Work goes through in chunks that fit a processor's cache, so memory stays bounded
however many or long the texts of a batch are; only a single text longer than a chunk is taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_ODD = np.random.default_rng(20250101).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_ANY_BYTE = _BYTE.copy()
_BYTE[SEPARATOR] = 0
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def multipliers(count: int, seed: int) -> np.ndarray:
    """Fixed odd 64-bit numbers, equal in every process."""
    return np.random.default_rng(seed).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of an odd number modulo 2^64, computed once per process as far as needed."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        while len(self.values) < count:
            step = np.uint64(pow(self.base, len(self.values), 2**64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:count]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


@dataclass
class TextChunk:
    """Some consecutive texts: their bytes, where each text starts, and where their words are."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Words of text i are numbers bounds[i] to bounds[i + 1] - 1."""

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self, letters: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, replaced by ``letters`` (such as LOWER) first if given."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        table = _BYTE if letters is None else _BYTE[letters]
        terms = table[self.data]
        terms *= _UP.upto(len(terms))
        sums = np.add.reduceat(terms, self.starts)
        return mix(sums * _DOWN.upto(len(terms))[self.starts])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each line with a word: its text, number in the text, first byte, and count of words.

        Lines end at a line feed. Their words follow one another, as no others exist.
        """
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.union1d(self.offsets[:-1], breaks + 1)
        counts = np.diff(np.searchsorted(self.starts, np.append(starts, len(self.data))))
        starts, counts = starts[counts > 0], counts[counts > 0]
        text = np.searchsorted(self.offsets, starts, "right") - 1
        number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, self.offsets[text])
        return text, number, starts, counts

    def line_hashes(self, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """A hash of each line's sequence of ``words``, given by their hashes, whatever the white space between them."""
        if not len(counts):
            return np.zeros(0, np.uint64)
        first = np.cumsum(counts) - counts
        place = (np.arange(len(self.starts)) - np.repeat(first, counts)).astype(np.uint64)
        return mix(np.add.reduceat(mix(words + place * np.uint64(_BASE)), first))

    def raw_line_hashes(self, starts: np.ndarray) -> np.ndarray:
        """A hash of all bytes of each line, white space included, without its line feed."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        ends = np.append(np.flatnonzero(self.data == 0x0A), len(self.data))
        ends = np.minimum(ends[np.searchsorted(ends, starts)], self.offsets[np.searchsorted(self.offsets, starts, "right")])
        terms = np.append(_ANY_BYTE[self.data] * _UP.upto(len(self.data)), np.uint64(0))
        sums = np.add.reduceat(terms, np.stack([starts, ends], 1).reshape(-1))[::2]
        return mix(sums * _DOWN.upto(len(self.data))[starts])

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a number per byte over each text."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut an Arrow string column into chunks of whole texts; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _chunk(first: int, data: np.ndarray, offsets: np.ndarray) -> TextChunk:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SEPARATOR[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return TextChunk(first, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def windows(words: np.ndarray, bounds: np.ndarray, width: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words of each text, and the bounds of each text's runs.

    Runs never cross texts. With `short`, a text of fewer words gives its whole sequence as one run;
    without, it gives none. A text without words gives none.
    """
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for k in range(width):
        sums += padded[k:k + len(words)] * _ODD[k]
    ends = np.repeat(bounds[1:], counts)
    keep = np.arange(len(words)) + width <= ends
    n_runs = np.maximum(counts - width + 1, 0)
    if short:
        for i in np.flatnonzero((counts > 0) & (counts < width)):
            at, n = bounds[i], counts[i]
            sums[at] = np.sum(words[at:at + n] * _ODD[:n], dtype=np.uint64) + np.uint64(n)
            keep[at], n_runs[i] = True, 1
    return mix(sums[keep]), np.concatenate([[0], np.cumsum(n_runs)])
