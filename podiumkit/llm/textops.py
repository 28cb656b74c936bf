"""Words, shingles and their 64-bit fingerprints for whole Arrow text columns at once.

Texts are handled as the UTF-8 bytes that Arrow already holds, in chunks of a
few hundred documents, so no Python object is made per word.  A word is a run
of bytes other than ASCII white space.  Fingerprints are polynomial hashes
taken from prefix sums modulo 2**64, then mixed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_EXACT = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse; grown when needed and kept."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > 8 * CHUNK_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def span_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (starts, ends) that gives the fingerprint of values[start:end] for each span.

    Equal sequences get equal fingerprints.  The values are summed up once,
    however often the function is used.
    """
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The fingerprints of some spans of ``values``."""
    return span_hasher(values)(starts, ends) if len(starts) else np.empty(0, np.uint64)


class Chunk(NamedTuple):
    """Some consecutive texts of a column.

    ``rows`` is the slice of the column, ``data`` its bytes and ``bounds`` the
    byte offsets of the texts in it (one more than there are texts).
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte spans and fingerprints of words; ``first[i]:first[i + 1]`` are the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Splits a text column into chunks of about ``limit`` bytes; a longer text is a chunk of its own.

    NULL counts as empty.
    """
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        high = min(high, len(column))
        yield Chunk(slice(low, high), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def words(chunk: Chunk, fold_case: bool = False) -> Words:
    """The words of each text; ``fold_case`` gives A-Z the fingerprints of a-z."""
    data, bounds = chunk.data, chunk.bounds
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = span_hashes((_FOLDED if fold_case else _EXACT)[data], starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def word_runs(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, fingerprint) of every run of ``length`` words that lies within one text."""
    starts = np.arange(max(0, len(found.hashes) - length + 1))
    text = np.searchsorted(found.first, starts, "right") - 1
    starts = starts[starts + length <= found.first[text + 1]] if len(starts) else starts
    return starts, span_hashes(found.hashes, starts, starts + length)


def shingle_sets(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text index, fingerprint), sorted by both.

    A text with fewer words than ``length`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    starts, hashes = word_runs(found, length)
    text = np.searchsorted(found.first, starts, "right") - 1
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < length))
    hashes = np.concatenate([hashes, span_hashes(found.hashes, found.first[short], found.first[short + 1])])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]
