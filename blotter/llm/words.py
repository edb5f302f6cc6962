"""Words of UTF-8 text as 64-bit numbers, computed with numpy on the raw bytes.

A word is a run of bytes of one kind, so no text is decoded and no string made.
A word's number is a polynomial over its bytes (A-Z count as a-z), which one
running sum gives for all words of a text at once. Equal words have equal
numbers; two different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
SPACED = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | np.isin(_BYTES, [ord(c) for c in "0123456789"]) | (
    (_BYTES | 0x20 >= ord("a")) & (_BYTES | 0x20 <= ord("z")) & (_BYTES >= 0x41))

_RANDOM = np.random.default_rng(20_240_101)
_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown to the longest text so far."""
    global _powers
    if len(_powers[0]) < size:
        length = 1 << size.bit_length()
        steps = (_BASE, pow(_BASE, -1, 2**64))
        _powers = tuple(np.cumprod(np.concatenate(
            [np.ones(1, np.uint64), np.full(length, step, np.uint64)])) for step in steps)
    return _powers


def mix(numbers: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow string column; null gives none."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for k in range(len(column)):
        yield data[ends[k]:ends[k + 1]]


def word_spans(text: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words of the given kind of bytes start and end."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = kind[text]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_numbers(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each word."""
    up, down = _power_tables(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_VALUES[text] * up[:len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of so many consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += words[k:k + count] * _PLACES[k]
    return mix(total)


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each one starts, with the end of the last."""
    parts = list(texts(column))
    edges = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(t) for t in parts], out=edges[1:])
    return np.concatenate([np.zeros(0, np.uint8), *parts]), edges


def by_size(column: pa.Array, most: int, each: int = 0) -> Iterator[pa.Array]:
    """A string column in slices of about ``most`` bytes, with ``each`` more for every text; a
    longer text has a slice of its own."""
    sizes = np.cumsum([len(t) + each for t in texts(column)], dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(column)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            yield column.slice(a, b - a)


def words_by_text(column: pa.Array, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words of a column's texts, and the place of each one's text."""
    blank = np.zeros(1, np.uint8)
    parts = [part for text in texts(column) for part in (text, blank)]
    ends = np.cumsum([len(part) for part in parts], dtype=np.int64)[1::2]
    data = np.concatenate([blank, *parts])[1:]
    starts, stops = word_spans(data, kind)
    return word_numbers(data, starts, stops), np.searchsorted(ends, starts, "right")
