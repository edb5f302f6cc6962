"""Encode text as byte-level BPE tokens, and decode the tokens.

A text is first split into pieces (words, numbers, marks, white space), and no token crosses
their edges. The split needs no regular expression: every character has a class, every class
is a transition function of a small automaton, and functions compose associatively, so a scan
over blocks of characters gives the automaton's state everywhere at once. The states tell
where pieces start. Pieces are merged pair by pair, lowest rank first, and remembered.

Token ids come as packed little-endian unsigned 32-bit numbers, which ``numpy.frombuffer``
reads and training files hold, with each token's byte offset in its text packed likewise.
Null and empty texts have no tokens. Repeated rows are encoded like any others.
"""

from __future__ import annotations

import base64
import heapq
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blotter.llm.frames import map_texts
from blotter.llm.words import joined

# Character classes. The last five are letters that can stand in 's 't 'm 'd, 're 've and 'll.
MARK, QUOTE, BLANK, SPACE, NUMBER, LETTER, SINGLE, BEFORE_E, L, E = range(10)
# States: what the last character belongs to. Q: a quote that starts a piece; Q_BEFORE_E and
# Q_L: a short form that lacks a letter; SHORT: a whole one.
START, IN_MARKS, AFTER_BLANK, IN_SPACE, IN_NUMBER, IN_WORD, Q, Q_BEFORE_E, Q_L, SHORT = range(10)

#: White space beyond ASCII.
_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters and numbers newer than Unicode 15.1, which Python may not know yet.
_NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
_NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA)]
_BLOCK, _CHUNK_BYTES, _CHUNK_ROWS, _CACHED_PIECES, _LONGEST_CACHED = 64, 1_000_000, 500, 400_000, 48
_SHORT, _NO_RANK = 40, 1 << 40


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], MARK) for c in range(0x110000)), np.uint8, 0x110000)
    for ranges, kind in ((_NEW_LETTERS, LETTER), (_NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[[*range(0x09, 0x0E), *_SPACES]] = SPACE
    for letters, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", SINGLE), ("rv", BEFORE_E), ("l", L), ("e", E)):
        table[[ord(c) for c in letters]] = kind
    return table


def _next(state: int, kind: int) -> int:
    if kind == QUOTE:
        return IN_MARKS if state in (IN_MARKS, AFTER_BLANK, Q) else Q
    if (state, kind) in ((Q, SINGLE), (Q_BEFORE_E, E), (Q_L, L)):
        return SHORT
    if state == Q and kind in (BEFORE_E, L):
        return Q_BEFORE_E if kind == BEFORE_E else Q_L
    return {MARK: IN_MARKS, BLANK: AFTER_BLANK, SPACE: IN_SPACE, NUMBER: IN_NUMBER}.get(kind, IN_WORD)


def _starts_piece(state: int, kind: int) -> bool:
    """Whether a character starts a piece, as far as what precedes it can tell."""
    after = _next(state, kind)
    goes_on = {IN_MARKS: (IN_MARKS, Q, AFTER_BLANK), IN_NUMBER: (IN_NUMBER, AFTER_BLANK), AFTER_BLANK: (AFTER_BLANK, IN_SPACE),
               IN_SPACE: (AFTER_BLANK, IN_SPACE), IN_WORD: (IN_WORD, Q_BEFORE_E, Q_L, AFTER_BLANK), Q: ()}
    return after != SHORT and state not in goes_on.get(after, ())


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All transition functions that the classes' functions compose to: their values, and the
    number of each composition. Functions 0-9 belong to the classes, 10-19 to the classes at a
    text's start, 20 changes nothing. Then whether a character of a class starts a piece."""
    functions = [tuple(_next(s, k) for s in range(10)) for k in range(10)]
    functions += [(f[START],) * 10 for f in functions] + [tuple(range(10))]
    number = {f: k for k, f in reversed(list(enumerate(functions)))}
    k = 0
    while k < len(functions):
        for other in functions[:k + 1]:
            for first, then in ((functions[k], other), (other, functions[k])):
                both = tuple(then[s] for s in first)
                if both not in number:
                    number[both] = len(functions)
                    functions.append(both)
        k += 1
    composed = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    starts = np.array([[_starts_piece(s, k) for k in range(10)] for s in range(10)])
    return np.array(functions, np.uint8), composed, starts


def _scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """For each place the composition of all functions up to it: within blocks, with all blocks
    side by side, then over the blocks' totals."""
    if len(functions) <= 1:
        return functions
    rows = -(-len(functions) // _BLOCK)
    padded = np.full(rows * _BLOCK, 20, np.uint8)
    padded[:len(functions)] = functions
    steps = np.ascontiguousarray(padded.reshape(rows, _BLOCK).T)
    for k in range(1, _BLOCK):
        steps[k] = composed[steps[k - 1], steps[k]]
    before = np.full(rows, 20, np.uint8)
    before[1:] = _scan(steps[-1], composed)[:-1]
    return composed[before, steps].T.reshape(-1)[:len(functions)]


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start in code points of one or more texts laid end to end."""
    if not len(points):
        return np.zeros(0, np.int64)
    values, composed, table = _automaton()
    kinds = _classes()[points]
    first = np.zeros(len(points) + 1, bool)
    first[text_starts] = True
    state = values[_scan(kinds + np.uint8(10) * first[:-1], composed), START]
    before = np.concatenate([[np.uint8(START)], state[:-1]])
    before[first[:-1]] = START
    starts = table[before, kinds]
    # A short form of two letters only shows at its last letter.
    starts[np.flatnonzero((state == SHORT) & ((before == Q_BEFORE_E) | (before == Q_L))) - 1] = False
    # The last white space before other text leaves the run before it.
    white = (state == AFTER_BLANK) | (state == IN_SPACE)
    starts[:-1] |= white[:-1] & ~white[1:] & ~first[1:-1]
    return np.flatnonzero(starts)


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of a piece: neighbours join while the joined bytes have a rank, lowest rank
    first and leftmost among equal ones. Takes about n log n steps, however long the piece."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    if size <= _SHORT:  # looking at all pairs each time is faster than keeping them in order
        edges = list(range(size + 1))
        pairs = [ranks.get(piece[k:k + 2], _NO_RANK) for k in range(size - 1)]
        while pairs and (least := min(pairs)) < _NO_RANK:
            k = pairs.index(least)
            del edges[k + 1], pairs[k]
            if k < len(pairs):
                pairs[k] = ranks.get(piece[edges[k]:edges[k + 2]], _NO_RANK)
            if k:
                pairs[k - 1] = ranks.get(piece[edges[k - 1]:edges[k + 1]], _NO_RANK)
        return [ranks[piece[a:b]] for a, b in zip(edges, edges[1:])]
    ends, before = list(range(1, size + 1)), list(range(-1, size))  # of the part that starts there

    def pair(a: int) -> None:
        if a >= 0 and ends[a] < size:
            end = ends[ends[a]]
            rank = ranks.get(piece[a:end])
            if rank is not None:
                heapq.heappush(heap, (rank, a, end))
    heap: list[tuple[int, int, int]] = []
    for a in range(size):
        pair(a)
    while heap:
        _, a, end = heapq.heappop(heap)
        b = ends[a]
        if b and b < size and ends[b] == end:
            ends[a], ends[b], before[end] = end, 0, a
            pair(a)
            pair(before[a])
    tokens, a = [], 0
    while a < size:
        tokens.append(ranks[piece[a:ends[a]]])
        a = ends[a]
    return tokens


class _Pieces(dict):
    """The packed token ids of pieces, each merged once and then remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = struct.pack(f"<{len(tokens := merge_piece(piece, self.ranks))}I", *tokens)
        if len(piece) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteEncoder:
    """Encodes and decodes columns of texts."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.pieces = _Pieces(ranks)
        self.lengths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        # The tokens of each length as rows of bytes, and each token's row.
        self.rows = np.zeros(len(self.lengths), np.int64)
        self.by_length = {}
        for size in np.unique(self.lengths[self.lengths > 0]).tolist():
            chosen = [(rank, token) for token, rank in ranks.items() if len(token) == size]
            self.rows[[rank for rank, _ in chosen]] = np.arange(len(chosen))
            self.by_length[size] = np.frombuffer(b"".join(t for _, t in chosen), np.uint8).reshape(-1, size)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The token ids of each text, and where each token starts in the text's bytes."""
        data, edges = joined(column)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where characters start
        starts = places[piece_starts(points, np.searchsorted(places, edges[:-1]))]
        whole = data.tobytes()
        found = list(map(self.pieces.__getitem__, map(whole.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(whole)]))))
        of_text = np.searchsorted(starts, edges)
        for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
            ids = np.frombuffer(b"".join(found[a:b]), "<u4")
            ends = np.cumsum(self.lengths[ids])
            yield ids, (ends - self.lengths[ids]).astype("<u4")

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> bytes:
        """The bytes of tokens, each written at its place."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        text = np.zeros(int(starts[-1]) + int(lengths[-1]), np.uint8)
        for size in np.unique(lengths).tolist():
            chosen = np.flatnonzero(lengths == size)
            text[starts[chosen].astype(np.int64)[:, None] + np.arange(size)] = self.by_length[size][self.rows[ids[chosen]]]
        return text.tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one token in Base64 and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file) if token}


@lru_cache(1)
def _encoder(shared) -> ByteEncoder:
    return ByteEncoder(shared.value)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_tokens, ids and token_starts."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(column: pa.Array) -> list[pa.Array]:
        found = list(_encoder(shared).encode(column))
        return [pa.array([len(ids) for ids, _ in found], pa.int64()), pa.array([ids.tobytes() for ids, _ in found], pa.binary()),
                pa.array([starts.tobytes() for _, starts in found], pa.binary())]

    return map_texts(docs, id_col, text_col, [
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("token_starts", T.BinaryType())], encode,
        bytes_at_once=_CHUNK_BYTES)


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of ``encode_texts`` with one more column ``decoded``: the text's bytes, from its tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    places = [encoded.columns.index(name) for name in ("ids", "token_starts")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, _CHUNK_ROWS) for whole in batches for k in range(0, whole.num_rows, _CHUNK_ROWS)):
            ids, starts = (batch.column(k).to_pylist() for k in places)
            texts = [_encoder(shared).decode(np.frombuffer(i, "<u4"), np.frombuffer(s, "<u4")) for i, s in zip(ids, starts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))
