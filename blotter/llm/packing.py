"""Pack documents into training sequences of a fixed length, in their order.

Each document is tokenized and closed with an end token. Sequences are then cut from the
stream of a partition's documents by dynamic programming: a sequence may end where a
document or a sentence ends (or inside an overlong sentence), and the cuts chosen are those
with the least padding plus penalties for cutting a document. The best earlier cut for each
place comes from a monotone queue, so the work grows with the number of places.

Partitions are packed independently as they are read, without a shuffle, in runs of a few
megabytes; the sequence open at the end of a run goes on in the next. At most one
sequence per partition is padded for want of documents. Null and empty texts consist of the
end token. Repeated rows and ids are packed like any others.
"""

from __future__ import annotations

import re
import unicodedata
from collections import deque
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import filterfalse
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Penalties in tokens of padding: for ending a sequence after a sentence, and within one.
SENTENCE_CUT, WORD_CUT = 1, 16
_RUN_BYTES, _LONGEST_SENTENCE = 4_000_000, 64
#: What remembered words may take, about, and what each takes besides its characters.
_HELD_BYTES, _WORD_BYTES = 100_000_000, 150
#: Characters of text that are encoded at once, and unknown words that are tokenized at once.
_CHARS_AT_ONCE, _WORDS_AT_ONCE = 1_000_000, 10_000
#: Marks between a letter and a blank.
_MARKS = [(re.compile(rf"\{mark}(?<=[^\W\d_]\{mark})(?= )"), f" {mark}") for mark in ".,"]


class Encoder(dict):
    """Token ids of blank-separated pieces of text, each tokenized once and then remembered.

    The tokenizer never joins text across blanks, and it treats punctuation after a letter
    by itself and upper case as lower case; that makes most pieces known.
    Unknown words are tokenized together and told apart by the tokens that end a word.

    Most words are rare, so when those remembered take too much memory, only the ones that came
    again stay. Memory thus doesn't grow with the number of texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.held, self.again = 0, set()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for word, k in vocabulary.items() if word.endswith("</w>")]] = True
        self.stops = [int(np.frombuffer(self[mark], "<u4")[-1]) for mark in ".!?"]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    @staticmethod
    def _simpler(piece: str) -> tuple[str, str]:
        """A piece whose tokens, followed by those of the rest, are the given piece's."""
        if "<|" in piece or not piece.isascii() and ("Σ" in piece or not unicodedata.is_normalized("NFC", piece)):
            return piece, ""
        stem = piece.rstrip(punctuation)
        if not stem or not stem[-1].isalpha():
            stem = piece
        return stem.lower(), piece[len(stem):]

    def __missing__(self, piece: str) -> bytes:
        simple, rest = self._simpler(piece)
        self[piece] = ids = self[simple] + self[rest] if simple != piece else self._ids(piece).tobytes()
        return ids

    @staticmethod
    def _size(pieces: Collection[str]) -> int:
        return sum(map(len, pieces)) + _WORD_BYTES * len(pieces)

    def learn(self, pieces: set[str]) -> None:
        new = set(filterfalse(self.__contains__, pieces))
        self.held += self._size(new)
        if self.held > _HELD_BYTES // 2:
            self.again |= pieces - new
        if self.held > _HELD_BYTES:
            kept = {piece: self[piece] for piece in self.again}
            self.clear()
            self.update(kept)
            self.held, self.again = self._size(kept) + self._size(new), set()
        simple, rest = zip(*map(self._simpler, new)) if new else ((), ())
        unknown = list({word for word in simple if word.isalpha() and word not in self})
        for k in range(0, len(unknown), _WORDS_AT_ONCE):
            words = unknown[k:k + _WORDS_AT_ONCE]
            ids = self._ids(" ".join(words))
            last = np.flatnonzero(self.ends[ids]) + 1
            if len(last) == len(words):
                whole = ids.tobytes()
                edges = [0, *(4 * last).tolist()]
                self.update(zip(words, map(whole.__getitem__, map(slice, edges, edges[1:]))))
        for piece, word, end in zip(new, simple, rest):
            if word != piece:
                self[piece] = self[word] + self[end]

    @staticmethod
    def _pieces(text: str | None) -> list[str]:
        """The pieces of a text; most come in lower case and without the mark that follows them."""
        text = (text or "").replace("\n", " ")
        if "<|" not in text and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            text = text.lower()
            for mark, apart in _MARKS:
                text = mark.sub(apart, text)
        return text.split(" ")

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        end = end_id.to_bytes(4, "little")
        sizes = np.cumsum([len(t or "") for t in texts]) // _CHARS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        found = []
        for a, b in zip(edges, edges[1:]):
            pieces = list(map(self._pieces, texts[a:b]))
            self.learn(set().union(*pieces))
            found += [np.frombuffer(b"".join(map(self.__getitem__, p)) + end, "<u4") for p in pieces]
        return found


@lru_cache(1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def _places(ids: np.ndarray, stops: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end in a document, and the penalty of each place."""
    stop = ids == stops[0]
    for k in stops[1:]:
        stop |= ids == k
    stop[-1] = True
    places = np.flatnonzero(stop) + 1
    penalties = np.full(len(places), SENTENCE_CUT)
    gaps = np.diff(places, prepend=0)
    if gaps.max() > _LONGEST_SENTENCE:
        more = np.concatenate([np.arange(p - g + _LONGEST_SENTENCE // 2, p, _LONGEST_SENTENCE // 2)
                               for p, g in zip(places[gaps > _LONGEST_SENTENCE], gaps[gaps > _LONGEST_SENTENCE])])
        order = np.argsort(np.concatenate([places, more]), kind="stable")
        penalties = np.concatenate([penalties, np.full(len(more), WORD_CUT)])[order]
        places = np.concatenate([places, more])[order]
    penalties[-1] = 0
    return places, penalties


def best_cuts(places: list[int], penalties: list[int], window: int) -> list[int]:
    """Where to end sequences of at most ``window`` tokens. ``places`` ascend from where the
    first sequence starts; the last sequence stays open and costs no padding."""
    costs, before = [0], [0]  # least cost of all sequences up to a place, and the place before
    queue = deque([(places[0], 0)])  # (cost + place, index), ascending in both
    first = 0
    for k in range(1, len(places)):
        place = places[k]
        while places[queue[0][1]] < place - window:
            queue.popleft()
        least, first = queue[0]
        cost = least + window - place + penalties[k]
        costs.append(cost)
        before.append(first)
        key = cost + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, k))
    last = len(places) - 1
    k = min((j for j in range(np.searchsorted(places, places[-1] - window), last + 1)), key=lambda j: (costs[j], -j))
    cuts = []
    while k:
        cuts.append(places[k])
        k = before[k]
    return cuts[::-1]


def _pack(documents: list[np.ndarray], stops: list[int], window: int, fill: int) -> tuple[list[np.ndarray], int, int]:
    """Pieces (document, start, length, sequence, offset) of a run of documents, the number
    of sequences closed, and how full the open one is. ``fill``: how full it is before."""
    ends = np.cumsum([len(d) for d in documents])
    starts = ends - [len(d) for d in documents]
    found = [_places(d, stops) for d in documents]
    places = np.concatenate([[-fill, 0] if fill else [0], *(p + s for (p, _), s in zip(found, starts))]).tolist()
    penalties = np.concatenate([[0, 0] if fill else [0], *(p for _, p in found)]).tolist()
    cuts = np.array(best_cuts(places, penalties, window), np.int64)
    edges = np.unique(np.concatenate([[0], ends, cuts]))
    opened = np.concatenate([[-fill], cuts])
    first = edges[:-1]
    document = np.searchsorted(ends, first, "right")
    sequence = np.searchsorted(cuts, first, "right")
    return ([document, first - starts[document], np.diff(edges), sequence, first - opened[sequence]],
            len(cuts), int(ends[-1] - opened[-1]))


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: its id, start and length within the document's tokens,
    ids_crc32 (of the piece's ids as little-endian 32-bit numbers), doc_tokens, sequence_id,
    offset within the sequence and, if asked for, the token ids themselves."""
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([source.schema[0], *(T.StructField(n, T.LongType()) for n in names)])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(json.value)
        sequence, fill = TaskContext.get().partitionId() << 33, 0

        def close(ids: pa.Array, documents: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence, fill
            (document, start, length, own, offset), closed, fill = _pack(documents, encoder.stops, window, fill)
            pieces = [documents[d][s:s + n] for d, s, n in zip(document, start, length)]
            total = np.array([len(d) for d in documents])
            columns = [ids.take(pa.array(document)), *map(pa.array, (
                start, length, np.array([crc32(p.tobytes()) for p in pieces], np.int64), total[document], own + sequence, offset))]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(np.concatenate(pieces).astype(np.int32))))
            sequence += closed
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // _RUN_BYTES
            edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    yield close(batch.column(0).slice(a, b - a), encoder.encode(batch.column(1).slice(a, b - a).to_pylist(), end_id))

    return source.mapInArrow(run, schema)
