"""Rank documents by the words they share with each query, rare words first.

A query's score in a document sums its terms' weights, each times a factor that grows with the
term's occurrences (up to a bound) and shrinks with the document's length. All documents are
ranked, yet few are scored in full:

* A document's signature is a Bloom filter of its terms, and two more of those that occur
  often. The signatures of a block of documents are kept by bit: a row for each bit holds one
  bit for each document, so two rows tell which documents may hold a term.
* These rows, times the terms' weights, sum to a bound that no document's score exceeds.
* Documents whose bound is below the query's best scores so far are left out; all others
  are scored exactly.

Null and empty texts hold no terms and are never returned, nor are documents without an id,
though their terms count. Repeated rows are ranked each. Every row of queries is a query of
its own; one without terms returns nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.frames import map_texts
from blotter.llm.words import ALPHANUMERIC, by_size, mix, texts, word_numbers, word_spans, words_by_text
from blotter.sources.files import stored

_BLOCK_BYTES, _BYTES_EACH, _SIGNATURE_BITS = 2_000_000, 1000, 13
_QUERIES_AT_ONCE, _TERMS_AT_ONCE, _LOOKUPS_AT_ONCE = 1000, 20_000, 2_000_000
#: Occurrences from which a term also enters the second and the third signature.
_OFTEN = (1, 2, 4)
_SALTS = 64


class _Queries(NamedTuple):
    """A block of queries: their ids as text, the numbers of all their terms in order, and for
    each query the places of its own terms there."""

    ids: list[str | None]
    terms: np.ndarray
    own: list[np.ndarray]


class _Collection(NamedTuple):
    """Documents with terms, terms with repeats, and each query term's weight."""

    documents: int
    length: int
    weights: np.ndarray


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[_Queries]:
    """The queries with terms, a bounded number at a time."""
    def terms(column: pa.Array) -> list[pa.Array]:
        return [pa.array([np.unique(word_numbers(t, *word_spans(t, ALPHANUMERIC))).tobytes() for t in texts(column)], pa.binary())]

    ids, found = [], []
    rows = map_texts(queries, id_col, text_col, [T.StructField("terms_", T.BinaryType())], terms)
    for name, packed in rows.select(F.col(id_col).cast("string"), "terms_").where("length(terms_) > 0").toLocalIterator():
        ids.append(name)
        found.append(np.frombuffer(packed, np.uint64))
        if len(ids) >= _QUERIES_AT_ONCE or sum(map(len, found)) >= _TERMS_AT_ONCE:
            yield _number(ids, found)
            ids, found = [], []
    if ids:
        yield _number(ids, found)


def _number(ids: list[str | None], found: list[np.ndarray]) -> _Queries:
    terms = np.unique(np.concatenate(found))
    return _Queries(ids, terms, [np.searchsorted(terms, own) for own in found])


def _measure(docs: DataFrame, text_col: str, terms: np.ndarray) -> _Collection:
    """Count documents, lengths and the documents that hold each term, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(shared.value) + 2, np.int64)  # then documents and their terms
        for batch in batches:
            for part in by_size(batch.column(0), _BLOCK_BYTES):
                numbers, text = words_by_text(part, ALPHANUMERIC)
                place = np.minimum(np.searchsorted(shared.value, numbers), len(shared.value) - 1)
                known = shared.value[place] == numbers
                pairs = np.unique(text[known] * len(shared.value) + place[known])
                holding[:-2] += np.bincount(pairs % len(shared.value), minlength=len(shared.value))
                holding[-2:] += len(np.unique(text)), len(text)
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], names=["term", "times"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "term bigint, times bigint")
    holding = np.zeros(len(terms) + 2, np.int64)
    for term, times in counted.groupBy("term").agg(F.sum("times")).collect():
        holding[term] = times
    documents, length = holding[-2:].tolist()
    return _Collection(documents, length, np.floor(1000 * np.log((2 * documents + 2) / (2 * holding[:-2] + 1))).astype(np.int64))


def _factor(times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied with."""
    return 1_000_000_000 * times // (1000 * times + 20 * lengths)


class _Block:
    """The terms of some documents, in order for exact look-ups, and their signatures by bit."""

    def __init__(self, column: pa.Array, collection: _Collection) -> None:
        numbers, text = words_by_text(column, ALPHANUMERIC)
        self.size = len(column)
        lengths = np.bincount(text, minlength=self.size)
        self.lengths = 50 + 50 * lengths * collection.documents // max(1, collection.length)
        order = np.lexsort((numbers, text))
        numbers, text = numbers[order], text[order]
        first = np.ones(len(numbers), bool)
        first[1:] = (numbers[1:] != numbers[:-1]) | (text[1:] != text[:-1])
        places = np.flatnonzero(first)
        self.numbers, self.text = numbers[places], text[places]
        self.times = np.diff(places, append=len(numbers))
        self.keys = self._key(self.text, self.numbers)
        self.most = np.ones(self.size, np.int64)
        np.maximum.at(self.most, self.text, self.times)
        self.signatures = []
        for often in _OFTEN:
            bits = np.zeros((1 << _SIGNATURE_BITS, self.size), bool)
            chosen = self.times >= often
            for row in self._bits(self.numbers[chosen]):
                bits[row, self.text[chosen]] = True
            self.signatures.append(np.packbits(bits, axis=1))

    @staticmethod
    def _key(text: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return (text.astype(np.uint64) << np.uint64(52)) | (numbers >> np.uint64(12))

    @staticmethod
    def _bits(numbers: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - _SIGNATURE_BITS)
        return [(numbers >> shift).astype(np.int64), (mix(numbers) >> shift).astype(np.int64)]

    def bounds(self, queries: _Queries, weights: np.ndarray) -> np.ndarray:
        """What no score of a query (row) in a document (column) exceeds."""
        one, other = self._bits(queries.terms)
        total = np.zeros((len(queries.own), self.size), np.float32)
        below = np.zeros(self.size, np.int64)
        for often, further, rows in zip(_OFTEN, (*_OFTEN[1:], None), self.signatures):
            held = np.unpackbits(rows[one] & rows[other], axis=1, count=self.size)
            # The largest factor of a term that isn't in the next signature.
            most = self.most if further is None else np.minimum(self.most, further - 1)
            factor = np.maximum(below, _factor(np.maximum(most, 1), self.lengths))
            more = (factor - below).astype(np.float32)
            for k, own in enumerate(queries.own):
                total[k] += (weights[own].astype(np.float32) @ held[own].astype(np.float32)) * more
            below = factor
        return total * np.float32(1.0001)  # more than single precision can lose

    def scores(self, terms: np.ndarray, weights: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """The exact scores of one query in some documents."""
        numbers = np.tile(terms, len(documents))
        text = np.repeat(documents, len(terms))
        place = np.minimum(np.searchsorted(self.keys, self._key(text, numbers)), len(self.keys) - 1)
        held = (self.numbers[place] == numbers) & (self.text[place] == text)
        times = np.where(held, self.times[place], 0)
        return (np.tile(weights, len(documents)) * _factor(times, self.lengths[text])).reshape(len(documents), -1).sum(axis=1)


class _Best:
    """The best documents of one query so far."""

    def __init__(self, top: int) -> None:
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


def _search_block(block: _Block, ids: np.ndarray, queries: _Queries, weights: np.ndarray, best: list[_Best]) -> None:
    bounds = block.bounds(queries, weights)
    for own, bound, found in zip(queries.own, bounds, best):
        # First the most promising documents, whose scores then rule out most others.
        likely = np.flatnonzero(bound >= found.least)
        likely = likely[np.argsort(-bound[likely], kind="stable")]
        step = found.top
        while len(likely):
            now, likely = likely[:step], likely[step:]
            found.add(block.scores(queries.terms[own], weights[own], now), ids[now])
            likely = likely[bound[likely] >= found.least]
            step = max(1, min(2 * step, _LOOKUPS_AT_ONCE // len(own)))


def _search(docs: DataFrame, queries: _Queries, collection: _Collection, top: int) -> DataFrame:
    """The best documents of each query within each partition, then among all."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, collection))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, collection = shared.value
        best = [_Best(top) for _ in queries.own]
        for batch in batches:
            ids, start = batch.column(0).to_numpy(), 0
            for part in by_size(batch.column(1), _BLOCK_BYTES, _BYTES_EACH):
                block = _Block(part, collection)
                if len(block.keys):
                    _search_block(block, ids[start:start + len(part)], queries, collection.weights, best)
                start += len(part)
        places = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays([
            pa.array(places), pa.array(queries.ids, pa.string()).take(pa.array(places)),
            pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            names=["place", "query", "doc", "score"])

    found = docs.mapInArrow(search, "place bigint, query string, doc bigint, score bigint")
    order = [F.desc("score"), "doc"]
    salted = Window.partitionBy("place", F.xxhash64("doc") % _SALTS).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(*order))).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text", top: int = 50) -> DataFrame:
    """The ``top`` documents of each query with a score above 0: the query's id, rank (from 1),
    the document's id (a whole number) and score. Equal scores are ranked by ascending id.

    Queries are searched in blocks of bounded size; each takes two passes over the documents,
    one to count terms and one to rank.
    """
    kind = queries.schema[query_id_col].dataType
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    results: list[DataFrame] = []
    for block in _query_blocks(queries, query_id_col, query_text_col):
        if results:  # free the block before
            results[-1] = stored(results[-1], "search")
        results.append(_search(rows, block, _measure(docs, text_col, block.terms), top).select(
            F.col("query").cast(kind).alias(query_id_col), "rank", F.col("doc").alias(id_col), "score"))
    if not results:
        return docs.sparkSession.createDataFrame([], T.StructType([
            T.StructField(query_id_col, kind), T.StructField("rank", T.IntegerType()),
            T.StructField(id_col, T.LongType()), T.StructField("score", T.LongType())]))
    return reduce(DataFrame.unionAll, results)
