"""Find and remove benchmark passages in training documents.

Texts are lower-cased (A-Z) and cut into words of letters, digits and characters
beyond ASCII. Every run of ``size`` words of a benchmark item is a window; an item
with fewer words is one window itself. The windows go to all executors as a hash
set, in blocks of at most ``block_windows`` if there are more, and each document is
scanned once per block. A hit is compared word for word before it counts.

Null and empty texts have no words and no hits. Rows are judged one by one, so
repeated rows and ids are no special case. An item without an id hits but isn't named. An empty benchmark hits nothing.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.frames import keep_texts, map_texts
from blotter.llm.words import ALPHANUMERIC, runs, texts, word_numbers, word_spans


def _windows(text: np.ndarray, size: int) -> list[tuple[int, int, str]]:
    """(number of words, window's number, its words) of each window of a text."""
    starts, ends = word_spans(text, ALPHANUMERIC)
    size = min(size, len(starts))
    if not size:
        return []
    numbers = runs(word_numbers(text, starts, ends), size)
    return [(size, int(n), _words(text, starts, ends, k, size)) for k, n in enumerate(numbers)]


def _words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, size: int) -> str:
    return b" ".join(text[s:e].tobytes().lower() for s, e in zip(
        starts[first:first + size], ends[first:first + size])).decode()


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      size: int = 13) -> DataFrame:
    """One row per window of the benchmark: item, size, number, words."""
    window = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("number", T.DecimalType(20, 0)),
                           T.StructField("words", T.StringType())])

    def cut(column: pa.Array) -> list[pa.Array]:
        kind = pa.list_(pa.struct([("size", pa.int32()), ("number", pa.decimal128(20, 0)), ("words", pa.string())]))
        return [pa.array([[dict(zip(("size", "number", "words"), w)) for w in _windows(t, size)]
                          for t in texts(column)], kind)]

    found = map_texts(benchmark, id_col, text_col, [T.StructField("windows", T.ArrayType(window))], cut)
    return found.select(F.col(id_col).cast("string").alias("item"), F.explode("windows").alias("w")).select("item", "w.*")


class WindowSet:
    """The windows of one block, as each executor holds them."""

    def __init__(self, rows) -> None:
        self.items: dict[int, dict[str, list[str]]] = defaultdict(dict)
        numbers = defaultdict(set)
        for row in rows:
            self.items[int(row.number)].setdefault(row.words, []).append(row.item)
            numbers[row.size].add(int(row.number))
        self.numbers = {size: np.array(sorted(found), np.uint64) for size, found in numbers.items()}

    def hits(self, text: np.ndarray) -> tuple[int, list[tuple[int, int, list[str]]]]:
        """A text's number of words, and (first word, end, items) of each window in it."""
        starts, ends = word_spans(text, ALPHANUMERIC)
        found = []
        if len(starts):
            words = word_numbers(text, starts, ends)
            for size, known in self.numbers.items():
                own = runs(words, size)
                near = np.minimum(np.searchsorted(known, own), len(known) - 1)
                for k in np.flatnonzero(known[near] == own).tolist():
                    items = self.items[int(own[k])].get(_words(text, starts, ends, k, size))
                    if items:
                        found.append((k, k + size, items))
        return len(starts), found


def _covered(found: list[tuple[int, int, list[str]]]) -> int:
    """How many words lie in at least one hit."""
    total = end = 0
    for first, last, _ in sorted(found, key=lambda hit: hit[:2]):
        total += max(0, last - max(first, end))
        end = max(end, last)
    return total


def _blocks(benchmark: DataFrame, id_col: str, size: int, block_windows: int) -> list:
    """The window sets as broadcast variables, each of about ``block_windows`` at most."""
    windows = benchmark_windows(benchmark, id_col, size=size)
    count = -(-windows.count() // block_windows) or 1
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(WindowSet(windows.where(F.pmod(F.xxhash64("number"), F.lit(count)) == k).toLocalIterator()))
            for k in range(count)]


def _judge(column: pa.Array, blocks: list) -> list[tuple[int, int, list[str]]]:
    """(words, words hit, items found) of each text."""
    result = []
    found: list[list] = [[] for _ in range(len(column))]
    counts = [0] * len(column)
    for block in blocks:
        known = block.value
        for k, text in enumerate(texts(column)):
            counts[k], hits = known.hits(text)
            found[k] += hits
    for count, hits in zip(counts, found):
        result.append((count, _covered(hits), sorted({item for hit in hits for item in hit[2] if item is not None})))
    return result


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", size: int = 13, share: int = 20,
                  block_windows: int = 2_000_000) -> DataFrame:
    """Per document: id, n_words, n_hit (words in any benchmark window), items (sorted
    ids of the items found) and contaminated (at least one word in ``share`` is hit)."""
    blocks = _blocks(benchmark, item_col, size, block_windows)

    def judge(column: pa.Array) -> list[pa.Array]:
        rows = _judge(column, blocks)
        return [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.list_(pa.string())),
                pa.array([r[1] > 0 and share * r[1] >= r[0] for r in rows], pa.bool_())]

    return map_texts(docs, id_col, text_col, [
        T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())), T.StructField("contaminated", T.BooleanType())], judge)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      size: int = 13, share: int = 20, block_windows: int = 2_000_000) -> DataFrame:
    """The documents that are not contaminated, unchanged and with all their columns."""
    blocks = _blocks(benchmark, item_col, size, block_windows)
    return keep_texts(docs, text_col, lambda column: pa.array(
        [not (hit and share * hit >= words) for words, hit, _ in _judge(column, blocks)], pa.bool_()))


def remove_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", size: int = 13, block_windows: int = 2_000_000) -> DataFrame:
    """Each document's id and its text without the words of any benchmark window."""
    blocks = _blocks(benchmark, item_col, size, block_windows)

    def cut(column: pa.Array) -> list[pa.Array]:
        result = []
        for text, given in zip(texts(column), column):
            starts, ends = word_spans(text, ALPHANUMERIC)
            left = np.ones(len(text), bool)
            for block in blocks:
                for first, last, _ in block.value.hits(text)[1]:
                    left[starts[first]:ends[last - 1]] = False
            result.append(text[left].tobytes().decode() if given.is_valid else None)
        return [pa.array(result, pa.string())]

    return map_texts(docs, id_col, text_col, [T.StructField("clean_text", T.StringType())], cut)
