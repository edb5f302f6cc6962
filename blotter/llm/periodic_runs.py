"""Find passages that repeat with a period, such as a sentence said ten times in a row.

A run is a stretch of consecutive words in which words ``period`` apart are equal, as long as
it can be, with the smallest such period and at least ``min_repeats`` periods long.

Texts are compressed into a grammar by recompression: block compression replaces each run of
one symbol by a new symbol, pair compression splits all symbols in two halves at random and
replaces each neighbouring pair of a left and a right one, and both alternate until little is
left. Symbols are named by hashes of what they stand for, so equal passages get equal symbols
but for their edges, and two places are compared by climbing the grammar from both and coming
down again: about log n steps for a common stretch of any length.

A run of period p holds a multiple of p in its first p words. Candidates are therefore only
the multiples of every period, n / 1 + n / 2 + n / 3 ... places, where the next words at that
distance are equal. The grammar extends each to both sides, exactly.

Null and empty texts have no runs. Repeated rows are searched like any others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress as chosen
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blotter.llm.frames import map_texts
from blotter.llm.words import by_size, mix, texts

_CHUNK_BYTES, _PLACES_AT_ONCE, _SMALLEST_TOP = 4_000_000, 1_000_000, 64
RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


class _Level(NamedTuple):
    """One level of a grammar: its symbols, how many equal ones follow and precede each (itself
    included), and the symbol of the next level that each belongs to. ``first``: where each one's
    symbols on the level below start, with the end of the last."""

    symbols: np.ndarray
    after: np.ndarray
    before: np.ndarray
    parent: np.ndarray
    first: np.ndarray


def _joined_with_next(symbols: np.ndarray, blocks: bool, level: int) -> np.ndarray:
    """Whether each symbol but the last goes into one symbol with the next one."""
    if blocks:
        return symbols[1:] == symbols[:-1]
    left = (mix(symbols + np.uint64(level)) >> np.uint64(63)).astype(bool)
    return left[:-1] & ~left[1:]


def compress(symbols: np.ndarray) -> list[_Level]:
    """The grammar's levels, from the given symbols up."""
    levels, first = [], np.arange(len(symbols) + 1)
    while True:
        blocks = len(levels) % 2 == 0
        size = len(symbols)
        heads = np.ones(size, bool)
        heads[1:] = ~_joined_with_next(symbols, blocks, len(levels))
        starts = np.flatnonzero(heads)
        parent = np.cumsum(heads) - 1
        lengths = np.diff(starts, append=size)
        if blocks:
            before = np.arange(size) - starts[parent] + 1
            after = lengths[parent] - before + 1
        else:
            before = after = np.ones(size, np.int64)
        levels.append(_Level(symbols, after, before, parent, first))
        if size <= _SMALLEST_TOP or len(levels) > 100:
            return levels
        if blocks:
            named = mix(symbols[starts] * np.uint64(0x9E3779B97F4A7C15) + lengths.astype(np.uint64))
        else:
            named = mix(symbols[starts] * np.uint64(0xD6E8FEB86659FD93) + symbols[starts + lengths - 1])
        symbols, first = np.where(lengths > 1, named, symbols[starts]), np.append(starts, size)


def common_length(levels: list[_Level], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many symbols agree from each pair of places on, to the right or to the left. Every
    comparison must end within the symbols, at a pair that differs."""
    a, b, origin = a.copy(), b.copy(), a
    step = 1 if forward else -1

    def advance(level: _Level, chosen: np.ndarray) -> np.ndarray:
        """Pass equal symbols at the chosen pairs; the pairs where there were some."""
        chosen = chosen[level.symbols[a[chosen]] == level.symbols[b[chosen]]]
        equal = level.after if forward else level.before
        passed = step * np.minimum(equal[a[chosen]], equal[b[chosen]])
        a[chosen] += passed
        b[chosen] += passed
        return chosen

    def at_edge(level: _Level, places: np.ndarray) -> np.ndarray:
        """Whether the place is its parent's first symbol, or its last to the left."""
        return level.parent[places] != level.parent[places - step]
    climbing, stopped = np.arange(len(a)), []
    for level in levels[:-1]:
        waiting = climbing
        while len(waiting):  # until both places are where a symbol of the next level starts
            waiting = waiting[~(at_edge(level, a[waiting]) & at_edge(level, b[waiting]))]
            waiting = advance(level, waiting)
        edge = at_edge(level, a[climbing]) & at_edge(level, b[climbing])
        stopped.append(climbing[~edge])
        climbing = climbing[edge]
        a[climbing], b[climbing] = level.parent[a[climbing]], level.parent[b[climbing]]
    falling = climbing
    for k in range(len(levels) - 1, -1, -1):
        moving = falling
        while len(moving):
            moving = advance(levels[k], moving)
        if k:
            for places in (a, b):
                places[falling] = levels[k].first[places[falling]] if forward else levels[k].first[places[falling] + 1] - 1
            falling = np.concatenate([falling, stopped[k - 1]])
    return step * (a - origin)


def _candidates(words: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) for each multiple of each period up to ``longest`` where as many words at
    that distance are equal, in blocks."""
    periods = np.arange(1, longest + 1)
    counts = np.maximum(0, -(-(len(words) - (repeats - 1) * periods) // periods))
    group = np.cumsum(counts) // _PLACES_AT_ONCE
    for k in np.unique(group):
        some, times = periods[group == k], counts[group == k]
        period = np.repeat(some, times)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(times) - times, times)) * period
        for distance in range(1, repeats):
            same = words[place] == words[place + distance * period]
            place, period = place[same], period[same]
        if len(place):
            yield place, period


def find_runs(texts_words: list[np.ndarray], min_repeats: int = 4, min_words: int = 6) -> np.ndarray:
    """All runs of texts given as numbers of words: rows (text, start, length, period), in order."""
    lengths = np.array([len(w) for w in texts_words], np.int64)
    longest = int(lengths.max(initial=0)) // min_repeats
    # A number of its own before each text, and one at the end, so that no run leaves its text.
    edges = np.arange(len(lengths) + 1, dtype=np.uint64) + np.uint64(2**63)
    words = mix(np.uint64(1) + np.concatenate([part for edge, text in zip(edges, texts_words) for part in ([edge], text.astype(np.uint64))] + [edges[-1:]]))
    text_of = np.repeat(np.arange(len(lengths) + 1), np.append(lengths + 1, 1))
    repeating = np.zeros(len(lengths) + 1, bool)
    for place, _ in _candidates(words, longest, min_repeats):
        repeating[text_of[place]] = True
    if not repeating.any():
        return np.zeros((0, 4), np.int64)
    repeating[-1] = True
    words, text_of = words[repeating[text_of]], text_of[repeating[text_of]]
    # Words that stood at a multiple of their distance may not any more, so none may be left.
    levels, found = compress(words), [np.zeros((0, 3), np.int64)]
    for place, period in _candidates(words, longest, min_repeats):
        after = common_length(levels, place, place + period, forward=True)
        before = common_length(levels, place - 1, place + period - 1, forward=False)
        length = before + after + period
        long = length >= np.maximum(min_words, min_repeats * period)
        found.append(np.unique(np.stack([(place - before)[long], length[long], period[long]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run is also found with the multiples of its period.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    text = text_of[runs[:, 0]]
    return np.column_stack([text, runs[:, 0] - np.searchsorted(text_of, text) - 1, runs[:, 1:]])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeats: int = 4,
                  min_words: int = 6) -> DataFrame:
    """Per document: id; runs, each with its start (in words from 0), length and period, by start
    and period; and collapsed, the text in which each run keeps its first period alone.

    Words are separated by ASCII white space, which becomes one blank, and compared as they
    stand. A word that several runs hold goes if any of them drops it.
    """
    def search(column: pa.Array) -> list[pa.Array]:
        runs, collapsed = [], []
        for part in by_size(column, _CHUNK_BYTES):
            split = [text.tobytes().split() for text in texts(part)]
            names: defaultdict[bytes, int] = defaultdict()
            names.default_factory = names.__len__
            found = find_runs([np.fromiter(map(names.__getitem__, words), np.int64, len(words)) for words in split], min_repeats, min_words)
            edges = np.searchsorted(found[:, 0], np.arange(len(split) + 1))
            for words, a, b in zip(split, edges[:-1].tolist(), edges[1:].tolist()):
                own = found[a:b, 1:]
                own = own[np.lexsort((own[:, 2], own[:, 0]))]
                if len(own):
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, own[:, 0] + own[:, 2], 1)
                    np.add.at(depth, own[:, 0] + own[:, 1], -1)
                    words = list(chosen(words, np.cumsum(depth[:-1]) == 0))
                runs.append(own)
                collapsed.append(b" ".join(words).decode())
        edges = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
        values = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=[pa.field(n, pa.int64(), False) for n in RUN.names])
        return [pa.ListArray.from_arrays(pa.array(edges), values), pa.array(collapsed, pa.string())]

    return map_texts(docs, id_col, text_col, [T.StructField("runs", T.ArrayType(RUN, False)), T.StructField("collapsed", T.StringType())], search)
