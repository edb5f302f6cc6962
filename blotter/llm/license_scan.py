"""Find license notices by template matching.

A template is a notice's wording with markup: ``[...]`` is optional and ``{n}``
stands for one to n words of any kind. It is compiled to an automaton over words and
accepts a place in a text only if all mandatory words stand there in order, with
nothing else between them. Where a text breaks off inside a long wording, its first
``CUT_OFF`` words are enough. A notice right after "not" doesn't count. Words are runs of letters, digits and characters beyond
ASCII, with A-Z lower-cased, so punctuation and line breaks never matter.

Null and empty texts have no words, no labels and score 0. Repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blotter.llm.frames import map_texts
from blotter.llm.license_texts import BSD, CC0, ISC, MIT, MOZILLA, UNLICENSE, creative_commons, gnu, under
from blotter.llm.words import ALPHANUMERIC, runs, texts, word_numbers, word_spans

#: Phrases that name a license wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The wordings of each license's text and notices.
TEMPLATES = {
    "apache-2.0": (*under("apache license [version] 2 0"), "apache license version 2 0 january 2004"),
    **creative_commons("by", "attribution"),
    **creative_commons("by nc", "attribution noncommercial"),
    **creative_commons("by sa", "attribution sharealike"),
    "cc0-1.0": (CC0,),
    "gpl-2.0": gnu("", "2", "june 1991"),
    "gpl-3.0": gnu("", "3", "29 june 2007"),
    "lgpl-2.1": gnu("lesser", "2 1", "february 1999"),
    "lgpl-3.0": gnu("lesser", "3", "29 june 2007"),
    "agpl-3.0": gnu("affero", "3", "19 november 2007"),
    "mpl-2.0": (MOZILLA, *under("mozilla public license [version] [v] 2 0")),
    "mit": (MIT, *under("mit license")),
    "isc": (ISC, *under("isc license")),
    "bsd": (BSD,),
    "unlicense": (UNLICENSE,),
    "proprietary": ("all rights reserved [by {4}] [no part of {12} may be reproduced]",),
}
#: How many words of a wording count where the text ends inside it.
CUT_OFF = 18
#: This label doesn't hold where another license's notice begins within so many words after it.
RESERVED, GRANTED_WITHIN = "proprietary", 20


class Automaton:
    """States of a compiled template: what each reads, and the states after it."""

    def __init__(self, template: str) -> None:
        self.reads: list[str | None] = []  # None reads any word
        self.after: list[set[int]] = []
        tokens = re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template.lower())
        self.anchor = tuple(tokens[:2])
        ends, skipped = {-1}, []  # states that may come before the next one; -1 is the start
        self.start: set[int] = set()
        for token in tokens:
            if token == "[":
                skipped.append(set(ends))
            elif token == "]":
                ends |= skipped.pop()
            elif token[0] == "{":
                before = set()
                for _ in range(int(token[1:-1])):
                    ends = self._add(None, ends)
                    before |= ends
                ends = before
            else:
                ends = self._add(token, ends)
        self.accepts = ends

    def _add(self, word: str | None, before: set[int]) -> set[int]:
        state = len(self.reads)
        self.reads.append(word)
        self.after.append(set())
        for k in before:
            (self.start if k < 0 else self.after[k]).add(state)
        return {state}

    def match(self, words: list[str], whole: bool = True) -> int:
        """How many of the first words the longest accepted wording takes; 0 if none. Without
        ``whole``, the text ends after these words and may break off inside a wording."""
        longest, live = 0, self.start
        for k, word in enumerate(words):
            taken = {s for s in live if self.reads[s] in (None, word)}
            if not taken:
                break
            if taken & self.accepts:
                longest = k + 1
            live = set().union(*(self.after[s] for s in taken))
        else:
            if not whole and len(words) >= CUT_OFF:
                return len(words)
        return longest


def _number(phrase: str) -> int:
    text = np.frombuffer(phrase.encode(), np.uint8)
    starts, ends = word_spans(text, ALPHANUMERIC)
    return int(runs(word_numbers(text, starts, ends), len(starts))[0])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Per document: id, n_words, n_base (places of a phrase), first_word and last_word (the
    first and last such place), base_labels, labels (templates' too; sorted, joined by commas)
    and score, the share of the text's words that belong to a notice or phrase."""
    known = [(len(p.split()), _number(p), p, label) for p, label in phrases.items()]
    automata = [(label, Automaton(t)) for label, wordings in templates.items() for t in wordings]
    by_anchor = defaultdict(list)
    for label, automaton in automata:
        by_anchor[_number(" ".join(automaton.anchor))].append((automaton, label))
    longest = max((len(a.reads) for _, a in automata), default=0)

    def scan(text: np.ndarray) -> tuple:
        starts, ends = word_spans(text, ALPHANUMERIC)
        count = len(starts)
        if not count:
            return 0, 0, None, None, "", "", 0.0
        numbers = word_numbers(text, starts, ends)
        taken: set[int] = set()
        places, base, found = [], set(), []
        sized = {size: runs(numbers, size) for size in {2, *(k[0] for k in known)}}

        def words(first: int, size: int) -> list[str]:
            return [text[s:e].tobytes().lower().decode() for s, e in zip(
                starts[first:first + size], ends[first:first + size])]

        for size, number, phrase, label in known:
            for k in np.flatnonzero(sized[size] == np.uint64(number)).tolist():
                if words(k, size) == phrase.split():
                    places.append(k)
                    base.add(label)
                    taken.update(range(k, k + size))
        for number in by_anchor:
            for k in np.flatnonzero(sized[2] == np.uint64(number)).tolist():
                near = words(k, longest)
                if k and words(k - 1, 1) == ["not"]:
                    continue
                for automaton, label in by_anchor[number]:
                    if size := automaton.match(near, whole=k + longest < count):
                        found.append((label, k, k + size))
                        taken.update(range(k, k + size))
        grants = [first for label, first, _ in found if label != RESERVED]
        labels = {label for label, first, end in found if label != RESERVED or not any(
            first < grant <= end + GRANTED_WITHIN for grant in grants)}
        return (count, len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels)), len(taken) / count)

    kinds = [("n_words", pa.int64(), T.LongType()), ("n_base", pa.int64(), T.LongType()),
             ("first_word", pa.int64(), T.LongType()), ("last_word", pa.int64(), T.LongType()),
             ("base_labels", pa.string(), T.StringType()), ("labels", pa.string(), T.StringType()),
             ("score", pa.float64(), T.DoubleType())]

    def columns(column: pa.Array) -> list[pa.Array]:
        rows = [scan(text) for text in texts(column)]
        return [pa.array([r[k] for r in rows], kind) for k, (_, kind, _) in enumerate(kinds)]

    return map_texts(docs, id_col, text_col, [T.StructField(n, t) for n, _, t in kinds], columns)
