"""Predict a text's language: its family first, then the language within the family.

Texts become frequencies of hashed letter trigrams. One-versus-one linear support vector
machines, trained with numpy by stochastic subgradient steps, choose among the families and
then among a family's languages, whose differences the choice between families doesn't see.
A prediction reads the whole text and costs one table lookup per letter and machine.

A text that is null, empty or without any letter is ``und`` with score 0. Equal texts get equal
predictions; of languages that win equally many choices, the surer one is predicted, then the
first in alphabetical order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.frames import map_texts
from blotter.llm.linear import sample_per_label, sigmoid
from blotter.llm.words import texts

UNDETERMINED = "und"
#: Families of closely related languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
_BITS = 12
#: A-Z count as a-z; all other ASCII bytes but letters count as one blank.
_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)
_LETTER[ord("A"):ord("Z") + 1] += 32
_ANY_LETTER = re.compile(r"[^\W\d_]")


def _has_letter(text: np.ndarray) -> bool:
    return bool(_ANY_LETTER.search(text.tobytes().decode(errors="ignore")))


def _trigrams(text: np.ndarray) -> np.ndarray:
    """A bucket for each three neighbouring letters of the text between blanks."""
    t = np.full(len(text) + 2, 32, np.uint32)
    t[1:-1] = _LETTER[text]
    joined = (t[:-2] << np.uint32(16)) | (t[1:-1] << np.uint32(8)) | t[2:]
    joined = joined[joined != 0x202020]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - _BITS)


def _machine(rows: np.ndarray, positive: np.ndarray, steps: int = 40_000, weight: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine, scaled so that most margins are beyond 1;
    the last one is the constant."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    side = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    chosen = np.random.default_rng(5).choice(len(rows), steps, p=share / share.sum())
    w, mean = np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for t, k in enumerate(chosen, 1):
        rate = 1 / (weight * (t + 1000))
        outside = side[k] * (w @ rows[k]) < 1
        w *= 1 - rate * weight
        if outside:
            w += rate * side[k] * rows[k]
        if t > steps // 2:
            mean += w
    return (mean / (steps - steps // 2)).astype(np.float32)


class LanguageModel:
    """The machines of each choice: between families, and within each of them."""

    def __init__(self, rows: np.ndarray, labels: list[str], families: dict[str, list[str]] = FAMILIES) -> None:
        family = {name: f for f, names in families.items() for name in names}
        members = defaultdict(list)
        for name in sorted(set(labels)):
            members[family.get(name, name)].append(name)
        self.members = dict(members)
        scale = 1 / (rows.std(axis=0) + 1e-4) if len(rows) else np.ones(1 << _BITS)
        scale = np.minimum(scale, 1e3).astype(np.float32) / np.float32(np.sqrt(1 << _BITS))
        known = np.array(labels, dtype=object)
        of_family = np.array([family.get(name, name) for name in labels], dtype=object)
        self.pairs, weights = [], []
        for names, given in [(list(self.members), of_family), *((m, known) for m in self.members.values())]:
            for a, b in combinations(names, 2):
                chosen = (given == a) | (given == b)
                self.pairs.append((a, b))
                w = _machine(rows[chosen] * scale, given[chosen] == a)
                weights.append(np.append(w[:-1] * scale, w[-1]))
        table = np.array(weights, np.float32).reshape(len(weights), (1 << _BITS) + 1)
        self.weights, self.constants = np.ascontiguousarray(table[:, :-1].T), table[:, -1]

    def predict(self, text: np.ndarray) -> tuple[str, float]:
        """The language and how sure the closest of the choices that led to it was."""
        if not self.members or not _has_letter(text):
            return UNDETERMINED, 0.0
        margins = self.constants.copy()
        if len(self.pairs):
            margins += self.weights[_trigrams(text)].mean(axis=0)
        by_pair = dict(zip(self.pairs, sigmoid(2 * margins).tolist()))

        def best(names: list[str]) -> tuple[str, float]:
            sure = {a: [by_pair[a, b] if (a, b) in by_pair else 1 - by_pair[b, a] for b in names if b != a] for a in names}
            return max(((a, min(p, default=1.0), sum(x > 0.5 for x in p)) for a, p in sure.items()),
                       key=lambda x: (x[2], x[1]))[:2]

        family, first = best(list(self.members))
        name, second = best(self.members[family])
        return name, first * second


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                       per_language: int = 1000, families: dict[str, list[str]] = FAMILIES) -> LanguageModel:
    """Fit on about ``per_language`` random rows of each language, 4000 in all at most; rows
    without one are left out."""
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sample, _ = sample_per_label(rows.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")), "label", per_language)

    def count(column: pa.Array) -> list[pa.Array]:
        found = [np.unique(_trigrams(t), return_counts=True) for t in texts(column)]
        return [pa.array([f[0].astype(np.uint16).tobytes() for f in found], pa.binary()),
                pa.array([f[1].astype(np.uint32).tobytes() for f in found], pa.binary())]

    counted = map_texts(sample, "label", "text", [T.StructField("buckets", T.BinaryType()), T.StructField("times", T.BinaryType())], count).collect()
    vectors = np.zeros((len(counted), 1 << _BITS), np.float32)
    for vector, row in zip(vectors, counted):
        times = np.frombuffer(row.times, np.uint32)
        vector[np.frombuffer(row.buckets, np.uint16)] = times / max(1, times.sum())
    return LanguageModel(vectors, [r.label for r in counted], families)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, lang_pred and score (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> list[pa.Array]:
        found = [shared.value.predict(t) for t in texts(column)]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return map_texts(docs, id_col, text_col, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], predict)


def drop_undetermined(docs: DataFrame, model: LanguageModel, text_col: str = "text", label_col: str = "lang",
                      min_score: float = 0.5, min_bytes: int = 200) -> DataFrame:
    """The documents whose language can be told, with all their columns; where ``label_col`` is
    null, it gets the predicted language.

    A text goes if it has no letter, or if neither the whole nor any stretch of ``min_bytes`` of
    it scores ``min_score``: the choices that led to its language are then more likely wrong
    than right, as for a language the model doesn't know. A text that mixes known languages has
    stretches in one of them and stays. The less text there is, the less its score tells, so the
    score it needs shrinks with its length below ``min_bytes``. A model that has learned nothing
    rejects only texts without letters. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)
    label = docs.columns.index(label_col) if label_col in docs.columns else None

    def known(text: np.ndarray, name: str, score: float) -> bool:
        if name == UNDETERMINED:
            return not shared.value.members and _has_letter(text)
        return score >= min_score * min(1.0, len(text) / min_bytes) or any(
            shared.value.predict(text[k:k + min_bytes])[1] >= min_score for k in range(0, len(text) - min_bytes + 1, min_bytes))

    def run(batches):
        for batch in batches:
            found = [(t, *shared.value.predict(t)) for t in texts(batch.column(place))]
            if label is not None:
                given = batch.column(label)
                names = pa.array([None if f[1] == UNDETERMINED else f[1] for f in found], given.type)
                batch = batch.set_column(label, batch.schema.field(label), pc.coalesce(given, names))
            yield batch.filter(pa.array([known(*f) for f in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
