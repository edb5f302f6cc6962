"""Score a text's quality with supervised subword embeddings.

Each word, pair of neighbouring words and run of three or four bytes is hashed to a row of
one embedding table. A document is the average of its rows, and a softmax over two classes
follows. Table and softmax are trained together with numpy by stochastic gradient descent.
A pair is hashed by the difference of its words, so that a word said twice in a row always
gives the same row, whatever the word.

For prediction the table is multiplied with the softmax's weights once; a document's score
is then an average of numbers over its whole text. Null and empty texts have no rows and get
the score of the constant alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.frames import map_texts
from blotter.llm.linear import sample_per_label, sigmoid
from blotter.llm.words import SPACED, mix, texts, word_numbers, word_spans

_BITS, _WIDTH = 17, 16


def _grams(text: np.ndarray) -> np.ndarray:
    """The table rows of all words, word pairs and byte runs of a text."""
    if not len(text):
        return np.zeros(0, np.int64)
    starts, ends = word_spans(text, SPACED)
    words = word_numbers(text, starts, ends)
    pairs = mix(words[1:] - words[:-1] + np.uint64(1))
    t = np.zeros(len(text) + 3, np.uint32)
    t[:-3] = text
    three = (t[:-3] << np.uint32(16)) | (t[1:-2] << np.uint32(8)) | t[2:-1]
    four = (three << np.uint32(8)) | t[3:]
    shift = np.uint32(32 - _BITS)
    return np.concatenate([
        (words >> np.uint64(64 - _BITS)).astype(np.int64), (pairs >> np.uint64(64 - _BITS)).astype(np.int64),
        ((three * np.uint32(2654435761)) >> shift).astype(np.int64), ((four * np.uint32(2246822519)) >> shift).astype(np.int64)])


class QualityModel:
    """A number for each row of the table, and the constant."""

    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, odds: float,
                 steps: int = 30_000, rate: float = 0.5) -> None:
        """documents: rows and how often each occurs. odds: of a good text among all labelled ones."""
        random = np.random.default_rng(3)
        table = random.uniform(-1 / _WIDTH, 1 / _WIDTH, (1 << _BITS, _WIDTH)).astype(np.float32)
        softmax, constant = np.zeros((_WIDTH, 2), np.float32), np.zeros(2, np.float32)
        side = np.eye(2, dtype=np.float32)[good.astype(int)]
        own = max(1, good.sum()) / max(1, (~good).sum())  # the sample's own odds
        epochs = -(-steps // max(1, len(documents)))
        for epoch in range(epochs if documents else 0):
            step = rate * (1 - epoch / epochs)
            for k in random.permutation(len(documents)):
                rows, share = documents[k]
                mean = share @ table[rows]
                logits = mean @ softmax + constant
                odds_of = np.exp(logits - logits.max())
                error = side[k] - odds_of / odds_of.sum()
                back = softmax @ error
                softmax += step * np.outer(mean, error)
                constant += step * 0.1 * error
                table[rows] += (step * len(rows) ** 0.5 * share)[:, None] * back
        self.numbers = (table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
        self.constant = float(constant[1] - constant[0] + np.log(odds / own))

    def score(self, text: np.ndarray) -> float:
        rows = _grams(text)
        return float(sigmoid(self.constant + (self.numbers[rows].mean() if len(rows) else 0.0)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", per_label: int = 1500) -> QualityModel:
    """Fit on the documents of about ``per_label`` random rows of each label (1 good, 0 bad); labels
    that are null or without a document are left out.

    The rows are drawn from ``labels`` alone, so no text moves but those of the sample.
    """
    given = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    sample, counts = sample_per_label(given, "label", per_label)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("label", "text")

    def count(column: pa.Array) -> list[pa.Array]:
        found = [np.unique(_grams(t), return_counts=True) for t in texts(column)]
        return [pa.array([f[0].astype(np.int32).tobytes() for f in found], pa.binary()),
                pa.array([f[1].astype(np.float32).tobytes() for f in found], pa.binary())]

    counted = map_texts(sample, "label", "text", [T.StructField("rows", T.BinaryType()), T.StructField("times", T.BinaryType())], count).collect()
    documents = []
    for row in counted:
        times = np.frombuffer(row.times, np.float32)
        documents.append((np.frombuffer(row.rows, np.int32), times / max(1.0, times.sum())))
    return QualityModel(documents, np.array([r.label == 1 for r in counted], bool), counts.get(1, 1) / max(1, counts.get(0, 1)))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  good_from: float = 0.3) -> DataFrame:
    """Per document: id, score (0 to 1, how likely the text is good) and predicted (1 from ``good_from`` on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        scores = [shared.value.score(t) for t in texts(column)]
        return [pa.array(scores, pa.float64()), pa.array([int(s >= good_from) for s in scores], pa.int32())]

    return map_texts(docs, id_col, text_col, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], score)
