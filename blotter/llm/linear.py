"""Small helpers to fit text classifiers on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label_col: str, per_label: int, most: int = 4000, seed: int = 17) -> tuple[DataFrame, dict]:
    """About ``per_label`` random rows of each label, fewer if all labels together would have more
    than ``most``, and each label's number of rows."""
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    per_label = min(per_label, most // max(1, len(counts)))
    wanted = F.lit(0.0)
    for label, count in counts.items():
        wanted = F.when(F.col(label_col) == label, F.lit(min(1.0, per_label / count))).otherwise(wanted)
    return rows.where(F.rand(seed) < wanted).limit(2 * per_label * max(1, len(counts))), counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
