"""Exact upper medians and median imputation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from blotter.operators.missing import impute_upper_median

NAN = float("nan")


def brute_force(values):
    present = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    return present[len(present) // 2] if present else None


def test_imputation_fills_only_missing_cells(spark):
    rows = [(1.0, 1, "a"), (None, 2, "b"), (NAN, None, "c"), (4.0, 4, "d")]
    df = spark.createDataFrame(rows, "Age double, Parch bigint, Name string")
    out = impute_upper_median(df, ["Age", "Parch"])
    assert out.columns == ["Age", "Parch"]
    assert dict(out.dtypes) == {"Age": "double", "Parch": "bigint"}
    assert [tuple(r) for r in out.collect()] == [(1.0, 1), (4.0, 2), (4.0, 2), (4.0, 4)]


def test_all_missing_column_stays_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "Age double, Parch bigint")
    out = impute_upper_median(df, ["Age", "Parch"])
    assert [r["Age"] for r in out.collect()] == [None, None]
    assert out.where(F.col("Parch").isNull()).count() == 0
