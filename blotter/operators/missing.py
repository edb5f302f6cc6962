"""Missing-value handling: drop, fill, and fill with each column's upper median."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.aggregates import present_value, upper_medians
from blotter.operators.columns import select_columns


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is neither NULL nor NaN."""
    return df.na.drop(subset=[col])


def fill_missing(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace NULL and NaN cells of each named column with its value.

    A None value leaves them NULL. Types are kept.
    """
    fills = {}
    for col, value in values.items():
        dtype = df.schema[col].dataType
        fills[col] = F.coalesce(present_value(df, col), F.lit(value).cast(dtype))
    return df.withColumns(fills) if fills else df


def upper_median_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding each column's exact upper median, in the column's type."""
    medians = upper_medians(df, columns)
    spark = df.sparkSession
    return spark.range(1).select(*[F.lit(medians[c]).cast(df.schema[c].dataType).alias(c) for c in columns])


def impute_upper_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` by name and fill each one's gaps with its upper median.

    The medians are computed once over all rows (one small aggregate), then the
    fill is a single projection: present values are unchanged, an all-missing
    column stays NULL, and the row count is kept.
    """
    kept = select_columns(df, columns)
    return fill_missing(kept, upper_medians(kept, columns))
