"""How operators run numpy code on a table's texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from blotter.llm.words import by_size


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: Sequence[StructField],
              function: Callable[[pa.Array], Sequence[pa.Array]], bytes_at_once: int | None = None) -> DataFrame:
    """The id of each row and new columns made from its text.

    ``function`` gets the texts of an Arrow batch, or so many bytes of them, and returns a
    column of the same length for each field. Other columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    names = [id_col, *(f.name for f in fields)]

    def run(batches):
        for batch in batches:
            start = 0
            for part in by_size(batch.column(1), bytes_at_once) if bytes_at_once else [batch.column(1)]:
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), *function(part)], names=names)
                start += len(part)

    return source.mapInArrow(run, StructType([source.schema[0], *fields]))


def keep_texts(docs: DataFrame, text_col: str, function: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows for whose text ``function`` says true, with all their columns."""
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(function(batch.column(place)))

    return docs.mapInArrow(run, docs.schema)
