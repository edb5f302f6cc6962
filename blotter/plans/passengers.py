"""Passenger list jobs: exact median imputation, survival rates and a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.missing import impute_upper_median, upper_median_row
from blotter.schemas import PASSENGER_NUMERIC_COLUMNS
from blotter.sources.files import CSV_OPTIONS, read_csv_inferred, write_csv


def upper_median_by_column(passengers: DataFrame,
                           columns: Sequence[str] = PASSENGER_NUMERIC_COLUMNS) -> DataFrame:
    """One row with each numeric column's exact upper median (the fill values)."""
    return upper_median_row(passengers, columns)


def impute_passengers(passengers: DataFrame,
                      columns: Sequence[str] = PASSENGER_NUMERIC_COLUMNS) -> DataFrame:
    """The numeric columns with each gap filled by its column's upper median."""
    return impute_upper_median(passengers, columns)


def export_imputed_passengers(passengers: DataFrame, path: str,
                              columns: Sequence[str] = PASSENGER_NUMERIC_COLUMNS) -> DataFrame:
    """Impute the numeric columns, write them as CSV with a header row at
    ``path``, and return the file read back with the same column types."""
    filled = impute_passengers(passengers, columns)
    write_csv(filled, path)
    spark = passengers.sparkSession
    return spark.read.schema(filled.schema).options(**CSV_OPTIONS).csv(path)


#: What the numeric columns hold, whatever a file's cells suggest.
NUMERIC_TYPES = {"Age": "double", "Fare": "double", "Parch": "bigint", "Pclass": "bigint", "SibSp": "bigint",
                 "Survived": "bigint"}


def impute_passenger_file(spark: SparkSession, source: str, path: str) -> DataFrame:
    """The same job from a passenger CSV file: columns are found by the header and their
    types inferred, so a column without any value arrives as text and stays NULL."""
    listed = read_csv_inferred(spark, source)
    typed = listed.select(*[F.col(name).cast(kind).alias(name) for name, kind in NUMERIC_TYPES.items()])
    return export_imputed_passengers(typed, path)


def survival_by_group(passengers: DataFrame) -> DataFrame:
    """Survival rate per class and sex, each passenger id counted once.

    Rows of one id are copies, so distinct ids are counted; rows with an
    unknown outcome are left out.
    """
    known = passengers.where(F.col("Survived").isNotNull())
    return (known.groupBy("Pclass", "Sex")
            .agg(F.count_distinct("PassengerId").alias("passengers"),
                 F.count_distinct(F.when(F.col("Survived") == 1, F.col("PassengerId"))).alias("survivors"))
            .withColumn("survival_rate", F.col("survivors") / F.col("passengers")))
