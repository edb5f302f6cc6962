"""An open-data copy of the main table in which no victim stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.cleaning import age_band
from blotter.sources.files import stored

#: What each level tells of a report, from the finest to the coarsest; period is a month or a year.
LEVELS: tuple[tuple[str, ...], ...] = (
    ("AREA_ID", "REPORT_DISTRICT_ID", "month", "age_band", "VICTIM_SEX"),
    ("AREA_ID", "month", "age_band", "VICTIM_SEX"),
    ("AREA_ID", "year", "age_band", "VICTIM_SEX"),
    ("AREA_ID", "year"),
)


def public_release(main: DataFrame, least: int = 5) -> tuple[DataFrame, int]:
    """The rows that can be released, and how many are withheld.

    Exact copies of a row count once. At each level the rows still held back are grouped by
    its columns, NULL being a value like others, and groups with at least ``least`` distinct
    report numbers are released with these columns alone. So every combination in the result
    stands for that many reports. Each level joins rows with one row per group; report numbers
    are counted after each task has reduced its own.
    """
    day = F.col("DATE_OCCURRENCE")
    rest = stored(main.distinct().select(
        "CRIME_ID", "CRIME_TYPE_ID", "AREA_ID", "REPORT_DISTRICT_ID", "VICTIM_SEX", age_band("VICTIM_AGE").alias("age_band"),
        F.trunc(day, "month").alias("month"), F.trunc(day, "year").alias("year")), "release-rows")
    released = []
    for level, columns in enumerate(LEVELS, 1):
        keyed = rest.withColumn("group", F.struct(*columns))
        large = keyed.groupBy("group").agg(F.count_distinct("CRIME_ID").alias("reports")).where(F.col("reports") >= least)
        split = stored(keyed.join(large, "group", "left"), "release-level")

        def told(name: str, kind: str) -> Column:
            return (F.col(name) if name in columns else F.lit(None).cast(kind)).alias(name)
        released.append(split.where("reports is not null").select(
            F.lit(level).alias("level"), told("AREA_ID", "int"), told("REPORT_DISTRICT_ID", "int"),
            F.col("month" if "month" in columns else "year").alias("period"), told("age_band", "int"), told("VICTIM_SEX", "string"), "CRIME_TYPE_ID"))
        rest = split.where("reports is null").drop("group", "reports")
    return stored(reduce(DataFrame.unionAll, released), "public-release"), rest.count()
