"""Median victim ages for any range of days, from small stored summaries of each day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a day's sketch: ranks are right within half a percent of a range's rows, however many
#: days are merged, and a sketch keeps a few thousand ages at most.
SKETCH_SIZE = 800


def daily_age_summaries(main: DataFrame) -> DataFrame:
    """One row per report day: its reports with a victim age, and a quantile sketch of the ages."""
    return (main.where("VICTIM_AGE is not null and DATE_REPORTED is not null")
            .groupBy(F.col("DATE_REPORTED").alias("day"))
            .agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint(F.col("VICTIM_AGE").cast("bigint"), SKETCH_SIZE).alias("ages")))


def _calendar(day: Column) -> Column:
    """The month, quarter and year of a day, as ranges."""
    return F.array(*[F.struct(F.trunc(day, unit).alias("first_day"), F.date_sub(F.add_months(F.trunc(day, unit), months), 1).alias("last_day"))
                     for unit, months in (("month", 1), ("quarter", 3), ("year", 12))])


def median_age_by_period(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Each range's reports (exact) and the estimated upper median of their victim ages, an age
    that occurs there. Ranges include both ends; by default every calendar month, quarter and
    year with reports. Reads the summaries alone."""
    day = F.col("day")
    if ranges is not None and not ranges:
        summaries, ranges = summaries.limit(0), None
    if ranges is None:
        held = _calendar(day)
    else:
        given = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in sorted(set(ranges))])
        held = F.filter(given, lambda r: day.between(r.first_day, r.last_day))
    merged = (summaries.withColumn("range", F.explode(held)).groupBy("range")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("ages", SKETCH_SIZE).alias("ages")))
    upper_half = F.lit(0.5 + 1e-9)  # of an even number, the upper of the two middle ages
    return merged.select("range.*", "n", F.kll_sketch_get_quantile_bigint("ages", upper_half).cast("int").alias("median_age"))
