"""One-pass estimates with stated error bounds, for very large main tables.

* distinct addresses per area: HyperLogLog++ (``approx_count_distinct``);
* victim-age quartiles per area: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter addresses: a frequent-items sketch (``approx_top_k``).

All three merge per-task summaries, so a hot area or address never lands on
one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.cleaning import normalized_location


def approx_distinct_locations_per_area(main: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized addresses per area.

    ``rsd`` is HyperLogLog++'s relative standard deviation; at 0.01 an error
    of 5% is five standard deviations.
    """
    return (main.select("AREA_ID", normalized_location("LOCATION_NAME").alias("loc"))
            .where(F.col("loc").isNotNull())
            .groupBy("AREA_ID")
            .agg(F.approx_count_distinct("loc", rsd).cast("bigint").alias("distinct_locations")))


def approx_victim_age_quartiles_by_area(main: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per area: exact age count and approximate quartiles.

    The rank error of each quartile is at most ``n / accuracy``.
    """
    return (main.where(F.col("VICTIM_AGE").isNotNull())
            .groupBy("AREA_ID")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("VICTIM_AGE", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("AREA_ID", "n", *[F.col("q")[i].cast("int").alias(f"q{i + 1}") for i in range(3)]))


def approx_top_locations(main: DataFrame, support: float = 0.005, tracked: int = 10_000) -> DataFrame:
    """Addresses holding at least ``support`` of all rows, with overestimates.

    One aggregate counts all rows and sketches the addresses. The sketch follows ``tracked``
    items and never underestimates one; its excess stays far below 0.1% of the rows.
    """
    found = main.select(normalized_location("LOCATION_NAME").alias("loc")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(loc, {int(2 / support)}, {tracked})").alias("top"))
    return (found.select("n", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= support * F.col("n")))
            .select(F.col("item").alias("loc"), F.col("count").alias("estimate")))
