"""Dashboard questions over the curated main table.

Every question is a grouped count, so Spark pre-aggregates on the map side
before the single shuffle: a hot crime code or area costs one partial row per
task, not a skewed reducer. Ranks and shares are computed over the aggregated
result, whose size is bounded by the number of groups (codes, areas, months),
never by the number of incidents. Top-k lists over unbounded keys (addresses,
premises) use a distributed ``orderBy(...).limit(k)``, which keeps k rows per
task and merges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.cleaning import (
    age_band,
    hour_of_time,
    month_start,
    normalized_location,
    usable_position,
)
from blotter.operators.columns import row_digest
from blotter.schemas import CYBER_TYPE_IDS

LAT, LON = "LOCATION_LATITUDE", "LOCATION_LONGITUDE"


def _incidents() -> Column:
    return F.count(F.lit(1)).alias("incidents")


def _is_cyber(type_ids: Sequence[int]) -> Column:
    return F.col("CRIME_TYPE_ID").isin([int(t) for t in type_ids])


def _ranked_top(counts: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``counts`` in ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` runs as a per-task top-k merged once, so only
    ``k`` rows per task move; the window then numbers at most ``k`` rows.
    """
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def incident_map(main: DataFrame) -> DataFrame:
    """Incident counts per exact position and crime type.

    Positions that are NULL, NaN or both zero are left out; positions compare
    as the stored 32-bit floats.
    """
    return (main.where(usable_position(LAT, LON))
            .groupBy(LAT, LON, "CRIME_TYPE_ID").agg(_incidents()))


def grid_cell_density(main: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Incident counts on a grid of ``1 / cells_per_degree``-degree cells."""
    def cell(c: str) -> Column:
        return F.floor(F.col(c).cast("double") * F.lit(cells_per_degree)).cast("bigint")

    return (main.where(usable_position(LAT, LON))
            .groupBy(cell(LAT).alias("lat_cell"), cell(LON).alias("lon_cell")).agg(_incidents()))


def cyber_prevalence(main: DataFrame, type_ids: Sequence[int] = CYBER_TYPE_IDS) -> DataFrame:
    """Cyber incidents per exact type plus a total row, with shares of all rows.

    One scan: rows are grouped by their cyber type, every other row falling in
    one NULL group, so the same aggregate also yields the count of all rows.
    The total row is present even when no cyber row exists.
    """
    by_type = (main.groupBy(F.when(_is_cyber(type_ids), F.col("CRIME_TYPE_ID")).alias("CRIME_TYPE_ID"))
               .agg(_incidents()))
    all_rows = F.sum("incidents").over(Window.partitionBy())
    shares = by_type.withColumn("all_rows", all_rows)
    per_type = (shares.where(F.col("CRIME_TYPE_ID").isNotNull())
                .select("CRIME_TYPE_ID", F.lit(False).alias("is_total"), "incidents",
                        (F.col("incidents") / F.col("all_rows")).alias("share_of_all")))
    total = by_type.agg(
        F.lit(None).cast("int").alias("CRIME_TYPE_ID"),
        F.lit(True).alias("is_total"),
        F.coalesce(F.sum(F.when(F.col("CRIME_TYPE_ID").isNotNull(), F.col("incidents"))), F.lit(0)).cast("bigint").alias("incidents"),
        F.sum("incidents").alias("all_rows"))
    total = total.select("CRIME_TYPE_ID", "is_total", "incidents",
                         (F.col("incidents") / F.col("all_rows")).cast("double").alias("share_of_all"))
    return per_type.unionByName(total)


def cyber_targeted_groups(main: DataFrame, type_ids: Sequence[int] = CYBER_TYPE_IDS,
                          k: int = 10) -> DataFrame:
    """Victim groups (sex, descent, ten-year age band) most targeted by cyber crime.

    Groups are dense-ranked by incident count, so ties share a rank and every
    group ranked ``k`` or better is returned.
    """
    groups = (main.where(_is_cyber(type_ids))
              .groupBy("VICTIM_SEX", "VICTIM_DESCENT", age_band("VICTIM_AGE").alias("age_band"))
              .agg(_incidents()))
    ranked = groups.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("incidents"))).cast("int"))
    return ranked.where(F.col("rank") <= k)


def incidents_per_day_area(main: DataFrame) -> DataFrame:
    """Daily incident counts per area; NULL date or area is a group of its own."""
    return main.groupBy("DATE_REPORTED", "AREA_ID").agg(_incidents())


def crime_type_frequency(main: DataFrame) -> DataFrame:
    """Incidents per crime type with the share of all rows and a dense rank."""
    counts = main.groupBy("CRIME_TYPE_ID").agg(_incidents())
    whole = Window.partitionBy()
    return counts.select(
        "CRIME_TYPE_ID", "incidents",
        (F.col("incidents") / F.sum("incidents").over(whole)).alias("share"),
        F.dense_rank().over(Window.orderBy(F.desc("incidents"))).cast("int").alias("rank"))


def monthly_trend_by_type(main: DataFrame) -> DataFrame:
    """Monthly incidents per crime type, with the same type's count one calendar
    month earlier (0 when that month has none)."""
    counts = (main.where(F.col("DATE_REPORTED").isNotNull() & F.col("CRIME_TYPE_ID").isNotNull())
              .groupBy(month_start("DATE_REPORTED").alias("month"), "CRIME_TYPE_ID").agg(_incidents()))
    by_type = Window.partitionBy("CRIME_TYPE_ID").orderBy("month")
    prev_month = F.lag("month").over(by_type)
    prev_count = F.lag("incidents").over(by_type)
    return counts.select(
        "month", "CRIME_TYPE_ID", "incidents",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_count)
         .otherwise(F.lit(0)).cast("bigint").alias("prev_incidents"))


def top_crime_types_per_area(main: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent crime types in each area (ties by lower code)."""
    counts = (main.where(F.col("CRIME_TYPE_ID").isNotNull())
              .groupBy("AREA_ID", "CRIME_TYPE_ID").agg(_incidents()))
    in_area = Window.partitionBy("AREA_ID").orderBy(F.desc("incidents"), F.asc("CRIME_TYPE_ID"))
    return (counts.withColumn("rank", F.row_number().over(in_area).cast("int"))
            .where(F.col("rank") <= k))


def time_of_day_profile(main: DataFrame) -> DataFrame:
    """Incidents per hour of occurrence; unusable times form the NULL hour."""
    return main.groupBy(hour_of_time("TIME_OCCURRENCE").alias("hour")).agg(_incidents())


# Reporting-delay bands in days: (label, lowest delay, highest delay).
DELAY_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("0", 0, 0), ("1", 1, 1), ("2-7", 2, 7), ("8-30", 8, 30),
    ("31-365", 31, 365), ("over 365", 366, None),
)


def delay_band(reported: Column, occurred: Column) -> Column:
    """Band of the reporting delay in days; 'unknown' when a date is missing."""
    delay = F.datediff(reported, occurred)
    band = F.when(reported.isNull() | occurred.isNull(), F.lit("unknown")).when(delay < 0, F.lit("negative"))
    for label, lo, hi in DELAY_BANDS:
        cond = delay >= lo if hi is None else delay.between(lo, hi)
        band = band.when(cond, F.lit(label))
    return band


def report_delay_profile(main: DataFrame) -> DataFrame:
    """How long after the occurrence incidents are reported, in delay bands."""
    counts = (main.groupBy(delay_band(F.col("DATE_REPORTED"), F.col("DATE_OCCURRENCE")).alias("band"))
              .agg(_incidents()))
    return counts.withColumn("share", F.col("incidents") / F.sum("incidents").over(Window.partitionBy()))


def victim_age_bands(main: DataFrame) -> DataFrame:
    """Victims by ten-year age band and sex; NULL and negative ages share a band."""
    return main.groupBy(age_band("VICTIM_AGE").alias("age_band"), "VICTIM_SEX").agg(_incidents())


def weapon_use_by_type(main: DataFrame) -> DataFrame:
    """Per crime type: incidents, those with a recorded weapon, and their share."""
    return (main.groupBy("CRIME_TYPE_ID")
            .agg(_incidents(), F.count("WEAPON_ID").alias("with_weapon"))
            .withColumn("weapon_share", F.col("with_weapon") / F.col("incidents")))


def premises_top_k(main: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` premises with the most incidents (ties by lower premises id)."""
    counts = main.where(F.col("PREMIS_ID").isNotNull()).groupBy("PREMIS_ID").agg(_incidents())
    return _ranked_top(counts, [F.desc("incidents"), F.asc("PREMIS_ID")], k)


def status_by_area(main: DataFrame) -> DataFrame:
    """Case-status mix per area, as counts and shares within the area."""
    counts = main.groupBy("AREA_ID", "CRIME_STATUS_ID").agg(_incidents())
    return counts.withColumn(
        "share_in_area", F.col("incidents") / F.sum("incidents").over(Window.partitionBy("AREA_ID")))


def location_hotspots(main: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the most incidents; spacing and case are merged.

    Ties are broken by the address in binary UTF-8 order.
    """
    counts = (main.select(normalized_location("LOCATION_NAME").alias("loc"))
              .where(F.col("loc").isNotNull()).groupBy("loc").agg(_incidents()))
    return _ranked_top(counts, [F.desc("incidents"), F.asc("loc")], k)


def cyber_share_by_month(main: DataFrame, type_ids: Sequence[int] = CYBER_TYPE_IDS) -> DataFrame:
    """Per report month: all incidents, cyber incidents and the cyber share."""
    return (main.where(F.col("DATE_REPORTED").isNotNull())
            .groupBy(month_start("DATE_REPORTED").alias("month"))
            .agg(_incidents(), F.count(F.when(_is_cyber(type_ids), 1)).alias("cyber_incidents"))
            .withColumn("cyber_share", F.col("cyber_incidents") / F.col("incidents")))


def cyber_by_area(main: DataFrame, type_ids: Sequence[int] = CYBER_TYPE_IDS) -> DataFrame:
    """Cyber incidents by area and exact type."""
    return main.where(_is_cyber(type_ids)).groupBy("AREA_ID", "CRIME_TYPE_ID").agg(_incidents())


ADDITIONAL_CODES = tuple(f"ADDITIONAL_CRIME_ID_{i}" for i in range(1, 5))


def related_crime_pairs(main: DataFrame) -> DataFrame:
    """Pairs of different crime codes recorded on one report, counted per report.

    A report holds at most four codes, so it yields at most six pairs.
    """
    codes = F.array_sort(F.array_distinct(F.filter(F.array(*ADDITIONAL_CODES), lambda x: x.isNotNull())))
    pairs = F.expr(
        "flatten(transform(codes, (a, i) -> transform(slice(codes, i + 2, 4), "
        "b -> named_struct('code_a', a, 'code_b', b))))")
    return (main.select(codes.alias("codes")).where(F.size("codes") >= 2)
            .select(F.explode(pairs).alias("pair"))
            .groupBy(F.col("pair.code_a").alias("code_a"), F.col("pair.code_b").alias("code_b"))
            .agg(_incidents()))


def area_district_rollup(main: DataFrame) -> DataFrame:
    """Incidents per reporting district, with area subtotals and a grand total.

    ``level`` ('district', 'area', 'all') tells the subtotal rows apart from
    rows whose ids are NULL.
    """
    rolled = (main.rollup("AREA_ID", "REPORT_DISTRICT_ID")
              .agg(_incidents(), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("district"))
             .when(F.col("gid") == 1, F.lit("area")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "AREA_ID", "REPORT_DISTRICT_ID", "incidents")


def duplicate_crime_ids_in_main(main: DataFrame) -> DataFrame:
    """Report numbers stored in more than one row, with their distinct versions.

    Rows are compared by their digests, so only ids and digests are shuffled, after each
    task has counted its own. NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
    """
    cells = [F.when(F.col(f.name) == 0, F.lit(0).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
             if f.dataType.typeName() in ("float", "double") else F.col(f.name) for f in main.schema]
    per_id = main.groupBy("CRIME_ID").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(row_digest(*cells)).alias("versions"))
    return per_id.where(F.col("copies") > 1)
