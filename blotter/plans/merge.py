"""Merge the feed into a table keyed by report number (latest version wins)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.plans.loading import conform_curated
from blotter.plans.normalize import normalize_export
from blotter.schemas import CURATED_COLUMNS


class ConflictingVersionsError(ValueError):
    """Raised when one report number has two different rows of equal priority."""


def latest_by_id(feed: DataFrame, main: DataFrame) -> DataFrame:
    """One row per report number: its version from the latest export
    (``landed_at``, then ``export_id``), else its row in ``main``.

    Feed rows are blank-filled and normalized like the daily load, without the
    date gate. Candidates from both sources get a priority and are shuffled once,
    by id; that brings together the best priority per id and exact repeats, which
    collapse. Rows without an id are left out. The result can still hold two rows
    for an id; ``check_unique_ids`` rejects those.
    """
    feed_rows = normalize_export(feed, carry=("export_id", "landed_at")).select(
        *CURATED_COLUMNS, delivery_priority(F.col("landed_at"), F.col("export_id")).alias("priority"))
    main_rows = conform_curated(main).select(
        *CURATED_COLUMNS, F.lit(None).cast(PRIORITY_TYPE).alias("priority"))
    candidates = feed_rows.unionByName(main_rows).where(F.col("CRIME_ID").isNotNull())
    best = F.max("priority").over(Window.partitionBy("CRIME_ID"))
    kept = candidates.withColumn("best", best).where(F.col("priority").eqNullSafe(F.col("best")))
    return kept.dropDuplicates([*CURATED_COLUMNS, "priority"]).select(*CURATED_COLUMNS)


# Priorities are decimals so the best one per id is a plain ``max`` that Spark
# runs as a hash aggregate; main-table rows have none (NULL) and lose to any
# delivered version.
PRIORITY_TYPE = "decimal(38,0)"
_MICROS_PER_DAY = 86_400_000_000
_EXPORT_ID_OFFSET = 2 ** 63


def delivery_priority(landed_at: Column, export_id: Column) -> Column:
    """Order deliveries by landing time, then export id, as one decimal.

    The landing time is turned into microseconds from its calendar fields, so
    the order does not depend on the session time zone; the export id (any
    64-bit value) fills the lower 20 digits.
    """
    day = F.unix_date(F.to_date(landed_at)).cast("decimal(38,0)")
    micros_of_day = (F.hour(landed_at).cast("bigint") * F.lit(3_600_000_000)
                     + F.minute(landed_at).cast("bigint") * F.lit(60_000_000)
                     + (F.date_part(F.lit("SECOND"), landed_at) * F.lit(1_000_000)).cast("bigint"))
    micros = day * F.lit(_MICROS_PER_DAY) + micros_of_day.cast("decimal(38,0)")
    return (micros * F.lit(Decimal(10 ** 20)).cast("decimal(38,0)")
            + (export_id.cast("decimal(38,0)") + F.lit(Decimal(_EXPORT_ID_OFFSET)).cast("decimal(38,0)"))
            ).cast(PRIORITY_TYPE)


def conflicting_ids(merged: DataFrame) -> DataFrame:
    """Report numbers that still have more than one row after the merge."""
    return merged.groupBy("CRIME_ID").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_unique_ids(merged: DataFrame, show: int = 5) -> None:
    """Fail, naming up to ``show`` of them, when an id has conflicting rows."""
    bad = [r["CRIME_ID"] for r in conflicting_ids(merged).select("CRIME_ID").limit(show).collect()]
    if bad:
        raise ConflictingVersionsError(
            f"report numbers with different rows of equal priority: {bad}")
