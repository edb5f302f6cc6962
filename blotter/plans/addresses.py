"""Put incidents without a usable position on the map by their address, even if it is misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.cleaning import normalized_location, valid_position

LAT, LON = "LOCATION_LATITUDE", "LOCATION_LONGITUDE"


def _ends(loc: str) -> list[Column]:
    """House number and kind of street: an address's first and last word."""
    return [F.substring_index(loc, " ", 1).alias("number"), F.substring_index(loc, " ", -1).alias("kind")]


def locate_unmapped_incidents(cases: DataFrame, most_edits: int = 2) -> DataFrame:
    """One row per incident without a valid position, with the known address nearest to its own.

    Known addresses are those of incidents with a valid position; each lies where most of its
    incidents do (ties: smallest latitude, then longitude). An address may differ in at most
    ``most_edits`` characters, but not in its first and last word; ties go to the address with
    more incidents, then to the first in binary order. Only distinct addresses are compared,
    within the same house number and kind of street.
    """
    placed = F.coalesce(valid_position(LAT, LON), F.lit(False))
    rows = cases.select("CRIME_ID", normalized_location("LOCATION_NAME").alias("loc"), LAT, LON, placed.alias("placed"))
    known = (rows.where("placed and loc is not null").groupBy("loc", LAT, LON).agg(F.count("*").alias("n"))
             .groupBy(F.col("loc").alias("address"))
             .agg(F.sum("n").alias("n"), F.min(F.struct((-F.col("n")).alias("fewer"), F.col(LAT).alias("lat"), F.col(LON).alias("lon"))).alias("place")))
    lost = rows.where("not placed")
    wanted = lost.where("loc is not null").select("loc").distinct()
    near = (wanted.select("loc", *_ends("loc")).join(known.select("*", *_ends("address")), ["number", "kind"])
            .where(F.abs(F.length("loc") - F.length("address")) <= most_edits)
            .withColumn("edits", F.levenshtein("loc", "address", most_edits)).where("edits >= 0"))
    best = near.groupBy("loc").agg(F.min(F.struct("edits", (-F.col("n")).alias("fewer"), "address", "place")).alias("best"))
    return lost.join(best, "loc", "left").select(
        "CRIME_ID", "loc", "best.address", "best.edits", F.col("best.place.lat").alias("latitude"), F.col("best.place.lon").alias("longitude"))
