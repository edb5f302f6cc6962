"""Estimates against exact answers: stated error bounds must hold."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions.cleaning import normalized_location
from conftest import data_root


def _main(spark, folder="sf0.01"):
    return spark.read.parquet(os.path.join(data_root(), folder, "incident_main.parquet"))


def test_distinct_locations_within_five_percent(spark):
    exact = {r["AREA_ID"]: r["n"] for r in _main(spark).select("AREA_ID", normalized_location("LOCATION_NAME").alias("loc"))
             .where("loc IS NOT NULL").groupBy("AREA_ID").agg(F.count_distinct("loc").alias("n")).collect()}
    got = {r["AREA_ID"]: r["distinct_locations"]
           for r in jobs.approx_distinct_locations_per_area(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert got.keys() == exact.keys()
    for area, n in exact.items():
        assert abs(got[area] - n) <= 0.05 * n


def test_age_quartiles_within_rank_error(spark):
    ages = {}
    for r in _main(spark).where("VICTIM_AGE IS NOT NULL").select("AREA_ID", "VICTIM_AGE").collect():
        ages.setdefault(r["AREA_ID"], []).append(r["VICTIM_AGE"])
    for row in jobs.approx_victim_age_quartiles_by_area(spark, os.path.join(data_root(), "sf0.01")).collect():
        values = sorted(ages[row["AREA_ID"]])
        n = len(values)
        assert row["n"] == n
        for p, q in ((0.25, row["q1"]), (0.5, row["q2"]), (0.75, row["q3"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark):
    for folder in ("sf0.01", "odd"):
        locs = _main(spark, folder).select(normalized_location("LOCATION_NAME").alias("loc")).where("loc IS NOT NULL")
        n = _main(spark, folder).count()
        exact = {r["loc"]: r["count"] for r in locs.groupBy("loc").count().collect()}
        got = {r["loc"]: r["estimate"] for r in jobs.approx_top_locations(spark, os.path.join(data_root(), folder)).collect()}
        for loc, count in exact.items():
            if count >= 0.005 * n:
                assert loc in got
        for loc, est in got.items():
            assert exact[loc] >= 0.0025 * n
            assert exact[loc] <= est <= exact[loc] + 0.001 * n
