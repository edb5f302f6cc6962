"""Hotspots, tiles and age summaries against plain versions, on made-up incidents and the shared tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from blotter import jobs
from blotter.plans import age_summaries
from conftest import data_root

SCHEMA = "CRIME_TYPE_ID int, LOCATION_LATITUDE float, LOCATION_LONGITUDE float, depth int, own int"


def incidents(seed, count):
    pick = random.Random(seed)
    rows = [(pick.choice([1, 2, None]), float(np.float32(pick.gauss(0, 0.02))), float(np.float32(pick.gauss(0, 0.02)))) for _ in range(count)]
    rows += [(3, 0.005, 0.005)] * 40 + [(3, 90.0, 180.0), (2, -90.0, -180.0), (1, -1e-30, 5.0), (1, 0.0, 45.0), (2, 0.0, -1e-30)]
    return rows, [(1, None, 1.0), (1, math.nan, 1.0), (1, 0.0, 0.0), (1, 91.0, 0.0)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)


def check_ranks(found, rows):
    for r in found:
        ages = sorted(a for d, a in rows if r.first_day <= d <= r.last_day)
        rank, allowed = len(ages) // 2 + 1, 0.01 * len(ages) + 1
        first, last = np.searchsorted(ages, r.median_age, "left") + 1, np.searchsorted(ages, r.median_age, "right")
        assert r.n == len(ages) and r.median_age in ages and first - allowed <= rank <= last + allowed


def test_ages_of_any_range(spark):
    pick, start = random.Random(5), dt.date(2023, 11, 1)
    rows = [(start + dt.timedelta(pick.randrange(100)), int(pick.triangular(-1, 99, 30))) for _ in range(30_000)]
    summaries = age_summaries.daily_age_summaries(spark.createDataFrame(rows + [(None, 3), (start, None)], "DATE_REPORTED date, VICTIM_AGE int"))
    calendar = age_summaries.median_age_by_period(summaries).collect()
    assert len(calendar) == 4 + 2 + 2
    ranges = [(start, start), (start, start + dt.timedelta(9)), (dt.date(2000, 1, 1), dt.date(2030, 1, 1)), (dt.date(2000, 1, 1), dt.date(2000, 1, 2))]
    some = age_summaries.median_age_by_period(summaries, ranges).collect()
    assert len(some) == 3
    check_ranks(calendar + some, rows)
    assert age_summaries.median_age_by_period(summaries, []).count() == 0


def test_ages_of_the_shared_table(spark):
    folder = os.path.join(data_root(), "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/incident_main.parquet").where(
        "VICTIM_AGE is not null and DATE_REPORTED is not null").select("DATE_REPORTED", "VICTIM_AGE").collect()]
    check_ranks(jobs.victim_age_by_period(spark, folder).collect(), rows)
