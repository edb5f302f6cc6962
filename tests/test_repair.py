"""Status histories, late reports, rebuilds and compaction on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from blotter.plans import feed_audit
from blotter.schemas import FEED_COLUMNS

D = dt.date
SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", export_id bigint, landed_at timestamp_ntz"


def feed(spark, rows):
    """Feed rows of (dr_no, reported, status, export_id)."""
    def text(day):
        return day and day.strftime("%m/%d/%Y 12:00:00 AM")
    blank = dict.fromkeys(FEED_COLUMNS)
    data = [tuple({**blank, "dr_no": n, "date_rptd": text(day), "status": s}.values()) + (e, dt.datetime(2024, 2, e)) for n, day, s, e in rows]
    return spark.createDataFrame(data, SCHEMA)


EXPORTS = [("a", D(2024, 1, 1), "OP", 1), ("b", D(2024, 1, 3), "OP", 1), ("b", D(2024, 1, 3), "OP", 1),
           ("c", D(2024, 1, 2), "OP", 2), ("d", D(2024, 1, 5), "OP", 2), ("e", None, "OP", 2),
           ("c", D(2024, 1, 2), "CL", 3), ("c", D(2024, 1, 2), "CL", 3), ("a", D(2024, 1, 6), "CL", 3)]


def by_id(df):
    return sorted((r.CRIME_ID, str(r.DATE_REPORTED)) for r in df.collect())


def test_status_periods_follow_each_other(spark):
    rows = [("a", D(2024, 1, e), s, e) for e, s in enumerate(["OP", "OP", None, "", "CL", "OP"], 1)]
    rows += [("b", D(2024, 1, 1), "OP", 1), ("b", D(2024, 1, 1), "UN", 1), ("b", D(2024, 1, 1), "UN", 1)]
    rows += [(n, day, s, 9) for n, day, s, e in rows if e == 1]  # export 1 once more
    found = sorted((r.DR_NO, r.valid_from.day, r.valid_to and r.valid_to.day, r.status) for r in feed_audit.case_status_history(feed(spark, rows)).collect())
    assert found == [("a", 1, 3, "OP"), ("a", 3, 5, ""), ("a", 5, 6, "CL"), ("a", 6, None, "OP"), ("b", 1, None, "UN")]
    assert feed_audit.case_status_history(feed(spark, [])).count() == 0
