"""Merging delivered versions into a table keyed by report number."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.plans.merge import ConflictingVersionsError, check_unique_ids, latest_by_id
from blotter.schemas import CURATED_SCHEMA, FEED_COLUMNS
from blotter.sources.files import sql_conf

FEED_SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", export_id bigint, landed_at timestamp_ntz"


def feed_row(dr_no, status, export_id, day):
    """A made-up delivered row: report number, status, export and landing day."""
    cells = {c: None for c in FEED_COLUMNS}
    cells.update(dr_no=dr_no, status=status, date_rptd="01/02/2024 12:00:00 AM")
    return tuple(cells[c] for c in FEED_COLUMNS) + (export_id, dt.datetime(2024, 1, day))


def main_row(crime_id, status):
    row = dict.fromkeys(CURATED_SCHEMA.fieldNames())
    row.update(CRIME_ID=crime_id, CRIME_STATUS_ID=status, DATE_REPORTED=dt.date(2023, 6, 1))
    return tuple(row[c] for c in CURATED_SCHEMA.fieldNames())


def statuses(df):
    return {r["CRIME_ID"]: r["CRIME_STATUS_ID"] for r in df.collect()}


def test_latest_delivery_wins_and_main_rows_stay(spark):
    feed = spark.createDataFrame([
        feed_row("1", "OP", 10, 2), feed_row("1", "CL", 11, 3), feed_row("2", "OP", 12, 3),
        feed_row("2", "AR", 13, 3), feed_row("3", "OP", 10, 2), feed_row("3", "OP", 10, 2)], FEED_SCHEMA)
    main = spark.createDataFrame([main_row("1", "UN"), main_row("4", "OP"), main_row("4", "OP")], CURATED_SCHEMA)
    merged = latest_by_id(feed, main)
    check_unique_ids(merged)
    assert merged.count() == 4
    # Equal landing times fall to the larger export id.
    assert statuses(merged) == {"1": "CL", "2": "AR", "3": "OP", "4": "OP"}


def test_conflicting_versions_are_rejected(spark):
    feed = spark.createDataFrame([feed_row("1", "OP", 10, 2), feed_row("1", "CL", 10, 2)], FEED_SCHEMA)
    main = spark.createDataFrame([main_row("5", "OP"), main_row("5", "CL")], CURATED_SCHEMA)
    with pytest.raises(ConflictingVersionsError, match="'1'|'5'"):
        check_unique_ids(latest_by_id(feed, main))


def test_rows_are_shuffled_once(spark, capsys):
    feed = spark.createDataFrame([feed_row("1", "OP", 10, 2)], FEED_SCHEMA)
    main = spark.createDataFrame([main_row("1", "UN")], CURATED_SCHEMA)
    with sql_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        latest_by_id(feed, main).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
