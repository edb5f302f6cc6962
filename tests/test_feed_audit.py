"""Feed audits on small made-up feeds: replays, amendments, codes, blanks."""

from __future__ import annotations

import datetime as dt

from blotter.plans import feed_audit
from blotter.schemas import FEED_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", export_id bigint, landed_at timestamp_ntz"


def row(dr_no, export_id, day, status="OP", crm_cd="510", desc="VEHICLE STOLEN", mocodes="0100 0200"):
    """A made-up delivered row."""
    cells = {c: None for c in FEED_COLUMNS}
    cells.update(dr_no=dr_no, status=status, crm_cd=crm_cd, crm_cd_desc=desc, mocodes=mocodes)
    return tuple(cells[c] for c in FEED_COLUMNS) + (export_id, dt.datetime(2024, 1, day))


def test_replayed_exports(spark):
    rows = [row("a", 1, 2), row("b", 1, 2),
            row("b", 2, 4), row("a", 2, 4),          # same rows as export 1, later
            row("a", 3, 5), row("a", 3, 5),          # same size, different multiset
            row("a", 4, 6), row("b", 4, 6),          # a second replay of export 1
            row("a", 5, 6), row("b", 5, 6, status="CL")]
    got = {(r["export_id"], r["same_as"], r["rows"])
           for r in feed_audit.replayed_exports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(2, 1, 2), (4, 1, 2)}


def test_amended_reports_and_code_conflicts(spark):
    rows = [row("a", 1, 2), row("a", 2, 3), row("a", 3, 4, status="CL"),
            row("b", 1, 2, crm_cd="510.0", desc="VEHICLE STOLEN "), row("c", 1, 2, desc=None)]
    feed = spark.createDataFrame(rows, SCHEMA)
    amended = feed_audit.amended_reports(feed).collect()
    assert [(r["DR_NO"], r["versions"], r["exports"]) for r in amended] == [("a", 2, 3)]
    assert amended[0]["first_landed"] == dt.datetime(2024, 1, 2)
    assert amended[0]["last_landed"] == dt.datetime(2024, 1, 4)
    conflicts = {(r["code"], r["desc"], r["rows"]) for r in feed_audit.feed_code_conflicts(feed).collect()}
    assert conflicts == {(510, "VEHICLE STOLEN", 3), (510, "VEHICLE STOLEN ", 1), (510, None, 1)}


def test_mocodes_and_blanks(spark):
    rows = [row("a", 1, 2, mocodes=" 0100  0100 0200 "), row("b", 1, 2, mocodes="nan"),
            row("c", 1, 2, mocodes=None), row("d", 1, 2, mocodes="")]
    feed = spark.createDataFrame(rows, SCHEMA)
    codes = {r["mocode"]: r["rows"] for r in feed_audit.mocode_frequency(feed).collect()}
    assert codes == {"0100": 1, "0200": 1}
    blanks = {r["column_name"]: tuple(r)[1:] for r in feed_audit.blank_value_profile(feed).collect()}
    assert blanks["mocodes"] == (1, 1, 1, 0)
    assert blanks["date_rptd"] == (4, 0, 0, 0)
    assert len(blanks) == len(FEED_COLUMNS)


def test_replays_tell_null_cells_apart(spark):
    """Made-up exports: 2 has export 1's cells in other columns, 3 repeats 2."""
    names = [*FEED_COLUMNS, "export_id", "landed_at"]
    rows = [dict.fromkeys(names) | {"export_id": e, "landed_at": dt.datetime(2024, 1, e), c: "5"} for e, c in ((1, "area"), (2, "status"), (3, "status"))]
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", export_id bigint, landed_at timestamp_ntz"
    found = feed_audit.replayed_exports(spark.createDataFrame([tuple(r[c] for c in names) for r in rows], schema)).collect()
    assert [tuple(r) for r in found] == [(3, 2, 1)]
