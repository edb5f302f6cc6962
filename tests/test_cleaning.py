"""Scalar cleaning rules, checked with ANSI mode both on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import cleaning as C


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_parse_us_date(session):
    got = _apply(session, C.parse_us_date, [
        "01/02/2024 12:00:00 AM", "02/29/2024 11:59:59 PM", "02/30/2024 12:00:00 AM",
        "1/2/2024 12:00:00 AM", "01/02/2024", "", None, "2024-01-02", "01/02/2024 12:00:00 am"])
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 2, 29), None, None, None, None, None, None, None]


def test_occurrence_time_keeps_single_zero_padding(session):
    got = _apply(session, C.occurrence_time, ["2130", "845", "0030", "30", "5", "", "12345", None])
    assert got == ["21:30", "08:45", "00:30", "03:0", "05:", "0:", "12:345", None]


def test_occurrence_time_full_pad(session):
    got = _apply(session, lambda c: C.occurrence_time(c, full_pad=True), ["30", "5", "", "12345", "845"])
    assert got == ["00:30", "00:05", None, None, "08:45"]


def test_date_key_from_text(session):
    got = _apply(session, C.date_key_from_text, ["01/02/2024 12:00:00 AM", "12/31/2023", "nan", "", None])
    assert got == ["20240102", "20231231", "na", "", ""]


def test_cast_int_lenient(session):
    got = _apply(session, C.cast_int_lenient,
                 ["07", " 7 ", "101.0", "1.9", "-1", "", "nan", "1e2", "99999999999", None, "34.", "+5"])
    assert got == [7, 7, 101, 1, -1, None, None, None, None, None, 34, 5]


def test_cast_float_lenient(session):
    got = _apply(session, C.cast_float_lenient, ["34.5", "0", "1e2", "None", "", None])
    assert got == [34.5, 0.0, 100.0, None, None, None]
    nan = _apply(session, C.cast_float_lenient, ["nan"])[0]
    assert nan != nan


def test_age_zero_becomes_null(session):
    got = _apply(session, lambda c: C.zero_to_null(C.cast_int_lenient(c)), ["34", "0", "00", "0.5", "-2", ""])
    assert got == [34, None, None, None, -2, None]


def test_sex_recode(session):
    got = _apply(session, C.recode_category, ["M", "F", "X", "m", "M ", "", None])
    assert got == ["Male", "Female", "Other", "Other", "Other", "Other", None]


def test_location_age_band_and_hour(session):
    assert _apply(session, C.normalized_location, ["  100  main\tst ", "", "   ", None, "Cañada  bl"]) == [
        "100 MAIN ST", None, None, None, "CAÑADA BL"]
    assert _apply(session, C.age_band, [0, 9, 10, 99, -1, None], "int") == [0, 0, 10, 90, None, None]
    assert _apply(session, C.hour_of_time, ["08:45", "23:59", "24:00", "03:0", "05:", None]) == [
        8, 23, None, None, None, None]
