"""CSV exports, column checks, tables and views."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.operators.columns import (
    MissingColumnsError,
    project_rename,
    sanitize_column_names,
    select_columns,
    stringify_columns,
)
from blotter.operators.missing import drop_missing, fill_missing
from blotter.plans.passengers import impute_passenger_file
from blotter.schemas import RAW_COLUMNS, STAGED_COLUMNS
from blotter.sources.files import (
    read_csv_inferred,
    read_sheet_exports,
    publish_table,
    scan_table,
    sql_over_view,
    write_csv,
)


def write_sheet(path, rows, header=RAW_COLUMNS):
    """A made-up sheet export: quoted commas, doubled quotes, a line break, leading zeros."""
    with open(path, "w", newline="", encoding="utf-8") as fh:
        writer = csv.writer(fh)
        writer.writerow(header)
        for row in rows:
            writer.writerow(row)


def sheet_row(dr_no, date_text, desc="FRAUD, \"ONLINE\" ", location="  100 MAIN ST\nREAR"):
    cells = dict.fromkeys(RAW_COLUMNS, "")
    cells.update({"DR_NO": dr_no, "Date Rptd": date_text, "DATE OCC": date_text, "TIME OCC": "845",
                  "AREA": "07", "Crm Cd": "662", "Crm Cd Desc": desc, "Vict Sex": "F",
                  "LOCATION": location, "LAT": "34.1", "LON": "-118.2"})
    return [cells[c] for c in RAW_COLUMNS]


def test_sheet_export_round_trip_keeps_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    write_sheet(path, [sheet_row("0012", "01/02/2024 12:00:00 AM")])
    df = read_sheet_exports(spark, path)
    assert df.columns == list(RAW_COLUMNS)
    row = df.first()
    assert row["DR_NO"] == "0012" and row["AREA"] == "07"
    assert row["Crm Cd Desc"] == 'FRAUD, "ONLINE" ' and row["LOCATION"] == "  100 MAIN ST\nREAR"
    out = os.path.join(scratch_dir, "copy")
    write_csv(df, out)
    back = read_sheet_exports(spark, out).first()
    assert back.asDict() == row.asDict()


def test_inferred_csv_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "passengers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("PassengerId,Age,Name\n1,22.5,\"Doe, Jane\"\n2,,Roe\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"PassengerId": "int", "Age": "double", "Name": "string"}


def test_column_checks(spark):
    df = spark.createDataFrame([tuple(["x"] * len(RAW_COLUMNS))], [*RAW_COLUMNS])
    staged = sanitize_column_names(df)
    assert staged.columns == list(STAGED_COLUMNS)
    clash = spark.createDataFrame([("a", "b")], ["Date Rptd", "Date_Rptd"])
    with pytest.raises(ValueError):
        sanitize_column_names(clash)
    with pytest.raises(MissingColumnsError):
        select_columns(staged.drop("Mocodes"), ["Mocodes"])
    filled = stringify_columns(spark.createDataFrame([(None, 1)], "a string, b int"), ["a", "b"])
    assert filled.first().asDict() == {"a": "", "b": "1"}
    renamed = project_rename(staged, {"DR_NO": "CRIME_ID", "AREA": "AREA_ID"})
    assert renamed.columns == ["CRIME_ID", "AREA_ID"]


def test_missing_values(spark):
    df = spark.createDataFrame([(1.0, 1), (None, None), (float("nan"), 3)], "a double, b bigint")
    assert drop_missing(df, "a").count() == 1
    filled = fill_missing(df, {"a": 9.0, "b": None})
    assert [tuple(r) for r in filled.collect()] == [(1.0, 1), (9.0, None), (9.0, 3)]


def test_tables_and_views(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.range(5).withColumn("d", F.lit("x")).write.parquet(path)
    publish_table(spark, "staged_export", path)
    assert scan_table(spark, "staged_export").count() == 5
    out = sql_over_view(spark.range(3), "small", "SELECT sum(id) AS s FROM small")
    assert out.first()["s"] == 3


def test_passenger_file_is_imputed(spark, scratch_dir):
    # Made-up passengers: a name over two lines, gaps, NaN, and a column without any value.
    source = os.path.join(scratch_dir, "passengers.csv")
    with open(source, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([
            ["Name", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"],
            ['Ro "Bo", Zoë', 1, 3, 22.5, 0, "", 7.25], ["two\nlines", "", 1, "", 2, "", "NaN"], ["c", 0, 2, 40, 1, "", 80]])
    filled = impute_passenger_file(spark, source, os.path.join(scratch_dir, "clean"))
    assert dict(filled.dtypes) == {"Age": "double", "Fare": "double", "Parch": "bigint", "Pclass": "bigint",
                                   "SibSp": "bigint", "Survived": "bigint"}
    assert sorted(map(tuple, filled.collect())) == [
        (22.5, 7.25, None, 3, 0, 1), (40.0, 80.0, None, 1, 2, 1), (40.0, 80.0, None, 2, 1, 0)]


def test_large_files_without_line_breaks_in_cells_are_split(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sheet.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("a,b\n" + "".join(f"{k},x\n" for k in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = read_sheet_exports(spark, path, multi_line=False)
        assert split.rdd.getNumPartitions() > 3 and split.count() == 20_000
        assert read_sheet_exports(spark, path).count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
