"""Keeping the main table whole: catch-up loads, rebuilds after a broken append, late reports, compaction.

Nothing here deletes stored data. A rebuilt table goes to a new path, and compaction writes
new files and then points the catalog's partitions at them.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.loading import conform_curated, current_mark, new_rows_per_export, rows_passing_gate
from blotter.plans.normalize import normalize_export
from blotter.schemas import CURATED_COLUMNS, CURATED_SCHEMA, PARTITION_COLUMN
from blotter.session import new_run_folder
from blotter.sources.files import NULL_PARTITION, create_partitioned_table, read_main_table, stored, write_partitioned


def load_exports(feed: DataFrame, target: str) -> DataFrame:
    """Load many exports at once, with the same result as one after another in landing order.

    Returns one row per export: the mark it met, its rows and how many of them were appended.
    """
    mark = current_mark(feed.sparkSession, target)
    report = stored(new_rows_per_export(feed, mark), "load-report")
    write_partitioned(rows_passing_gate(feed, mark), target)
    return report


def exports_from(feed: DataFrame, first_export: int | None = None) -> DataFrame:
    """The feed's exports from one on, in landing order (ties: smaller id); all by default."""
    if first_export is None:
        return feed
    start = feed.where(F.col("export_id") == first_export).agg(F.min("landed_at")).first()[0]
    first_landed = feed.groupBy("export_id").agg(F.min("landed_at").alias("first_landed"))
    chosen = first_landed.where((F.col("first_landed") > F.lit(start)) | (
        (F.col("first_landed") == F.lit(start)) & (F.col("export_id") >= first_export)))
    return feed.join(chosen.select("export_id"), "export_id", "left_semi")


def rebuild_after_broken_append(feed: DataFrame, broken: str, target: str, mark: dt.date | None,
                                failed_export: int | None = None) -> DataFrame:
    """Rebuild a main table at the new path ``target`` after an append broke off halfway.

    ``mark`` was in force before the failed export. Rows up to it and undated ones are taken
    over from the ``broken`` table, which stays as it is; the failed export and all later ones
    are then loaded again. Without a mark the table held at most undated rows before.
    Returns the report of ``load_exports``.
    """
    old = read_main_table(feed.sparkSession, broken)
    dated = F.col(PARTITION_COLUMN) <= F.lit(mark) if mark is not None else F.lit(False)
    create_partitioned_table(old.where(dated | F.col(PARTITION_COLUMN).isNull()), target)
    return load_exports(exports_from(feed, failed_export), target)


def recover_late_reports(feed: DataFrame, target: str) -> DataFrame:
    """Append the delivered reports that the date gate kept out of the main table for good.

    A report is lost when the table doesn't know its number and it was delivered with a
    readable report date. Its latest delivered rows are appended, whatever the mark; equal
    ones once. A second run appends nothing. Returns the appended rows.
    """
    known = read_main_table(feed.sparkSession, target).select("CRIME_ID").distinct()
    delivered = normalize_export(feed, carry=("export_id", "landed_at")).where(F.col(PARTITION_COLUMN).isNotNull())
    # Lost numbers are found without the other columns; whole rows are only looked up for them.
    latest = stored(delivered.groupBy("CRIME_ID").agg(F.max(F.struct("landed_at", "export_id")).alias("latest"))
                    .join(known, "CRIME_ID", "left_anti"), "lost-reports")
    rows = (delivered.join(latest, "CRIME_ID").where("landed_at = latest.landed_at and export_id = latest.export_id")
            .select(*CURATED_COLUMNS).distinct())
    rows = stored(conform_curated(rows), "late-reports")  # read before the append changes the table
    write_partitioned(rows, target)
    return rows


def register_main_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the partitioned table at ``path`` a catalog table whose partitions have places of their own."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE `{name}`")


def _partition_files(spark: SparkSession, name: str) -> DataFrame:
    """Per report date, how many files it has and their bytes, without reading a column."""
    files = (spark.table(name).groupBy(PARTITION_COLUMN, F.col("_metadata.file_path").alias("file"))
             .agg(F.max("_metadata.file_size").alias("size")))
    return files.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("files"), F.sum("size").alias("size"))


def switch_partition(spark: SparkSession, name: str, day: dt.date | None, place: str) -> None:
    """Let the catalog read one report date of a table from another folder."""
    value, place = f"'{day}'" if day else "null", place.replace("'", "\\'")
    spark.sql(f"ALTER TABLE `{name}` PARTITION ({PARTITION_COLUMN}={value}) SET LOCATION '{place}'")


def compact_partitions(spark: SparkSession, name: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Replace the small files of each report date of a catalog table by fewer, larger ones.

    Only dates whose files are on average under half of ``target_bytes`` are rewritten. Their
    new files are complete before the catalog switches a date to them, date by date, so a run
    that stops anywhere leaves every date whole, in its old or its new files, and the next run
    does the rest. Old files are left to the storage's retention rules. From then on, write to
    the table by its name, which knows where each date lies.

    Returns the rewritten dates with their number of files before and after.
    """
    small = stored(_partition_files(spark, name).where("files > 1").where(F.col("size") < F.col("files") * target_bytes / 2), "compaction-plan")
    plan = small.collect()  # a row per date
    if plan:
        folder = new_run_folder(spark, "compacted")
        parts = small.select(F.col(PARTITION_COLUMN).alias("date_"), F.ceil(F.col("size") / target_bytes).alias("parts"))
        rows = spark.table(name).where(F.col(PARTITION_COLUMN).isin([r[0] for r in plan if r[0]]) | F.col(PARTITION_COLUMN).isNull())
        rows = rows.join(F.broadcast(parts), F.col(PARTITION_COLUMN).eqNullSafe(F.col("date_"))).withColumn(
            "part", F.floor(F.rand(7) * F.col("parts")))
        tasks = max(spark.sparkContext.defaultParallelism, ceil(sum(r["size"] for r in plan) / target_bytes))
        (rows.repartition(tasks, PARTITION_COLUMN, "part").drop("date_", "parts", "part")
         .write.partitionBy(PARTITION_COLUMN).parquet(folder))
        for row in plan:
            switch_partition(spark, name, row[0], posixpath.join(folder, f"{PARTITION_COLUMN}={row[0] or NULL_PARTITION}"))
        spark.catalog.refreshTable(name)
    now = _partition_files(spark, name).select(F.col(PARTITION_COLUMN).alias("date_"), F.col("files").alias("files_after"))
    return small.join(now, F.col(PARTITION_COLUMN).eqNullSafe(F.col("date_"))).select(
        PARTITION_COLUMN, F.col("files").alias("files_before"), "files_after")
