"""Each job bound to a folder of input tables: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet dataset per table (``incident_feed.parquet``,
``incident_history.parquet``, ``incident_main.parquet``, ``passengers.parquet``).
Jobs that write (loads, archives, merges, CSV exports) work in a fresh folder
under ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import aggregates
from blotter.plans import (addresses, age_summaries, analytics, approximate, feed_audit, loading, map_cells, merge,
                           passengers, release, repair, series)
from blotter.session import new_run_folder
from blotter.sources.files import read_curated, read_main_table, sql_over_view, stored, write_partitioned


log = logging.getLogger(__name__)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def _main(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "incident_main")


# --- dashboard questions over the main table --------------------------------

def incident_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts per exact position and crime type."""
    return analytics.incident_map(_main(spark, data_dir))


def grid_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts on a 0.01-degree grid."""
    return analytics.grid_cell_density(_main(spark, data_dir))


def cyber_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyber incidents per type and in total, with shares of all incidents."""
    return analytics.cyber_prevalence(_main(spark, data_dir))


def cyber_targeted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ranked victim groups of cyber crime."""
    return analytics.cyber_targeted_groups(_main(spark, data_dir))


def incidents_per_day_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incident counts per area."""
    return analytics.incidents_per_day_area(_main(spark, data_dir))


def crime_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, share and rank per crime type."""
    return analytics.crime_type_frequency(_main(spark, data_dir))


def monthly_trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts per crime type with the previous month's count."""
    return analytics.monthly_trend_by_type(_main(spark, data_dir))


def top_crime_types_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent crime types per area."""
    return analytics.top_crime_types_per_area(_main(spark, data_dir))


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of occurrence."""
    return analytics.time_of_day_profile(_main(spark, data_dir))


def report_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per reporting-delay band."""
    return analytics.report_delay_profile(_main(spark, data_dir))


def victim_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per age band and sex."""
    return analytics.victim_age_bands(_main(spark, data_dir))


def weapon_use_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weapon use per crime type."""
    return analytics.weapon_use_by_type(_main(spark, data_dir))


def premises_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten premises with the most incidents."""
    return analytics.premises_top_k(_main(spark, data_dir))


def status_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-status mix per area."""
    return analytics.status_by_area(_main(spark, data_dir))


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty addresses with the most incidents."""
    return analytics.location_hotspots(_main(spark, data_dir))


def cyber_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents and cyber share."""
    return analytics.cyber_share_by_month(_main(spark, data_dir))


def cyber_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyber incidents by area and type."""
    return analytics.cyber_by_area(_main(spark, data_dir))


def related_crime_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime codes recorded together, as pair counts."""
    return analytics.related_crime_pairs(_main(spark, data_dir))


def area_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """District counts with area subtotals and a grand total."""
    return analytics.area_district_rollup(_main(spark, data_dir))


def duplicate_crime_ids_in_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers stored more than once in the main table."""
    return analytics.duplicate_crime_ids_in_main(_main(spark, data_dir))


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of incidents of one type that are close in place and time."""
    return series.incident_series(_main(spark, data_dir))


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells whose neighbourhood holds more incidents than chance would give."""
    return map_cells.significant_hotspots(read_input(spark, data_dir, "incident_cases"))


def adaptive_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tiles of at most 200 incidents each, small where incidents are dense."""
    return map_cells.adaptive_map_tiles(read_input(spark, data_dir, "incident_cases"))


def locate_unmapped_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents without a usable position, placed by the nearest known address."""
    return addresses.locate_unmapped_incidents(read_input(spark, data_dir, "incident_cases"))


def victim_age_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median victim age of every month, quarter and year, from stored daily summaries."""
    return age_summaries.median_age_by_period(stored(age_summaries.daily_age_summaries(_main(spark, data_dir)), "daily-ages"))


def public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main table for the public, with details coarsened until five reports share them."""
    released, withheld = release.public_release(_main(spark, data_dir))
    log.info("public release: rows by level %s, %s withheld", dict(released.groupBy("level").count().collect()), withheld)
    return released


# --- loading the main table --------------------------------------------------

def _seeded_target(spark: SparkSession, data_dir: str, label: str) -> tuple[str, str, DataFrame]:
    """A fresh run folder and a main table in it seeded from ``incident_main``."""
    run = new_run_folder(spark, label)
    target = posixpath.join(run, "main")
    seed = _main(spark, data_dir)
    loading.seed_main_table(seed, target)
    return run, target, seed


def seed_main_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the main table from the curated seed, partitioned by report date,
    and read it back in curated column order."""
    target = loading.replace_main_table(_main(spark, data_dir), new_run_folder(spark, "seed"), "incident_main_table")
    return read_curated(spark, target)


def first_export_id(feed: DataFrame) -> int:
    """The export that landed first (ties: the smaller id)."""
    return feed.orderBy("landed_at", "export_id").select("export_id").first()["export_id"]


def daily_incident_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first-landed export into a seeded main table; the appended rows."""
    feed = read_input(spark, data_dir, "incident_feed")
    export = feed.where(F.col("export_id") == F.lit(first_export_id(feed)))
    run, target, seed = _seeded_target(spark, data_dir, "daily-load")
    seed_mark = loading.current_mark(spark, target)
    report = loading.daily_load(export, run, target)
    log.info("daily load: mark %s, %s of %s rows appended, archived at %s",
             report.mark, report.appended, report.rows_in, report.archive)
    return loading.appended_rows(spark, target, seed_mark, seed)


def historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill July-December 2023 of the history into a seeded main table."""
    history = read_input(spark, data_dir, "incident_history")
    _, target, seed = _seeded_target(spark, data_dir, "backfill")
    seed_mark = loading.current_mark(spark, target)
    report = loading.backfill(history, 2023, loading.SECOND_HALF, target)
    log.info("backfill 2023 07-12: mark %s, %s rows appended", report.mark, report.appended)
    return loading.appended_rows(spark, target, seed_mark, seed)


def backfill_all_half_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 2022 and 2023 half-years oldest first; all appended rows."""
    history = read_input(spark, data_dir, "incident_history")
    _, target, seed = _seeded_target(spark, data_dir, "backfill-all")
    seed_mark = loading.current_mark(spark, target)
    slices = loading.history_slices([2022, 2023])
    for (year, months), report in zip(slices, loading.backfill_all(history, slices, target)):
        log.info("backfill %s %s-%s: mark %s, %s rows appended",
                 year, months[0], months[-1], report.mark, report.appended)
    return loading.appended_rows(spark, target, seed_mark, seed)


def recover_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports, then append the reports that the date gate kept out for good."""
    feed = read_input(spark, data_dir, "incident_feed")
    _, target, _ = _seeded_target(spark, data_dir, "late-reports")
    repair.load_exports(feed, target)
    recovered = repair.recover_late_reports(feed, target)
    log.info("late reports: %s rows appended", recovered.count())
    return recovered


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main table's latest report date and its row count, as one row."""
    return sql_over_view(_main(spark, data_dir), "loaded_reports",
                         "SELECT max(DATE_REPORTED) AS mark, count(*) AS rows FROM loaded_reports")


def _seed_mark(spark: SparkSession, data_dir: str):
    return aggregates.high_water_mark(_main(spark, data_dir).select("DATE_REPORTED"), "DATE_REPORTED")


def new_rows_per_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export in landing order: the mark it met and the rows the gate passed."""
    feed = read_input(spark, data_dir, "incident_feed")
    return loading.new_rows_per_export(feed, _seed_mark(spark, data_dir))


def late_rows_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the incremental load turns away, with the rejecting mark."""
    feed = read_input(spark, data_dir, "incident_feed")
    return loading.late_rows_rejected(feed, _seed_mark(spark, data_dir))


def upsert_latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the main table keyed by report number and write the
    merged table partitioned by report date.

    The merged table is written once, to a new path. Conflicts are looked for in
    what was written, and only a table without any is returned.
    """
    feed = read_input(spark, data_dir, "incident_feed")
    target = posixpath.join(new_run_folder(spark, "upsert"), "main")
    write_partitioned(merge.latest_by_id(feed, _main(spark, data_dir)), target, mode="errorifexists")
    merged = read_main_table(spark, target)
    merge.check_unique_ids(merged)
    return merged


# --- feed audits ---------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "incident_feed")


def normalize_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every history row, NULL cells left NULL."""
    from blotter.plans.normalize import normalize_incidents as curate
    return curate(read_input(spark, data_dir, "incident_history"))


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every feed row the daily way (blanks to ''), keeping delivery columns."""
    from blotter.plans.normalize import normalize_export
    return normalize_export(_feed(spark, data_dir), carry=("export_id", "landed_at"))


def blank_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How missing cells are spelled, per feed column."""
    return feed_audit.blank_value_profile(_feed(spark, data_dir))


def unparseable_dates_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feed rows with unreadable report dates to a quarantine folder and
    return them read back."""
    out = posixpath.join(new_run_folder(spark, "quarantine"), "quarantine")
    feed_audit.unparseable_dates(_feed(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_archive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive name and row count per export."""
    return feed_audit.export_archive_names(_feed(spark, data_dir))


def export_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per delivered export."""
    return feed_audit.export_delivery_summary(_feed(spark, data_dir))


def feed_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime codes delivered with more than one description."""
    return feed_audit.feed_code_conflicts(_feed(spark, data_dir))


def mocode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per method-of-operation code."""
    return feed_audit.mocode_frequency(_feed(spark, data_dir))


def amended_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers delivered in more than one version."""
    return feed_audit.amended_reports(_feed(spark, data_dir))


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which case status each report had from when to when."""
    return feed_audit.case_status_history(_feed(spark, data_dir))


def replayed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports delivered again with exactly the same rows."""
    return feed_audit.replayed_exports(_feed(spark, data_dir))


# --- estimates -------------------------------------------------------------------

def approx_distinct_locations_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per area."""
    return approximate.approx_distinct_locations_per_area(_main(spark, data_dir))


def approx_victim_age_quartiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate victim-age quartiles per area."""
    return approximate.approx_victim_age_quartiles_by_area(_main(spark, data_dir))


def approx_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter addresses with bounded overestimates."""
    return approximate.approx_top_locations(_main(spark, data_dir))


# --- passengers ----------------------------------------------------------------------

def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "passengers")


def upper_median_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact upper median of each numeric passenger column."""
    return passengers.upper_median_by_column(_passengers(spark, data_dir))


def passenger_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill numeric passenger gaps with upper medians, write CSV, read it back."""
    out = posixpath.join(new_run_folder(spark, "imputed"), "passengers_clean")
    return passengers.export_imputed_passengers(_passengers(spark, data_dir), out)


def passenger_survival_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per class and sex."""
    return passengers.survival_by_group(_passengers(spark, data_dir))


# --- models ------------------------------------------------------------------------

def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten k-means hotspots of incident positions, with centres and sizes."""
    from blotter.plans.models import hotspot_clusters as clusters
    return clusters(_main(spark, data_dir))


def case_outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out arrest-or-closure predictions from report fields."""
    from blotter.plans.models import case_outcome_classifier as classifier
    return classifier(_main(spark, data_dir))


def survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out survival probabilities from the passenger list."""
    from blotter.plans.models import survival_classifier as classifier
    return classifier(_passengers(spark, data_dir))
