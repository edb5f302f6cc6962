"""Each job against its DuckDB statement, row for row, on the shared tables."""

from __future__ import annotations

import os

import pytest

from blotter import jobs
from blotter.plans import duckdb_sql as sql
from compare import assert_same, duck
from conftest import data_root

# Read-only jobs: cheap enough to check at sf0.01 and on the odd tables.
READ_ONLY = {
    "normalize_incidents": (jobs.normalize_incidents, sql.NORMALIZE_INCIDENTS_SQL),
    "normalize_feed": (jobs.normalize_feed, sql.NORMALIZE_FEED_SQL),
    "export_archive_names": (jobs.export_archive_names, sql.EXPORT_ARCHIVE_NAMES_SQL),
    "high_water_mark": (jobs.high_water_mark, sql.HIGH_WATER_MARK_SQL),
    "new_rows_per_export": (jobs.new_rows_per_export, sql.NEW_ROWS_PER_EXPORT_SQL),
    "late_rows_rejected": (jobs.late_rows_rejected, sql.LATE_ROWS_REJECTED_SQL),
    "incident_map": (jobs.incident_map, sql.INCIDENT_MAP_SQL),
    "cyber_prevalence": (jobs.cyber_prevalence, sql.CYBER_PREVALENCE_SQL),
    "cyber_targeted_groups": (jobs.cyber_targeted_groups, sql.CYBER_TARGETED_GROUPS_SQL),
    "incidents_per_day_area": (jobs.incidents_per_day_area, sql.INCIDENTS_PER_DAY_AREA_SQL),
    "crime_type_frequency": (jobs.crime_type_frequency, sql.CRIME_TYPE_FREQUENCY_SQL),
    "monthly_trend_by_type": (jobs.monthly_trend_by_type, sql.MONTHLY_TREND_BY_TYPE_SQL),
    "top_crime_types_per_area": (jobs.top_crime_types_per_area, sql.TOP_CRIME_TYPES_PER_AREA_SQL),
    "time_of_day_profile": (jobs.time_of_day_profile, sql.TIME_OF_DAY_PROFILE_SQL),
    "report_delay_profile": (jobs.report_delay_profile, sql.REPORT_DELAY_PROFILE_SQL),
    "victim_age_bands": (jobs.victim_age_bands, sql.VICTIM_AGE_BANDS_SQL),
    "weapon_use_by_type": (jobs.weapon_use_by_type, sql.WEAPON_USE_BY_TYPE_SQL),
    "premises_top_k": (jobs.premises_top_k, sql.PREMISES_TOP_K_SQL),
    "status_by_area": (jobs.status_by_area, sql.STATUS_BY_AREA_SQL),
    "location_hotspots": (jobs.location_hotspots, sql.LOCATION_HOTSPOTS_SQL),
    "grid_cell_density": (jobs.grid_cell_density, sql.GRID_CELL_DENSITY_SQL),
    "cyber_share_by_month": (jobs.cyber_share_by_month, sql.CYBER_SHARE_BY_MONTH_SQL),
    "cyber_by_area": (jobs.cyber_by_area, sql.CYBER_BY_AREA_SQL),
    "related_crime_pairs": (jobs.related_crime_pairs, sql.RELATED_CRIME_PAIRS_SQL),
    "mocode_frequency": (jobs.mocode_frequency, sql.MOCODE_FREQUENCY_SQL),
    "area_district_rollup": (jobs.area_district_rollup, sql.AREA_DISTRICT_ROLLUP_SQL),
    "blank_value_profile": (jobs.blank_value_profile, sql.BLANK_VALUE_PROFILE_SQL),
    "unparseable_dates_quarantine": (jobs.unparseable_dates_quarantine, sql.UNPARSEABLE_DATES_QUARANTINE_SQL),
    "duplicate_crime_ids_in_main": (jobs.duplicate_crime_ids_in_main, sql.DUPLICATE_CRIME_IDS_IN_MAIN_SQL),
    "public_release": (jobs.public_release, sql.PUBLIC_RELEASE_SQL),
    "locate_unmapped_incidents": (jobs.locate_unmapped_incidents, sql.LOCATE_UNMAPPED_INCIDENTS_SQL),
    "replayed_exports": (jobs.replayed_exports, sql.REPLAYED_EXPORTS_SQL),
    "amended_reports": (jobs.amended_reports, sql.AMENDED_REPORTS_SQL),
    "case_status_history": (jobs.case_status_history, sql.CASE_STATUS_HISTORY_SQL),
    "export_delivery_summary": (jobs.export_delivery_summary, sql.EXPORT_DELIVERY_SUMMARY_SQL),
    "feed_code_conflicts": (jobs.feed_code_conflicts, sql.FEED_CODE_CONFLICTS_SQL),
    "upper_median_by_column": (jobs.upper_median_by_column, sql.UPPER_MEDIAN_BY_COLUMN_SQL),
    "passenger_median_imputation": (jobs.passenger_median_imputation, sql.PASSENGER_MEDIAN_IMPUTATION_SQL),
    "passenger_survival_by_group": (jobs.passenger_survival_by_group, sql.PASSENGER_SURVIVAL_BY_GROUP_SQL),
}

# Jobs that write a seeded copy of the main table: checked on the smallest tables.
WRITING = {
    "seed_main_table": (jobs.seed_main_table, sql.SEED_MAIN_TABLE_SQL),
    "daily_incident_load": (jobs.daily_incident_load, sql.DAILY_INCIDENT_LOAD_SQL),
    "historical_backfill": (jobs.historical_backfill, sql.HISTORICAL_BACKFILL_SQL),
    "backfill_all_half_years": (jobs.backfill_all_half_years, sql.BACKFILL_ALL_HALF_YEARS_SQL),
    "recover_late_reports": (jobs.recover_late_reports, sql.RECOVER_LATE_REPORTS_SQL),
    "upsert_latest_by_id": (jobs.upsert_latest_by_id, sql.UPSERT_LATEST_BY_ID_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_read_only_job_matches_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    job, statement = READ_ONLY[name]
    assert_same(job(spark, data_dir), duck(data_dir), statement)


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_job_matches_sql(spark, sf0001, name):
    job, statement = WRITING[name]
    assert_same(job(spark, sf0001), duck(sf0001), statement)


def test_merge_rejects_conflicting_versions(spark):
    from blotter.plans.merge import ConflictingVersionsError
    # The odd tables deliver one report number twice in one export with different content.
    with pytest.raises(ConflictingVersionsError):
        jobs.upsert_latest_by_id(spark, os.path.join(data_root(), "odd")).count()
