"""DuckDB SQL that states what each job returns, for testing the Spark jobs.

Each constant is one query over the input tables registered as views under
their own names (``incident_feed``, ``incident_history``, ``incident_main``,
``passengers``). The SQL restates the rules independently of the Spark code,
so tests can compare the two engines row for row. Jobs whose output is an
estimate, a model, or depends on an arbitrary pick have no SQL here.

Dialect notes: DuckDB's ``TRY_CAST`` to integer rounds fractions and accepts
exponents, so integers go through the same regular expression first; text is
concatenated with ``||`` so a NULL part gives NULL; lists are 1-based.
"""

from __future__ import annotations

from blotter.schemas import FEED_COLUMNS

CYBER_IDS = "(660, 661, 662, 663, 664)"

_DATE_SHAPE = "[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)"


def _date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{_DATE_SHAPE}') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END")


def _int(x: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract({x}, '^\\s*([+-]?[0-9]+)([.][0-9]*)?\\s*$', 1), '') "
            f"AS INTEGER)")


def _float(x: str) -> str:
    return f"TRY_CAST({x} AS FLOAT)"


def _time(x: str) -> str:
    padded = f"(CASE WHEN length({x}) < 4 THEN '0' || {x} ELSE {x} END)"
    return f"substr({padded}, 1, 2) || ':' || substr({padded}, 3, 4)"


def _sex(x: str) -> str:
    return f"CASE WHEN {x} = 'M' THEN 'Male' WHEN {x} = 'F' THEN 'Female' WHEN {x} IS NOT NULL THEN 'Other' END"


def curated_select(blank_fill: bool) -> str:
    """The 25 curated columns over staged (or lower-case feed) column names."""

    def c(name: str) -> str:
        return f"COALESCE(CAST({name} AS VARCHAR), '')" if blank_fill else f"CAST({name} AS VARCHAR)"

    return ",\n  ".join([
        f"{c('DR_NO')} AS CRIME_ID",
        f"{_date(c('Date_Rptd'))} AS DATE_REPORTED",
        f"{_date(c('DATE_OCC'))} AS DATE_OCCURRENCE",
        f"{_time(c('TIME_OCC'))} AS TIME_OCCURRENCE",
        f"{_int(c('AREA'))} AS AREA_ID",
        f"{c('AREA_NAME')} AS AREA_NAME",
        f"{_int(c('Rpt_Dist_No'))} AS REPORT_DISTRICT_ID",
        f"{_int(c('Crm_Cd'))} AS CRIME_TYPE_ID",
        f"{c('Crm_Cd_Desc')} AS CRIME_TYPE_DESCRIPTION",
        f"NULLIF({_int(c('Vict_Age'))}, 0) AS VICTIM_AGE",
        f"{_sex(c('Vict_Sex'))} AS VICTIM_SEX",
        f"{c('Vict_Descent')} AS VICTIM_DESCENT",
        f"{_int(c('Premis_Cd'))} AS PREMIS_ID",
        f"{c('Premis_Desc')} AS PREMIS_DESCRIPTION",
        f"{_int(c('Weapon_Used_Cd'))} AS WEAPON_ID",
        f"{c('Weapon_Desc')} AS WEAPON_DESCRIPTION",
        f"{c('Status')} AS CRIME_STATUS_ID",
        f"{c('Status_Desc')} AS CRIME_STATUS_DESCRIPTION",
        f"{_int(c('Crm_Cd_1'))} AS ADDITIONAL_CRIME_ID_1",
        f"{_int(c('Crm_Cd_2'))} AS ADDITIONAL_CRIME_ID_2",
        f"{_int(c('Crm_Cd_3'))} AS ADDITIONAL_CRIME_ID_3",
        f"{_int(c('Crm_Cd_4'))} AS ADDITIONAL_CRIME_ID_4",
        f"{c('LOCATION')} AS LOCATION_NAME",
        f"{_float(c('LAT'))} AS LOCATION_LATITUDE",
        f"{_float(c('LON'))} AS LOCATION_LONGITUDE",
    ])


CURATED_NAMES = (
    "CRIME_ID, DATE_REPORTED, DATE_OCCURRENCE, TIME_OCCURRENCE, AREA_ID, AREA_NAME, "
    "REPORT_DISTRICT_ID, CRIME_TYPE_ID, CRIME_TYPE_DESCRIPTION, VICTIM_AGE, VICTIM_SEX, "
    "VICTIM_DESCENT, PREMIS_ID, PREMIS_DESCRIPTION, WEAPON_ID, WEAPON_DESCRIPTION, "
    "CRIME_STATUS_ID, CRIME_STATUS_DESCRIPTION, ADDITIONAL_CRIME_ID_1, ADDITIONAL_CRIME_ID_2, "
    "ADDITIONAL_CRIME_ID_3, ADDITIONAL_CRIME_ID_4, LOCATION_NAME, LOCATION_LATITUDE, LOCATION_LONGITUDE")

_FEED_ROW = ", ".join(FEED_COLUMNS)
_SEED_MARK = "(SELECT max(DATE_REPORTED) FROM incident_main)"

# --- normalization and loads --------------------------------------------------

NORMALIZE_INCIDENTS_SQL = f"SELECT\n  {curated_select(False)}\nFROM incident_history"

NORMALIZE_FEED_SQL = f"SELECT\n  {curated_select(True)},\n  export_id, landed_at\nFROM incident_feed"

SEED_MAIN_TABLE_SQL = f"SELECT {CURATED_NAMES} FROM incident_main"

HIGH_WATER_MARK_SQL = "SELECT max(DATE_REPORTED) AS mark, count(*) AS rows FROM incident_main"

DAILY_INCIDENT_LOAD_SQL = f"""
WITH first_export AS (
  SELECT export_id FROM incident_feed ORDER BY landed_at, export_id LIMIT 1),
curated AS (
  SELECT {curated_select(True)}
  FROM incident_feed WHERE export_id = (SELECT export_id FROM first_export))
SELECT * FROM curated
WHERE {_SEED_MARK} IS NULL OR DATE_REPORTED > {_SEED_MARK}
"""

_SECOND_HALF = "('07', '08', '09', '10', '11', '12')"
_FIRST_HALF = "('01', '02', '03', '04', '05', '06')"

HISTORICAL_BACKFILL_SQL = f"""
WITH curated AS (
  SELECT {curated_select(False)}
  FROM incident_history
  WHERE Date_Rptd LIKE '%/2023%' AND substr(Date_Rptd, 1, 2) IN {_SECOND_HALF})
SELECT * FROM curated
WHERE {_SEED_MARK} IS NULL OR DATE_REPORTED > {_SEED_MARK}
"""


def _slice(n: int, year: int, months: str) -> str:
    return (f"SELECT {n} AS slice, {curated_select(False)} FROM incident_history "
            f"WHERE Date_Rptd LIKE '%/{year}%' AND substr(Date_Rptd, 1, 2) IN {months}")


BACKFILL_ALL_HALF_YEARS_SQL = f"""
WITH slices AS (
  {_slice(1, 2022, _FIRST_HALF)}
  UNION ALL {_slice(2, 2022, _SECOND_HALF)}
  UNION ALL {_slice(3, 2023, _FIRST_HALF)}
  UNION ALL {_slice(4, 2023, _SECOND_HALF)}),
latest AS (
  SELECT s.slice, max(c.DATE_REPORTED) AS latest
  FROM (VALUES (1), (2), (3), (4)) s(slice) LEFT JOIN slices c ON c.slice = s.slice
  GROUP BY s.slice),
marks AS (
  SELECT slice, greatest({_SEED_MARK},
    max(latest) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM latest)
SELECT {CURATED_NAMES} FROM slices JOIN marks USING (slice)
WHERE marks.mark IS NULL OR slices.DATE_REPORTED > marks.mark
"""

# The gate over the whole feed in landing order: the mark an export meets is
# the seed's mark combined with the running maximum of earlier exports' dates.
_GATED_FEED = f"""
WITH curated AS (
  SELECT {curated_select(True)}, export_id, landed_at FROM incident_feed),
exports AS (
  SELECT export_id, min(landed_at) AS landed_at, count(*) AS rows_in, max(DATE_REPORTED) AS latest
  FROM curated GROUP BY export_id),
marks AS (
  SELECT *, greatest({_SEED_MARK}, max(latest) OVER (
    ORDER BY landed_at, export_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_before
  FROM exports),
gated AS (
  SELECT curated.*, marks.mark_before,
    (marks.mark_before IS NULL OR coalesce(curated.DATE_REPORTED > marks.mark_before, false)) AS passes
  FROM curated JOIN marks USING (export_id))
"""

NEW_ROWS_PER_EXPORT_SQL = _GATED_FEED + """
SELECT m.export_id, m.landed_at, m.mark_before, m.rows_in,
  (SELECT count(*) FROM gated g WHERE g.export_id = m.export_id AND g.passes) AS rows_appended,
  greatest(m.mark_before, m.latest) AS mark_after
FROM marks m
"""

LATE_ROWS_REJECTED_SQL = _GATED_FEED + """
SELECT CRIME_ID AS DR_NO, export_id, DATE_REPORTED AS date_reported, mark_before AS mark
FROM gated WHERE NOT passes
"""

STREAM_INCREMENTAL_LOAD_SQL = _GATED_FEED + f"""
SELECT {CURATED_NAMES} FROM gated WHERE passes
"""

RELOAD_AFTER_PARTIAL_APPEND_SQL = _GATED_FEED + f"""
SELECT {CURATED_NAMES} FROM incident_main
UNION ALL SELECT {CURATED_NAMES} FROM gated WHERE passes
"""

RECOVER_LATE_REPORTS_SQL = _GATED_FEED + f""",
known AS (
  SELECT CRIME_ID FROM incident_main UNION SELECT CRIME_ID FROM gated WHERE passes),
lost AS (
  SELECT *, rank() OVER (PARTITION BY CRIME_ID ORDER BY landed_at DESC, export_id DESC) AS pos
  FROM curated WHERE DATE_REPORTED IS NOT NULL AND CRIME_ID NOT IN (SELECT CRIME_ID FROM known))
SELECT DISTINCT {CURATED_NAMES} FROM lost WHERE pos = 1
"""

UPSERT_LATEST_BY_ID_SQL = f"""
WITH candidates AS (
  SELECT {curated_select(True)}, 1 AS src, landed_at, export_id FROM incident_feed
  UNION ALL
  SELECT {CURATED_NAMES}, 0 AS src, NULL AS landed_at, NULL AS export_id FROM incident_main),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY CRIME_ID
    ORDER BY src DESC, landed_at DESC NULLS LAST, export_id DESC NULLS LAST) AS pos
  FROM candidates)
SELECT DISTINCT {CURATED_NAMES} FROM ranked WHERE pos = 1
"""

# --- feed audits --------------------------------------------------------------

_KEY = ("substr(COALESCE(date_rptd, ''), 7, 4) || substr(COALESCE(date_rptd, ''), 1, 2) "
        "|| substr(COALESCE(date_rptd, ''), 4, 2)")

EXPORT_ARCHIVE_NAMES_SQL = f"""
SELECT export_id, 'historical_data/' || min({_KEY}) || '_' || max({_KEY}) AS archive_name,
  count(*) AS rows
FROM incident_feed GROUP BY export_id
"""

EXPORT_DELIVERY_SUMMARY_SQL = f"""
SELECT export_id, min(landed_at) AS landed_at, count(*) AS rows,
  count(DISTINCT dr_no) AS distinct_reports,
  min({_date('date_rptd')}) AS first_reported, max({_date('date_rptd')}) AS last_reported,
  count(*) FILTER (WHERE {_date('date_rptd')} IS NULL) AS undated
FROM incident_feed GROUP BY export_id
"""

BLANK_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empty, count(*) FILTER (WHERE {c} = 'nan') AS nan_text, "
    f"count(*) FILTER (WHERE {c} = 'None') AS none_text FROM incident_feed"
    for c in FEED_COLUMNS)

UNPARSEABLE_DATES_QUARANTINE_SQL = f"""
SELECT dr_no AS DR_NO, date_rptd AS date_text, export_id,
  CASE WHEN date_rptd IS NULL OR date_rptd IN ('', 'nan', 'None') THEN 'missing' ELSE 'format' END AS reason
FROM incident_feed WHERE {_date('date_rptd')} IS NULL
"""

FEED_CODE_CONFLICTS_SQL = f"""
WITH pairs AS (
  SELECT {_int('crm_cd')} AS code, crm_cd_desc AS "desc", count(*) AS rows
  FROM incident_feed WHERE {_int('crm_cd')} IS NOT NULL GROUP BY ALL)
SELECT code, "desc", rows FROM (
  SELECT *, count(*) OVER (PARTITION BY code) AS descs FROM pairs) WHERE descs >= 2
"""

MOCODE_FREQUENCY_SQL = r"""
SELECT mocode, count(*) AS rows FROM (
  SELECT unnest(list_distinct(list_filter(regexp_split_to_array(mocodes, '\s+'), lambda x: x <> ''))) AS mocode
  FROM incident_feed WHERE mocodes IS NOT NULL AND mocodes NOT IN ('nan', 'None'))
GROUP BY mocode
"""

AMENDED_REPORTS_SQL = f"""
WITH versions AS (
  SELECT dr_no, count(*) AS versions FROM (SELECT DISTINCT {_FEED_ROW} FROM incident_feed) GROUP BY dr_no),
deliveries AS (
  SELECT dr_no, count(DISTINCT export_id) AS exports, min(landed_at) AS first_landed,
    max(landed_at) AS last_landed
  FROM incident_feed GROUP BY dr_no)
SELECT v.dr_no AS DR_NO, v.versions, d.exports, d.first_landed, d.last_landed
FROM versions v JOIN deliveries d USING (dr_no) WHERE v.versions >= 2
"""

REPLAYED_EXPORTS_SQL = f"""
WITH exports AS (
  SELECT export_id, min(landed_at) AS landed_at, count(*) AS rows,
    list_sort(list(struct_pack({', '.join(f'{c} := {c}' for c in FEED_COLUMNS)}))) AS content
  FROM incident_feed GROUP BY export_id),
firsts AS (
  SELECT *, first_value(export_id) OVER (PARTITION BY content ORDER BY landed_at, export_id) AS same_as
  FROM exports)
SELECT export_id, same_as, rows FROM firsts WHERE export_id <> same_as
"""

CASE_STATUS_HISTORY_SQL = f"""
WITH replays AS ({REPLAYED_EXPORTS_SQL}),
delivered AS (
  SELECT dr_no AS DR_NO, landed_at, max(coalesce(status, '')) AS status
  FROM incident_feed WHERE export_id NOT IN (SELECT export_id FROM replays) GROUP BY ALL),
changes AS (
  SELECT *, lag(status) OVER (PARTITION BY DR_NO ORDER BY landed_at) AS before FROM delivered)
SELECT DR_NO, status, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY DR_NO ORDER BY landed_at) AS valid_to
FROM changes WHERE before IS NULL OR before <> status
"""

# --- dashboard questions over the main table ---------------------------------

_USABLE = ("LOCATION_LATITUDE IS NOT NULL AND LOCATION_LONGITUDE IS NOT NULL "
           "AND NOT isnan(LOCATION_LATITUDE) AND NOT isnan(LOCATION_LONGITUDE) "
           "AND NOT (LOCATION_LATITUDE = 0 AND LOCATION_LONGITUDE = 0)")
_AGE_BAND = "CASE WHEN VICTIM_AGE >= 0 THEN CAST(10 * floor(VICTIM_AGE / 10) AS INTEGER) END"
_LOC = r"NULLIF(upper(trim(regexp_replace(LOCATION_NAME, '\s+', ' ', 'g'))), '')"

INCIDENT_MAP_SQL = f"""
SELECT LOCATION_LATITUDE, LOCATION_LONGITUDE, CRIME_TYPE_ID, count(*) AS incidents
FROM incident_main WHERE {_USABLE} GROUP BY ALL
"""

GRID_CELL_DENSITY_SQL = f"""
SELECT CAST(floor(100 * CAST(LOCATION_LATITUDE AS DOUBLE)) AS BIGINT) AS lat_cell,
  CAST(floor(100 * CAST(LOCATION_LONGITUDE AS DOUBLE)) AS BIGINT) AS lon_cell, count(*) AS incidents
FROM incident_main WHERE {_USABLE} GROUP BY ALL
"""

CYBER_PREVALENCE_SQL = f"""
WITH totals AS (
  SELECT count(*) AS all_rows, count(*) FILTER (WHERE CRIME_TYPE_ID IN {CYBER_IDS}) AS cyber
  FROM incident_main)
SELECT CRIME_TYPE_ID, false AS is_total, count(*) AS incidents,
  CAST(count(*) AS DOUBLE) / (SELECT all_rows FROM totals) AS share_of_all
FROM incident_main WHERE CRIME_TYPE_ID IN {CYBER_IDS} GROUP BY CRIME_TYPE_ID
UNION ALL
SELECT CAST(NULL AS INTEGER), true, cyber, CAST(cyber AS DOUBLE) / all_rows FROM totals
"""

CYBER_TARGETED_GROUPS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY incidents DESC) AS INTEGER) AS rank FROM (
    SELECT VICTIM_SEX, VICTIM_DESCENT, {_AGE_BAND} AS age_band, count(*) AS incidents
    FROM incident_main WHERE CRIME_TYPE_ID IN {CYBER_IDS} GROUP BY ALL))
WHERE rank <= 10
"""

INCIDENTS_PER_DAY_AREA_SQL = """
SELECT DATE_REPORTED, AREA_ID, count(*) AS incidents FROM incident_main GROUP BY ALL
"""

CRIME_TYPE_FREQUENCY_SQL = """
SELECT CRIME_TYPE_ID, incidents, CAST(incidents AS DOUBLE) / sum(incidents) OVER () AS share,
  CAST(dense_rank() OVER (ORDER BY incidents DESC) AS INTEGER) AS rank
FROM (SELECT CRIME_TYPE_ID, count(*) AS incidents FROM incident_main GROUP BY ALL)
"""

MONTHLY_TREND_BY_TYPE_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('month', DATE_REPORTED) AS DATE) AS month, CRIME_TYPE_ID, count(*) AS incidents
  FROM incident_main WHERE DATE_REPORTED IS NOT NULL AND CRIME_TYPE_ID IS NOT NULL GROUP BY ALL)
SELECT c.month, c.CRIME_TYPE_ID, c.incidents, COALESCE(p.incidents, 0) AS prev_incidents
FROM counts c LEFT JOIN counts p
  ON p.CRIME_TYPE_ID = c.CRIME_TYPE_ID AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""

TOP_CRIME_TYPES_PER_AREA_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY AREA_ID ORDER BY incidents DESC, CRIME_TYPE_ID) AS INTEGER) AS rank
  FROM (SELECT AREA_ID, CRIME_TYPE_ID, count(*) AS incidents FROM incident_main
        WHERE CRIME_TYPE_ID IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

TIME_OF_DAY_PROFILE_SQL = """
SELECT CASE WHEN regexp_full_match(TIME_OCCURRENCE, '([01][0-9]|2[0-3]):[0-5][0-9]')
  THEN CAST(substr(TIME_OCCURRENCE, 1, 2) AS INTEGER) END AS hour, count(*) AS incidents
FROM incident_main GROUP BY ALL
"""

REPORT_DELAY_PROFILE_SQL = """
SELECT band, incidents, CAST(incidents AS DOUBLE) / sum(incidents) OVER () AS share FROM (
  SELECT CASE
    WHEN DATE_REPORTED IS NULL OR DATE_OCCURRENCE IS NULL THEN 'unknown'
    WHEN DATE_REPORTED - DATE_OCCURRENCE < 0 THEN 'negative'
    WHEN DATE_REPORTED - DATE_OCCURRENCE = 0 THEN '0'
    WHEN DATE_REPORTED - DATE_OCCURRENCE = 1 THEN '1'
    WHEN DATE_REPORTED - DATE_OCCURRENCE <= 7 THEN '2-7'
    WHEN DATE_REPORTED - DATE_OCCURRENCE <= 30 THEN '8-30'
    WHEN DATE_REPORTED - DATE_OCCURRENCE <= 365 THEN '31-365'
    ELSE 'over 365' END AS band, count(*) AS incidents
  FROM incident_main GROUP BY ALL)
"""

VICTIM_AGE_BANDS_SQL = f"""
SELECT {_AGE_BAND} AS age_band, VICTIM_SEX, count(*) AS incidents FROM incident_main GROUP BY ALL
"""

WEAPON_USE_BY_TYPE_SQL = """
SELECT CRIME_TYPE_ID, count(*) AS incidents, count(WEAPON_ID) AS with_weapon,
  CAST(count(WEAPON_ID) AS DOUBLE) / count(*) AS weapon_share
FROM incident_main GROUP BY ALL
"""

PREMISES_TOP_K_SQL = """
SELECT PREMIS_ID, incidents, CAST(row_number() OVER (ORDER BY incidents DESC, PREMIS_ID) AS INTEGER) AS rank
FROM (SELECT PREMIS_ID, count(*) AS incidents FROM incident_main WHERE PREMIS_ID IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
"""

STATUS_BY_AREA_SQL = """
SELECT AREA_ID, CRIME_STATUS_ID, incidents,
  CAST(incidents AS DOUBLE) / sum(incidents) OVER (PARTITION BY AREA_ID) AS share_in_area
FROM (SELECT AREA_ID, CRIME_STATUS_ID, count(*) AS incidents FROM incident_main GROUP BY ALL)
"""

LOCATION_HOTSPOTS_SQL = f"""
SELECT loc, incidents, CAST(row_number() OVER (ORDER BY incidents DESC, loc) AS INTEGER) AS rank
FROM (SELECT {_LOC} AS loc, count(*) AS incidents FROM incident_main
      WHERE {_LOC} IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 20
"""

CYBER_SHARE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', DATE_REPORTED) AS DATE) AS month, count(*) AS incidents,
  count(*) FILTER (WHERE CRIME_TYPE_ID IN {CYBER_IDS}) AS cyber_incidents,
  CAST(count(*) FILTER (WHERE CRIME_TYPE_ID IN {CYBER_IDS}) AS DOUBLE) / count(*) AS cyber_share
FROM incident_main WHERE DATE_REPORTED IS NOT NULL GROUP BY ALL
"""

CYBER_BY_AREA_SQL = f"""
SELECT AREA_ID, CRIME_TYPE_ID, count(*) AS incidents FROM incident_main
WHERE CRIME_TYPE_ID IN {CYBER_IDS} GROUP BY ALL
"""

RELATED_CRIME_PAIRS_SQL = """
WITH codes AS (
  SELECT row_number() OVER () AS rid,
    list_distinct([ADDITIONAL_CRIME_ID_1, ADDITIONAL_CRIME_ID_2, ADDITIONAL_CRIME_ID_3, ADDITIONAL_CRIME_ID_4]) AS codes
  FROM incident_main),
flat AS (SELECT rid, unnest(codes) AS code FROM codes)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS incidents
FROM flat a JOIN flat b ON a.rid = b.rid AND a.code < b.code GROUP BY ALL
"""

AREA_DISTRICT_ROLLUP_SQL = """
SELECT CASE grouping(AREA_ID, REPORT_DISTRICT_ID) WHEN 0 THEN 'district' WHEN 1 THEN 'area' ELSE 'all' END AS level,
  AREA_ID, REPORT_DISTRICT_ID, count(*) AS incidents
FROM incident_main GROUP BY ROLLUP (AREA_ID, REPORT_DISTRICT_ID)
"""

DUPLICATE_CRIME_IDS_IN_MAIN_SQL = f"""
SELECT CRIME_ID, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT {CURATED_NAMES}, count(*) AS n FROM incident_main GROUP BY ALL)
GROUP BY CRIME_ID HAVING sum(n) > 1
"""

# --- passengers ---------------------------------------------------------------

_PRESENT = {
    "Age": "CASE WHEN NOT isnan(Age) THEN Age END",
    "Fare": "CASE WHEN NOT isnan(Fare) THEN Fare END",
    "Parch": "Parch", "Pclass": "Pclass", "SibSp": "SibSp", "Survived": "Survived",
}


def _upper_median(col: str) -> str:
    x = _PRESENT[col]
    return f"list_sort(list({x}) FILTER (WHERE {x} IS NOT NULL))[count({x}) // 2 + 1] AS {col}"


UPPER_MEDIAN_BY_COLUMN_SQL = (
    "SELECT " + ", ".join(_upper_median(c) for c in _PRESENT) + " FROM passengers")

PASSENGER_MEDIAN_IMPUTATION_SQL = (
    f"WITH medians AS ({UPPER_MEDIAN_BY_COLUMN_SQL})\nSELECT "
    + ", ".join(f"COALESCE({_PRESENT[c].replace(c, 'p.' + c)}, medians.{c}) AS {c}" for c in _PRESENT)
    + " FROM passengers p, medians")

PASSENGER_SURVIVAL_BY_GROUP_SQL = """
SELECT Pclass, Sex, count(DISTINCT PassengerId) AS passengers,
  count(DISTINCT PassengerId) FILTER (WHERE Survived = 1) AS survivors,
  CAST(count(DISTINCT PassengerId) FILTER (WHERE Survived = 1) AS DOUBLE) / count(DISTINCT PassengerId) AS survival_rate
FROM passengers WHERE Survived IS NOT NULL GROUP BY ALL
"""

_RELEASE_LEVELS = [
    ("AREA_ID, REPORT_DISTRICT_ID, month, age_band, VICTIM_SEX", "AREA_ID, REPORT_DISTRICT_ID, month, age_band, VICTIM_SEX"),
    ("AREA_ID, month, age_band, VICTIM_SEX", "AREA_ID, NULL, month, age_band, VICTIM_SEX"),
    ("AREA_ID, year, age_band, VICTIM_SEX", "AREA_ID, NULL, year, age_band, VICTIM_SEX"),
    ("AREA_ID, year", "AREA_ID, NULL, year, NULL, NULL"),
]
PUBLIC_RELEASE_SQL = f"""
WITH rest1 AS (
  SELECT CRIME_ID, CRIME_TYPE_ID, AREA_ID, REPORT_DISTRICT_ID, VICTIM_SEX, {_AGE_BAND} AS age_band,
    date_trunc('month', DATE_OCCURRENCE)::DATE AS month, date_trunc('year', DATE_OCCURRENCE)::DATE AS year
  FROM (SELECT DISTINCT * FROM incident_main)),
""" + ",\n".join(f"""level{k} AS (SELECT *, count(DISTINCT CRIME_ID) OVER (PARTITION BY {group}) AS reports FROM rest{k}),
rest{k + 1} AS (SELECT * EXCLUDE (reports) FROM level{k} WHERE reports < 5)""" for k, (group, _) in enumerate(_RELEASE_LEVELS, 1)) + "\n" + (
    " UNION ALL ".join(f"SELECT {k}::INTEGER, {told}, CRIME_TYPE_ID FROM level{k} WHERE reports >= 5"
                       for k, (_, told) in enumerate(_RELEASE_LEVELS, 1))).replace(
    "SELECT 1::INTEGER, AREA_ID, REPORT_DISTRICT_ID, month, age_band, VICTIM_SEX",
    "SELECT 1::INTEGER AS level, AREA_ID, REPORT_DISTRICT_ID, month AS period, age_band, VICTIM_SEX", 1) + "\n"

# DuckDB counts edits in bytes, so each letter beyond ASCII stands as one mark while they are counted.
_LETTERS = "regexp_replace({}, '[^\\x00-\\x7F]', '~', 'g')"
LOCATE_UNMAPPED_INCIDENTS_SQL = f"""
WITH rows AS (
  SELECT CRIME_ID, {_LOC} AS loc, LOCATION_LATITUDE AS lat, LOCATION_LONGITUDE AS lon,
    coalesce(NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0), false) AS placed
  FROM incident_cases),
places AS (
  SELECT loc, lat, lon, count(*) AS n FROM rows WHERE placed AND loc IS NOT NULL GROUP BY ALL),
known AS (
  SELECT *, sum(n) OVER (PARTITION BY loc) AS reports FROM places
  QUALIFY row_number() OVER (PARTITION BY loc ORDER BY n DESC, lat, lon) = 1),
wanted AS (SELECT DISTINCT loc FROM rows WHERE NOT placed AND loc IS NOT NULL),
near AS (
  SELECT w.loc, k.loc AS address, levenshtein({_LETTERS.format('w.loc')}, {_LETTERS.format('k.loc')}) AS edits, k.lat, k.lon, k.reports
  FROM wanted w JOIN known k ON split_part(w.loc, ' ', 1) = split_part(k.loc, ' ', 1) AND split_part(w.loc, ' ', -1) = split_part(k.loc, ' ', -1)),
best AS (
  SELECT * FROM near WHERE edits <= 2
  QUALIFY row_number() OVER (PARTITION BY loc ORDER BY edits, reports DESC, address) = 1)
SELECT CRIME_ID, r.loc, address, edits::INTEGER AS edits, b.lat AS latitude, b.lon AS longitude
FROM rows r LEFT JOIN best b ON r.loc = b.loc WHERE NOT placed
"""
