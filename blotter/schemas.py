"""Column layouts of the incident data at each stage of loading.

Three layouts exist:

* raw: the 28 report columns of a delivered sheet export, all text, named as
  in the export header (``Date Rptd``);
* staged: the same 28 columns with every character outside ``[A-Za-z0-9_]``
  written ``_`` (``Date_Rptd``); the feed table carries the same names in
  lower case, and names are matched without regard to case;
* curated: the 25 typed columns of the main table, partitioned by
  ``DATE_REPORTED``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Export header of the daily sheet: the 28 report columns, in delivery order.
RAW_COLUMNS: tuple[str, ...] = (
    "DR_NO", "Date Rptd", "DATE OCC", "TIME OCC", "AREA", "AREA NAME",
    "Rpt Dist No", "Part 1-2", "Crm Cd", "Crm Cd Desc", "Mocodes",
    "Vict Age", "Vict Sex", "Vict Descent", "Premis Cd", "Premis Desc",
    "Weapon Used Cd", "Weapon Desc", "Status", "Status Desc",
    "Crm Cd 1", "Crm Cd 2", "Crm Cd 3", "Crm Cd 4", "LOCATION",
    "Cross Street", "LAT", "LON",
)


def sanitize_name(name: str) -> str:
    """Write every character outside ``[A-Za-z0-9_]`` as ``_``."""
    return "".join(ch if (ch.isascii() and (ch.isalnum() or ch == "_")) else "_" for ch in name)


# Staged names: the raw names with spaces and dashes made underscores.
STAGED_COLUMNS: tuple[str, ...] = tuple(sanitize_name(c) for c in RAW_COLUMNS)

# Feed table names: the staged names in lower case.
FEED_COLUMNS: tuple[str, ...] = tuple(c.lower() for c in STAGED_COLUMNS)

# Delivery columns that the feed table carries next to the report columns.
FEED_DELIVERY_COLUMNS: tuple[str, ...] = ("export_id", "landed_at")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
STAGED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGED_COLUMNS])

# Curated main-table columns with their Spark types, in table order.
CURATED_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("CRIME_ID", T.StringType()),
    ("DATE_REPORTED", T.DateType()),
    ("DATE_OCCURRENCE", T.DateType()),
    ("TIME_OCCURRENCE", T.StringType()),
    ("AREA_ID", T.IntegerType()),
    ("AREA_NAME", T.StringType()),
    ("REPORT_DISTRICT_ID", T.IntegerType()),
    ("CRIME_TYPE_ID", T.IntegerType()),
    ("CRIME_TYPE_DESCRIPTION", T.StringType()),
    ("VICTIM_AGE", T.IntegerType()),
    ("VICTIM_SEX", T.StringType()),
    ("VICTIM_DESCENT", T.StringType()),
    ("PREMIS_ID", T.IntegerType()),
    ("PREMIS_DESCRIPTION", T.StringType()),
    ("WEAPON_ID", T.IntegerType()),
    ("WEAPON_DESCRIPTION", T.StringType()),
    ("CRIME_STATUS_ID", T.StringType()),
    ("CRIME_STATUS_DESCRIPTION", T.StringType()),
    ("ADDITIONAL_CRIME_ID_1", T.IntegerType()),
    ("ADDITIONAL_CRIME_ID_2", T.IntegerType()),
    ("ADDITIONAL_CRIME_ID_3", T.IntegerType()),
    ("ADDITIONAL_CRIME_ID_4", T.IntegerType()),
    ("LOCATION_NAME", T.StringType()),
    ("LOCATION_LATITUDE", T.FloatType()),
    ("LOCATION_LONGITUDE", T.FloatType()),
)
CURATED_COLUMNS: tuple[str, ...] = tuple(name for name, _ in CURATED_FIELDS)
CURATED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CURATED_FIELDS])

# The main table is partitioned by the report date.
PARTITION_COLUMN = "DATE_REPORTED"

# Staged columns that the curated table does not keep.
DROPPED_STAGED_COLUMNS: tuple[str, ...] = ("Part_1_2", "Mocodes", "Cross_Street")

# Numeric passenger columns that median imputation keeps, chosen by name.
PASSENGER_NUMERIC_COLUMNS: tuple[str, ...] = ("Age", "Fare", "Parch", "Pclass", "SibSp", "Survived")

# Crime codes of the electronic ("cyber") offences.
CYBER_TYPE_IDS: tuple[int, ...] = (660, 661, 662, 663, 664)
