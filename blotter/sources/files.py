"""Readers and writers for exports, archives, staging copies and the main table.

Everything is plain Parquet or CSV addressed by path, so the same code runs on
a local disk, HDFS or an object store. Partitioned writes go through an AQE
``rebalance`` on the partition column: rows of one date land together (few
files per date), while AQE splits a hot date over several tasks and merges
small dates, so no single task receives a whole skewed day.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import CURATED_COLUMNS, CURATED_SCHEMA, PARTITION_COLUMN
from blotter.session import new_run_folder

# CSV dialect of the exports: a header row, double quotes doubled inside quoted
# cells, cells that may span lines, and white space kept as sent (Spark's CSV
# writer trims it by default).
CSV_OPTIONS: dict[str, str] = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_sheet_exports(spark: SparkSession, location: str | list[str],
                       schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read one or more CSV exports of a sheet with one header row.

    Without ``schema`` every column is text and named by the header, so a
    reordered or wider export still binds by name. With ``schema`` the header
    must match it (``enforceSchema`` off). A file whose cells may hold line breaks
    is read by one task; without ``multi_line`` a large file is split among many.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(location)


def read_csv_inferred(spark: SparkSession, location: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read a CSV file with a header and let Spark infer the column types.

    Inference costs an extra pass; pass a schema to ``read_sheet_exports`` for
    large inputs. ``multi_line`` as there.
    """
    return spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).option("inferSchema", "true").csv(location)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header row (a folder of part files).

    The folder must not exist yet: nothing already stored is ever replaced.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog's ``name`` stand for the Parquet files under ``path``.

    If the name stood for an older copy, readers see the new one from now on and the old
    files stay where they are.
    """
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path.replace('`', '``')}`")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a named table or view."""
    return spark.table(name)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def new_snapshot(folder: str) -> str:
    """A new path ``<folder>/delivery=<time and a unique suffix>`` for a table's next copy."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return posixpath.join(folder, f"delivery={stamp}-{uuid.uuid4().hex[:8]}")


def write_snapshot(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new snapshot under ``folder`` and return its path.

    Each call writes a fresh ``delivery`` partition, so ``folder`` itself opens as Parquet.
    A newer copy supersedes an older one without deleting it; expiring old
    snapshots is left to the storage's retention rules.
    """
    path = new_snapshot(folder)
    df.write.mode("errorifexists").parquet(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder in shared storage and read it back, which ends its lineage."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def sql_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set one SQL setting inside the block and restore it afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


# Smallest partition AQE may leave when it merges the rebalanced partitions of
# a partitioned write. Writing many dates costs per file, not per byte, so
# small inputs keep several writers instead of being merged into one task.
WRITE_MIN_PARTITION_SIZE = "256KB"


def write_partitioned(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN,
                      mode: str = "append") -> None:
    """Write ``df`` partitioned by ``partition_col``.

    An AQE ``rebalance`` on the partition column keeps each value's rows
    together and splits a hot value over several tasks. An append of no rows
    creates no file.
    """
    spark = df.sparkSession
    with sql_conf(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", WRITE_MIN_PARTITION_SIZE):
        (df.hint("rebalance", partition_col).write.mode(mode).partitionBy(partition_col)
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))


def create_partitioned_table(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN) -> None:
    """Create the table at ``path`` from ``df``, partitioned by date.

    Rows with a NULL partition value form their own partition. The path must
    not hold a table yet: to replace a table, create the new one at a new path
    and point readers at it, so no stored data is ever deleted.
    """
    write_partitioned(df, path, partition_col, mode="errorifexists")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Folder name Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folders(spark: SparkSession, path: str, partition_col: str) -> dict[str, str]:
    """Partition value (as text) to folder, from one listing of the table's root.

    Only the top level is listed, so this costs one file-system call however
    many files the table holds; the listing crosses into Python as one string.
    The NULL partition is left out.
    """
    if not path_exists(spark, path):
        return {}
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pattern = jvm.org.apache.hadoop.fs.Path(root, f"{partition_col}=*")
    statuses = fs.globStatus(pattern)
    if statuses is None:
        return {}
    # The paths cross into Python as one string, "{path1,path2,...}". Every
    # path starts with the qualified root, so splitting on ",<root>/" keeps
    # commas inside the root or the values intact.
    listed = str(jvm.org.apache.commons.lang3.ArrayUtils.toString(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)))
    root_uri = str(fs.makeQualified(root).toString()).rstrip("/") + "/"
    body = listed[1:-1]
    names = [part.removeprefix(root_uri) for part in body.split("," + root_uri)] if body else []
    prefix = f"{partition_col}="
    found: dict[str, str] = {}
    for name in names:
        if name.startswith(prefix) and "/" not in name:
            value = unescape_partition_value(name[len(prefix):])
            if value != NULL_PARTITION:
                found[value] = root_uri + name
    return found


def unescape_partition_value(text: str) -> str:
    """Undo the ``%XX`` escaping Spark applies to partition folder names."""
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), text)


def partition_has_rows(spark: SparkSession, folder: str) -> bool:
    """Whether a partition folder holds at least one row."""
    return len(spark.read.parquet(folder).limit(1).collect()) > 0


def read_main_table(spark: SparkSession, path: str,
                    schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """Read the curated main table in its declared column order.

    A table that does not exist yet reads as empty; any other failure is raised,
    because treating it as empty would reload everything.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(c) for c in schema.fieldNames()])


def read_partitions_after(spark: SparkSession, path: str, after: str,
                          partition_col: str = PARTITION_COLUMN,
                          schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """Rows of the partitions whose value is greater than ``after`` (as text).

    The partition folders are chosen from one listing of the table's root and
    only they are read, so reading the newest days of a long history lists
    and opens only those days' files.
    """
    folders = partition_folders(spark, path, partition_col)
    chosen = [folders[v] for v in sorted(folders) if v > after]
    if not chosen:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*chosen)
    return df.select(*[F.col(c) for c in schema.fieldNames()])


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The main table at ``path`` with the 25 curated columns in table order."""
    return read_main_table(spark, path).select(*CURATED_COLUMNS)
