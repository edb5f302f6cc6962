"""Audits of the delivered feed: blanks, bad dates, replays, amendments, codes.

The feed holds every delivered export row with its ``export_id`` and
``landed_at``. These jobs read it as delivered (raw text), before any gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.cleaning import cast_int_lenient, date_key_from_text, parse_us_date
from blotter.operators.columns import conform_columns, row_digest
from blotter.schemas import FEED_COLUMNS


def _feed(feed: DataFrame) -> DataFrame:
    """The feed with its 28 report columns under the feed's lower-case names."""
    return conform_columns(feed, FEED_COLUMNS)


def blank_value_profile(feed: DataFrame) -> DataFrame:
    """For each report column, how many cells are NULL, '', 'nan' and 'None'.

    Each row is unpivoted into one (column, kind) pair per report column inside
    the scan's stage, and counted per column with map-side partial
    aggregation: 28 small groups per task, whatever the feed's size.
    """
    df = _feed(feed)

    def kind(c: str) -> Column:
        col = F.col(c)
        return (F.when(col.isNull(), F.lit(1)).when(col == F.lit(""), F.lit(2))
                .when(col == F.lit("nan"), F.lit(3)).when(col == F.lit("None"), F.lit(4))
                .otherwise(F.lit(0)))

    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), kind(c).alias("kind")) for c in FEED_COLUMNS])))
    counts = cells.groupBy("column_name").agg(
        *[F.count(F.when(F.col("kind") == F.lit(k), 1)).alias(name)
          for k, name in ((1, "nulls"), (2, "empty"), (3, "nan_text"), (4, "none_text"))])
    return counts


def unparseable_dates(feed: DataFrame) -> DataFrame:
    """Feed rows whose report date cannot be read, with the reason.

    'missing' for NULL, '', 'nan' or 'None'; 'format' for any other text that
    is not an exact ``MM/dd/yyyy hh:mm:ss AM|PM`` calendar date.
    """
    df = _feed(feed)
    text = F.col("date_rptd")
    reason = F.when(text.isNull() | text.isin("", "nan", "None"), F.lit("missing")).otherwise(F.lit("format"))
    return (df.where(parse_us_date(text).isNull())
            .select(F.col("dr_no").alias("DR_NO"), text.alias("date_text"), "export_id", reason.alias("reason")))


def export_archive_names(feed: DataFrame, prefix: str = "historical_data/") -> DataFrame:
    """Per export: the archive name from its smallest and largest date key, and its rows."""
    df = _feed(feed)
    key = date_key_from_text(F.col("date_rptd"))
    return (df.groupBy("export_id")
            .agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("rows"))
            .select("export_id", F.concat(F.lit(prefix), "lo", F.lit("_"), "hi").alias("archive_name"), "rows"))


def export_delivery_summary(feed: DataFrame) -> DataFrame:
    """Per export: landing time, rows, distinct reports and the report-date range."""
    df = _feed(feed)
    reported = parse_us_date(F.col("date_rptd"))
    return df.groupBy("export_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("dr_no").alias("distinct_reports"),
        F.min(reported).alias("first_reported"),
        F.max(reported).alias("last_reported"),
        F.count(F.when(reported.isNull(), 1)).alias("undated"))


def feed_code_conflicts(feed: DataFrame) -> DataFrame:
    """Crime codes delivered with more than one description (as sent, NULL a value)."""
    df = _feed(feed)
    pairs = (df.select(cast_int_lenient(F.col("crm_cd")).alias("code"), F.col("crm_cd_desc").alias("desc"))
             .where(F.col("code").isNotNull())
             .groupBy("code", "desc").agg(F.count(F.lit(1)).alias("rows")))
    per_code = Window.partitionBy("code")
    return pairs.withColumn("descs", F.count(F.lit(1)).over(per_code)).where(F.col("descs") >= 2).drop("descs")


def mocode_frequency(feed: DataFrame) -> DataFrame:
    """How many feed rows carry each method-of-operation code.

    Codes are split at runs of white space; a code repeated in a row counts
    once, and the whole texts 'nan' and 'None' carry none.
    """
    df = _feed(feed)
    text = F.col("mocodes")
    codes = F.array_distinct(F.filter(F.split(text, r"\s+"), lambda s: s != F.lit("")))
    usable = text.isNotNull() & ~text.isin("nan", "None")
    return (df.where(usable).select(F.explode(codes).alias("mocode"))
            .groupBy("mocode").agg(F.count(F.lit(1)).alias("rows")))


def amended_reports(feed: DataFrame) -> DataFrame:
    """Report numbers delivered in two or more versions (distinct report rows).

    Rows are compared by their digests, so only those are shuffled. Distinct digests and
    exports are counted after each task has reduced its own, which keeps a hot report number
    small.
    """
    return (_feed(feed).groupBy(F.col("dr_no").alias("DR_NO")).agg(
                F.count_distinct(row_digest(*FEED_COLUMNS)).alias("versions"),
                F.count_distinct("export_id").alias("exports"),
                F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
            .where(F.col("versions") >= 2))


def replayed_exports(feed: DataFrame) -> DataFrame:
    """Exports delivered again with exactly the same multiset of report rows.

    The digests of an export's rows are summed in four parts; exports with equal counts and
    sums hold the same rows, in one pass over the feed and whatever the rows' order.
    ``same_as`` is the earliest export of each group.
    """
    digest = row_digest(*FEED_COLUMNS)
    parts = [F.conv(F.substring(digest, 1 + 15 * k, 15), 16, 10).cast("decimal(38,0)") for k in range(4)]
    exports = _feed(feed).groupBy("export_id").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
        *(F.sum(part).alias(f"sum{k}") for k, part in enumerate(parts)))
    alike = Window.partitionBy("rows", *(f"sum{k}" for k in range(4))).orderBy("landed_at", "export_id")
    return (exports.withColumn("same_as", F.first("export_id").over(alike))
            .where("export_id != same_as").select("export_id", "same_as", "rows"))


def case_status_history(feed: DataFrame) -> DataFrame:
    """Which case status each report had from when to when, as the exports delivered it.

    Exports that repeat an earlier one are left out. A report has one status per delivery
    time (the greatest text, if its rows differ there; NULL counts as ''), and each unbroken
    run of one status is a period. Periods neither overlap nor leave gaps, and the last one
    has no end. Rows are reduced to one per report and delivery time before they are ordered.
    """
    replays = replayed_exports(feed).select("export_id")
    delivered = (_feed(feed).join(replays, "export_id", "left_anti")
                 .groupBy(F.col("dr_no").alias("DR_NO"), "landed_at")
                 .agg(F.max(F.coalesce("status", F.lit(""))).alias("status")))
    order = Window.partitionBy("DR_NO").orderBy("landed_at")
    changes = delivered.withColumn("before", F.lag("status").over(order)).where("before is null or before != status")
    return changes.select("DR_NO", "status", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(order).alias("valid_to"))
