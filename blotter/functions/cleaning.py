"""Column expressions that clean incident text into typed values.

Every function maps ``Column -> Column`` with built-in Spark expressions only,
so the whole normalization stays inside one whole-stage-codegen projection and
works the same whether ANSI mode is on or off: bad input gives NULL and never
raises.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report dates are delivered as 12-hour US date-times.
US_DATETIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"
# The text must have exactly this shape before it is handed to the parser, so
# unpadded months or days, missing times and ISO dates give NULL.
US_DATETIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"
# Whole number with an optional fraction, surrounded by optional white space.
LENIENT_INT_SHAPE = r"^\s*([+-]?[0-9]+)([.][0-9]*)?\s*$"
# Time of day as HH:MM with a valid hour and minute.
HH_MM_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c: Column | str) -> Column:
    """Date part of ``MM/dd/yyyy hh:mm:ss AM|PM`` text; NULL for anything else.

    Impossible calendar dates (``02/30/2024``) also give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(US_DATETIME_SHAPE), F.try_to_date(c, US_DATETIME_PATTERN))


def pad_military_time(c: Column | str) -> Column:
    """Add one leading zero to text shorter than four characters.

    Only one zero is added, so ``30`` becomes ``030``; see ``format_hh_mm``.
    """
    c = _col(c)
    return F.when(F.length(c) < 4, F.concat(F.lit("0"), c)).otherwise(c)


def format_hh_mm(c: Column | str) -> Column:
    """Characters 1-2, a colon, then characters 3-6."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 2), F.lit(":"), F.substring(c, 3, 4))


def occurrence_time(c: Column | str, full_pad: bool = False) -> Column:
    """Turn military time text into ``HH:MM`` text.

    By default the loader's historical behaviour is kept: one zero of padding,
    so ``845`` gives ``08:45`` but ``30`` gives ``03:0`` and ``''`` gives ``0:``.
    With ``full_pad`` one to four digits are left-padded to four (``30`` gives
    ``00:30``) and any other text gives NULL.
    """
    c = _col(c)
    if full_pad:
        return F.when(c.rlike(r"^[0-9]{1,4}$"), format_hh_mm(F.lpad(c, 4, "0")))
    return format_hh_mm(pad_military_time(c))


def date_key_from_text(c: Column | str) -> Column:
    """Rearrange ``MM/dd/yyyy...`` text into ``yyyyMMdd`` by position, unchecked.

    NULL gives the empty string, like a blank cell.
    """
    c = F.coalesce(_col(c), F.lit(""))
    return F.concat(F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2))


def cast_int_lenient(c: Column | str) -> Column:
    """Text to a 32-bit integer: the whole part of ``[+-]digits[.digits]``.

    White space around the number is ignored; anything else (``1e2``, ``nan``,
    ``''``) and values outside 32 bits give NULL.
    """
    whole = F.regexp_extract(_col(c).cast("string"), LENIENT_INT_SHAPE, 1)
    # Text that does not match extracts as ''; skipping the cast for it avoids
    # the cost of a failed conversion on every blank cell.
    return F.when(whole != F.lit(""), whole.try_cast("int"))


def cast_float_lenient(c: Column | str) -> Column:
    """Text to a 32-bit float; ``nan`` is NaN, ``1e2`` is 100, junk is NULL.

    Blank text is NULL without attempting the conversion.
    """
    text = _col(c).cast("string")
    return F.when(F.trim(text) != F.lit(""), text.try_cast("float"))


def zero_to_null(c: Column | str, sentinel: int = 0) -> Column:
    """NULL where the value equals the sentinel (an unknown age is recorded 0)."""
    return F.nullif(_col(c), F.lit(sentinel))


# Victim sex codes and their curated labels; any other text becomes OTHER_SEX.
SEX_LABELS: Mapping[str, str] = {"M": "Male", "F": "Female"}
OTHER_SEX = "Other"


def recode_category(c: Column | str, mapping: Mapping[str, str] = SEX_LABELS,
                    other: str = OTHER_SEX) -> Column:
    """Exact, case-sensitive recode; other text gives ``other``, NULL stays NULL."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    if out is None:
        return F.when(c.isNotNull(), F.lit(other))
    return out.when(c.isNotNull(), F.lit(other))


def blank_to_empty(c: Column | str) -> Column:
    """NULL cell to the empty string, as a sheet export delivers a blank cell."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def normalized_location(c: Column | str) -> Column:
    """Address with outer white space removed, inner runs made one space, upper-cased.

    Empty results give NULL, so callers can drop them with one null test.
    """
    squeezed = F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(squeezed != F.lit(""), squeezed)


def age_band(c: Column | str, width: int = 10) -> Column:
    """``width * floor(age / width)`` for ages 0 and up; NULL for NULL or negative."""
    c = _col(c)
    return F.when(c >= 0, (F.floor(c / F.lit(width)) * F.lit(width)).cast("int"))


def hour_of_time(c: Column | str) -> Column:
    """Hour of well-formed ``HH:MM`` text (00-23, minutes 00-59); NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(HH_MM_SHAPE), F.substring(c, 1, 2).cast("int"))


def is_missing_text(c: Column | str) -> Column:
    """True for NULL, ``''``, ``'nan'`` and ``'None'`` cells."""
    c = _col(c)
    return c.isNull() | c.isin("", "nan", "None")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def usable_position(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are present, not NaN and not both zero."""
    lat, lon = _col(lat), _col(lon)
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & ~((lat == F.lit(0.0)) & (lon == F.lit(0.0))))


def valid_position(lat: Column | str, lon: Column | str) -> Column:
    """Whether a coordinate pair is a place on earth other than the unknown (0, 0)."""
    lat, lon = _col(lat), _col(lon)
    return lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
