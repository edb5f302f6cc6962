"""Projections that check, rename and retype whole sets of columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.schemas import sanitize_name


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that a job needs by name."""


def _lookup(df: DataFrame) -> dict[str, str]:
    """Map each sanitized, lower-cased name to the frame's own column name."""
    found: dict[str, str] = {}
    for name in df.columns:
        key = sanitize_name(name).lower()
        if key in found:
            raise ValueError(f"columns {found[key]!r} and {name!r} clash after sanitizing")
        found[key] = name
    return found


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail, naming them, if any of ``columns`` is absent (names match loosely)."""
    have = _lookup(df)
    missing = [c for c in columns if sanitize_name(c).lower() not in have]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {missing}")


def conform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename the columns that match ``columns`` (after sanitizing, ignoring case)
    to exactly those names; other columns pass through unchanged.

    A missing column is an error, so an export with a dropped or misspelt header
    fails before anything is written.
    """
    require_columns(df, columns)
    wanted = {sanitize_name(c).lower(): c for c in columns}
    return df.selectExpr(*[f"`{name}` AS `{wanted.get(sanitize_name(name).lower(), name)}`" for name in df.columns])


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Write each character outside ``[A-Za-z0-9_]`` in column names as ``_``.

    ``Date Rptd`` becomes ``Date_Rptd``; two names that collide are an error.
    """
    names = [sanitize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after sanitizing: {names}")
    return df.toDF(*names)


def stringify_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Force ``columns`` to text, a NULL cell becoming ``''``, as a sheet export
    delivers every cell. A missing column is an error; others pass through."""
    require_columns(df, columns)
    chosen = {sanitize_name(c).lower() for c in columns}
    return df.selectExpr(*[f"coalesce(cast(`{name}` AS string), '') AS `{name}`" if sanitize_name(name).lower() in chosen else f"`{name}`"
                           for name in df.columns])


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the keys of ``mapping`` in its order, renamed to its values."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's columns as JSON, where a NULL cell leaves its column's
    name out, so cells can't trade places unseen."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` by name and in that order; a missing one is an error."""
    require_columns(df, columns)
    return df.select(*[F.col(f"`{c}`") for c in columns])
