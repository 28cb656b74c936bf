"""Projections, renames and type coercion of whole tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumkit import schemas
from podiumkit.functions.text import integer_text


def select_athletes(bios: DataFrame) -> DataFrame:
    """The eight biography columns that the cleaning uses, values unchanged."""
    return bios.select(*schemas.ATHLETE_COLUMNS)


def select_results(results: DataFrame) -> DataFrame:
    """The eight raw result columns, values unchanged."""
    return results.select(*schemas.RESULT_COLUMNS)


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keeps the listed columns, in that order."""
    return df.select(*names)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drops the listed columns; names that are absent are ignored."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns in one projection; names not in ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts columns to the given types; text that is not a whole number becomes NULL.

    Integer targets accept only integer text (``7.0`` and ``7.5`` give NULL);
    other targets use ``try_cast``.
    """
    integral = {"tinyint", "smallint", "int", "bigint"}
    exprs = []
    for name in df.columns:
        target = types.get(name)
        if target is None:
            exprs.append(F.col(name))
        elif target in integral and dict(df.dtypes)[name] == "string":
            exprs.append(integer_text(F.col(name), target).alias(name))
        else:
            exprs.append(F.col(name).try_cast(target).alias(name))
    return df.select(*exprs)


def with_original_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Renames snake-case columns back to their original spreadsheet headers."""
    return rename_columns(df, {snake: original for original, snake in headers.items()})


def to_snake_case(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Renames original spreadsheet headers to snake-case column names."""
    return rename_columns(df, dict(headers))
