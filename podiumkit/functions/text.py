"""Column expressions that turn raw text into typed values.

Every function maps ``Column -> Column`` with built-in Spark expressions only,
so a whole table is parsed inside whole-stage code generation.  A NULL input,
a failed match or a number out of range gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podiumkit.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract(c: Column | str, pattern: str, group: int = 1) -> Column:
    """The group of the first match of ``pattern``; NULL when nothing matches."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    """Turns the empty string into NULL; white space is left alone."""
    return F.nullif(_col(c), F.lit(""))


def integer_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer value of text that is an optional sign and ASCII digits.

    Leading and trailing spaces are removed first; anything else, such as
    ``id-7``, ``7.0`` or a number out of range, gives NULL.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(P.INTEGER_TEXT), trimmed.try_cast(type_name))


def athlete_id(c: Column | str) -> Column:
    """The 64-bit athlete id held by raw id text, or NULL if it is malformed."""
    return integer_text(c, "bigint")


def clean_name(c: Column | str, separators: str = "•-") -> Column:
    """Replaces each separator character with one space."""
    return F.translate(_col(c), separators, " " * len(separators))


def height_cm(c: Column | str) -> Column:
    """Integer height: the digits before the first ``cm``."""
    return extract(c, P.HEIGHT_CM).try_cast("int")


def weight_kg(c: Column | str) -> Column:
    """Integer weight: the digits before the first ``kg``."""
    return extract(c, P.WEIGHT_KG).try_cast("int")


def date_text(c: Column | str) -> Column:
    """The first ``day word year`` substring, as text."""
    return extract(c, P.LIFE_DATE)


def life_date(c: Column | str) -> Column:
    """The first ``day month year`` of a birth or death text as a date.

    The month must be a full English month name and the date must exist, so
    ``3 Dec 2001`` and ``31 February 1990`` give NULL.
    """
    return F.try_to_date(date_text(c), P.LIFE_DATE_FORMAT)


def first_year(c: Column | str) -> Column:
    """The first four digits in a row, as an integer year."""
    return extract(c, P.FIRST_YEAR).try_cast("int")


def birth_location(c: Column | str) -> Column:
    """Everything after the first ``in `` of a birth text."""
    return extract(c, P.BIRTH_LOCATION)


def split_location(location: Column | str, strict: bool = False) -> Column:
    """Splits ``City, Region (CODE)`` into a struct of city, region and country.

    By default each field is matched on its own, so a hyphenated city loses
    only the city.  ``strict=True`` matches the three as one unit instead.
    """
    loc = _col(location)
    if strict:
        return F.struct(
            extract(loc, P.LOCATION_STRICT, 1).alias("city"),
            extract(loc, P.LOCATION_STRICT, 2).alias("region"),
            extract(loc, P.LOCATION_STRICT, 3).alias("country"),
        )
    return F.struct(
        extract(loc, P.CITY).alias("city"),
        extract(loc, P.REGION).alias("region"),
        extract(loc, P.COUNTRY).alias("country"),
    )


def position(c: Column | str) -> Column:
    """Finishing position: ``=`` tie markers count as spaces; ``DNF``, ``7.0``, ``1=2`` and the like give NULL."""
    return integer_text(F.translate(_col(c), "=", " "), "int")


def games_year(c: Column | str) -> Column:
    """Year of a Games label; the start year of a span such as ``2020-21``."""
    return first_year(c)


def season(c: Column | str, strict: bool = False) -> Column:
    """Season word of a Games label.

    By default the first whole word Summer, Winter, Fall or Spring anywhere;
    ``strict=True`` only accepts such a word right after the year.
    """
    if strict:
        word = extract(c, P.SEASON_STRICT)
        return F.when(word.isin(*P.SEASONS), word)
    return extract(c, P.SEASON)


def gender(c: Column | str) -> Column:
    """The first whole word ``Men`` or ``Women`` of an event name."""
    return extract(c, P.GENDER)


def discipline(c: Column | str, trim: bool = False) -> Column:
    """Discipline with its parenthesised qualifier replaced by one space.

    The replacement leaves a trailing space, which is kept unless ``trim``;
    an empty result is NULL.
    """
    out = F.regexp_replace(_col(c), P.DISCIPLINE_QUALIFIER, " ")
    if trim:
        out = F.trim(out)
    return empty_to_null(out)


def event_name(c: Column | str) -> Column:
    """Event text before the last ``, ``; NULL if there is none."""
    return extract(c, P.EVENT_NAME)


def normalize_medal(c: Column | str) -> Column:
    """Medal text with surrounding white space removed, lower-cased; empty is NULL."""
    return empty_to_null(F.lower(F.btrim(_col(c), F.lit(P.OUTER_SPACE))))


def medal_points(medal: Column | str) -> Column:
    """Points of a normalised medal; unknown text and NULL score 0."""
    m = _col(medal)
    expr = None
    for name, pts in P.MEDAL_POINTS.items():
        expr = F.when(m == name, F.lit(pts)) if expr is None else expr.when(m == name, F.lit(pts))
    return expr.otherwise(F.lit(0)).cast("bigint")


def performance_result(points: Column | str) -> Column:
    """``Medalist`` when points are positive, otherwise ``non-Medalist``."""
    return F.when(_col(points) > 0, F.lit(P.MEDALIST)).otherwise(F.lit(P.NON_MEDALIST))
