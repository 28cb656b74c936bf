"""Column expressions on small hand-built rows with literal expected values.

Every name, place, date and id in these rows is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podiumkit import functions as X


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def apply(spark, fn, values, type_name="string"):
    df = one_column(spark, values, type_name)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_name_replaces_bullets_and_hyphens(spark):
    assert apply(spark, X.clean_name, ["Ana-Lu•Reis", "Solo", None]) == ["Ana Lu Reis", "Solo", None]
    assert apply(spark, lambda c: X.clean_name(c, "-"), ["Nyel-Ashmi Skskvik"]) == ["Nyel Ashmi Skskvik"]


def test_measurements(spark):
    values = ["180 cm", "183 cm / 67 kg", "/ 65 cm", "68 kg /", "172cm/60kg", "unknown", "", None, "170 cm (estimated)"]
    assert apply(spark, X.height_cm, values) == [180, 183, 65, None, 172, None, None, None, 170]
    assert apply(spark, X.weight_kg, values) == [None, 67, None, 68, 60, None, None, None, None]


def test_measurement_out_of_int_range_is_null(spark):
    assert apply(spark, X.height_cm, ["99999999999 cm"]) == [None]


def test_life_dates_and_years(spark):
    values = [
        "3 May 2001",
        "31 February 1990",
        "1900 or 1901",
        "12 Dec 1886 in Bordeaux, Gironde (FRA)",
        "12 December 1886 in Bordeaux, Gironde (FRA)",
        "circa 1900",
        "12 December 1886",
        None,
    ]
    assert apply(spark, X.life_date, values) == [
        dt.date(2001, 5, 3),
        None,
        None,
        None,
        dt.date(1886, 12, 12),
        None,
        None,
        None,
    ]
    assert apply(spark, X.first_year, values) == [2001, 1990, 1900, 1886, 1886, 1900, 1886, None]


def test_birth_location_split(spark):
    rows = [
        ("1876 in Natal, KwaZulu-Natal (RSA)", ("Natal", None, "RSA")),
        ("12 December 1886 in Bordeaux, Gironde (FRA)", ("Bordeaux", "Gironde", "FRA")),
        ("in Niort, Deux-Sèvres (FRA)", ("Niort", None, "FRA")),
        ("1 May 1950 in Zürich, Zürich (SUI)", ("Zürich", "Zürich", "SUI")),
        ("1 May 1950 in Saint-Denis, Paris (FRA)", (None, "Paris", "FRA")),
        ("1 May 1950 in Kaanash,  Ishal (ATN)", ("Kaanash", " Ishal", "ATN")),
        ("1 May 1950", (None, None, None)),
        (None, (None, None, None)),
    ]
    df = one_column(spark, [r[0] for r in rows])
    place = X.split_location(X.birth_location("v"))
    got = [tuple(r) for r in df.select(place["city"], place["region"], place["country"]).collect()]
    assert got == [r[1] for r in rows]


def test_strict_location_loses_all_fields_on_a_hyphen(spark):
    df = one_column(spark, ["in Saint-Denis, Paris (FRA)", "in Bordeaux, Gironde (FRA)"])
    place = X.split_location(X.birth_location("v"), strict=True)
    got = [tuple(r) for r in df.select(place["city"], place["region"], place["country"]).collect()]
    assert got == [("Denis", "Paris", "FRA"), ("Bordeaux", "Gironde", "FRA")]


def test_athlete_id_validity(spark):
    values = ["7", " 7", "7 ", "+7", "-7", "id-7", "#7", "7.0", "7x", "", None, "\t7", "99999999999999999999"]
    assert apply(spark, X.athlete_id, values) == [7, 7, 7, 7, -7, None, None, None, None, None, None, None, None]


def test_position(spark):
    values = ["=5", "12", "DNF", "DNS", "3 r1/2", "7.0", "7.5", None, " =3 ", "AC", "1=2", "= 4"]
    assert apply(spark, X.position, values) == [5, 12, None, None, None, None, None, None, 3, None, None, 4]


def test_games_year_and_season(spark):
    values = [
        "2022 Winter Games",
        "1906 Interim Games",
        "2020-21 Summer Games",
        "2012 summer games",
        "1900 Games",
        None,
    ]
    assert apply(spark, X.games_year, values) == [2022, 1906, 2020, 2012, 1900, None]
    assert apply(spark, X.season, values) == ["Winter", None, "Summer", None, None, None]
    assert apply(spark, lambda c: X.season(c, strict=True), values) == ["Winter", None, None, None, None, None]


def test_gender_and_event_name(spark):
    values = [
        "Sabre, Team, Women (Open)",
        "Relay, Mixed",
        "Marathon",
        "100 metres, men",
        "Doubles, Men",
        "Sprint, Menx",
        None,
    ]
    assert apply(spark, X.gender, values) == ["Women", None, None, None, "Men", None, None]
    assert apply(spark, X.event_name, values) == ["Sabre, Team", "Relay", None, "100 metres", "Doubles", "Sprint", None]


def test_discipline_keeps_trailing_space(spark):
    values = ["Diving (Aquatics)", "A (b) c (d)", "", "Fencing", "Art Competitions (Painting (Drawings))", None]
    assert apply(spark, X.discipline, values) == ["Diving ", "A ", None, "Fencing", "Art Competitions ", None]
    assert apply(spark, lambda c: X.discipline(c, trim=True), ["Diving (Aquatics)"]) == ["Diving"]


def test_medal_points_and_flag(spark):
    values = [" GOLD ", "\tSilver", "bronze\t", None, "Tin", "", "Honourable mention"]
    medals = apply(spark, X.normalize_medal, values)
    assert medals == ["gold", "silver", "bronze", None, "tin", None, "honourable mention"]
    df = spark.createDataFrame([(m,) for m in medals], "m string")
    points = df.select(X.medal_points("m").alias("p"))
    got = [tuple(r) for r in points.select("p", X.performance_result("p")).collect()]
    assert got == [
        (3, "Medalist"),
        (2, "Medalist"),
        (1, "Medalist"),
        (0, "non-Medalist"),
        (0, "non-Medalist"),
        (0, "non-Medalist"),
        (0, "non-Medalist"),
    ]


def test_age_groups_including_outer_bins(spark):
    ages = [-1, 12, 13, 19, 20, 79, 80, 95, None]
    assert apply(spark, X.age_group, ages, "int") == [
        "11-12",
        "11-12",
        "13-19",
        "13-19",
        "20-29",
        "70-79",
        "80+",
        "80+",
        "Unknown",
    ]


def test_bmi_squares_height_and_rounds_half_up(spark):
    df = spark.createDataFrame([(81, 180), (70, 0), (None, 170), (60, None), (1, 200)], "w int, h int")
    got = [r[0] for r in df.select(X.bmi("w", "h")).collect()]
    # 1 / 4 = 0.25 exactly; 81 / 3.24 = 25.0
    assert got == [25.0, None, None, None, 0.25]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [(1, 32, 3.13), (0, 0, None), (1, 4, 25.0), (1, 3, 33.33), (2, 3, 66.67), (1, 200, 0.5), (1, 8, 12.5)],
)
def test_percentage(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p bigint, w bigint")
    assert df.select(X.percentage("p", "w")).first()[0] == expected


def test_exact_rounding_of_half_cents(spark):
    # 1.005 as a double is slightly below 1.005; the exact ratio rounds up.
    df = spark.createDataFrame([(201, 200), (-201, 200), (1005, 1000), (-3, 8)], "n bigint, d bigint")
    got = [r[0] for r in df.select(X.rounded_ratio("n", "d")).collect()]
    assert got == [1.01, -1.01, 1.01, -0.38]


def test_line_breaks_do_not_end_the_text_early(spark):
    # Made-up texts with line breaks and other line separators inside.
    assert apply(spark, X.event_name, ["Two\nLines, Men", "A B, x, Women"]) == ["Two\nLines", "A B, x"]
    assert apply(spark, X.birth_location, ["1900 in Port\rAsh, Vale (ABC)"]) == ["Port\rAsh, Vale (ABC)"]
    assert apply(spark, X.discipline, ["Diving (Aqua\ntics)", "Relay (x)\n(y)"]) == ["Diving ", "Relay "]
    assert apply(spark, X.athlete_id, ["7\n", "\n7", "7\r"]) == [None, None, None]
