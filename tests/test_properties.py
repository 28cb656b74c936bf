"""Column expressions against plain-Python statements of the same rules, on generated values.

The values are generated for the tests and stand for no real athlete or result.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podiumkit import functions as X
from podiumkit.functions import patterns as P

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_up(n: int, d: int, digits: int = 2):
    if d == 0:
        return None
    return float((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def integer_value(text, bits=64):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


OUTER = set(P.OUTER_SPACE)


def stripped_medal(text):
    if text is None:
        return None
    start, end = 0, len(text)
    while start < end and text[start] in OUTER:
        start += 1
    while end > start and text[end - 1] in OUTER:
        end -= 1
    out = text[start:end].lower()
    return out or None


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**6)), min_size=1, max_size=50))
def test_rounded_ratio_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(X.rounded_ratio("n", "d")).collect()]
    assert got == [half_up(n, d) for n, d in pairs]


@SETTINGS
@given(st.lists(st.integers(0, 400).flatmap(lambda h: st.tuples(st.just(h), st.integers(0, 400))), max_size=50))
def test_bmi_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs or [(0, 0)], "h int, w int")
    got = [r[0] for r in df.select(X.bmi("w", "h")).collect()]
    want = [half_up(w * 10_000, h * h) for h, w in (pairs or [(0, 0)])]
    assert got == want


id_text = st.one_of(
    st.none(),
    st.integers(-(2**70), 2**70).map(str),
    st.builds(lambda s, n, e: s + str(n) + e, st.sampled_from(["", " ", "  ", "+", "-", "\t", "id-", "#"]),
              st.integers(0, 10**12), st.sampled_from(["", " ", ".0", "x", "\n"])),
    st.text(max_size=6),
)


@SETTINGS
@given(st.lists(id_text, min_size=1, max_size=60))
def test_athlete_id_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(X.athlete_id("t")).collect()]
    assert got == [integer_value(t) for t in texts]


medal_text = st.builds(
    lambda a, m, b: a + m + b,
    st.text(alphabet=" \t\n\xa0 　\x1c", max_size=3),
    st.sampled_from(["Gold", "SILVER", "bronze", "", "Honourable mention", "tin", "Öl"]),
    st.text(alphabet=" \t\n\xa0 　\x1c", max_size=3),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), medal_text), min_size=1, max_size=40))
def test_medal_normalisation_matches_strip_and_lower(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(X.normalize_medal("t")).collect()]
    assert got == [stripped_medal(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-50, 130)), min_size=1, max_size=40))
def test_age_group_matches_the_bins(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    got = [r[0] for r in df.select(X.age_group("a")).collect()]

    def label(a):
        if a is None:
            return "Unknown"
        if a < 13:
            return "11-12"
        if a >= 80:
            return "80+"
        if a < 20:
            return "13-19"
        return f"{a // 10 * 10}-{a // 10 * 10 + 9}"

    assert got == [label(a) for a in ages]


def test_percentage_of_counts(spark):
    df = spark.createDataFrame([(i, j) for i in range(0, 12) for j in range(0, 12)], "p bigint, w bigint")
    got = [(r.p, r.w, r.v) for r in df.select("p", "w", X.percentage("p", "w").alias("v")).collect()]
    assert all(v == half_up(100 * p, w) for p, w, v in got)
    assert df.select(F.count(F.lit(1))).first()[0] == 144


TRICKY = st.text(alphabet=list("ab ,()\t\nMenWomSuFlpgitr-2019é"), max_size=24)


def py_event_name(text):
    if text is None:
        return None
    m = re.search(r"(.*), ", text, flags=re.S)
    return m.group(1) or None if m else None


def py_discipline(text):
    if text is None:
        return None
    out = re.sub(r"[ \t\n\x0b\f\r]\(.*\)", " ", text, flags=re.S)
    return out or None


def py_whole_word(text, words):
    if text is None:
        return None
    m = re.search(r"(?<![^\W])(" + "|".join(words) + r")(?![^\W])", text)
    return m.group(1) if m else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), TRICKY), min_size=1, max_size=40))
def test_event_discipline_gender_and_season_match_python_regexes(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        X.event_name("t"), X.discipline("t"), X.gender("t"), X.season("t")
    ).collect()
    assert [r[0] for r in rows] == [py_event_name(t) for t in texts]
    assert [r[1] for r in rows] == [py_discipline(t) for t in texts]
    assert [r[2] for r in rows] == [py_whole_word(t, ("Men", "Women")) for t in texts]
    assert [r[3] for r in rows] == [py_whole_word(t, ("Summer", "Winter", "Fall", "Spring")) for t in texts]


PLACES = st.text(alphabet=list("aZé -,()\t in1"), max_size=28)


def py_place(text):
    if text is None:
        return (None, None, None)
    loc = re.search(r"in (.*)", text, flags=re.S)
    if not loc or not loc.group(1):
        return (None, None, None)
    place = loc.group(1)
    word, space = r"[^\W]", r"[ \t\n\x0b\f\r]"
    city = re.search(rf"^((?:{word}|{space})+),", place)
    region = re.search(rf",{space}((?:{word}|{space})+){space}\(", place)
    country = re.search(rf"\(({word}+)\)", place)
    return tuple(m.group(1) if m else None for m in (city, region, country))


@SETTINGS
@given(st.lists(st.one_of(st.none(), PLACES), min_size=1, max_size=40))
def test_birthplace_split_matches_python_regexes(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    place = X.split_location(X.birth_location("t"))
    got = [tuple(r) for r in df.select(place["city"], place["region"], place["country"]).collect()]
    assert got == [py_place(t) for t in texts]
