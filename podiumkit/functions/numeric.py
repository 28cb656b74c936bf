"""Arithmetic column expressions: ages, age groups, BMI and exact rounding.

Rates, means and BMI are ratios of integers.  Rounding their double value
would turn 1.005 into 1.0 or 1.01 depending on the binary approximation, so
they are rounded exactly, half away from zero, with 64-bit integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podiumkit.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (``a div b``); NULL when ``b`` is 0."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def rounded_ratio(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` decimals.

    Both sides are integers and the denominator is non-negative; a zero or
    NULL denominator gives NULL.  The result is a double.
    """
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    scale = 10**digits
    magnitude = int_div(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return (signed / F.lit(scale)).cast("double")


def percentage(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """100 x part / whole, rounded half up; NULL when whole is 0."""
    return rounded_ratio(_col(part).cast("bigint") * F.lit(100), whole, digits)


def rounded_mean(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Mean from an integer sum and count, rounded half up; NULL for no values."""
    return rounded_ratio(total, count, digits)


def rounded_deviation(value: Column | str) -> Column:
    """Aggregate: sample standard deviation of integers, rounded half up to two decimals.

    NULL for fewer than two values.  With n values the variance is
    (n * sum of squares - square of the sum) / (n * (n - 1)), a ratio of whole
    numbers, so only whole numbers are summed.
    """
    x = _col(value).cast("bigint")
    # Squares are summed in two halves of 32 bits, so that neither sum leaves 64 bits.
    high, low = F.shiftright(x * x, 32), (x * x).bitwiseAND(F.lit(0xFFFFFFFF))
    squares = _wide(F.sum(high)) * F.lit(1 << 32) + _wide(F.sum(low))
    return deviation_of_sums(_wide(F.count(x)), _wide(F.sum(x)), squares)


def _wide(number: Column) -> Column:
    return number.cast("decimal(38,0)")


def deviation_of_sums(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation, rounded half up to two decimals, from 38-digit count, sum and sum of squares.

    The double square root only proposes the hundredths; comparing squares
    settles them exactly, whatever the order of the rows.
    """
    spread, pairs = n * squares - total * total, n * (n - F.lit(1))
    guess = F.floor(F.sqrt(spread.cast("double") / F.nullif(pairs.cast("double"), F.lit(0.0))) * 100 + 0.5)
    at_least = lambda half: _wide(half) * _wide(half) * pairs <= spread * F.lit(40_000)
    exact = guess + F.when(at_least(2 * guess + 1), 1).when(~at_least(2 * guess - 1) & (guess > 0), -1).otherwise(0)
    return exact.cast("double") / 100


def years_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole years, as an integer; NULL if either is NULL."""
    return (_col(end) - _col(start)).cast("int")


def age_bucket(age: Column | str, edges=P.AGE_EDGES) -> Column:
    """Index of the age bin; an edge belongs to the bin above it; NULL stays NULL."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges):
        expr = expr.when(a < edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def age_group(age: Column | str, edges=P.AGE_EDGES, labels=P.AGE_LABELS, default: str = P.UNKNOWN_AGE) -> Column:
    """Age-group label; any age below the first edge, even a negative one, gets the first label."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit(default))
    for edge, label in zip(edges, labels):
        expr = expr.when(a < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def bmi(weight_kg: Column | str, height_cm: Column | str, digits: int = 2) -> Column:
    """Body-mass index: kg over the square of the height in metres, rounded half up.

    NULL when either value is NULL or the height is 0.  Inputs are
    non-negative integers, so the 64-bit arithmetic cannot overflow.
    """
    w = _col(weight_kg).cast("bigint")
    h = _col(height_cm).cast("bigint")
    return rounded_ratio(w * F.lit(10_000), h * h, digits)


def cents(value: Column | str) -> Column:
    """A double with two decimals as an exact integer number of hundredths."""
    return F.round(_col(value) * F.lit(100)).cast("bigint")
