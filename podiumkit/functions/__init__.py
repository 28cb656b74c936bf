"""Column expressions: text parsing and exact arithmetic, all built-in Spark functions."""

from podiumkit.functions.numeric import (
    age_bucket,
    age_group,
    bmi,
    cents,
    int_div,
    percentage,
    rounded_deviation,
    rounded_mean,
    rounded_ratio,
    years_between,
)
from podiumkit.functions.text import (
    athlete_id,
    birth_location,
    clean_name,
    date_text,
    discipline,
    empty_to_null,
    event_name,
    extract,
    first_year,
    games_year,
    gender,
    height_cm,
    integer_text,
    life_date,
    medal_points,
    normalize_medal,
    performance_result,
    position,
    season,
    split_location,
    weight_kg,
)

__all__ = [
    "age_bucket",
    "age_group",
    "athlete_id",
    "birth_location",
    "bmi",
    "cents",
    "clean_name",
    "date_text",
    "discipline",
    "empty_to_null",
    "event_name",
    "extract",
    "first_year",
    "games_year",
    "gender",
    "height_cm",
    "int_div",
    "integer_text",
    "life_date",
    "medal_points",
    "normalize_medal",
    "percentage",
    "performance_result",
    "position",
    "rounded_deviation",
    "rounded_mean",
    "rounded_ratio",
    "season",
    "split_location",
    "weight_kg",
    "years_between",
]
