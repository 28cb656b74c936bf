"""Declared schemas of the raw, cleaned and published tables.

Raw tables are read with these schemas, every text column a nullable string,
so no inference pass runs over the data and nothing is coerced on read.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _ddl(spec: str) -> T.StructType:
    """A nullable struct from ``"name type, name type"``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Biographies as scraped: sixteen text columns.
ATHLETE_BIOS = _strings(
    "athlete_id", "roles", "sex", "used_name", "full_name", "born", "died", "noc",
    "measurements", "affiliations", "nick_petnames", "titles", "other_names",
    "nationality", "original_name", "name_order",
)

# The eight biography columns that the cleaning uses.
ATHLETE_COLUMNS = ("roles", "sex", "used_name", "born", "died", "noc", "athlete_id", "measurements")
# The eight biography columns that the cleaning never reads.
ATHLETE_UNUSED = (
    "full_name", "affiliations", "nick_petnames", "titles", "other_names",
    "nationality", "original_name", "name_order",
)

# One entry of an athlete in an event at one Games.
EVENT_RESULTS = _strings("games", "event", "pos", "medal", "as_name", "athlete_id", "noc", "discipline")
RESULT_COLUMNS = tuple(EVENT_RESULTS.fieldNames())

# Live result messages: ids and times, then the eight result columns.
RESULT_FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    + list(EVENT_RESULTS.fields)
)

# Original spreadsheet headers of the raw tables and their snake-case names.
ATHLETE_HEADERS = {
    "Roles": "roles",
    "Sex": "sex",
    "Full name": "full_name",
    "Used name": "used_name",
    "Born": "born",
    "Died": "died",
    "NOC": "noc",
    "athlete_id": "athlete_id",
    "Measurements": "measurements",
    "Affiliations": "affiliations",
    "Nick/petnames": "nick_petnames",
    "Title(s)": "titles",
    "Other names": "other_names",
    "Nationality": "nationality",
    "Original name": "original_name",
    "Name order": "name_order",
}
RESULT_HEADERS = {
    "Games": "games",
    "Event": "event",
    "Pos": "pos",
    "Medal": "medal",
    "As": "as_name",
    "athlete_id": "athlete_id",
    "NOC": "noc",
    "Discipline": "discipline",
}

ATHLETES_CLEAN = _ddl(
    "athlete_id bigint, name string, sex string, noc string, height_cm int, weight_kg int, "
    "born_date date, death_date date, born_year int, death_year int, city string, "
    "region string, country string, lifespan_years int"
)

RESULTS_CLEAN = _ddl(
    "athlete_id bigint, name string, gender string, discipline string, event string, "
    "medal string, points bigint, performance_result string, position int, "
    "games_year int, season string"
)

# Athlete attributes that the master table takes from the biographies.
MASTER_ATHLETE_COLUMNS = ("height_cm", "weight_kg", "born_year", "death_year", "country")

MASTER = _ddl(
    "athlete_id bigint, name string, gender string, discipline string, event string, "
    "medal string, points bigint, performance_result string, position int, "
    "games_year int, season string, height_cm int, weight_kg int, born_year int, "
    "death_year int, country string, age int, age_group string, bmi double"
)

YEAR_TOTAL_POINTS = _ddl("games_year int, age_group string, total_points bigint")

PHYSICAL_STATS = _ddl(
    "games_year int, discipline string, performance_result string, height_mean double, "
    "height_std double, weight_mean double, weight_std double"
)
