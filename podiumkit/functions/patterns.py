"""Text patterns and lookup values that define the accepted raw formats.

Java's ``\\w`` only knows ASCII letters, so every "word" class below spells
out Unicode letters, decimal digits and the underscore instead.  ``\\s`` keeps
Java's meaning (ASCII white space), which is what the formats call for.
"""

# A word character: any Unicode letter, decimal digit or '_'.
WORD = r"[\p{L}\p{Nd}_]"
# A word character or ASCII white space, for place names.
WORD_OR_SPACE = r"[\p{L}\p{Nd}_\s]"

# Height and weight inside free-text measurements such as "183 cm / 67 kg".
HEIGHT_CM = r"(\d+)\s*cm"
WEIGHT_KG = r"(\d+)\s*kg"

# "12 December 1886": a day, a word and a four-digit year.
LIFE_DATE = r"(\d+ " + WORD + r"+ \d{4})"
LIFE_DATE_FORMAT = "d MMMM yyyy"
# A birth text that starts with a full date.
BORN_FORMAT = r"^\d+ " + WORD + r"+ \d{4}"

# The first four digits in a row: a year.
FIRST_YEAR = r"(\d{4})"

# Everything after the first "in " of a birth text is the place; (?s) lets
# "." match line breaks too, so no character ends the text early.
BIRTH_LOCATION = r"(?s)in (.*)"
# "City, Region (CODE)", one field at a time.
CITY = r"^(" + WORD_OR_SPACE + r"+),"
REGION = r",\s(" + WORD_OR_SPACE + r"+)\s\("
COUNTRY = r"\((" + WORD + r"+)\)"
# The same three fields matched as one unit; a field that breaks the unit
# loses all three.
LOCATION_STRICT = (
    r"(" + WORD_OR_SPACE + r"+), (" + WORD_OR_SPACE + r"+) \((" + WORD + r"+)\)"
)


def whole_word(*alternatives: str) -> str:
    """A case-sensitive pattern capturing the first alternative that stands as a whole word."""
    return r"(?<!" + WORD + r")(" + "|".join(alternatives) + r")(?!" + WORD + r")"


# Season words of a Games label.
SEASONS = ("Summer", "Winter", "Fall", "Spring")
SEASON = whole_word(*SEASONS)
# The word right after the year, the stricter reading of the season.
SEASON_STRICT = r"\d{4} (" + WORD + r"+)"
# A Games label: a year followed by two words.
GAMES_FORMAT = r"\d{4} " + WORD + r"+ " + WORD + r"+"

# Gender words of an event name.
GENDERS = ("Men", "Women")
GENDER = whole_word(*GENDERS)

# A parenthesised qualifier after a discipline, up to the last ')'.
DISCIPLINE_QUALIFIER = r"(?s)\s\(.*\)"
# Event name: the text before the last ", ".
EVENT_NAME = r"(?s)(.*), "

# Integer text: an optional sign and ASCII digits, nothing else (\z, unlike $,
# does not match before a final line break).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# White space stripped around a medal: ASCII white space, the information
# separators, next line, and the Unicode space and line/paragraph separators.
OUTER_SPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Medal points: gold 3, silver 2, bronze 1; anything else scores 0.
MEDAL_POINTS = {"gold": 3, "silver": 2, "bronze": 1}
MEDALIST = "Medalist"
NON_MEDALIST = "non-Medalist"

# Age groups: lower edges 13, 20, ..., 80; an edge belongs to the group above it.
AGE_EDGES = (13, 20, 30, 40, 50, 60, 70, 80)
AGE_LABELS = ("11-12", "13-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+")
UNKNOWN_AGE = "Unknown"
# Ages at which an athlete may have competed.
PLAUSIBLE_AGES = (11, 73)
