"""Free-text release dates.

The leftmost match of four forms is taken; at one position the earlier form wins:

1. full English month name, one white space, a day of one or two digits, ``,``,
   one white space, a four-digit year (``March 4, 1999``);
2. four digits, any one character, two digits, any one character, two digits,
   read as year, month and day (``1999-03-04``, ``1999/03/04``);
3. full English month name, one white space, a four-digit year (``March 1999``);
4. any four digits, read as a year (``1984``).

A missing day is 1 and a missing month January. A match that names an
impossible date (February 31, month 13) gives null rather than failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.text import ANY, WS

# English month names, January first; month names are matched case-sensitively.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
_MONTH = "(?:" + "|".join(MONTHS) + ")"

MONTH_DAY_YEAR = _MONTH + WS + r"[0-9]{1,2}," + WS + r"[0-9]{4}"
NUMERIC_YMD = r"[0-9]{4}" + ANY + r"[0-9]{2}" + ANY + r"[0-9]{2}"
MONTH_YEAR = _MONTH + WS + r"[0-9]{4}"
YEAR = r"[0-9]{4}"

# The forms in precedence order, with the names used in coverage reports.
DATE_FORMS = [
    ("month_day_year", MONTH_DAY_YEAR),
    ("numeric_ymd", NUMERIC_YMD),
    ("month_year", MONTH_YEAR),
    ("year", YEAR),
]


def extract_date_text(text: Column) -> Column:
    """The leftmost date in any of the four forms, as matched text."""
    return F.regexp_substr(text, F.lit("(?:" + "|".join(p for _, p in DATE_FORMS) + ")"))


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name).cast("int")


def _ymd(year: Column, month: Column, day: Column) -> Column:
    y, m, d = year.try_cast("int"), month.try_cast("int"), day.try_cast("int")
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when((y >= 1) & (m >= 1) & (d >= 1), F.try_to_date(text, "yyyy-MM-dd"))


def date_value(found: Column) -> Column:
    """Convert matched date text to a date; impossible dates give null."""
    month_name = F.regexp_extract(found, "^(" + _MONTH[3:-1] + ")", 1)
    digits = F.regexp_extract_all(found, F.lit("([0-9]+)"), 1)
    first, second = F.get(digits, 0), F.get(digits, 1)
    return (
        F.when(found.rlike("^" + MONTH_DAY_YEAR + "$"),
               _ymd(second, _month_number(month_name).cast("string"), first))
        .when(found.rlike("^" + NUMERIC_YMD + "$"),
              _ymd(F.substring(found, 1, 4), F.substring(found, 6, 2), F.substring(found, 9, 2)))
        .when(found.rlike("^" + MONTH_YEAR + "$"),
              _ymd(first, _month_number(month_name).cast("string"), F.lit("1")))
        .when(found.rlike("^" + YEAR + "$"), _ymd(found, F.lit("1"), F.lit("1")))
    )


def parse_date_text(text: Column) -> Column:
    """Free text to a calendar date (see the module docstring)."""
    return date_value(extract_date_text(text))


def matches_any_date_form(text: Column) -> Column:
    """Whether any of the four forms matches anywhere in the text."""
    return text.rlike("(?:" + "|".join(p for _, p in DATE_FORMS) + ")")
