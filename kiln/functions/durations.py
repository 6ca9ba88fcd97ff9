"""Free-text running times such as ``102 min.``, ``1h 35m`` or ``2 hrs``.

The leftmost match, case-sensitive, of two forms is taken:

* hours form: digits H, white space, ``h`` then optionally ``o``, ``u``, ``r``,
  ``s`` in that order, white space, optional digits M;
* minutes form: digits N, white space, ``m``.

White space may be empty. The result is N when the minutes form matched, else
H * 60 + M with a missing M as 0. Text with no match gives 0; null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.text import WS

HOURS_FORM = r"([0-9]+)" + WS + r"*ho?u?r?s?" + WS + r"*([0-9]*)"
MINUTES_FORM = r"([0-9]+)" + WS + r"*m"
DURATION_PATTERN = f"{HOURS_FORM}|{MINUTES_FORM}"

# The forms with the names used in coverage reports.
DURATION_FORMS = [("hours", HOURS_FORM), ("minutes", MINUTES_FORM)]


def _number(text: Column) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")).try_cast("double"), F.lit(0.0))


def parse_duration_minutes(text: Column) -> Column:
    """Free text to minutes as a double (see the module docstring)."""
    hours = F.regexp_extract(text, DURATION_PATTERN, 1)
    extra = F.regexp_extract(text, DURATION_PATTERN, 2)
    minutes = F.regexp_extract(text, DURATION_PATTERN, 3)
    from_minutes = minutes != ""
    value = F.when(from_minutes, _number(minutes)).otherwise(_number(hours) * 60 + _number(extra))
    return F.when(text.isNotNull(), value)


def matches_any_duration_form(text: Column) -> Column:
    """Whether either form matches anywhere in the text."""
    return text.rlike(DURATION_PATTERN)
