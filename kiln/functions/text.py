"""Text helpers shared by the parsers: white space, list cells and title ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII white space, the
# information separators 0x1C-0x1F, NEL, the no-break space and the Unicode
# space separators. Java's plain \s covers only the first group.
WS = r"[\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Any single character except a line feed, like "." in Python's re module
# (Java's "." also excludes \r, NEL and the Unicode line separators).
ANY = r"[^\n]"

# A title id: lowercase "tt" and seven or more ASCII digits, taken whole.
TITLE_ID = r"tt[0-9]{7,}"

# Value kinds recorded per key when a JSON record is parsed.
STRING, ARRAY, OBJECT, NUMBER, BOOLEAN, NULL = "string", "array", "object", "number", "boolean", "null"


def join_list_text(text: Column, kind: Column, others: bool = False) -> Column:
    """A text cell: a JSON string as itself, a list of strings joined by single spaces.

    Null and absent values give null, and so do other kinds of value unless ``others`` asks for their JSON text.
    """
    joined = F.array_join(F.from_json(text, "array<string>"), " ")
    found = F.when(kind == STRING, text).when(kind == ARRAY, joined)
    return found.when(kind != NULL, text) if others else found


def as_string_array(text: Column, kind: Column) -> Column:
    """A list cell: a JSON list as an array of its items in order, any other non-null value as a one-element array."""
    return (
        F.when(kind == ARRAY, F.from_json(text, "array<string>"))
        .when(text.isNotNull(), F.array(text))
    )


def extract_title_id(link: Column, kind: Column | None = None) -> Column:
    """The leftmost title id in a link, or null when the link is missing, not text, or holds none."""
    found = F.regexp_substr(link, F.lit(TITLE_ID))
    if kind is None:
        return found
    return F.when(kind == STRING, found)
