"""Free-text money amounts such as ``$21.5 million`` or ``$4,250,000``.

A text is prepared (a range reduced to its upper bound, optionally footnote
marks removed) and then the leftmost amount in one of two forms is taken:

* scaled:  ``$``, white space, digits with an optional fraction, white space,
  then million, millon, billion or billon (case ignored);
* grouped: ``$``, white space, one to three digits and one or more groups of
  ``,`` or ``.`` plus three digits, taking the most groups that are not followed
  by one white space and million or billion (case ignored).

At one position the scaled form wins. Scaled amounts are multiplied in decimal
arithmetic, so ``$8.2 million`` is exactly 8200000; grouped amounts lose their
separators, so ``$1.234`` is 1234. Anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.text import ANY, WS

# A money range, from the first "$" to the last hyphen, em dash or en dash that
# is not followed by a lowercase letter; the whole span is replaced by "$".
RANGE_PATTERN = r"\$" + ANY + r"*[-—–](?![a-z])"

# Footnote marks such as "[3]", with the white space after them.
FOOTNOTE_PATTERN = r"\[[0-9]+\]" + WS + "*"

# The two money forms (see the module docstring).
SCALED_FORM = r"\$" + WS + r"*[0-9]+\.?[0-9]*" + WS + r"*[mb]illi?on"
GROUPED_FORM = r"\$" + WS + r"*[0-9]{1,3}(?:[,.][0-9]{3})+(?!" + WS + r"[mb]illion)"

# Case is ignored in both forms, with Unicode case folding.
IGNORE_CASE = "(?iu)"


def collapse_ranges(text: Column) -> Column:
    """Reduce a money range to its upper bound: ``$10-15 million`` becomes ``$15 million``."""
    return F.regexp_replace(text, F.lit(RANGE_PATTERN), F.lit(r"\$"))


def strip_footnotes(text: Column) -> Column:
    """Remove footnote marks such as ``[3]`` and the white space after them."""
    return F.regexp_replace(text, F.lit(FOOTNOTE_PATTERN), F.lit(""))


def prepare_money_text(text: Column, footnotes: bool = False) -> Column:
    """The text as the money parser matches it: ranges collapsed, footnotes optionally removed."""
    prepared = collapse_ranges(text)
    return strip_footnotes(prepared) if footnotes else prepared


def has_scaled(text: Column) -> Column:
    """Whether the text contains a scaled amount anywhere."""
    return text.rlike(IGNORE_CASE + SCALED_FORM)


def has_grouped(text: Column) -> Column:
    """Whether the text contains a grouped amount anywhere."""
    return text.rlike(IGNORE_CASE + GROUPED_FORM)


def extract_money(text: Column) -> Column:
    """The leftmost amount in either form, as matched text; null when there is none."""
    return F.regexp_substr(text, F.lit(f"{IGNORE_CASE}(?:{SCALED_FORM}|{GROUPED_FORM})"))


def money_value(amount: Column) -> Column:
    """Convert matched amount text to a double (see the module docstring)."""
    lowered = F.lower(amount)
    number = F.regexp_extract(amount, r"([0-9]+\.?[0-9]*)", 1)
    scale = F.when(lowered.contains("b"), F.lit(10**9)).otherwise(F.lit(10**6)).cast("decimal(10,0)")
    exact = F.try_multiply(number.try_cast("decimal(30,10)"), scale).cast("double")
    approx = number.try_cast("double") * scale.cast("double")
    scaled = F.coalesce(exact, approx)
    grouped = F.regexp_replace(amount, r"[^0-9]", "").try_cast("double")
    return F.when(amount.isNull(), F.lit(None).cast("double")).when(
        lowered.rlike("[a-z]"), scaled
    ).otherwise(grouped)


def parse_money(text: Column, footnotes: bool = False) -> Column:
    """Free text to a dollar amount: prepare, take the leftmost amount, convert."""
    return money_value(extract_money(prepare_money_text(text, footnotes)))
