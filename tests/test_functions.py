"""Parser cases for money, dates, durations and title ids, checked one value at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.functions.casts import epoch_to_timestamp, flag_true, strict_cast
from kiln.functions.dates import parse_date_text
from kiln.functions.durations import parse_duration_minutes
from kiln.functions.money import parse_money
from kiln.functions.text import extract_title_id

NBSP = "\u00a0"

MONEY = [
    ("$21.5 million", 21500000.0),
    ("$ 1.5 Billion", 1500000000.0),
    ("$3 millon", 3000000.0),
    ("$4,250,000 (US)", 4250000.0),
    ("$10–15 million", 15000000.0),
    ("$10-$15 million", 15000000.0),
    ("A$5 million", 5000000.0),
    ("$5 million (1999-2000)", None),
    ("$500", None),
    ("£3 million", None),
    ("$1,234 million", None),
    ("$1.234", 1234.0),
    ("$1.234.567", 1234567.0),
    ("$8.2 million", 8200000.0),
    (f"$21.5{NBSP}million", 21500000.0),
    ("$6,698,361 ( United States ) [2]", 6698361.0),
    (None, None),
]


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", MONEY)
def test_money(spark, text, expected):
    assert one(spark, parse_money, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("$12 [3] million", 12000000.0), ("$4,250,000 [2]", 4250000.0), ("$3[1] million", 3000000.0)],
)
def test_budget_footnotes(spark, text, expected):
    assert one(spark, lambda c: parse_money(c, footnotes=True), text) == expected


DATES = [
    ("March 14, 1999", dt.date(1999, 3, 14)),
    ("1999-03-14", dt.date(1999, 3, 14)),
    ("1999/03/14", dt.date(1999, 3, 14)),
    ("March 1999", dt.date(1999, 3, 1)),
    ("14 March 1999", dt.date(1999, 3, 1)),
    ("1984", dt.date(1984, 1, 1)),
    ("May 20, 2001 (Cannes) June 15, 2001", dt.date(2001, 5, 20)),
    ("TBA", None),
    (None, None),
    ("July 4, 1995", dt.date(1995, 7, 4)),
    ("1995-07-04", dt.date(1995, 7, 4)),
    ("February 31, 1999", None),
    ("1999-13-01", None),
    (f"July{NBSP}4,{NBSP}1995", dt.date(1995, 7, 4)),
    ("march 4, 1999", dt.date(1999, 1, 1)),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_dates(spark, text, expected):
    assert one(spark, parse_date_text, text) == expected


DURATIONS = [
    ("102 minutes", 102.0),
    ("102 min.", 102.0),
    ("1 hour 35 minutes", 95.0),
    ("1h 35m", 95.0),
    ("2 hrs", 120.0),
    ("95 minutes 110 minutes", 95.0),
    ("unknown", 0.0),
    ("90 Minutes", 0.0),
    (None, None),
    (f"102{NBSP}minutes", 102.0),
]


@pytest.mark.parametrize("text,expected", DURATIONS)
def test_durations(spark, text, expected):
    assert one(spark, parse_duration_minutes, text) == expected


@pytest.mark.parametrize(
    "link,expected",
    [
        ("https://x/title/tt0123456/", "tt0123456"),
        ("https://x/title/tt12345678/", "tt12345678"),
        ("https://x/title/tt123456/", None),
        ("https://x/title/TT1234567/", None),
        (None, None),
    ],
)
def test_title_id(spark, link, expected):
    assert one(spark, extract_title_id, link) == expected


def test_flag_true(spark):
    df = spark.createDataFrame([("True",), ("False",), ("true",), (None,)], "v string")
    assert [r[0] for r in df.select(flag_true(F.col("v"))).collect()] == [True, False, False, False]


def test_strict_cast_fails_on_bad_text(spark):
    df = spark.createDataFrame([("12",), ("x1",)], "v string")
    with pytest.raises(Exception, match="cannot cast"):
        df.select(strict_cast(F.col("v"), "bigint", "budget")).collect()


def test_strict_cast_keeps_null(spark):
    df = spark.createDataFrame([("12",), (None,)], "v string")
    assert [r[0] for r in df.select(strict_cast(F.col("v"), "bigint", "budget")).collect()] == [12, None]


def test_required_strict_cast_fails_on_null(spark):
    df = spark.createDataFrame([("12",), (None,)], "v string")
    with pytest.raises(Exception, match="budget is missing"):
        df.select(strict_cast(F.col("v"), "bigint", "budget", required=True)).collect()
    ok = spark.createDataFrame([("12",), ("7",)], "v string")
    assert [r[0] for r in ok.select(strict_cast(F.col("v"), "bigint", "budget", required=True)).collect()] == [12, 7]


def test_epoch_to_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, epoch_to_timestamp, 86400, "bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(1970, 1, 2)
