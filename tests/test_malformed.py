"""Bad input fails the job; every text here is made up to be malformed."""

import pytest
from pyspark.sql import functions as F

from kiln.functions.casts import lenient_cast, strict_cast
from kiln.functions.text import join_list_text
from kiln.plans import films
from kiln.sources.records import read_json_array
from kiln.sources.tables import CATALOGUE_COLUMNS

from .helpers import parsed


@pytest.mark.parametrize("doc", ['{"a":1}{"b":2}', "{'a':1}", '{"a":NaN}', "[1]", "", '{"a":1},{"b":2}'])
def test_records_reject(spark, doc):
    with pytest.raises(Exception, match="(?i)malformed"):
        parsed(spark, [doc]).collect()


@pytest.mark.parametrize("text", ["", '[{"a":1}] tail', '[{"a":1}],[{"b":1}]'])
def test_arrays_reject(spark, scratch, text):
    with open(f"{scratch}/bad.json", "w") as file:
        file.write(text or "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json_array(spark, f"{scratch}/bad.json").collect()


@pytest.mark.parametrize("text", ["12f", "1.5d", "0x1p3", "NaN"])
def test_numbers_reject(spark, text):
    one = spark.createDataFrame([(text,)], "t string")
    assert one.select(lenient_cast(F.col("t"), "double")).first()[0] is None
    with pytest.raises(Exception, match="cannot cast"):
        one.select(strict_cast(F.col("t"), "double", "t")).collect()


def test_bad_budget_fails_even_if_a_later_filter_drops_the_row(spark):
    row = {c: None for c in CATALOGUE_COLUMNS} | {"id": "1", "adult": "False", "budget": "/x.jpg"}
    catalogue = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    with pytest.raises(Exception, match="cannot cast budget"):
        films.clean_catalogue(catalogue).filter("imdb_id is not null").collect()


def test_other_kinds_as_text(spark):
    cells = spark.createDataFrame([('{"d":1}', "object"), ("102", "number"), ('["a","b"]', "array")], "t string, k string")
    cells = cells.select(join_list_text(F.col("t"), F.col("k"), others=True), join_list_text(F.col("t"), F.col("k")))
    assert [tuple(r) for r in cells.collect()] == [('{"d":1}', None), ("102", None), ("a b", "a b")]
