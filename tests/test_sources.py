"""Readers: JSON arrays and JSON Lines of records, and CSV matched by header."""

import json
import os

import pytest

from kiln.sources.csv import read_csv_by_header
from kiln.sources.records import read_json_array, read_json_lines


def test_json_array_keeps_order_and_kinds(spark, scratch):
    records = [{"title": "a", "n": 1}, {"title": "b", "list": ["x", "y"]}, {"title": None}]
    with open(f"{scratch}/movies.json", "w") as f:
        json.dump(records, f, indent=2)
    rows = read_json_array(spark, f"{scratch}/movies.json").orderBy("seq").collect()
    assert [r.seq for r in rows] == [0, 1, 2]
    assert rows[1].attrs == {"title": "b", "list": '["x","y"]'} and rows[1].kinds["list"] == "array"
    assert rows[2].attrs == {"title": None}


@pytest.mark.parametrize("indent", [None, 1])
def test_json_array_is_read_in_blocks(spark, scratch, indent):
    # Made-up texts with brackets, quotes and backslashes in strings, and nested objects.
    records = [{"n": i, "t": ['}{"', "\\", '\\"}, {', "é]"][i % 4] * (i % 7), "o": {"p": [{"q": i}, {}]}} for i in range(300)]
    text = json.dumps(records, indent=indent, ensure_ascii=False)
    os.makedirs(f"{scratch}/cut")
    cut = text.index('"n": 150')
    for name, part in {"whole.json": text, "cut/a": text[:cut], "cut/b": text[cut:], "none.json": " [ ]\n"}.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write(part)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(f"{scratch}/whole.json", lineSep="}").rdd.getNumPartitions() > 10
        for name in ("whole.json", "cut"):
            rows = read_json_array(spark, f"{scratch}/{name}").orderBy("seq").collect()
            assert [r.seq for r in rows] == list(range(300)) and [json.loads(r.doc) for r in rows] == records
        assert read_json_array(spark, f"{scratch}/none.json").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_json_array_truncated_fails(spark, scratch):
    # A made-up truncated file for the test.
    with open(f"{scratch}/broken.json", "w") as f:
        f.write('[{"title": "a"}, {"title": "b"')
    with pytest.raises(Exception):
        read_json_array(spark, f"{scratch}/broken.json").collect()


def test_missing_path_fails_at_once(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_json_array(spark, f"{scratch}/absent.json")


def test_json_lines_with_order_field(spark, scratch):
    with open(f"{scratch}/part.jsonl", "w") as f:
        for i in [3, 1, 2]:
            f.write(json.dumps({"seq": i, "title": f"t{i}"}) + "\n")
    rows = read_json_lines(spark, f"{scratch}/part.jsonl", order="seq").orderBy("seq").collect()
    assert [(r.seq, r.attrs["title"]) for r in rows] == [(1, "t1"), (2, "t2"), (3, "t3")]


def test_csv_by_header_with_quotes_lines_and_extra_columns(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w") as f:
        f.write('extra,title,id\n')
        f.write('x,"Comma, ""quoted""\nand a new line",1\n')
        f.write('y, spaced ,2\n')
        f.write('z,NA,3\n')
        f.write('w,,4\n')
    with open(f"{scratch}/csv/b.csv", "w") as f:
        f.write('extra,title,id\nv,Zoë,5\n')
    rows = {r.id: r.title for r in read_csv_by_header(spark, f"{scratch}/csv", ["id", "title"]).collect()}
    assert rows == {"1": 'Comma, "quoted"\nand a new line', "2": " spaced ", "3": "NA", "4": None, "5": "Zoë"}
    tokens = {r.id: r.title for r in read_csv_by_header(spark, f"{scratch}/csv", ["id", "title"], null_tokens=["NA"]).collect()}
    assert tokens["3"] is None


def test_csv_missing_column_fails(spark, scratch):
    with open(f"{scratch}/c.csv", "w") as f:
        f.write("id\n1\n")
    with pytest.raises(ValueError, match="title"):
        read_csv_by_header(spark, f"{scratch}/c.csv", ["id", "title"])
