"""Record parsing, presence filter, alternate titles, alias merge and key inventory."""

import json

import pytest

from kiln.operators.records import column_names_for, key_inventory, non_string_cells, widen_records
from kiln.plans import films, wiki_reports
from tests.helpers import film, parsed, raw_records


def test_parse_keeps_types_order_and_nulls(spark):
    doc = '{"a": "x", "b": ["p", "Zoë"], "c": {"z": 1, "a": [1, 2.5, true]}, "d": null, "e": 1941, "Key ": "s"}'
    row = films.wiki_records(raw_records(spark, [doc])).first()
    assert row.attrs == {"a": "x", "b": '["p","Zoë"]', "c": '{"z":1,"a":[1,2.5,true]}', "d": None, "e": "1941", "Key ": "s"}
    assert row.kinds == {"a": "string", "b": "array", "c": "object", "d": "null", "e": "number", "Key ": "string"}


def test_parse_accepts_trailing_json_white_space(spark):
    rows = films.wiki_records(raw_records(spark, ['{"a": 1}\n', '\t{"b": "x"} \r\n'])).collect()
    assert [r.attrs for r in rows] == [{"a": "1"}, {"b": "x"}]


@pytest.mark.parametrize("bad", ['{"a": 1', "[1, 2]", "null", '"text"', '{"a": 1} trailing'])
def test_parse_fails_on_malformed(spark, bad):
    # Made-up broken records for the test.
    with pytest.raises(Exception):
        films.wiki_records(raw_records(spark, [{"a": 1}, bad])).collect()


def test_presence_filter(spark):
    docs = [
        film(),
        film(Director=None),
        {"imdb_link": "l", "Directed by": "D"},
        film(**{"No. of episodes": None}),
        {"Director": "D"},
        {"imdb_link": "l", "director": "D"},
    ]
    seqs = [r.seq for r in wiki_reports.wiki_presence_filter(parsed(spark, docs)).collect()]
    assert sorted(seqs) == [0, 1, 2]


def test_alt_titles_null_when_absent(spark):
    docs = [film(), film(Hangul="h", **{"McCune–Reischauer": None, "McCune-Reischauer": "m"})]
    rows = {r.seq: r.alt_titles for r in wiki_reports.wiki_alt_titles(parsed(spark, docs)).collect()}
    assert rows[0] is None
    assert rows[1] == {"Hangul": "h", "McCune–Reischauer": None, "McCune-Reischauer": "m"}


def test_alias_precedence_by_presence(spark):
    docs = [
        film(**{"Story by": "s", "Written by": None}),
        film(**{"Release date": "a", "Release Date": "b", "Released": "c"}),
        film(**{"Original release": "o", "Release date": "a"}),
        film(**{"Productioncompanies ": ["p", "q"], "Production company(s)": "z"}),
        film(),
    ]
    rows = {r.seq: r for r in wiki_reports.wiki_alias_merge(parsed(spark, docs)).collect()}
    assert rows[0].writers is None
    assert rows[1].release_date_text == "c"
    assert rows[2].release_date_text == "o"
    assert rows[3].production_company == '["p","q"]'
    assert rows[4].director == "D" and rows[4].writers is None


def test_key_inventory_laws(spark):
    docs = [film(Budget=["$1", "m"]), film(Budget=None, year=1999), film(Budget="$2", year={"y": 1})]
    inv = {r.key: r for r in key_inventory(parsed(spark, docs)).collect()}
    b = inv["Budget"]
    assert (b.records, b.non_null, b.string_values, b.list_values, b.other_values) == (3, 2, 1, 1, 0)
    assert inv["year"].other_values == 2
    for r in inv.values():
        assert r.non_null == r.string_values + r.list_values + r.other_values <= r.records <= 3


def test_non_string_cells(spark):
    docs = [film(Budget=["$1", "m"], year=1999, flag=True, obj={"b": 1, "a": 2}, nothing=None)]
    cells = {(r.key, r.value_type, r.value) for r in non_string_cells(parsed(spark, docs)).collect()}
    assert cells == {("Budget", "array", '["$1","m"]'), ("year", "number", "1999"),
                     ("flag", "boolean", "true"), ("obj", "object", '{"b":1,"a":2}')}


def test_widen_names_unique_ignoring_case(spark):
    docs = [film(**{"Release date": "a"}), film(**{"Release Date": "b"})]
    wide = widen_records(parsed(spark, docs))
    names = [c.lower() for c in wide.columns]
    assert len(names) == len(set(names))
    assert {"release_date", "release_date_2"} <= set(wide.columns)
    assert column_names_for(["A b", "a_b"]) == {"A b": "a_b", "a_b": "a_b_2"}


def test_title_ids_only_from_text_links(spark):
    docs = [film(), film(imdb_link=None), film(imdb_link=["tt1234567"]), {"Director": "x"}, film(imdb_link="tt123")]
    got = {r.seq: r.imdb_id for r in wiki_reports.wiki_imdb_ids(parsed(spark, docs)).collect()}
    assert got == {0: "tt0000001", 1: None, 2: None, 3: None, 4: None}


def test_dedup_first_groups_null_ids(spark):
    docs = [film(imdb_link="tt1111111"), film(imdb_link="tt1111111"), film(imdb_link="none"), film(imdb_link="none")]
    got = {(r.imdb_id, r.seq) for r in wiki_reports.wiki_dedup_first(parsed(spark, docs)).collect()}
    assert got == {("tt1111111", 0), (None, 2)}


def test_parse_matches_python_json_on_real_tables(spark, sf001, odd_dir):
    from kiln.plans import jobs

    for folder in (sf001, odd_dir):
        raw = {r.seq: json.loads(r.doc) for r in spark.read.parquet(f"{folder}/wiki_records.parquet").collect()}
        got = {r.seq: r.attrs for r in jobs.wiki_records_parse(spark, folder).collect()}
        from tests.brute import compact

        assert got == {s: {k: compact(v) for k, v in d.items()} for s, d in raw.items()}


def test_sparse_columns_counts(spark):
    docs = [film(imdb_link=f"tt{1000000 + i}", **({"Budget": "$1"} if i == 0 else {})) for i in range(10)]
    docs[1]["Cinematography"] = None
    got = {r.field: (r.missing, r.kept) for r in wiki_reports.wiki_sparse_columns(parsed(spark, docs)).collect()}
    assert got["Budget"] == (9, False)
    assert got["imdb_id"] == (0, True)
    assert got["director"] == (0, True) and "Director" not in got
    assert got["Cinematography"] == (10, False)
    docs[2]["Budget"] = "$2"
    got = {r.field: r.kept for r in wiki_reports.wiki_sparse_columns(parsed(spark, docs)).collect()}
    assert got["Budget"] is True
