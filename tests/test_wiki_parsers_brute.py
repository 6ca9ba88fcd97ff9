"""The Spark parsers against a plain-Python reading of the same rules, over every wiki record."""

import json

import pytest

from kiln.plans import films, jobs
from tests import brute as B


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, folder):
    return {r.seq: json.loads(r.doc) for r in spark.read.parquet(f"{folder}/wiki_records.parquet").collect()}


CASES = [
    ("wiki_box_office_values", "box_office", lambda r: B.money(r.get("Box office"))),
    ("wiki_budget_values", "budget", lambda r: B.money(r.get("Budget"), True)),
    ("wiki_release_dates", "release_date", lambda r: B.date_of(B.joined(B.alias(r, "release_date_text")[0]))),
    ("wiki_running_times", "running_time", lambda r: B.minutes_of(B.joined(B.alias(r, "running_time_text")[0]))),
    ("wiki_imdb_ids", "imdb_id", B.title_id),
]


@pytest.mark.parametrize("query,column,expected", CASES, ids=[c[0] for c in CASES])
def test_parser_matches_python(spark, folder, records, query, column, expected):
    got = {r.seq: r[column] for r in getattr(jobs, query)(spark, folder).collect()}
    assert got == {s: expected(r) for s, r in records.items()}


def test_clean_wiki_films_matches_python(spark, folder, records):
    films = [(s, r) for s, r in sorted(records.items()) if B.is_film(r)]
    first = {}
    for s, r in films:
        first.setdefault(B.title_id(r), (s, r))
    expected = {}
    for tid, (s, r) in first.items():
        expected[s] = {
            "imdb_id": tid,
            "title": B.compact(r.get("title")),
            "box_office": B.money(r.get("Box office")),
            "budget": B.money(r.get("Budget"), True),
            "release_date": B.date_of(B.joined(B.alias(r, "release_date_text")[0])),
            "running_time": B.minutes_of(B.joined(B.alias(r, "running_time_text")[0])),
            "language": B.as_list(r.get("Language")),
            "director": B.as_list(B.alias(r, "director")[0]),
            "writers": B.as_list(B.alias(r, "writers")[0]),
            "starring": B.as_list(r.get("Starring")),
            "url": B.compact(r.get("url")),
            "imdb_link": B.compact(r.get("imdb_link")),
            "country": B.as_list(B.alias(r, "country")[0]),
            "distributor": B.as_list(B.alias(r, "distributor")[0]),
            "producers": B.as_list(B.alias(r, "producers")[0]),
            "cinematography": B.as_list(r.get("Cinematography")),
            "editors": B.as_list(B.alias(r, "editors")[0]),
            "composers": B.as_list(B.alias(r, "composers")[0]),
            "based_on": B.as_list(r.get("Based on")),
        }
    got = {
        r.seq: {k: r[k] for k in expected[next(iter(expected))]}
        for r in jobs.clean_wiki_films(spark, folder).collect()
    }
    assert got == expected


def python_wiki_films(records):
    first = {}
    for s, r in sorted(records.items()):
        if B.is_film(r):
            first.setdefault(B.title_id(r), (s, r))
    out = []
    for tid, (s, r) in first.items():
        out.append({
            "imdb_id": tid, "url": B.compact(r.get("url")), "title": B.compact(r.get("title")),
            "imdb_link": B.compact(r.get("imdb_link")),
            "box_office": B.money(r.get("Box office")), "budget": B.money(r.get("Budget"), True),
            "release_date": B.date_of(B.joined(B.alias(r, "release_date_text")[0])),
            "running_time": B.minutes_of(B.joined(B.alias(r, "running_time_text")[0])),
            "country": B.as_list(B.alias(r, "country")[0]), "distributor": B.as_list(B.alias(r, "distributor")[0]),
            "producers": B.as_list(B.alias(r, "producers")[0]), "director": B.as_list(B.alias(r, "director")[0]),
            "starring": B.as_list(r.get("Starring")), "cinematography": B.as_list(r.get("Cinematography")),
            "editors": B.as_list(B.alias(r, "editors")[0]), "writers": B.as_list(B.alias(r, "writers")[0]),
            "composers": B.as_list(B.alias(r, "composers")[0]), "based_on": B.as_list(r.get("Based on")),
        })
    return out


def num(v, kind):
    if v is None:
        return None
    try:
        return kind(v.strip()) if kind is int else float(v)
    except ValueError:
        return None


def test_films_with_counts_match_python(spark, folder, records):
    import datetime as dt

    import pandas as pd

    cat = pd.read_parquet(f"{folder}/movie_metadata.parquet")
    cat = cat[cat["adult"] == "False"]
    ratings = pd.read_parquet(f"{folder}/movie_ratings.parquet").dropna(subset=["rating"])
    counts = ratings.groupby(["movieId", "rating"]).size()
    expected = []
    for w in python_wiki_films(records):
        if w["imdb_id"] is None:
            continue
        for c in cat[cat["imdb_id"] == w["imdb_id"]].itertuples():
            c_date = dt.date.fromisoformat(c.release_date) if c.release_date else None
            if w["release_date"] and c_date and w["release_date"] > dt.date(1996, 1, 1) and c_date < dt.date(1965, 1, 1):
                continue

            def fill(primary, fallback):
                return fallback if primary == 0 else primary

            kid = int(c.id)
            row = (
                w["imdb_id"], kid, c.title, c.original_title, c.tagline, c.belongs_to_collection, w["url"],
                w["imdb_link"], fill(num(c.runtime, float), w["running_time"]),
                fill(None if c.budget is None else float(int(c.budget)), w["budget"]),
                fill(num(c.revenue, float), w["box_office"]), c_date, num(c.popularity, float),
                num(c.vote_average, float), num(c.vote_count, int), c.genres, c.original_language, c.overview,
                c.spoken_languages, w["country"], c.production_companies, c.production_countries, w["distributor"],
                w["producers"], w["director"], w["starring"], w["cinematography"], w["editors"], w["writers"],
                w["composers"], w["based_on"],
                *[int(counts.get((kid, v), 0)) for v in films.RATING_VALUES],
            )
            expected.append(row)
    got = [tuple(r) for r in jobs.movies_with_rating_counts(spark, folder).collect()]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got, key=key) == sorted(expected, key=key)
