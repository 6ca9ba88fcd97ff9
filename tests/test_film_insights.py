"""Histories, recovered links, credits, genres and pruned tables against plain Python over the same tables."""

import datetime as dt
import json
import re
from collections import defaultdict

import duckdb
import pytest

from tests.brute import ALIAS_RULES, alias, compact, date_of, is_film, joined, money, title_id
from kiln.plans import audience_reports, films, jobs


class Tables:
    def __init__(self, folder):
        self.folder = folder
        read = lambda name, what="*": duckdb.sql(f"SELECT {what} FROM read_parquet('{folder}/{name}.parquet')").fetchall()
        self.wiki = sorted((s, at, json.loads(doc)) for s, at, doc in read("wiki_records", "seq, fetched_at, doc"))
        self.catalogue = [(int(i), t, m, d, g) for i, t, m, d, g, adult in read("movie_metadata", "id, title, imdb_id, release_date, genres, adult") if adult == "False"]
        self.ratings = [r for r in read("movie_ratings", "movieId, rating, timestamp") if r[1] is not None]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return Tables(f"{data_root}/{request.param}")


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in rows}


def test_history(spark, tables):
    fetched = defaultdict(list)
    for seq, at, doc in tables.wiki:
        if is_film(doc) and title_id(doc):
            fetched[title_id(doc)].append((at, seq, compact(doc.get("title")), money(doc.get("Box office"))))
    expected = []
    for film, rows in fetched.items():
        versions = []
        for at, seq, *values in sorted(rows, key=lambda r: r[:2]):
            if not versions or before != values:
                versions.append([seq, *values, at, None])
                if len(versions) > 1:
                    versions[-2][-1] = at
            before = values
        expected += [(film, n, *v) for n, v in enumerate(versions, 1)]
    got = jobs.films_history(spark, tables.folder).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(expected)
    current = {(r.imdb_id, r.title, r.box_office) for r in got if r.valid_to is None}
    assert current == {(r.imdb_id, r.title, r.box_office) for r in jobs.films_upsert_latest(spark, tables.folder).collect()}


def test_return_to_former_values_is_a_new_version(spark):
    rows = [(s, dt.datetime(2024, 1, day), json.dumps({"Director": "D", "imdb_link": "/tt0000001/", "title": t}))
            for s, day, t in [(9, 1, "A"), (1, 2, "B"), (5, 2, "B"), (2, 3, "A"), (3, 4, "A"), (4, 5, None), (6, 6, None)]]
    raw = spark.createDataFrame(rows, "seq long, fetched_at timestamp_ntz, doc string")
    from kiln.plans.history import films_history

    got = films_history(films.wiki_records(raw)).orderBy("version").collect()
    assert [(r.version, r.seq, r.title) for r in got] == [(1, 9, "A"), (2, 1, "B"), (3, 2, "A"), (4, 4, None)]


def test_recovered_links(spark, tables):
    key = lambda title, year: (title.lower().strip(" "), year) if title and title.strip(" ") and year else None
    linked = {title_id(doc) for _, _, doc in tables.wiki} - {None}
    taken = {i for i, _, imdb, _, _ in tables.catalogue if imdb in linked}
    free = defaultdict(set)
    for i, title, _, released, _ in tables.catalogue:
        if i not in taken:
            free[key(title, int(released[:4]) if released else None)].add(i)
    free.pop(None, None)
    known, expected = {imdb for _, _, imdb, _, _ in tables.catalogue}, []
    for seq, _, doc in tables.wiki:
        if ("Director" in doc or "Directed by" in doc) and "No. of episodes" not in doc and (not title_id(doc) or title_id(doc) not in known):
            value = alias(doc, "release_date_text")[0]
            text = joined(value) if isinstance(value, (str, list)) else compact(value)
            released, title = date_of(text), compact(doc.get("title"))
            found = free.get(key(title, released.year if released else None), set())
            expected.append((seq, title, released.year if released else None, len(found), min(found) if len(found) == 1 else None))
    assert sorted(map(tuple, jobs.recover_film_links(spark, tables.folder).collect())) == sorted(expected)


def test_recovered_link_must_be_the_only_one(spark, scratch):
    record = lambda title, year, **more: {"Director": "D", "title": title, "Released": str(year), **more}
    docs = [record(" A ", 2001), record("B", 2001), record("a", 2002), record("C", 2001, imdb_link="/tt0000009/"), record(None, 2001)]
    raw = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "seq long, doc string").selectExpr("seq", "timestamp_ntz'2024-01-01' fetched_at", "doc")
    rows = [(1, None, "a", 2001), (1, None, "A", 2001), (2, None, "b", 2001), (3, "tt0000008", "B ", 2001), (4, "tt0000009", "a", 2001), (4, None, "C", 2001)]
    catalogue = spark.createDataFrame(rows, "id long, imdb_id string, title string, year int").selectExpr("id", "imdb_id", "title", "make_date(year, 5, 1) release_date")
    from kiln.plans.film_links import recover_film_links

    got = {r.seq: (r.candidates, r.kaggle_id) for r in recover_film_links(films.wiki_records(raw), catalogue).collect()}
    assert got == {0: (1, 1), 1: (2, None), 2: (0, None), 4: (0, None)}


def test_genres_by_year(spark, tables):
    genres = defaultdict(set)
    for i, _, _, _, text in tables.catalogue:
        genres[i] |= set(re.findall("'name': '([^']+)'", text or ""))
    found = defaultdict(list)
    for film, rating, at in tables.ratings:
        for genre in genres.get(film, ()):
            found[genre, dt.datetime.fromtimestamp(at, dt.timezone.utc).year].append((film, rating))
    got = {(r.genre, r.year): (r.films, r.ratings, round(r.mean_rating, 9)) for r in jobs.genre_ratings_by_year(spark, tables.folder).collect()}
    assert got == {k: (len({f for f, _ in v}), len(v), round(sum(r for _, r in v) / len(v), 9)) for k, v in found.items()}


def test_people(spark, tables):
    ratings, credits = defaultdict(list), defaultdict(list)
    for film, rating, _ in tables.ratings:
        ratings[film].append(rating)
    for film in jobs.reconcile_films(spark, tables.folder).collect():
        for role in audience_reports.CREDITED_ROLES:
            for name in film[role] or []:
                if name and name.strip(" "):
                    credits[role, name.strip(" ")].append((film.kaggle_id, film.release_date.year if film.release_date else None))
    got = by(jobs.people_track_record(spark, tables.folder).collect(), "role", "person")
    assert got.keys() == credits.keys()
    for key, rows in credits.items():
        years, own = [y for _, y in rows if y], [r for f in {f for f, _ in rows} for r in ratings[f]]
        assert got[key]["films"] == len({f for f, _ in rows})
        assert (got[key]["first_year"], got[key]["last_year"]) == ((min(years), max(years)) if years else (None, None))
        assert got[key]["ratings"] == len(own)
        assert got[key]["mean_rating"] == (pytest.approx(sum(own) / len(own)) if own else None)


def test_pruned_table(spark, tables):
    first = {}
    for seq, _, doc in tables.wiki:
        if is_film(doc):
            first.setdefault(title_id(doc), (seq, doc))
    merged_keys, rows = {k for keys in ALIAS_RULES.values() for k in keys}, {}
    for film, (seq, doc) in first.items():
        fields = {k: compact(v) for k, v in doc.items() if k not in merged_keys and k not in films.ALT_TITLE_KEYS}
        fields |= {f: compact(alias(doc, f)[0]) for f in ALIAS_RULES} | {"imdb_id": film}
        other = {k: compact(v) for k, v in doc.items() if k in films.ALT_TITLE_KEYS}
        rows[seq] = (fields, other or None)
    names = {f for fields, _ in rows.values() for f in fields}
    missing = {f: sum(fields.get(f) is None for fields, _ in rows.values()) for f in names}
    kept = {f for f in names if missing[f] < 0.9 * len(rows)}
    with_titles = sum(other is None for _, other in rows.values()) < 0.9 * len(rows)
    got = {r.seq: (r.fields, r.alt_titles) for r in jobs.wiki_films_pruned(spark, tables.folder).collect()}
    assert got == {seq: ({f: fields.get(f) for f in kept}, other if with_titles else None) for seq, (fields, other) in rows.items()}


def test_stage_counts_equal_the_stages(spark, tables):
    got = {r.stage: r.rows for r in jobs.wiki_stage_row_counts(spark, tables.folder).collect()}
    stages = {"wiki_present": jobs.wiki_presence_filter, "wiki_unique": jobs.wiki_dedup_first, "catalogue_clean": jobs.clean_catalogue, "films": jobs.reconcile_films}
    assert got == {"wiki_raw": len(tables.wiki)} | {name: job(spark, tables.folder).count() for name, job in stages.items()}
