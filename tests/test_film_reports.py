"""Film reports over small hand-made tables with exact expected rows."""

import pytest

from kiln.plans import film_reports, ratings_reports

PAIRS = """imdb_id string, id bigint, runtime double, running_time double, budget_kaggle bigint, budget_wiki double,
revenue double, box_office double, release_date_kaggle string, release_date_wiki string"""


@pytest.fixture
def pairs(spark):
    rows = [
        ("a", 1, 100.0, None, 5, None, 0.0, 7.0e8, "2001-01-11", "2001-01-01"),
        ("b", 2, 100.0, 15.0, 0, 9.0, 0.0, 1.0e9, "2001-01-01", "2001-01-03"),
        ("c", 3, 0.0, 100.0, None, 9.0, 8.0, None, None, "2001-01-01"),
    ]
    df = spark.createDataFrame(rows, PAIRS)
    return df.withColumns({c: df[c].cast("date") for c in ("release_date_kaggle", "release_date_wiki")})


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_box_office_bound_is_exclusive(pairs):
    assert rows_of(film_reports.films_box_office_under_billion(pairs)) == [("a", 7.0e8, 0.0)]


def test_fill_report_names_the_source(pairs):
    assert {tuple(r) for r in film_reports.films_fill_report(pairs).collect()} == {
        ("runtime", "catalogue", 2), ("runtime", "wiki", 1), ("runtime", "none", 0),
        ("budget", "catalogue", 1), ("budget", "wiki", 1), ("budget", "none", 1),
        ("revenue", "catalogue", 1), ("revenue", "wiki", 2), ("revenue", "none", 0),
    }


def test_bins_have_the_catalogue_on_x(pairs):
    assert {tuple(r) for r in film_reports.compare_sources_bins(pairs).collect()} == {
        ("runtime", 10, 1, 1), ("runtime", 10, 2, 1), ("runtime", 1, 10, 1),
        ("budget", 10, 1, 1), ("budget", 1, 10, 2),
        ("revenue", 1, 8, 1), ("revenue", 1, 10, 1), ("revenue", 10, 1, 1),
        ("release_date", 10, 1, 1), ("release_date", 1, 10, 1),
    }


def test_unmatched_films_include_those_without_id(spark):
    wiki = spark.createDataFrame([(1, "tt1", "A"), (2, None, "B"), (3, "tt3", "C")], "seq bigint, imdb_id string, title string")
    catalogue = spark.createDataFrame([("tt1",), (None,)], "imdb_id string")
    assert rows_of(film_reports.wiki_unmatched_films(wiki, catalogue)) == [(2, None, "B"), (3, "tt3", "C")]


def test_unrated_films_ignore_null_ratings_and_keep_repeats(spark):
    films = spark.createDataFrame([("a", 1, "A"), ("b", 2, "B"), ("b", 2, "B"), ("c", 3, "C")], "imdb_id string, kaggle_id bigint, title string")
    ratings = spark.createDataFrame([(1, 4.0), (2, None)], "movieId bigint, rating double")
    assert rows_of(ratings_reports.unrated_films(films, ratings)) == [("b", 2, "B"), ("b", 2, "B"), ("c", 3, "C")]
