"""Queries whose result SQL can state, compared with DuckDB running that SQL over the same tables."""

import duckdb
import pytest

from kiln.plans import audience_reports as A
from kiln.plans import catalogue_reports as C
from kiln.plans import jobs
from kiln.plans import ratings_reports as R
from kiln.plans import wiki_reports as W

CASES = {
    "rating_value_counts": R.RATING_VALUE_COUNTS_SQL,
    "rating_count_pivot": R.RATING_COUNT_PIVOT_SQL,
    "ratings_describe": R.RATINGS_DESCRIBE_SQL,
    "ratings_histogram": R.RATINGS_HISTOGRAM_SQL,
    "most_rated_films": R.MOST_RATED_FILMS_SQL,
    "film_rating_summary": R.FILM_RATING_SUMMARY_SQL,
    "user_activity": R.USER_ACTIVITY_SQL,
    "ratings_by_month": R.RATINGS_BY_MONTH_SQL,
    "duplicate_ratings": R.DUPLICATE_RATINGS_SQL,
    "ratings_bulk_load": R.RATINGS_TABLE_SQL,
    "stream_daily_rating_counts": R.DAILY_RATING_COUNTS_SQL,
    "stream_rating_counts": R.RATING_VALUE_COUNTS_SQL,
    "genre_ratings_by_year": A.GENRE_RATINGS_BY_YEAR_SQL,
    "orphan_ratings": R.ORPHAN_RATINGS_SQL,
    "ratings_quarantine": R.RATINGS_QUARANTINE_SQL,
    "clean_catalogue": C.CLEAN_CATALOGUE_SQL,
    "catalogue_null_profile": C.CATALOGUE_NULL_PROFILE_SQL,
    "catalogue_adult_counts": C.CATALOGUE_ADULT_COUNTS_SQL,
    "catalogue_flag_violations": C.CATALOGUE_FLAG_VIOLATIONS_SQL,
    "catalogue_blank_titles": C.CATALOGUE_BLANK_TITLES_SQL,
    "catalogue_schema_profile": C.CATALOGUE_SCHEMA_PROFILE_SQL,
    "catalogue_repeated_ids": C.CATALOGUE_REPEATED_IDS_SQL,
    "wiki_presence_filter": W.WIKI_PRESENCE_FILTER_SQL,
    "wiki_imdb_ids": W.WIKI_IMDB_IDS_SQL,
    "wiki_dedup_first": W.WIKI_DEDUP_FIRST_SQL,
    "wiki_head_rows": W.WIKI_HEAD_ROWS_SQL,
    "wiki_slice_rows": W.WIKI_SLICE_ROWS_SQL,
    "wiki_key_inventory": W.WIKI_KEY_INVENTORY_SQL,
    "wiki_non_string_cells": W.WIKI_NON_STRING_CELLS_SQL,
    "wiki_alias_merge": W.WIKI_ALIAS_MERGE_SQL,
}


def canonical(rows):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in ["wiki_records", "movie_metadata", "movie_ratings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(CASES[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert canonical(got) == canonical(expected)
