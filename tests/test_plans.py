"""Plan checks: no Python evaluation anywhere, column pruning at the scans, aggregation before joins."""

import contextlib
import io
import re

import pytest

from kiln.plans import jobs

# Jobs that only read and compute; the others write tables as they run.
REPORTS = [
    "clean_wiki_films", "clean_catalogue", "reconcile_films", "movies_with_rating_counts",
    "wiki_records_parse", "wiki_key_inventory", "wiki_presence_filter", "wiki_alt_titles",
    "wiki_alias_merge", "wiki_imdb_ids", "wiki_dedup_first", "wiki_sparse_columns",
    "wiki_non_string_cells", "wiki_head_rows", "wiki_sample_rows", "wiki_slice_rows",
    "wiki_box_office_values", "wiki_budget_values", "wiki_release_dates", "wiki_running_times",
    "money_form_flags", "wiki_unparsed_values", "text_pattern_coverage", "wiki_stage_row_counts",
    "catalogue_null_profile", "catalogue_adult_counts", "catalogue_flag_violations",
    "catalogue_blank_titles", "catalogue_schema_profile", "catalogue_repeated_ids",
    "films_title_mismatch", "films_date_outliers", "films_constant_columns", "compare_sources_bins",
    "films_box_office_under_billion", "wiki_unmatched_films", "films_language_counts",
    "films_fill_report", "rating_value_counts", "rating_count_pivot", "ratings_describe",
    "ratings_histogram", "most_rated_films", "film_rating_summary", "user_activity",
    "ratings_by_month", "duplicate_ratings", "orphan_ratings", "unrated_films",
    "approx_raters_per_film", "approx_rating_quartiles", "films_by_decade", "films_null_profile",
    "top_rated_films",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonMapInArrow")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_ratings_scan_reads_only_used_columns(spark, sf001):
    schemas = read_schemas(plan_of(jobs.ratings_by_month(spark, sf001)))
    assert schemas == ["struct<userId:bigint,rating:double,timestamp:bigint>"]
    schemas = read_schemas(plan_of(jobs.rating_count_pivot(spark, sf001)))
    assert schemas == ["struct<userId:bigint,movieId:bigint,rating:double>"]


def test_catalogue_filter_reaches_scan(spark, sf001):
    plan = plan_of(jobs.clean_catalogue(spark, sf001))
    assert "PushedFilters: [IsNotNull(adult), EqualTo(adult,False)]" in plan


def test_ratings_aggregated_before_join(spark, sf001):
    plan = plan_of(jobs.movies_with_rating_counts(spark, sf001))
    tree = plan.split("\n\n")[0]
    # The ratings scan feeds a partial aggregate directly; the join only sees its result.
    partial = tree[tree.rindex("HashAggregate"):]
    assert "Scan parquet" in partial and "Join" not in partial
    final = tree[tree.index("HashAggregate"):tree.rindex("HashAggregate")]
    assert "Exchange" in final and "Join" not in final


def test_wiki_text_parsed_once(spark, sf001):
    plan = plan_of(jobs.clean_wiki_films(spark, sf001))
    tree, details = plan.split("\n\n", 1)
    assert "Generate" in tree
    scan_filters = re.findall(r"DataFilters: \[([^\n]*)\]", details)
    assert all("from_json" not in f for f in scan_filters)


def test_late_ratings_scan_is_not_shuffled(spark, sf001):
    tree = plan_of(jobs.late_ratings(spark, sf001)).split("\n\n")[0]
    assert "MapInPandas" in tree and "Exchange" not in tree and "Sort " not in tree


@pytest.mark.parametrize("name", ["ratings_by_month", "film_rating_summary", "ratings_bulk_load", "stream_daily_rating_counts"])
def test_results_ignore_session_time_zone(spark, sf001, name):
    def rows():
        return sorted(tuple(r) for r in getattr(jobs, name)(spark, sf001).fillna(-1).collect())

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_missing_table_fails_at_once(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.clean_catalogue(spark, scratch)


def test_catalogue_scans_read_only_what_is_used(spark, sf001):
    plan = jobs.orphan_ratings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = next(line for line in plan.splitlines() if "movie_metadata" in line).split("ReadSchema:")[1]
    assert "release_date" in schema and "overview" not in schema and "genres" not in schema
