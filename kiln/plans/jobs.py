"""Ready-to-run jobs: each takes a session and the folder holding the three source tables.

The folder holds ``wiki_records.parquet``, ``movie_metadata.parquet`` and
``movie_ratings.parquet``. Every job reads whole tables and returns a DataFrame;
jobs that write tables put them below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans import (
    audience_reports, catalogue_reports, film_links, film_reports, films, history, loads, predictions, ratings_reports, wiki_reports,
)
from kiln.plans.stage_counts import stage_row_counts
from kiln.session import new_run_dir
from kiln.sources.files import path_exists
from kiln.sources.sinks import write_table
from kiln.streaming import jobs as streams
from kiln.sources.tables import read_catalogue, read_ratings, read_wiki_records


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.wiki_records(read_wiki_records(spark, data_dir))


def _wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.clean_wiki_films(_records(spark, data_dir))


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.clean_catalogue(read_catalogue(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.joined_pairs(_wiki(spark, data_dir), _catalogue(spark, data_dir))


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.films_table(films.kept_pairs(_pairs(spark, data_dir)))


def clean_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per wiki film."""
    return _wiki(spark, data_dir)


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows without adult and corrupt ones."""
    return _catalogue(spark, data_dir)


def reconcile_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column films table."""
    return _films(spark, data_dir)


def movies_with_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films table with the ten rating counts."""
    return films.movies_with_rating_counts(_films(spark, data_dir), read_ratings(spark, data_dir))


# --- wiki records -----------------------------------------------------------------

def wiki_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record's key-to-value map; malformed text fails the job."""
    return wiki_reports.wiki_records_parse(_records(spark, data_dir))


def wiki_records_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records widened to one column per key."""
    return wiki_reports.wiki_records_widen(_records(spark, data_dir))


def wiki_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key use and value kinds over all records."""
    return wiki_reports.wiki_key_inventory(_records(spark, data_dir))


def wiki_presence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records describing films."""
    return wiki_reports.wiki_presence_filter(_records(spark, data_dir))


def wiki_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate titles per record."""
    return wiki_reports.wiki_alt_titles(_records(spark, data_dir))


def wiki_alias_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard fields per record from synonym keys."""
    return wiki_reports.wiki_alias_merge(_records(spark, data_dir))


def wiki_imdb_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title id per record."""
    return wiki_reports.wiki_imdb_ids(_records(spark, data_dir))


def wiki_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First film record per title id."""
    return wiki_reports.wiki_dedup_first(_records(spark, data_dir))


def wiki_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which film fields are filled enough to keep."""
    return wiki_reports.wiki_sparse_columns(_records(spark, data_dir))


def wiki_non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that are neither text nor null."""
    return wiki_reports.wiki_non_string_cells(_records(spark, data_dir))


def wiki_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five raw records."""
    return wiki_reports.wiki_head_rows(read_wiki_records(spark, data_dir))


def wiki_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of 100 raw records."""
    return wiki_reports.wiki_sample_rows(read_wiki_records(spark, data_dir))


def wiki_slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records at positions 10 to 19."""
    return wiki_reports.wiki_slice_rows(read_wiki_records(spark, data_dir))


def wiki_box_office_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office per record in dollars."""
    return wiki_reports.wiki_box_office_values(_records(spark, data_dir))


def wiki_budget_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget per record in dollars."""
    return wiki_reports.wiki_budget_values(_records(spark, data_dir))


def wiki_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date per record."""
    return wiki_reports.wiki_release_dates(_records(spark, data_dir))


def wiki_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time per record in minutes."""
    return wiki_reports.wiki_running_times(_records(spark, data_dir))


def money_form_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money forms found in each budget text."""
    return wiki_reports.money_form_flags(_records(spark, data_dir))


def wiki_unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that no known form matches."""
    return wiki_reports.wiki_unparsed_values(_records(spark, data_dir))


def text_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many texts each known form matches."""
    return wiki_reports.text_pattern_coverage(_records(spark, data_dir))


def wiki_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each stage of the film job."""
    return stage_row_counts(_records(spark, data_dir), _catalogue(spark, data_dir))


def wiki_films_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first film record per title id, written as a table without almost empty fields."""
    target = f"{new_run_dir(spark, 'wiki_films_pruned')}/films"
    columns = wiki_reports.write_pruned_films(_records(spark, data_dir), target)
    return wiki_reports.wiki_films_pruned(spark, target, columns)


def films_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each film's wiki title and box office, with its time span."""
    return history.films_history(_records(spark, data_dir))


def recover_film_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue films, by title and year, for wiki films without a known title id."""
    return film_links.recover_film_links(_records(spark, data_dir), _catalogue(spark, data_dir))


# --- catalogue --------------------------------------------------------------------

def catalogue_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per catalogue column."""
    return catalogue_reports.catalogue_null_profile(read_catalogue(spark, data_dir))


def catalogue_adult_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the adult flag texts."""
    return catalogue_reports.catalogue_adult_counts(read_catalogue(spark, data_dir))


def catalogue_flag_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose adult flag is neither True nor False."""
    return catalogue_reports.catalogue_flag_violations(read_catalogue(spark, data_dir))


def catalogue_blank_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing or empty title."""
    return catalogue_reports.catalogue_blank_titles(read_catalogue(spark, data_dir))


def catalogue_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types and non-null counts of the cleaned catalogue."""
    return catalogue_reports.catalogue_schema_profile(_catalogue(spark, data_dir))


def catalogue_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue ids on more than one row."""
    return catalogue_reports.catalogue_repeated_ids(_catalogue(spark, data_dir))


# --- matched films ----------------------------------------------------------------

def films_title_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films whose titles differ."""
    return film_reports.films_title_mismatch(_pairs(spark, data_dir))


def films_date_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs dropped by the release-date rule."""
    return film_reports.films_date_outliers(_pairs(spark, data_dir), films.wrong_match())


def films_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film columns holding one value."""
    return film_reports.films_constant_columns(_films(spark, data_dir))


def compare_sources_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned comparison of wiki and catalogue measures."""
    return film_reports.compare_sources_bins(_pairs(spark, data_dir))


def source_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot figures of runtime, budget, revenue and release date in both sources."""
    return film_reports.source_box_plots(_pairs(spark, data_dir))


def films_box_office_under_billion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films with a box office under one billion."""
    return film_reports.films_box_office_under_billion(_pairs(spark, data_dir))


def wiki_unmatched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki films the join drops."""
    return film_reports.wiki_unmatched_films(_wiki(spark, data_dir), _catalogue(spark, data_dir))


def films_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki language lists over reconciled films."""
    return film_reports.films_language_counts(films.kept_pairs(_pairs(spark, data_dir)))


def films_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each filled measure came from."""
    return film_reports.films_fill_report(films.kept_pairs(_pairs(spark, data_dir)))


def films_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, ratings and mean rating per release decade."""
    movies = films.movies_with_rating_counts(_films(spark, data_dir), read_ratings(spark, data_dir))
    return film_reports.films_by_decade(movies, films.RATING_COLUMNS, films.RATING_VALUES)


def top_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred best-rated films with at least fifty ratings."""
    movies = films.movies_with_rating_counts(_films(spark, data_dir), read_ratings(spark, data_dir))
    return film_reports.top_rated_films(movies, films.RATING_COLUMNS, films.RATING_VALUES)


def films_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the films table."""
    return film_reports.films_null_profile(_films(spark, data_dir))


# --- ratings ----------------------------------------------------------------------

def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per film and value."""
    return ratings_reports.rating_value_counts(read_ratings(spark, data_dir))


def rating_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, a count column per rating value."""
    return ratings_reports.rating_count_pivot(read_ratings(spark, data_dir))


def ratings_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of rating values."""
    return ratings_reports.ratings_describe(read_ratings(spark, data_dir))


def ratings_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of rating values."""
    return ratings_reports.ratings_histogram(read_ratings(spark, data_dir))


def most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most rated films."""
    return ratings_reports.most_rated_films(read_ratings(spark, data_dir))


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-film rating summary."""
    return ratings_reports.film_rating_summary(read_ratings(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rater activity."""
    return ratings_reports.user_activity(read_ratings(spark, data_dir))


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating volume."""
    return ratings_reports.ratings_by_month(read_ratings(spark, data_dir))


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows occurring more than once."""
    return ratings_reports.duplicate_ratings(read_ratings(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of films missing from the cleaned catalogue."""
    return ratings_reports.orphan_ratings(read_ratings(spark, data_dir), _catalogue(spark, data_dir))


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled films without any rating."""
    return ratings_reports.unrated_films(_films(spark, data_dir), read_ratings(spark, data_dir))


def approx_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per film."""
    return ratings_reports.approx_raters_per_film(read_ratings(spark, data_dir))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated rating quartiles per film."""
    return ratings_reports.approx_rating_quartiles(read_ratings(spark, data_dir))


def genre_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rated, ratings and mean rating per genre and year of rating."""
    return audience_reports.genre_ratings_by_year(_catalogue(spark, data_dir), read_ratings(spark, data_dir))


def people_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, years and ratings of everyone credited on the films, per role."""
    return audience_reports.people_track_record(_films(spark, data_dir), read_ratings(spark, data_dir))


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's newest rating beside the one predicted from all others."""
    return predictions.rating_predictions(read_ratings(spark, data_dir))


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for every rater, with the rater's newest rating kept aside to judge them."""
    return predictions.recommend_films(read_ratings(spark, data_dir))


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings arriving more than a day behind the newest one seen."""
    return ratings_reports.late_ratings(read_ratings(spark, data_dir))


# --- loads ------------------------------------------------------------------------

def movies_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job, writing the films, ratings and audit tables to a new folder."""
    target = new_run_dir(spark, "movies_etl_run")
    return loads.run_etl(
        spark, read_wiki_records(spark, data_dir), read_catalogue(spark, data_dir), read_ratings(spark, data_dir), target
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rows of one run of the batch job."""
    target = new_run_dir(spark, "load_audit")
    loads.run_etl(
        spark, read_wiki_records(spark, data_dir), read_catalogue(spark, data_dir), read_ratings(spark, data_dir), target
    )
    return spark.read.parquet(f"{target}/load_audit")


def ratings_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row loaded into a new ratings table, read back."""
    target = f"{new_run_dir(spark, 'ratings_bulk_load')}/ratings"
    loads.bulk_load_ratings(read_ratings(spark, data_dir), target)
    return spark.read.parquet(target)


def create_films_table_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciled films written as a new table, read back."""
    target = f"{new_run_dir(spark, 'create_films_table_once')}/movies"
    return loads.create_films_table(_films(spark, data_dir), target)


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rating rows set aside with their reason; good ones loaded."""
    run = new_run_dir(spark, "ratings_quarantine")
    return loads.quarantine_ratings(read_ratings(spark, data_dir), f"{run}/ratings", f"{run}/ratings_quarantine")


def films_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki records merged year by year of fetching into a films table, the last year merged twice."""
    raw = read_wiki_records(spark, data_dir)
    table = loads.VersionedTable(spark, new_run_dir(spark, "films_upsert_latest"))
    years = [r[0] for r in raw.select(F.year("fetched_at")).distinct().orderBy(1).collect()]

    def fetched_in(y: int) -> DataFrame:
        # A range on the raw column, so the scan can skip row groups by their statistics.
        start, end = F.lit(f"{y}-01-01").cast("timestamp_ntz"), F.lit(f"{y + 1}-01-01").cast("timestamp_ntz")
        return films.wiki_records(raw.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end)))

    result = None
    for version, y in enumerate(years, start=1):
        result = loads.upsert_films(table, fetched_in(y), version)
    if years:
        result = loads.upsert_films(table, fetched_in(years[-1]), len(years) + 1)
    return result if result is not None else loads.merge_latest(None, loads.film_candidates(films.wiki_records(raw)))


# --- streams ----------------------------------------------------------------------

RATINGS_TABLE_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint, rated_at timestamp_ntz"


def _read_target(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's target table, or an empty table of its schema when no rows have arrived yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return f"{run}/target", f"{run}/checkpoint"


def stream_ratings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings appended by a streaming query, read back."""
    target, checkpoint = _stream_dirs(spark, "stream_ratings_append")
    streams.ratings_append(spark, data_dir, target, checkpoint, pattern="movie_ratings.parquet")
    return _read_target(spark, target, RATINGS_TABLE_SCHEMA)


def stream_ratings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly received ratings, taken once each by a streaming query, read back."""
    target, checkpoint = _stream_dirs(spark, "stream_ratings_feed")
    streams.ratings_feed(spark, data_dir, target, checkpoint, pattern="rating_arrivals.parquet")
    return _read_target(spark, target, RATINGS_TABLE_SCHEMA)


def stream_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-film, per-value counts kept by a streaming query."""
    target, checkpoint = _stream_dirs(spark, "stream_rating_counts")
    streams.rating_counts(spark, data_dir, target, checkpoint, pattern="movie_ratings.parquet")
    return _read_target(spark, target, "movieId bigint, rating double, ratings bigint")


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day kept by a streaming query, late rows included."""
    target, checkpoint = _stream_dirs(spark, "stream_daily_rating_counts")
    streams.daily_rating_counts(spark, data_dir, target, checkpoint, pattern="movie_ratings.parquet")
    return _read_target(spark, target, "day date, rows bigint")


def stream_daily_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day finalised by a two-day lateness limit."""
    target, checkpoint = _stream_dirs(spark, "stream_daily_counts_watermark")
    streams.daily_counts_with_watermark(spark, data_dir, target, checkpoint, pattern="movie_ratings.parquet")
    return _read_target(spark, target, "day date, rows bigint")


def stream_films_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki records merged into the films table by a streaming query."""
    target, checkpoint = _stream_dirs(spark, "stream_films_upsert")
    streams.films_upsert(spark, data_dir, target, checkpoint, pattern="wiki_records.parquet")
    found = loads.VersionedTable(spark, target).read()
    return found if found is not None else spark.createDataFrame([], loads.UPSERT_SCHEMA)


def stream_movies_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films table with rating counts kept current by a streaming query."""
    run = new_run_dir(spark, "stream_movies_refresh")
    films_path = f"{run}/films"
    write_table(_films(spark, data_dir), films_path, "replace")
    target = f"{run}/movies"
    film_rows = spark.read.parquet(films_path)
    streams.movies_refresh(spark, film_rows, data_dir, target, f"{run}/checkpoint", pattern="movie_ratings.parquet")
    if path_exists(spark, target):
        return spark.read.parquet(target)
    # No ratings have arrived: every film has zero counts.
    return films.movies_with_rating_counts(film_rows, spark.createDataFrame([], RATINGS_TABLE_SCHEMA))
