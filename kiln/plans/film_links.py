"""Find the catalogue films of wiki records that the film job loses because their title id is missing or unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.dates import parse_date_text
from kiln.operators.records import has_any_key, value_of
from kiln.plans import films
from kiln.session import staged


def _match_key(title: str, year: str) -> list:
    """Title and year to match by: lower case without outer spaces, null if there is nothing to compare."""
    text = F.nullif(F.trim(F.lower(title)), F.lit(""))
    return [F.when(F.col(year).isNotNull(), text).alias("key"), F.col(year).alias("key_year")]


def lost_records(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Film records whose title id is null or not in the catalogue."""
    known = catalogue.select("imdb_id").filter("imdb_id is not null").distinct()
    return facts.filter("is_film").join(known, "imdb_id", "left_anti")


def free_films(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows of the catalogue ids that no wiki record is linked to by a title id."""
    linked = catalogue.join(facts.select("imdb_id").distinct(), "imdb_id", "left_semi").select("id").distinct()
    return catalogue.join(linked, "id", "left_anti")


def recover_film_links(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per lost record: title, release year, how many free films have both, and the film's id if it is the only one.

    Titles are compared in lower case without outer spaces, accents included. Free films are first reduced to one row for
    each title and year, with their number and one id, so a common title adds no rows to the join.
    """
    # Parsed once; everything below reads these few columns.
    dated = films.with_aliases(films.with_title_id(records))
    facts = staged(dated.select(
        "seq", "imdb_id", value_of("title").alias("title"), F.year(parse_date_text(films.release_date_text())).alias("year"),
        (has_any_key(films.DIRECTOR_KEYS) & ~has_any_key(films.SERIES_KEYS)).alias("is_film"),
    ), "wiki-links")
    typed = staged(catalogue.select("id", "imdb_id", "title", F.year("release_date").alias("year")), "catalogue-links")

    free = free_films(facts, typed).select("id", *_match_key("title", "year")).filter("key is not null").distinct()
    by_title = free.groupBy("key", "key_year").agg(F.count("*").alias("found"), F.min("id").alias("one"))
    lost = lost_records(facts, typed).select("seq", "title", "year", *_match_key("title", "year"))
    joined = lost.join(by_title, ["key", "key_year"], "left")
    return joined.select(
        "seq", "title", "year", F.coalesce("found", F.lit(0)).alias("candidates"), F.when(F.col("found") == 1, F.col("one")).alias("kaggle_id"))
