"""How many rows each stage of the film job keeps, in one pass over each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.dates import parse_date_text
from kiln.functions.text import TITLE_ID
from kiln.operators.records import has_any_key, has_key
from kiln.plans import films


def _is_film() -> Column:
    required = F.lit(True)
    for key in films.REQUIRED_KEYS:
        required &= has_key(key)
    return required & has_any_key(films.DIRECTOR_KEYS) & ~has_any_key(films.SERIES_KEYS)


def stage_row_counts(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``stage, rows`` for the raw records, the film records, the first one per title id, the clean catalogue and the films.

    Both sources are summed up per title id, partly before the shuffle, so a title id or the lack of one may
    occur any number of times. The sums of both sides then meet once per title id: the films are as many as its catalogue
    rows, without those that the date rule takes for another film.
    """
    date_text = films.with_aliases(films.with_title_id(records)).select(
        "imdb_id", "seq", _is_film().alias("film"), films.release_date_text().alias("date_text"))
    wiki = date_text.groupBy("imdb_id").agg(
        F.count("*").alias("raw"), F.count_if("film").alias("present"),
        F.min_by(F.struct("date_text"), F.when(F.col("film"), F.col("seq"))).alias("first"),
    )
    late = parse_date_text(F.col("first.date_text")) > F.lit(films.WIKI_DATE_AFTER).cast("date")
    wiki = wiki.select("imdb_id", "raw", "present", F.coalesce(late, F.lit(False)).alias("late"))

    early = F.col("release_date") < F.lit(films.CATALOGUE_DATE_BEFORE).cast("date")
    title_id = F.when(F.col("imdb_id").rlike(f"^{TITLE_ID}$"), F.col("imdb_id"))
    listed = catalogue.groupBy(title_id.alias("imdb_id")).agg(F.count("*").alias("rows"), F.count_if(early).alias("early"))

    both = wiki.join(listed, "imdb_id", "full")
    kept = F.when(F.col("present") > 0, F.col("rows") - F.when(F.col("late"), F.col("early")).otherwise(0))
    counts = {
        "wiki_raw": F.sum("raw"), "wiki_present": F.sum("present"), "wiki_unique": F.count_if(F.col("present") > 0),
        "catalogue_clean": F.sum("rows"), "films": F.sum(kept),
    }
    row = both.agg(*[F.coalesce(count, F.lit(0)).alias(stage) for stage, count in counts.items()])
    return row.select(F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in counts])).alias("s")).select("s.*")
