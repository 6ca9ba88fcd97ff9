"""The history of wiki films: every version of their title and box office with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.plans.loads import film_candidates

TRACKED = ["title", "box_office"]


def films_history(records: DataFrame) -> DataFrame:
    """One row per title id and version, from parsed records in any order of arrival.

    A film's records are compared in the order of their fetching (ties by ``seq``). One that differs from the record before it
    opens a version, also when it returns to earlier values. A version holds until the next one opens; the last one's
    ``valid_to`` is null. Both windows need the same order, so the records are shuffled and sorted once.
    """
    fetched = Window.partitionBy("imdb_id").orderBy("fetched_at", "seq")
    same = F.lag("seq").over(fetched).isNotNull()
    for column in TRACKED:
        same &= F.col(column).eqNullSafe(F.lag(column).over(fetched))
    opening = film_candidates(records).withColumn("same", same).filter(~F.col("same"))
    return opening.select(
        "imdb_id", F.row_number().over(fetched).alias("version"), "seq", *TRACKED, F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(fetched).alias("valid_to"),
    )
