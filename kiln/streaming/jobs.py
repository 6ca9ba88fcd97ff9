"""Streaming versions of the loads and aggregates.

Sources are folders of Parquet files read with ``readStream``; a glob filter
picks one table's files when a folder holds several. Every query keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off,
and every sink is exactly-once:

* appends go to Spark's file sink, whose commit log makes each micro-batch
  visible once;
* aggregates keep their running state in the state store and rewrite their
  complete result table per micro-batch, so a re-run batch rewrites the same
  result;
* merges write numbered table versions keyed by the micro-batch id (see
  :class:`kiln.plans.loads.VersionedTable`).

``available_now`` processes everything present and stops, which is how the
jobs run as scheduled batches; without it they run until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln.functions.casts import epoch_to_timestamp
from kiln.operators.reconcile import attach_counts, count_values
from kiln.plans import films
from kiln.plans.films import RATING_COLUMNS, RATING_VALUES
from kiln.plans.loads import VersionedTable, film_candidates, merge_latest, ratings_table
from kiln.sources.records import parse_records
from kiln.sources.sinks import write_table
from kiln.sources.tables import RATING_COLUMNS as RATING_TYPES

RATINGS_SCHEMA = ", ".join(f"{c} {t}" for c, t in RATING_TYPES.items())
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WIKI_SCHEMA = "seq bigint, fetched_at timestamp_ntz, doc string"


def read_stream(spark: SparkSession, folder: str, schema: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _overwrite(target: str):
    def sink(batch: DataFrame, _batch_id: int) -> None:
        write_table(batch, target, "replace")

    return sink


def ratings_append(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    pattern: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append arriving ratings, with ``rated_at``, to the ratings table exactly once."""
    stream = ratings_table(read_stream(spark, source, RATINGS_SCHEMA, pattern, files_per_batch))
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def ratings_feed(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    pattern: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Take ratings from a feed into the ratings table once each, however often and late the feed delivers them again.

    Rows with the same rater, film, rating and time are one rating; what else the feed says of a delivery doesn't count. The ratings
    taken so far are kept as state, spread over the cluster by hash and stored on disk, so it may outgrow the memory.
    """
    stream = read_stream(spark, source, RATINGS_SCHEMA, pattern, files_per_batch)
    fresh = ratings_table(stream.dropDuplicates(list(RATING_TYPES)))
    writer = fresh.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        return _run(writer.outputMode("append"), available_now)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def rating_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    pattern: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep per-film, per-value rating counts current as rating files arrive."""
    stream = read_stream(spark, source, RATINGS_SCHEMA, pattern, files_per_batch)
    valid = stream.filter(F.col("movieId").isNotNull() & F.col("userId").isNotNull() & F.col("rating").isNotNull())
    counts = valid.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(_overwrite(target)), available_now)


def daily_rating_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    pattern: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Rows per UTC day, late rows counted in their own day however late they come."""
    stream = read_stream(spark, source, RATINGS_SCHEMA, pattern, files_per_batch)
    daily = stream.groupBy(F.to_date(epoch_to_timestamp(F.col("timestamp"))).alias("day")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    writer = daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(_overwrite(target)), available_now)


def daily_counts_with_watermark(
    spark: SparkSession, source: str, target: str, checkpoint: str, lateness: str = "2 days",
    pattern: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Rows per UTC day, each day written once when the watermark passes it.

    Rows arriving more than ``lateness`` behind the newest timestamp seen are
    dropped, which bounds the state to the open days.
    """
    stream = read_stream(spark, source, RATINGS_SCHEMA, pattern, files_per_batch)
    # Event time as an instant; one-day windows are aligned to UTC midnight.
    timed = stream.withColumn("event_time", F.timestamp_seconds("timestamp"))
    daily = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"), "rows")
    )
    writer = daily.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def films_upsert(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    pattern: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Merge arriving wiki records into the films table by title id, latest fetch winning."""
    table = VersionedTable(spark, target)
    stream = read_stream(spark, source, WIKI_SCHEMA, pattern, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            return
        candidates = film_candidates(parse_records(batch, keep=("seq", "fetched_at")))
        table.commit(merge_latest(table.read(before=batch_id), candidates), batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def movies_refresh(
    spark: SparkSession, film_rows: DataFrame, source: str, target: str, checkpoint: str,
    pattern: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the films table's rating-count columns current as ratings arrive.

    The running counts per film live in the state store; each micro-batch joins
    them to the (batch) films table and rewrites it.
    """
    stream = read_stream(spark, source, RATINGS_SCHEMA, pattern, files_per_batch)
    counts = count_values(stream, "movieId", "rating", RATING_VALUES)

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        write_table(attach_counts(film_rows, batch, "kaggle_id", "movieId", RATING_COLUMNS), target, "replace")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return _run(writer, available_now)


def films_for_refresh(wiki_raw: DataFrame, catalogue_raw: DataFrame) -> DataFrame:
    """The reconciled films that :func:`movies_refresh` keeps counts for."""
    wiki = films.clean_wiki_films(films.wiki_records(wiki_raw))
    return films.reconcile_films(wiki, films.clean_catalogue(catalogue_raw))
