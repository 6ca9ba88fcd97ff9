"""Loading the film job's results: the films and ratings tables, audits, batched and merged loads.

Targets are Parquet folders (or JDBC tables through ``kiln.sources.sinks``).
Each write is one distributed job; nothing passes through the driver except
row counts and batch lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.casts import epoch_to_timestamp
from kiln.functions.money import parse_money
from kiln.operators.records import value_of
from kiln.plans import films
from kiln.plans.films import RATING_VALUES
from kiln.sources.csv import read_csv_by_header, read_ratings_csv
from kiln.sources.files import create_marker, list_names, remove_own_folder
from kiln.sources.records import read_json_array
from kiln.sources.sinks import WriteResult, create_table, write_observed, write_table
from kiln.sources.tables import CATALOGUE_COLUMNS

AUDIT_SCHEMA = "table_name string, rows_written bigint, elapsed_seconds double"
REASONS = ["null_user", "null_movie", "null_timestamp", "null_rating", "bad_rating"]


def ratings_table(ratings: DataFrame) -> DataFrame:
    """The ratings table: the four raw columns unchanged plus ``rated_at`` (UTC, without zone)."""
    return ratings.select(
        "userId", "movieId", "rating", "timestamp", epoch_to_timestamp(F.col("timestamp")).alias("rated_at")
    )


def bulk_load_ratings(ratings: DataFrame, target: str, mode: str = "replace", jdbc: dict | None = None) -> WriteResult:
    """Write every rating row, repeats and nulls kept, replacing or appending to the target."""
    return write_observed(ratings_table(ratings), target, mode, jdbc)


def audit_rows(spark: SparkSession, results: dict[str, WriteResult]) -> DataFrame:
    """One audit row per written table."""
    rows = [(name, r.rows_written, float(r.elapsed_seconds)) for name, r in results.items()]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def run_etl(
    spark: SparkSession,
    wiki_raw: DataFrame,
    catalogue_raw: DataFrame,
    ratings: DataFrame,
    target: str,
    mode: str = "replace",
    jdbc: dict | None = None,
) -> DataFrame:
    """Three raw sources in; ``movies``, ``ratings`` and ``load_audit`` tables out.

    Tables go to Parquet folders below ``target``, or with ``jdbc`` options
    (``url``, ``user``, ``password``, ``driver``, ``batchsize``, ...) to database
    tables of those names; ``target`` then keeps the staged films as Parquet.

    The films result is first written to a staging folder, which runs every
    parse and strict cast: a malformed record or bad catalogue value fails the
    job there, before any target is touched. Then ratings and films are
    written, and one audit row per table. Returns the films table as written.
    """
    return _load_films(spark, films.wiki_records(wiki_raw), catalogue_raw, ratings, target, mode, jdbc)


def run_etl_from_files(
    spark: SparkSession,
    wiki_json: str,
    catalogue_csv: str,
    ratings_csv: str,
    target: str,
    mode: str = "replace",
    jdbc: dict | None = None,
) -> DataFrame:
    """The same job from its raw files: one JSON array of records and two CSV files with header lines.

    A record's position in the array is its order. A missing or malformed file fails
    the job before any target is touched.
    """
    catalogue = read_csv_by_header(spark, catalogue_csv, CATALOGUE_COLUMNS)
    ratings = read_ratings_csv(spark, ratings_csv)
    return _load_films(spark, read_json_array(spark, wiki_json), catalogue, ratings, target, mode, jdbc)


def _load_films(
    spark: SparkSession, records: DataFrame, catalogue_raw: DataFrame, ratings: DataFrame, target: str, mode: str, jdbc: dict | None
) -> DataFrame:
    base = target.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex[:12]}"

    def table(name: str) -> str:
        return name if jdbc is not None else f"{base}/{name}"

    wiki = films.clean_wiki_films(records)
    movies = films.movies_with_rating_counts(
        films.reconcile_films(wiki, films.clean_catalogue(catalogue_raw)), ratings
    )
    try:
        write_table(movies, staging, "replace")
        results = {
            "ratings": bulk_load_ratings(ratings, table("ratings"), mode, jdbc),
            "movies": write_observed(spark.read.parquet(staging), table("movies"), mode, jdbc),
        }
        audit_mode = "append" if mode == "append" else "replace"
        write_table(audit_rows(spark, results), table("load_audit"), audit_mode, jdbc)
    finally:
        if jdbc is None:
            remove_own_folder(spark, staging)
    return spark.read.parquet(staging if jdbc is not None else table("movies"))


def create_films_table(film_rows: DataFrame, target: str) -> DataFrame:
    """Create the films table; fails, leaving the existing table as it was, if the target exists."""
    create_table(film_rows, target)
    return film_rows.sparkSession.read.parquet(target)


def rating_problem(valid_values: Sequence[float] = RATING_VALUES) -> Column:
    """The first reason a rating row is bad, or null for a good row."""
    return (
        F.when(F.col("userId").isNull(), F.lit("null_user"))
        .when(F.col("movieId").isNull(), F.lit("null_movie"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").isin(list(valid_values)), F.lit("bad_rating"))
    )


def quarantine_ratings(ratings: DataFrame, target: str, quarantine: str, mode: str = "replace") -> DataFrame:
    """Write good rating rows to the ratings table and bad ones, with their reason, to a quarantine table.

    Returns the quarantined rows as written.
    """
    checked = ratings.withColumn("reason", rating_problem())
    bulk_load_ratings(checked.filter(F.col("reason").isNull()).drop("reason"), target, mode)
    write_table(checked.filter(F.col("reason").isNotNull()), quarantine, mode)
    return ratings.sparkSession.read.parquet(quarantine)


# --- batched loads with durable progress -------------------------------------------

def _batch_of(seconds: int) -> Column:
    return F.floor(F.col("timestamp") / F.lit(seconds)).cast("bigint")


# Folder name Spark gives a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def batch_path(data: str, batch: int | None) -> str:
    """The partition folder of one batch below the data folder."""
    return f"{data}/batch={NULL_PARTITION if batch is None else batch}"


def batch_contents(ratings: DataFrame, batch_seconds: int) -> dict[int | None, str]:
    """What each batch of the ratings holds, as ``rows_sum``: its row count and the sum of its rows' hashes.

    One partial aggregate; the driver gets one row per span of time.
    """
    columns = ["userId", "movieId", "rating", "timestamp"]
    # Hashes skip nulls, so where they stand is hashed as well.
    row = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(20,0)")
    found = ratings.groupBy(_batch_of(batch_seconds).alias("batch")).agg(F.count("*").alias("n"), F.sum(row).alias("total"))
    return {r["batch"]: f"{r['n']}_{r['total']}" for r in found.collect()}


OPEN = "open"


class LoadProgress:
    """The records of a batched load: empty files whose names say what became of each batch.

    A record is never changed. The one with the highest number counts: it holds the
    batch's content once that is written, or ``open`` while the batch is not to be trusted.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.folder = f"{target.rstrip('/')}/_progress"

    def latest(self) -> dict[int | None, tuple[int, str]]:
        """Number and state of the newest record of each batch."""
        found: dict[int | None, tuple[int, str]] = {}
        for name in list_names(self.spark, self.folder):
            if name.startswith("batch."):
                _, tag, number, state = name.split(".")
                batch = None if tag == "none" else int(tag)
                found[batch] = max(found.get(batch, (0, "")), (int(number), state))
        return found

    def committed(self) -> dict[int | None, str]:
        """Content of each batch that is completely written."""
        return {batch: state for batch, (_, state) in self.latest().items() if state != OPEN}

    def record(self, states: dict[int | None, str]) -> None:
        latest = self.latest()
        for batch, state in states.items():
            tag, number = "none" if batch is None else batch, latest.get(batch, (0, ""))[0] + 1
            create_marker(self.spark, f"{self.folder}/batch.{tag}.{number}.{state}")

    def hold_span(self, seconds: int) -> None:
        """Record the batches' span of time; fails if the target was loaded with another one."""
        held = {n for n in list_names(self.spark, self.folder) if n.startswith("span.")}
        if held - {f"span.{seconds}"}:
            raise ValueError(f"the target was loaded in batches of another span: {sorted(held)}, not {seconds} seconds")
        create_marker(self.spark, f"{self.folder}/span.{seconds}")


def _wave_rows(ratings: DataFrame, wave: Sequence[int | None], batch_seconds: int) -> DataFrame:
    """The rows of the batches in one wave, with their ``batch`` number.

    A wave is either numbered batches or the no-timestamp batch alone, so its
    condition on the raw column (a range, or a null test) reaches the Parquet
    scan, which skips row groups outside it; the batch test then keeps exactly
    the wave's rows.
    """
    ts = F.col("timestamp")
    batch = _batch_of(batch_seconds)
    if list(wave) == [None]:
        return ratings_table(ratings.filter(ts.isNull())).withColumn("batch", batch)
    lo, hi = min(wave) * batch_seconds, (max(wave) + 1) * batch_seconds
    kept = ratings.filter((ts >= F.lit(lo)) & (ts < F.lit(hi))).filter(batch.isin(list(wave)))
    return ratings_table(kept).withColumn("batch", batch)


def _waves(pending: Sequence[int | None], size: int) -> list[list[int | None]]:
    numbered = [b for b in pending if b is not None]
    waves = [numbered[i:i + size] for i in range(0, len(numbered), size)]
    return waves + ([[None]] if None in pending else [])


def load_ratings_in_batches(
    ratings: DataFrame, target: str, batch_seconds: int = 30 * 86400, batches_per_write: int = 64
) -> DataFrame:
    """Load ratings batch by batch, recording each committed batch, and resume where a run stopped.

    Batches are fixed spans of ``timestamp``; rows with no timestamp form their
    own batch. Pending batches are written in waves of up to
    ``batches_per_write``: one scan of the source per wave, each batch into its
    own partition folder by dynamic partition overwrite (rows without a
    timestamp form a wave of their own), so a wave replaces
    exactly its batches' folders and nothing else.

    After the wave, the content of each of its batches is recorded. A later run
    skips batches whose recorded content is still that of the source, and writes
    all others anew: those never written, those of a wave that was cut off, and
    those that have got other rows since. Batches that the source no longer has leave the
    target. So every source row ends up in the target exactly as often as it
    occurs. A target keeps its span; another ``batch_seconds`` is an error.
    Returns the target's content.
    """
    if batches_per_write < 1:
        raise ValueError("batches_per_write must be at least 1")
    spark = ratings.sparkSession
    progress = LoadProgress(spark, target)
    progress.hold_span(batch_seconds)
    wanted, done = batch_contents(ratings, batch_seconds), progress.committed()
    pending = sorted((b for b in wanted if done.get(b) != wanted[b]), key=lambda b: (b is None, b))
    progress.record({b: OPEN for b in done if b not in wanted})
    for wave in _waves(pending, batches_per_write):
        progress.record({b: OPEN for b in wave if b in done})
        (
            _wave_rows(ratings, wave, batch_seconds)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{target.rstrip('/')}/data")
        )
        progress.record({b: wanted[b] for b in wave})
    return read_batched_ratings(spark, target)


def read_batched_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The committed content of a batched ratings load."""
    done = LoadProgress(spark, target).committed()
    data = f"{target.rstrip('/')}/data"
    if not done:
        return spark.createDataFrame([], "userId bigint, movieId bigint, rating double, timestamp bigint, rated_at timestamp_ntz")
    paths = [batch_path(data, b) for b in sorted(done, key=lambda b: (b is None, b))]
    return spark.read.parquet(*paths)


# --- latest-wins merge by title id ---------------------------------------------------

UPSERT_COLUMNS = ["imdb_id", "seq", "fetched_at", "title", "box_office"]
UPSERT_SCHEMA = "imdb_id string, seq bigint, fetched_at timestamp_ntz, title string, box_office double"


def film_candidates(records: DataFrame) -> DataFrame:
    """Parsed records reduced to the merge columns; records without a title id are skipped."""
    present = films.with_title_id(films.present_films(records)).filter(F.col("imdb_id").isNotNull())
    return present.select(
        "imdb_id", "seq", "fetched_at", value_of("title").alias("title"),
        parse_money(films.box_office_text()).alias("box_office"),
    )


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per title id: the greatest ``fetched_at``, ties by greatest ``seq`` (a partial aggregate)."""
    order = F.struct("fetched_at", "seq")
    rest = [c for c in UPSERT_COLUMNS if c != "imdb_id"]
    best = rows.groupBy("imdb_id").agg(F.max_by(F.struct(*rest), order).alias("_w"))
    return best.select("imdb_id", *[F.col(f"_w.{c}").alias(c) for c in rest])


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of candidates into a table keyed by title id, the latest fetch winning.

    Existing ids are updated when the batch holds a later fetch, new ids are
    inserted, and merging the same batch again changes nothing.
    """
    incoming = batch.select(*UPSERT_COLUMNS)
    both = incoming if current is None else current.select(*UPSERT_COLUMNS).unionByName(incoming)
    return latest_per_id(both)


class VersionedTable:
    """A table kept as numbered, immutable versions with a log of committed versions.

    Each merge writes a complete new version folder and then records its number
    as a marker file, so readers only ever see committed versions and a merge
    cut off midway leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_versions"

    def versions(self) -> list[int]:
        names = list_names(self.spark, self.log)
        return sorted(int(n[len("v-"):-len(".done")]) for n in names if n.startswith("v-") and n.endswith(".done"))

    def path(self, version: int) -> str:
        return f"{self.root}/version={version:08d}"

    def read(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(self.path(vs[-1])) if vs else None

    def commit(self, df: DataFrame, version: int) -> None:
        write_table(df, self.path(version), "replace")
        create_marker(self.spark, f"{self.log}/v-{version}.done")


def upsert_films(table: VersionedTable, records_batch: DataFrame, version: int) -> DataFrame:
    """Merge one batch of parsed records into the versioned films table as ``version``.

    A version already committed is left as it is, which makes re-running a
    batch a no-op.
    """
    if version in table.versions():
        return table.read(before=version + 1)
    merged = merge_latest(table.read(before=version), film_candidates(records_batch))
    table.commit(merged, version)
    return table.read(before=version + 1)
