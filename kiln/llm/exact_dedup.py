"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Two texts can only be equal if their lengths are, and their first characters
are. Each step looks closer at the rows that the step before could not tell
apart, so the full content is hashed only where a copy is still possible. What
a step has found reaches the next scan as a bitmap of bounded size, so no step
shuffles any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.shared import key_filter, may_hold, settled, without_ids
from kiln.sources.tables import read_table

PREFIX_CHARS = 256


def _shared_keys(rows: DataFrame, key: Column) -> DataFrame:
    """A filter of the keys that at least two rows have."""
    counted = rows.select(key.alias("k")).groupBy("k").count().filter("count > 1")
    return key_filter(counted, F.col("k"))


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = PREFIX_CHARS,
    digest_all: bool = False,
) -> DataFrame:
    """Group documents with identical text; the largest id of a group is the one to keep.

    Returns one row per document: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. The
    digest is null for a text that was told apart before its full content was needed, unless
    ``digest_all`` asks for every digest. A null text counts as empty. Ids should be unique; rows that
    share an id are kept or dropped together. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    length = F.octet_length("t")
    same_length = may_hold(rows, length, _shared_keys(rows, length), "open")

    start = F.struct(length.alias("n"), F.xxhash64(F.substring("t", 1, prefix_chars)).alias("h"))
    open_rows = same_length.filter("open")
    same_start = may_hold(same_length, start, _shared_keys(open_rows, start), "alike")

    # Only texts that no step has told apart are compared by their full hash; the others' digests are just shown.
    unclear = F.col("open") & F.col("alike")
    digest = F.sha2("t", 256)
    hashed = settled(
        same_start.select("id", F.when(unclear, digest).alias("sha"), (digest if digest_all else F.when(unclear, digest)).alias("shown")),
        "text-digests")

    # Groups are written first, so that both sides of the join below are plain shuffles, which
    # adaptive execution splits where one text has very many copies.
    groups = settled(
        hashed.filter("sha is not null").groupBy("sha").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1"),
        "copy-groups",
    )
    match = F.coalesce("sha", F.concat(F.lit("only "), F.col("id").cast("string")))
    joined = hashed.withColumn("match", match).join(groups.withColumnRenamed("sha", "match"), "match", "left")
    keep = F.coalesce("keep_id", "id")
    return joined.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("id") == keep).alias("kept"), F.col("shown").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies of a text that a larger id also has; rows and columns as they were."""
    dropped = settled(copy_groups(docs, id_col, text_col).filter(~F.col("kept")).select(id_col), "dropped-copies")
    return without_ids(docs, dropped, id_col)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copy groups of the documents table, with the digest of every text."""
    return copy_groups(read_table(spark, folder, "documents"), digest_all=True)


# What document_copies returns, in DuckDB's SQL.
DOCUMENT_COPIES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS t FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM d
"""
