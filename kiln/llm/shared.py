"""Helpers shared by the corpus operators: settled tables, free column names and bounded key filters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import new_run_dir

# Bits of a key filter; 2^27 bits are 16 MB, whatever the number of keys.
FILTER_BITS = 1 << 27
# Bits that Spark's bitmap aggregate holds in one value.
BITMAP_BITS = 32768
# Bytes of rows that a Python worker is handed at once while a table is written; a larger row comes alone.
BATCH_BYTES = 4 << 20


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    Cuts the lineage, so that later stages survive a lost executor without
    repeating the work, and lets adaptive execution see the real sizes. Python
    steps get their rows in small batches, since executor and worker each hold whole batches of texts.
    It is read without vectored reads, for which each reading thread keeps a buffer outside the heap.
    """
    path = new_run_dir(df.sparkSession, purpose)
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(name)
    conf.set(name, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        conf.set(name, before)
    reader = df.sparkSession.read.option("parquet.hadoop.vectored.io.enabled", "false")
    return reader.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the table does not use yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def key_filter(keys: DataFrame, key: Column, bits: int = FILTER_BITS) -> DataFrame:
    """A bitmap of hashed keys: at most ``bits / 32768`` rows of 4 KB, so it can always be broadcast.

    A key in ``keys`` always passes :func:`may_hold`; another key passes by chance, more
    often the fuller the bitmap. Use it to save work before an exact step.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    part = F.floor(slot / BITMAP_BITS).cast("int")
    return (
        keys.select(part.alias("filter_part"), (slot % BITMAP_BITS).alias("bit"))
        .groupBy("filter_part")
        .agg(F.bitmap_construct_agg("bit").alias("filter_bits"))
    )


def may_hold(df: DataFrame, key: Column, filters: DataFrame, flag: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add the boolean column ``flag``: false if the filter surely lacks the key."""
    part, held = free_name(df, "filter_part"), free_name(df, "filter_bits")
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    position = (slot % BITMAP_BITS).cast("int")
    small = filters.select(F.col("filter_part").alias(part), F.col("filter_bits").alias(held))
    byte = F.conv(F.hex(F.substr(F.col(held), F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        df.withColumn(part, F.floor(slot / BITMAP_BITS).cast("int"))
        .join(F.broadcast(small), part, "left")
        .withColumn(flag, F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False)))
        .drop(part, held)
    )


def without_ids(df: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose key is not in ``dropped``, unchanged.

    Only rows that a bounded key filter lets through are shuffled for the exact
    anti join; all others, usually the bulk of the corpus, stay where they are.
    Rows with a null key are kept.
    """
    flag = free_name(df, "maybe_dropped")
    marked = may_hold(df, F.col(key), key_filter(dropped, F.col(key)), flag)
    surely = marked.filter(~F.col(flag)).select(*df.columns)
    asked = marked.filter(F.col(flag)).select(*df.columns).join(dropped.select(key), key, "left_anti")
    return surely.unionByName(asked.select(*df.columns))


def table_parts(df: DataFrame, text_col: str, chars: int) -> Iterator[pa.Table]:
    """The rows of a table in parts of about so many characters of text each, one part at a time on the driver.

    For tables that every task needs whole, such as test items: however large the table, a part
    has a bounded size and can be handed to all tasks. A row longer than that makes its part longer.
    """
    size = df.agg(F.sum(F.length(text_col))).first()[0] or 0
    parts = -(-size // chars)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for number in range(parts):
        rows = (df if parts == 1 else df.filter(part == number)).toArrow()
        if rows.num_rows:
            yield rows
