"""CSV files with a header line, matched to columns by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.casts import strict_cast
from kiln.sources.tables import RATING_COLUMNS


def read_csv_by_header(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    multiline: bool = True,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read CSV text columns by header name, whatever their order or extra columns.

    Fields may be quoted with double quotes, with doubled quotes inside, and may
    hold separators and line breaks (``multiline``; this makes each file a
    single split, so keep it off for large files without quoted line breaks).
    All files of one read share one header line (Spark checks each file's header
    against it and fails on a mismatch). Values are kept as text, spaces
    included; only an empty field reads as null,
    unless ``null_tokens`` lists more texts to treat as missing. A missing
    column or path fails the job.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(list(path) if not isinstance(path, str) else path)
    )
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    selected = []
    for c in columns:
        value = F.nullif(F.col(f"`{c}`"), F.lit(""))
        if null_tokens:
            value = F.when(~value.isin(list(null_tokens)), value)
        selected.append(value.alias(c))
    return df.select(*selected)


def read_ratings_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """User ratings from CSV files, typed; a value that is not a number fails the job.

    Ratings hold no line breaks, so large files are read in many splits. The one-row generator
    keeps all four casts even where a query needs only some of the columns.
    """
    text = read_csv_by_header(spark, path, list(RATING_COLUMNS), multiline=False)
    typed = [strict_cast(F.col(name), kind, name).alias(name) for name, kind in RATING_COLUMNS.items()]
    return text.select(F.inline(F.array(F.struct(*typed))))
