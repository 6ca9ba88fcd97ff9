"""Sparse JSON records: one object per record, keys and value types varying by record.

A record is held as two maps over the same keys, exactly as written in the JSON
text (case, inner and trailing spaces and Unicode kept):

* ``attrs``  the value: a JSON string as itself, JSON null as null, any other
  value as compact JSON text with members and items in their original order;
* ``kinds``  the value's kind: string, array, object, number, boolean or null.

A key present with a JSON null value stays in both maps, so presence and
nullness remain distinct. Malformed text fails the job instead of giving an
empty or partial result.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import ARRAY, BOOLEAN, NULL, NUMBER, OBJECT, STRING

# Executors get this module's Python steps with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JSON as the standard has it; bad text fails the job.
STRICT = {"mode": "FAILFAST", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _kind(type_name: Column) -> Column:
    return (
        F.when(type_name == "STRING", F.lit(STRING))
        .when(type_name == "VOID", F.lit(NULL))
        .when(type_name.startswith("ARRAY"), F.lit(ARRAY))
        .when(type_name.startswith("OBJECT"), F.lit(OBJECT))
        .when(type_name == "BOOLEAN", F.lit(BOOLEAN))
        .otherwise(F.lit(NUMBER))
    )


def record_maps(doc: Column) -> tuple[Column, Column]:
    """The ``attrs`` and ``kinds`` maps of JSON object text; fails on anything but an object."""
    # The text must be the first of exactly two items, so anything after the object is found.
    items = F.from_json(F.concat(F.lit("["), doc, F.lit(",{}]")), "array<map<string,string>>", STRICT)
    message = F.concat(F.lit("malformed JSON record: "), F.substring(F.coalesce(doc, F.lit("null")), 1, 200))
    sound = F.coalesce((F.size(items) == 2) & F.get(items, F.lit(0)).isNotNull(), F.lit(False))
    attrs = F.when(sound, F.get(items, F.lit(0))).otherwise(F.raise_error(message))
    variants = F.from_json(doc, "map<string,variant>", {"mode": "FAILFAST"})
    kinds = F.transform_values(variants, lambda _k, v: _kind(F.schema_of_variant(v)))
    return attrs, kinds


def parse_records(df: DataFrame, doc: str = "doc", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse a column of JSON object text into ``attrs`` and ``kinds`` maps, keeping the listed columns.

    The maps come out of a one-row generator, so later filters and projections
    on them are evaluated on the parsed maps: the optimizer cannot push a
    predicate such as a key-presence test below the parse and re-parse the
    text once per reference.
    """
    attrs, kinds = record_maps(F.col(doc))
    return df.select(*keep, F.inline(F.array(F.struct(attrs.alias("attrs"), kinds.alias("kinds")))))


def read_json_lines(spark: SparkSession, path: str, order: str | None = None) -> DataFrame:
    """JSON Lines files, one object per line, parsed in parallel.

    ``order`` names a field of each object that gives the record order; without it
    the order is file path, then line position.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("path"), F.monotonically_increasing_id().alias("pos"), F.col("value").alias("doc")
    )
    parsed = parse_records(lines, keep=("path", "pos", "doc"))
    if order is not None:
        return parsed.withColumn("seq", F.col("attrs")[order].cast("bigint")).drop("path", "pos")
    return parsed


def _bare(text: str, quoted: bool) -> tuple[int, bool]:
    """How many more brackets a piece of JSON text opens than it closes, and whether it ends inside a string."""
    parts = re.sub(r"(?s)\\.", "", text).split('"')
    bare = "".join(parts[int(quoted)::2])
    return bare.count("{") + bare.count("[") - bare.count("]"), quoted ^ (len(parts) % 2 == 0)


def _block_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each block of a file does to the nesting, once if it starts outside a string and once if inside."""
    found: dict[tuple[str, int], list] = {}
    for batch in batches:
        for file, start, text in batch.itertuples(index=False):
            inner = start > 0 or (file, start) in found
            for ends in found.setdefault((file, start), [[False, 0, Counter()], [True, 0, Counter()]]):
                if inner and not ends[0]:
                    ends[1] -= 1
                    ends[2][ends[1]] += 1
                more, ends[0] = _bare(text, ends[0])
                ends[1] += more
    rows = [(*block, inside, quoted, depth, list(closed), list(closed.values()))
            for block, both in found.items() for inside, (quoted, depth, closed) in zip((False, True), both)]
    yield pd.DataFrame(rows, columns=["file", "start", "inside", "quoted", "depth", "levels", "closed"])


def _block_starts(pieces: DataFrame, path: str) -> dict[tuple[str, int], tuple[str, int, int, bool]]:
    """For each block the array it starts in, the records before it, the depth, and whether it starts in a string.

    The driver gets two short rows for each block.
    """
    schema = "file string, start bigint, inside boolean, quoted boolean, depth bigint, levels array<bigint>, closed array<bigint>"
    sums = {(r.file, r.start, r.inside): r for r in pieces.mapInPandas(_block_sums, schema).collect()}
    starts, array, seq, depth, quoted = {}, None, 0, 0, False
    for file, start in sorted({block[:2] for block in sums}):
        if start == 0 and depth == 0:
            array, seq = file, 0
        starts[file, start] = (array, seq, depth, quoted)
        block = sums[file, start, quoted]
        seq += sum(n for level, n in zip(block.levels, block.closed) if depth + level == 1)
        depth, quoted = depth + block.depth, block.quoted
    if depth or quoted or not starts:
        raise ValueError(f"malformed JSON array, not closed: {path}")
    return starts


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """A file that holds one JSON array of objects, with ``seq`` the position in the array.

    A large file is read by many tasks: it is cut at closing braces, a first pass finds how deep each block of the file starts, and
    a second one puts the records together. An array may also be cut into several files of a folder, which go on in the order of
    their names. Where a folder's files hold an array each, ``path`` tells them apart.
    """
    pieces = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    starts = _block_starts(pieces, path)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The text of each record with what stands before it, in one part for each block that it touches."""
        block, kept = None, []
        for batch in batches:
            rows = []
            for file, start, text in batch.itertuples(index=False):
                inner = start > 0 or block == (file, start)
                if block != (file, start):
                    if block:
                        rows.append((array, seq, *block, "".join(kept)))
                    block, kept = (file, start), []
                    array, seq, depth, quoted = starts[block]
                if inner:
                    kept.append("}")
                    depth -= not quoted
                    if depth == 1 and not quoted:
                        rows.append((array, seq, *block, "".join(kept)))
                        seq, kept = seq + 1, []
                kept.append(text)
                more, quoted = _bare(text, quoted)
                depth += more
            yield pd.DataFrame(rows, columns=["path", "seq", "file", "start", "text"])
        if block:
            yield pd.DataFrame([(array, seq, *block, "".join(kept))], columns=["path", "seq", "file", "start", "text"])

    found = pieces.mapInPandas(parts, "path string, seq int, file string, start bigint, text string")
    ordered = F.sort_array(F.collect_list(F.struct("file", "start", "text")))
    whole = found.groupBy("path", "seq").agg(F.array_join(ordered["text"], "").alias("text"))
    space, text, first = r"[ \t\r\n]*", F.col("text"), F.col("seq") == 0
    record = rf"(?s)^{space}([\[,]){space}(\{{.*\}})$"
    sound = F.regexp_extract(text, record, 1) == F.when(first, "[").otherwise(",")
    end = F.when(first, text.rlike(rf"^{space}\[{space}\]{space}$")).otherwise(text.rlike(rf"^{space}\]{space}$"))
    # The end of the array gives no record.
    doc = F.when(sound, F.array(F.regexp_extract(text, record, 2))).when(end, F.array().cast("array<string>"))
    doc = doc.otherwise(F.raise_error(F.concat(F.lit("malformed JSON array: "), "path")))
    return parse_records(whole.select("path", "seq", F.explode(doc).alias("doc")), keep=("path", "seq", "doc"))
