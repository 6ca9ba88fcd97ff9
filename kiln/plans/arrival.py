"""Arrival-order running maximum without a global sort or shuffle.

Rows arrive in file order: by file path, then by row position in the file
(Parquet's ``_metadata.row_index``). A scan task reads contiguous runs of rows
of one file, so the newest timestamp seen before a row is the larger of

* the maximum over every run that comes earlier in arrival order, and
* the running maximum inside the row's own run.

Pass one records each run (file, first row, maximum). The runs and the file
list have a handful of rows per scan task and per file, so they are brought to
the driver, turned into each run's earlier maximum, and shipped back as a
broadcast of three numpy arrays, behind a size check (see ``MAX_RUNS``). Pass two re-reads the same splits and applies the running
maximum in each run. Both passes are vectorised per Arrow batch, and files are
keyed by a 64-bit hash of their path inside the batches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import shared_dir

# The batch functions below run in Python workers; shipping this module by
# value lets them run where the package is not installed. They use only
# numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNS_SCHEMA = "file_id bigint, first_row bigint, run_max double"


class _Runs:
    """Finds contiguous (file, row) runs across the batches of one scan task."""

    def __init__(self):
        self.file = None
        self.first = 0
        self.last = -2

    def split(self, files: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row, the first row of its run; and the positions where a new run starts."""
        prev_file = np.concatenate([[self.file if self.file is not None else -1], files[:-1]])
        prev_row = np.concatenate([[self.last], rows[:-1]])
        starts = (files != prev_file) | (rows != prev_row + 1)
        if self.file is None:
            starts[0] = True
        pos = np.maximum.accumulate(np.where(starts, np.arange(len(rows)), -1))
        run_first = np.where(pos >= 0, rows[np.maximum(pos, 0)], self.first)
        self.file, self.first, self.last = files[-1], run_first[-1], rows[-1]
        return run_first, np.flatnonzero(starts)


def _segments(n: int, breaks: np.ndarray) -> list[tuple[int, int]]:
    bounds = [0, *[int(b) for b in breaks if b > 0], n]
    return [(bounds[i], bounds[i + 1]) for i in range(len(bounds) - 1)]


def _run_maxima(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs = _Runs()
    found: dict[tuple[int, int], float] = {}
    for b in batches:
        if b.empty:
            continue
        files = b["file_id"].to_numpy(dtype=np.int64)
        ts = b["timestamp"].to_numpy(dtype=np.float64)
        run_first, breaks = runs.split(files, b["row"].to_numpy(dtype=np.int64))
        for start, end in _segments(len(ts), breaks):
            key = (int(files[start]), int(run_first[start]))
            found[key] = np.fmax(found.get(key, -np.inf), np.nanmax(ts[start:end]) if end > start else -np.inf)
    yield pd.DataFrame([(f, r, m) for (f, r), m in found.items()], columns=["file_id", "first_row", "run_max"])


# Largest run table shipped to the tasks (24 bytes per run). A scan has about
# one run per task and file, so this covers inputs of tens of petabytes at the
# default split size; beyond it the rows are first range-partitioned into
# FALLBACK_PARTITIONS parts and checkpointed, which bounds the runs by that number.
MAX_RUNS = 4_000_000
FALLBACK_PARTITIONS = 100_000


def _earlier_maxima(runs: list, paths: dict) -> dict:
    ordered = sorted(runs, key=lambda r: (paths[r.file_id], r.first_row))
    ids = np.array([r.file_id for r in ordered], dtype=np.int64)
    firsts = np.array([r.first_row for r in ordered], dtype=np.int64)
    maxima = np.array([r.run_max for r in ordered], dtype=np.float64)
    before = np.concatenate([[np.nan], np.fmax.accumulate(maxima)[:-1]]) if len(maxima) else maxima
    order = np.lexsort((firsts, ids))
    return {"ids": ids[order], "firsts": firsts[order], "before": before[order]}


def _lookup(table: dict, file_id: int, first_row: int) -> float:
    ids, firsts = table["ids"], table["firsts"]
    lo = np.searchsorted(ids, file_id, "left")
    hi = np.searchsorted(ids, file_id, "right")
    pos = lo + np.searchsorted(firsts[lo:hi], first_row, "left")
    if pos < hi and firsts[pos] == first_row:
        return float(table["before"][pos])
    return np.nan


def newest_before(
    df: DataFrame, out_schema: str, emit: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]
) -> DataFrame:
    """Apply ``emit(batch, newest_before)`` per Arrow batch, in arrival order.

    ``df`` must come straight from a file scan and hold ``file`` (path), ``row``
    (row position in the file) and ``timestamp``. ``newest_before`` is each
    row's largest timestamp among all rows that arrived before it (NaN for the
    first). ``emit`` returns the rows to keep; a ``file_id`` column in them is
    turned back into the ``file`` path.
    """
    spark = df.sparkSession
    keyed = df.withColumn("file_id", F.xxhash64("file"))
    # One row per file: a metadata-sized table.
    paths = {r.file_id: r.file for r in keyed.select("file_id", "file").distinct().collect()}
    body = keyed.drop("file")
    # One pass both checks the size bound and fetches the runs: at most one
    # run more than the bound reaches the driver.
    found = body.select("file_id", "row", "timestamp").mapInPandas(_run_maxima, RUNS_SCHEMA).limit(MAX_RUNS + 1).collect()
    if len(found) > MAX_RUNS:
        # Range bounds come from sampling, which can differ between executions,
        # so the partitioned rows are computed once and saved (a reliable
        # checkpoint in the shared folder); both passes then see the same runs.
        shared_dir(spark)
        ranged = body.repartitionByRange(FALLBACK_PARTITIONS, "file_id", "row").sortWithinPartitions("file_id", "row")
        body = ranged.checkpoint(eager=True)
        found = body.select("file_id", "row", "timestamp").mapInPandas(_run_maxima, RUNS_SCHEMA).collect()
    table = _earlier_maxima(found, paths)
    shared = spark.sparkContext.broadcast({"table": table, "paths": paths})

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = _Runs()
        carried_key, carried = None, np.nan
        table = shared.value["table"]
        for b in batches:
            if b.empty:
                continue
            files = b["file_id"].to_numpy(dtype=np.int64)
            ts = b["timestamp"].to_numpy(dtype=np.float64)
            run_first, breaks = runs.split(files, b["row"].to_numpy(dtype=np.int64))
            newest = np.empty(len(ts))
            for start, end in _segments(len(ts), breaks):
                key = (int(files[start]), int(run_first[start]))
                base = carried if key == carried_key else _lookup(table, *key)
                seg = ts[start:end]
                newest[start:end] = np.fmax.accumulate(np.concatenate([[base], seg[:-1]]))
                carried_key, carried = key, np.fmax(newest[end - 1], seg[-1])
            out = emit(b, newest)
            if "file_id" in out.columns:
                out = out.assign(file=out["file_id"].map(shared.value["paths"])).drop(columns=["file_id"])
            yield out

    return body.mapInPandas(per_partition, out_schema)
