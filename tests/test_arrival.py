"""Late ratings in arrival order, against a plain running maximum over the files in order."""

import numpy as np
import pandas as pd
import pytest

from kiln.plans.ratings_reports import late_ratings


@pytest.fixture(params=["scan", "range-partitioned"])
def route(request, monkeypatch):
    from kiln.plans import arrival

    if request.param == "range-partitioned":
        monkeypatch.setattr(arrival, "MAX_RUNS", 1)
        monkeypatch.setattr(arrival, "FALLBACK_PARTITIONS", 5)
    return request.param


def test_late_ratings_match_running_max(spark, scratch, route):
    rng = np.random.default_rng(7)
    frames = []
    for f in range(3):
        n = 2500
        ts = 1_000_000 + np.arange(n) * 600 + f * n * 600
        late = rng.random(n) < 0.05
        ts = np.where(late, ts - rng.integers(0, 400 * 86400, n), ts)
        frame = pd.DataFrame({"userId": rng.integers(1, 50, n), "movieId": rng.integers(1, 30, n),
                              "rating": rng.integers(1, 11, n) / 2.0, "timestamp": ts.astype("int64")})
        frame.loc[5, "rating"] = np.nan
        frame.loc[7] = frame.loc[6]
        frames.append(frame)
        spark.createDataFrame(frame).coalesce(1).write.parquet(f"{scratch}/part-{f}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        src = spark.read.parquet(*[f"{scratch}/part-{f}" for f in range(3)])
        assert src.rdd.getNumPartitions() > 3
        got = late_ratings(src, lateness_seconds=86400).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    whole = pd.concat(frames, ignore_index=True)
    ts = whole["timestamp"].to_numpy(dtype=float)
    before = np.concatenate([[np.nan], np.fmax.accumulate(ts)[:-1]])
    expected = np.flatnonzero(before - ts > 86400)
    got_pos = sorted(int(r.row) + 2500 * int(r.file.split("part-")[1][0]) for r in got.itertuples())
    assert got_pos == expected.tolist()
    assert (got["late_by_seconds"] > 86400).all()
