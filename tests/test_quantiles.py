"""Exact quantiles against numpy."""

import numpy as np
import pytest

from kiln.operators.quantiles import exact_quantiles


def test_quantiles_of_distinct_numbers(spark):
    draw = np.random.default_rng(2)
    groups = {
        "plain": draw.standard_normal(5000), "wide": np.concatenate([10.0 ** draw.uniform(-3, 9, 999), [-1e15]]),
        "ties": draw.integers(0, 5, 2000).astype(float), "two": np.array([1.0, 4.0]), "one": np.array([-7.5]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("one", float("nan")), ("none", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, "v", [0, 0.25, 0.5, 0.9, 1], "g", bins=64)
    assert got.keys() == groups.keys()
    for name, values in groups.items():
        assert got[name][0] == len(values)
        assert got[name][1] == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.9, 1]), rel=1e-12)


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]) == {}
