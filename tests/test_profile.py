"""Profiling operators against small hand-made tables and plain Python."""

import statistics


from kiln.operators.profile import constant_columns, describe_numeric, histogram, null_profile, schema_profile, value_counts


def test_constant_columns(spark):
    df = spark.createDataFrame([("x", None, "x", ["a"]), ("x", None, None, ["a"])], "a string, b string, c string, d array<string>")
    assert sorted(r[0] for r in constant_columns(df).collect()) == ["a", "b", "d"]
    assert constant_columns(df.limit(0)).count() == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,)], "v double")
    rows = {r.bin: r for r in histogram(df, "v").collect()}
    assert len(rows) == 10 and rows[1].ratings == 1 and rows[10].ratings == 1
    assert sum(r.ratings for r in rows.values()) == 2
    assert rows[1].bin_low == 0.0 and rows[10].bin_high == 10.0
    same = {r.bin: r for r in histogram(spark.createDataFrame([(3.0,)], "v double"), "v").collect()}
    assert same[1].bin_low == 2.5 and same[10].bin_high == 3.5 and sum(r.ratings for r in same.values()) == 1
    assert histogram(spark.createDataFrame([(None,)], "v double"), "v").count() == 0


def test_describe_matches_python(spark):
    values = [0.5, 1.0, 1.0, 3.5, 4.0, 4.0, 4.0, 5.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = describe_numeric(df, "v").first()
    xs = sorted(v for v in values if v is not None)

    def q(p):
        pos = p * (len(xs) - 1)
        lo = int(pos)
        return xs[lo] + (xs[min(lo + 1, len(xs) - 1)] - xs[lo]) * (pos - lo)

    assert r.n == len(xs) and abs(r.mean - statistics.mean(xs)) < 1e-12
    assert abs(r.stddev - statistics.stdev(xs)) < 1e-12
    assert (r.min, r.max) == (0.5, 5.0)
    assert (r.q25, r.q50, r.q75) == (q(0.25), q(0.5), q(0.75))
    empty = describe_numeric(df.filter("v is null"), "v").first()
    assert empty.n == 0 and empty.mean is None and empty.stddev is None


def test_null_and_schema_profile(spark):
    df = spark.createDataFrame([("", None), (None, 1)], "a string, b int")
    assert {(r.column_name, r.nulls, r.rows) for r in null_profile(df).collect()} == {("a", 1, 2), ("b", 1, 2)}
    assert [(r.column_name, r.data_type, r.non_null) for r in schema_profile(df).collect()] == [("a", "string", 1), ("b", "int", 1)]


def test_value_counts_lists_whole(spark):
    df = spark.createDataFrame([(["a", "b"],), (["b", "a"],), (["a", "b"],), (None,)], "v array<string>")
    got = {tuple(r.v) if r.v else None: r.rows for r in value_counts(df, "v").collect()}
    assert got == {("a", "b"): 2, ("b", "a"): 1, None: 1}


def test_ranked_orders_by_count_then_value(spark):
    from kiln.operators.profile import ranked

    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), (None, 2)], "v string, rows bigint")
    assert [r.v for r in ranked(df, "rows", "v").collect()] == ["c", "a", "b", None]
