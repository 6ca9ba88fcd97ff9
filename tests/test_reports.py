"""Reports without SQL for their results, checked against plain Python, their laws, or held-out accuracy."""

import json

import numpy as np
import pandas as pd
import pytest

from kiln.plans import films, jobs, ratings_reports
from tests import brute as B


@pytest.fixture(scope="module")
def records(spark, sf001):
    return {r.seq: json.loads(r.doc) for r in spark.read.parquet(f"{sf001}/wiki_records.parquet").collect()}


def test_approx_raters_accuracy(spark, sf001):
    exact = jobs.film_rating_summary(spark, sf001).toPandas().set_index("movieId")
    est = jobs.approx_raters_per_film(spark, sf001).toPandas().set_index("movieId")
    assert set(exact.index) == set(est.index)
    j = exact.join(est)
    assert ((j.raters_estimate - j.raters).abs() <= 0.05 * j.raters).mean() >= 0.95
    assert ((j.raters_estimate >= 1) & (j.raters_estimate <= j.ratings)).all()


def test_approx_quartiles_rank_error(spark, sf001):
    ratings = pd.read_parquet(f"{sf001}/movie_ratings.parquet").dropna(subset=["rating"])
    q = jobs.approx_rating_quartiles(spark, sf001).toPandas().set_index("movieId")
    assert set(q.index) == set(ratings.movieId)
    for mid, g in ratings.groupby("movieId"):
        v = np.sort(g.rating.to_numpy())
        n = len(v)
        row = q.loc[mid]
        assert row.q25 <= row.q50 <= row.q75
        for p, x in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert x in v
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_alt_titles_match_python(spark, sf001, records):
    got = {r.seq: r.alt_titles for r in jobs.wiki_alt_titles(spark, sf001).collect()}
    for seq, rec in records.items():
        expected = {k: B.compact(v) for k, v in rec.items() if k in films.ALT_TITLE_KEYS} or None
        assert got[seq] == expected


def test_money_flags_and_unparsed_match_python(spark, sf001, records):
    flags = {r.seq: (r.scaled, r.grouped) for r in jobs.money_form_flags(spark, sf001).collect()}
    expected = {}
    for seq, rec in records.items():
        t = B.money_text(rec.get("Budget"), True)
        if t is not None:
            expected[seq] = (bool(B.re.search(B.SCALED, t, B.re.I)), bool(B.re.search(B.GROUPED, t, B.re.I)))
    assert flags == expected

    unparsed = {(r.seq, r.field): r.text for r in jobs.wiki_unparsed_values(spark, sf001).collect()}
    want = {}
    for seq, rec in records.items():
        texts = {
            "box_office": (B.money_text(rec.get("Box office")), f"(?:{B.SCALED}|{B.GROUPED})", B.re.I),
            "budget": (B.money_text(rec.get("Budget"), True), f"(?:{B.SCALED}|{B.GROUPED})", B.re.I),
            "release_date": (B.joined(B.alias(rec, "release_date_text")[0]), f"(?:{B.D1}|{B.D2}|{B.D3}|{B.D4})", 0),
            "running_time": (B.joined(B.alias(rec, "running_time_text")[0]), f"{B.HOURS}|{B.MINS}", 0),
        }
        for field, (text, pattern, flags_) in texts.items():
            if text is not None and not B.re.search(pattern, text, flags_):
                want[(seq, field)] = text
    assert unparsed == want


def test_pattern_coverage_counts(spark, sf001, records):
    got = {(r.field, r.form): (r.texts, r.matches) for r in jobs.text_pattern_coverage(spark, sf001).collect()}
    assert len(got) == 10
    bo = [B.money_text(r.get("Box office")) for r in records.values()]
    bo = [t for t in bo if t is not None]
    assert got[("box_office", "scaled")] == (len(bo), sum(bool(B.re.search(B.SCALED, t, B.re.I)) for t in bo))
    rd = [B.joined(B.alias(r, "release_date_text")[0]) for r in records.values()]
    rd = [t for t in rd if t is not None]
    assert got[("release_date", "year")] == (len(rd), sum(bool(B.re.search(B.D4, t)) for t in rd))
    assert got[("release_date", "month_day_year")][1] == sum(bool(B.re.search(B.D1, t)) for t in rd)


def test_fill_report_and_bins_laws(spark, sf001):
    n_films = jobs.reconcile_films(spark, sf001).count()
    fill = jobs.films_fill_report(spark, sf001).toPandas()
    assert len(fill) == 9
    assert (fill.groupby("measure").films.sum() == n_films).all()
    pairs = jobs._pairs(spark, sf001).toPandas()
    bins = jobs.compare_sources_bins(spark, sf001).toPandas()
    per = bins.groupby("measure").pairs.sum()
    assert per["runtime"] == per["budget"] == per["revenue"] == len(pairs)
    dated = pairs.release_date_wiki.notna() & pairs.release_date_kaggle.notna()
    assert per["release_date"] == dated.sum()
    assert bins.x_bin.between(1, 10).all() and bins.y_bin.between(1, 10).all()


def test_title_mismatch_and_language_counts(spark, sf001):
    pairs = jobs._pairs(spark, sf001).toPandas()
    differ = pairs[(pairs.title_wiki != pairs.title_kaggle) | pairs.title_wiki.isna() | pairs.title_kaggle.isna()]
    got = jobs.films_title_mismatch(spark, sf001).toPandas()
    assert sorted(zip(got.imdb_id, got.kaggle_id)) == sorted(zip(differ.imdb_id, differ.id))
    langs = jobs.films_language_counts(spark, sf001).toPandas()
    assert langs.films.sum() == jobs.reconcile_films(spark, sf001).count()


def test_constant_columns_match_pandas(spark, sf001):
    df = jobs.reconcile_films(spark, sf001).toPandas()
    expected = []
    for c in df.columns:
        values = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        if values.isna().all() or (values.notna().all() and values.nunique() == 1):
            expected.append(c)
    assert sorted(r.column_name for r in jobs.films_constant_columns(spark, sf001).collect()) == sorted(expected)


def test_stage_counts_laws(spark, sf001):
    got = {r.stage: r.rows for r in jobs.wiki_stage_row_counts(spark, sf001).collect()}
    assert got["wiki_unique"] <= got["wiki_present"] <= got["wiki_raw"]
    assert got["films"] == jobs.reconcile_films(spark, sf001).count()


def test_sample_is_reproducible_and_exact(spark, sf001):
    a = [r.seq for r in jobs.wiki_sample_rows(spark, sf001).collect()]
    b = [r.seq for r in jobs.wiki_sample_rows(spark, sf001).collect()]
    assert len(a) == 100 == len(set(a)) and sorted(a) == sorted(b)


def test_orphans_are_found_without_sort_or_join(spark):
    ratings = spark.createDataFrame([(1, 2.0), (1, None), (2, 3.0), (3, 1.0), (None, 4.0)], "movieId long, rating double")
    catalogue = spark.createDataFrame([(2,), (2,), (4,), (None,)], "id long")
    found = ratings_reports.orphan_ratings(ratings, catalogue)
    assert {tuple(r) for r in found.collect()} == {(1, 2), (3, 1)} | {(None, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
