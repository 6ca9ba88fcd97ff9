"""Box plot figures against numpy."""

import datetime

import numpy as np
import pytest

from kiln.plans import film_reports, films, jobs
from kiln.sources.tables import read_catalogue, read_wiki_records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_box_plots(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    wiki = films.clean_wiki_films(films.wiki_records(read_wiki_records(spark, path)))
    pairs = films.joined_pairs(wiki, films.clean_catalogue(read_catalogue(spark, path))).collect()
    got = {(r["measure"], r["source"]): tuple(r)[2:] for r in jobs.source_box_plots(spark, path).collect()}
    columns = {"runtime": ("runtime", "running_time"), "budget": ("budget_kaggle", "budget_wiki"), "revenue": ("revenue", "box_office"),
               "release_date": ("release_date_kaggle", "release_date_wiki")}
    assert len(got) == 8
    for measure, names in columns.items():
        for source, name in zip(("catalogue", "wiki"), names):
            values = [r[name] for r in pairs if r[name] is not None]
            if measure == "release_date":
                values = [(v - datetime.date(1970, 1, 1)).days for v in values]
            else:
                values = [v for v in values if v != 0]
            values = np.array(values, float)
            low, middle, high = np.quantile(values, [0.25, 0.5, 0.75])
            inside = (values >= low - 1.5 * (high - low)) & (values <= high + 1.5 * (high - low))
            want = (len(values), values[inside].min(), low, middle, high, values[inside].max(), (~inside).sum())
            assert got[measure, source] == pytest.approx(want, rel=1e-12)


def test_box_plots_without_values(spark):
    schema = "runtime double, running_time double, budget_kaggle long, budget_wiki double, revenue double, box_office double"
    none = spark.createDataFrame([(0.0, None, 0, None, 7.0, None)], schema).selectExpr("*", "date(null) release_date_kaggle", "date'1970-01-01' release_date_wiki")
    got = {(r["measure"], r["source"]): tuple(r)[2:] for r in film_reports.source_box_plots(none).collect()}
    assert got["runtime", "wiki"] == (0, None, None, None, None, None, 0)
    assert got["revenue", "catalogue"] == (1, 7, 7, 7, 7, 7, 0) and got["release_date", "wiki"] == (1, 0, 0, 0, 0, 0, 0)
