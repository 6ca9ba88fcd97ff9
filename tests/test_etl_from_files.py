"""The film job from one JSON array and two CSV files, all made up for the test."""

import json

import pytest

from kiln.plans.loads import run_etl_from_files
from tests.helpers import film

CATALOGUE = """title,id,imdb_id,adult,budget,popularity,release_date,overview,{rest}
"A, ""quoted"" film",7,tt0000001,False,5,1.5,2001-02-03,"two
lines",{blank}
"""
RATINGS = "timestamp,userId,movieId,rating\n100,1,7,4.5\n100,1,7,4.5\n200,2,7,\n300,3,8,1.0\n"


@pytest.fixture
def files(scratch):
    from kiln.sources.tables import CATALOGUE_COLUMNS

    rest = [c for c in CATALOGUE_COLUMNS if c not in CATALOGUE.split("\n")[0].split(",")]
    texts = {
        "wiki.json": json.dumps([film(title="first"), film(title="second")], indent=1),
        "catalogue.csv": CATALOGUE.format(rest=",".join(rest), blank="," * (len(rest) - 1)), "ratings.csv": RATINGS,
    }
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    return [f"{scratch}/{name}" for name in texts], f"{scratch}/target"


def test_writes_all_tables(spark, files):
    paths, target = files
    rows = run_etl_from_files(spark, *paths, target).collect()
    assert [(r.kaggle_id, r.title, r.overview, r.rating_4_5, r.rating_1_0) for r in rows] == [(7, 'A, "quoted" film', "two\nlines", 2, 0)]
    ratings = spark.read.parquet(f"{target}/ratings").select("userId", "movieId", "rating", "timestamp").collect()
    assert sorted(map(tuple, ratings), key=str) == [(1, 7, 4.5, 100), (1, 7, 4.5, 100), (2, 7, None, 200), (3, 8, 1.0, 300)]
    assert {r.table_name: r.rows_written for r in spark.read.parquet(f"{target}/load_audit").collect()} == {"ratings": 4, "movies": 1}


def test_bad_or_missing_file_leaves_the_tables(spark, files):
    paths, target = files
    run_etl_from_files(spark, *paths, target)
    with open(paths[2], "a") as out:
        out.write("soon,4,7,2.0\n")
    with pytest.raises(Exception, match="soon|timestamp"):
        run_etl_from_files(spark, *paths, target)
    with pytest.raises(Exception, match="missing"):
        run_etl_from_files(spark, paths[0] + ".missing", *paths[1:], target)
    assert spark.read.parquet(f"{target}/ratings").count() == 4
    assert spark.read.parquet(f"{target}/movies").count() == 1
