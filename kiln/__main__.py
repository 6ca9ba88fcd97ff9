"""Command line: run the film job or any named query over a folder of source tables.

    python -m kiln etl <tables folder> <target folder> [--mode replace|append]
    python -m kiln etl-files <wiki.json> <catalogue.csv> <ratings.csv> <target folder> [--mode replace|append]
    python -m kiln query <name> <tables folder> [--show N] [--out PATH]
    python -m kiln list
"""

from __future__ import annotations

import argparse
import inspect

from kiln.plans import jobs


def _queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kiln")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="run the whole film job")
    etl.add_argument("tables")
    etl.add_argument("target")
    etl.add_argument("--mode", default="replace", choices=["replace", "append"])
    files = sub.add_parser("etl-files", help="run the whole film job from its three raw files")
    for name in ("wiki", "catalogue", "ratings", "target"):
        files.add_argument(name)
    files.add_argument("--mode", default="replace", choices=["replace", "append"])
    query = sub.add_parser("query", help="run one named query")
    query.add_argument("name")
    query.add_argument("tables")
    query.add_argument("--show", type=int, default=20)
    query.add_argument("--out", help="write the result as Parquet here instead of showing it")
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    from kiln.session import local_session
    from kiln.sources.tables import read_catalogue, read_ratings, read_wiki_records

    spark = local_session()
    if args.command in ("etl", "etl-files"):
        from kiln.plans.loads import run_etl, run_etl_from_files

        if args.command == "etl":
            out = run_etl(spark, read_wiki_records(spark, args.tables), read_catalogue(spark, args.tables),
                          read_ratings(spark, args.tables), args.target, args.mode)
        else:
            out = run_etl_from_files(spark, args.wiki, args.catalogue, args.ratings, args.target, args.mode)
        print(f"films written: {out.count()}")
        spark.read.parquet(f"{args.target}/load_audit").show(truncate=False)
        return
    df = _queries()[args.name](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
