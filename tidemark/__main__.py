"""Run one query over a folder of snapshots from the command line.

    python -m tidemark QUERY ROOT [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to PATH (a new folder).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans import access, changes, directory, groups, jobs, ledger, linkage, reviews
from tidemark.streaming import jobs as streaming

MODULES = [ledger, linkage, directory, groups, access, changes, jobs, reviews, streaming]


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("root", help="folder holding the <table>.parquet snapshots")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.query}").getOrCreate()
    df = find_query(args.query)(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
