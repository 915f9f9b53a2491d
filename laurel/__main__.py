"""Command line: run one question over a table folder.

    spark-submit laurel/__main__.py win_rate /data/catalogue --out /data/out/win_rate
    python -m laurel --list
    python -m laurel win_rate /data/catalogue --explain

Without ``--out`` the first rows are printed. The session comes from
``spark-submit`` (cluster settings, ``spark.checkpoint.dir``); run directly,
a local session is created.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _queries() -> dict:
    from laurel import jobs
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="laurel", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="question to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the questions and exit")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running it")
    args = parser.parse_args(argv)
    queries = _queries()
    if args.list:
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.query not in queries or not args.data_dir:
        parser.error(f"give one of {sorted(queries)} and a data folder")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from laurel.session import build_session
        spark = build_session()
    result = queries[args.query](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
