"""Run a batch job by name: ``python -m likelens JOB SOURCE [options]``.

SOURCE is a folder that holds the tables, or ``database`` for the one that the ``DB_*`` environment
variables name.  The first rows are printed unless ``--out`` or ``--out-table`` says where the whole
result goes.  ``python -m likelens --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from likelens.jobs import JOBS
from likelens.session import build_session
from likelens.sources.jdbc import JdbcConnection, replace_table_jdbc


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="likelens", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet datasets, or: database")
    parser.add_argument("--as-of", help="instant to look back from, e.g. 2024-03-31T12:00 (UTC); default: now")
    parser.add_argument("--state", help="folder of an earlier run to go on from")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result here as parquet")
    parser.add_argument("--out-table", help="replace this database table (in DB_SCHEMA, default public)")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source:
        parser.error("give a job name from --list and a source")
    options = {name: value for name in ("as_of", "state") if (value := getattr(args, name)) is not None}
    for name in options.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    source = JdbcConnection.from_env() if args.source == "database" else args.source
    spark = build_session(f"likelens-{args.job}", master=args.master)
    result = JOBS[args.job](spark, source, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.out_table:
        replace_table_jdbc(result, JdbcConnection.from_env(), args.out_table, os.environ.get("DB_SCHEMA", "public"))
    if not args.out and not args.out_table:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
