"""Run one query of the catalog over a folder of Parquet tables.

    python -m callboard                                  # list the queries
    python -m callboard best_performers /data/staff      # show the first rows
    python -m callboard best_performers /data/staff --out /data/reports/best_performers

With ``--out`` the whole result is written as Parquet (replacing the folder); otherwise the first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from callboard.plans import catalog


def catalog_queries() -> dict:
    """Query name to function of (spark, tables folder), for every public catalog function."""
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    queries = catalog_queries()
    parser = argparse.ArgumentParser(prog="python -m callboard", description="Run one catalog query.")
    parser.add_argument("query", nargs="?", choices=sorted(queries), metavar="QUERY")
    parser.add_argument("tables", nargs="?", help="folder holding call_stats.parquet, staff_profiles.parquet, ...")
    parser.add_argument("--out", help="write the whole result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.tables:
        parser.error("a tables folder is needed")
    from callboard.session import build_session

    spark = build_session("callboard-" + args.query)
    result = queries[args.query](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
