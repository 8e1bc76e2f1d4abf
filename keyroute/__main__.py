"""Run one query over a folder of landed tables and write its result as Parquet.

    spark-submit -m keyroute QUERY TABLES_DIR OUTPUT_DIR
    python -m keyroute QUERY TABLES_DIR OUTPUT_DIR --master local[8]

QUERY is the name of a function in ``keyroute.plans.batch`` or
``keyroute.plans.streams``; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keyroute.plans import batch, streams
from keyroute.session import build_session


# Functions of (spark, tables_dir) in the plans that read a table rather than answer a query.
_TABLE_READERS = {"input_records", "output_topic_records"}


def available() -> dict:
    """Every query function of the plans, by name."""
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            is_query = params == ["spark", "tables_dir"] and not name.startswith("_") and name not in _TABLE_READERS
            if fn.__module__ == module.__name__ and is_query:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyroute", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.tables_dir or not args.output:
        parser.error("give a known QUERY, a TABLES_DIR and an OUTPUT_DIR")
    spark = build_session(f"keyroute-{args.query}", args.master)
    queries[args.query](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
