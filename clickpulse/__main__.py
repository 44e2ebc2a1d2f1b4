"""Run one query over a folder of stored tables and write the result as Parquet.

    python -m clickpulse QUERY DATA_DIR OUTPUT [--master local[8]]

QUERY is the name of a function in ``clickpulse.plans.requests``,
``clickpulse.plans.lines`` or ``clickpulse.plans.stored``.
"""

from __future__ import annotations

import argparse

from clickpulse.plans import lines, requests, stored
from clickpulse.session import build_session

PLAN_MODULES = (requests, lines, stored)


def find_plan(name: str):
    """The plan function called ``name``: public, taking (spark, data_dir)."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and name.islower():
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickpulse", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None,
                        help="Spark master for a local run, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    find_plan(args.query)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
