"""Command line: run the whole chain or one job over a data folder.

    python -m rentsignal chain --data /data/listings
    python -m rentsignal job manager_leaderboard --data /data/listings --show 20
    python -m rentsignal list

The session comes from ``spark-submit`` (or a local one with ``--master``);
outputs go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from rentsignal.plans import given_inputs, history_queries, io_queries, listing_queries, merge_queries, model_queries, past_queries
from rentsignal.session import build_session
from rentsignal.streaming import jobs as streaming_jobs

_MODULES = (listing_queries, model_queries, io_queries, merge_queries, history_queries, past_queries, given_inputs, streaming_jobs)


def available_jobs() -> dict:
    """Every ``run_<name>`` job of the package, by name."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_") :]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentsignal", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    chain = sub.add_parser("chain", help="fit features, featurise fresh listings, train, score (resumes)")
    chain.add_argument("--data", required=True, help="folder holding rentals.parquet and fresh_rentals.parquet")
    job = sub.add_parser("job", help="run one job and print a sample of its result")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--show", type=int, default=20, help="rows to print")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    spark = build_session("rentsignal", master=args.master)
    if args.command == "chain":
        result = jobs["train_then_score"](spark, args.data)
        print(f"{result.count()} predictions")
        return 0
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; see 'python -m rentsignal list'", file=sys.stderr)
        return 2
    jobs[args.name](spark, args.data).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
