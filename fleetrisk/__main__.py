"""Run one job from the command line.

    python -m fleetrisk <job> <dataset_root> [--out PATH] [--show N] [--master URL]

The job's result is written as Parquet to ``--out`` or printed.
"""

from __future__ import annotations

import argparse
import inspect

from fleetrisk.jobs import analytics, features, live, models, reports, streams
from fleetrisk.session import build_session

MODULES = (features, reports, analytics, models, live, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="fleetrisk", description="Run a fleetrisk job over a dataset folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("dataset_root")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.dataset_root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
