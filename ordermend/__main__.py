"""Run one job from the command line and print its result.

    python -m ordermend audit_export /path/to/tables [--master local[8]] [--as-of "2026-01-01 00:00:00"]

Jobs are looked up by name in the job modules of ``ordermend.plans``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from ordermend.plans import cleanup_jobs, delivery_jobs, report_jobs, synthesis_jobs
from ordermend.plans.runtime import build_session

MODULES = (cleanup_jobs, report_jobs, delivery_jobs, synthesis_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters)[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m ordermend", description="Run an ordermend job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    parser.add_argument("--as-of", default=None, help="reference time yyyy-MM-dd HH:mm:ss for jobs that take one")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    fn = available[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    fn(spark, args.data_dir, **kwargs).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
