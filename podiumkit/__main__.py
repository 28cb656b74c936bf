"""Run one job from the command line.

    python -m podiumkit JOB DATA_FOLDER [--output PATH] [--show N] [--master URL]

JOB is the name of a function in one of the ``*jobs`` modules of
``podiumkit.plans`` that turns a session and a data folder into a table.  The
result is written as Parquet to ``--output`` (replacing earlier output) or
its first rows are shown.  ``spark.checkpoint.dir`` must name a shared folder
on a cluster; pass it with ``--conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from podiumkit.plans import archive_jobs, column_jobs, jobs, person_jobs, stream_jobs
from podiumkit.session import build_session
from podiumkit.sources import files


def available_jobs() -> dict:
    """Every job of (session, data folder) by name."""
    found = {}
    for module in (archive_jobs, column_jobs, jobs, person_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            required = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m podiumkit", description="Run one podiumkit job.")
    parser.add_argument("job", choices=sorted(known), metavar="JOB")
    parser.add_argument("data_dir", metavar="DATA_FOLDER")
    parser.add_argument("--output", help="write the result as Parquet here, replacing earlier output")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    parser.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting KEY=VALUE")
    args = parser.parse_args(argv)

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"podiumkit-{args.job}", conf=conf)
    result = known[args.job](spark, args.data_dir)
    if args.output:
        files.write_parquet(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
