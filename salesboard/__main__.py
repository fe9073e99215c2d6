"""Run one job from the command line, for schedulers and ``spark-submit``.

    python -m salesboard daily_report_run /data/sales --as-of 2025-06-15 --output /shared/reports
    python -m salesboard manager_report /data/sales --output /shared/out/manager --format csv
    python -m salesboard director_report /data/sales --director "Trần An" --hired 2025-02-01 2025-02-28
    python -m salesboard --list

Jobs are the functions of ``salesboard.plans.jobs`` and
``salesboard.plans.blocks``.  Jobs that write their own outputs (such as
``daily_report_run``) write them under ``--output`` and their summary is
shown; for other jobs the result is written to ``--output``, which must not
exist yet.  Without ``--output`` the first rows are shown.  Under
``spark-submit`` the submitted session settings are used as they are.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import sys

from salesboard.plans import blocks, jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, blocks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesboard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("source_dir", nargs="?", help="folder holding staff, payments and rates")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="reporting day (YYYY-MM-DD)")
    parser.add_argument("--channel", help="staff channel to report on")
    parser.add_argument("--director", dest="directors", action="append", help="report on this director only; may be given several times")
    parser.add_argument("--hired", dest="hire_window", nargs=2, type=dt.date.fromisoformat, metavar=("FIRST", "LAST"),
                        help="first and last start day that counts as a new hire")
    parser.add_argument("--work", help="folder in which a stream job keeps its progress, to resume from")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not args.job or not args.source_dir:
        parser.error("a job and a source folder are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    from salesboard.session import build_session, work_dir
    active = SparkSession.getActiveSession()
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ  # set by spark-submit, whose settings stay as they are
    spark = active or (SparkSession.builder.getOrCreate() if submitted else build_session("local[*]"))
    work_dir(spark)
    fn = known[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    for name in ("as_of", "work", "channel", "directors", "hire_window"):
        value = getattr(args, name)
        if value is None:
            continue
        if name not in accepted and ("params" not in accepted or name == "work"):
            parser.error(f"{args.job} takes no {name.replace('_', ' ')}")
        kwargs[name] = tuple(value) if isinstance(value, list) else value
    writes_itself = "output" in accepted
    if args.output and writes_itself:
        kwargs["output"] = args.output
    result = fn(spark, args.source_dir, **kwargs)
    if args.output and not writes_itself:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
