"""Run one job over a table folder and write its result.

    python -m sellthrough JOB TABLES_DIR OUTPUT_DIR [--day 2026-06-10] [--format parquet|csv]
    python -m sellthrough --list
"""

from __future__ import annotations

import argparse
import inspect

from sellthrough.plans import jobs
from sellthrough.session import create_session


def _jobs() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [q.name for q in params[:2]] == ["spark", "tables_dir"] and all(
                q.default is not inspect.Parameter.empty for q in params[2:]):
            out[name] = fn
    return out


def main(argv=None) -> None:
    available = _jobs()
    p = argparse.ArgumentParser(prog="python -m sellthrough", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?", choices=sorted(available))
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("output_dir", nargs="?")
    p.add_argument("--day", help="report day for jobs that take one (yyyy-mm-dd)")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    if not (args.tables_dir and args.output_dir):
        p.error("TABLES_DIR and OUTPUT_DIR are required")
    fn = available[args.job]
    kwargs = {}
    if args.day:
        for key in ("day", "as_of", "period_end", "end"):
            if key in inspect.signature(fn).parameters:
                kwargs[key] = args.day
                break
    spark = create_session(f"sellthrough-{args.job}")
    df = fn(spark, args.tables_dir, **kwargs)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output_dir)
    else:
        writer.parquet(args.output_dir)


if __name__ == "__main__":
    main()
