"""Run one job over a folder of exports.

    python -m rostersync JOB FOLDER [--out PATH] [--master local[*]] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder.  ``python -m rostersync --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from rostersync.plans import jobs
from rostersync.session import build_session


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rostersync", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
