"""Run one named job from the command line.

    python -m headwater JOB TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m headwater --list

Without ``--out`` the first rows are printed; with it the result is written as Parquet to a new
folder (an existing folder is never overwritten).
"""

from __future__ import annotations

import argparse
import inspect

from headwater import queries
from headwater.session import build_session


def jobs() -> dict:
    """Every named job of ``headwater.queries``: functions taking (spark, tables_dir)."""
    found = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m headwater", description="Run one named headwater job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding {table}.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a tables folder")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
