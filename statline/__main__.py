"""Run one job over a folder of landed tables and show or save its result.

    python -m statline --list
    python -m statline pitcher_daily_velocity /data/landed --rows 50
    python -m statline kills_leaderboard /data/landed --out /data/reports/kills
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from statline import streaming
from statline.plans import college, daily, games, hockey, pitches, pro, runs, snapshots, standings


def jobs() -> dict:
    """Every public job that runs with just ``(spark, base_dir)``, by name."""
    found = {}
    for module in (pitches, games, hockey, college, pro, snapshots, runs, daily, standings, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "base_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if not name.startswith("_") and takes_folder and rest_optional:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m statline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding one <table>.parquet per landed table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in available.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.folder:
        parser.error("give a job name from --list and a folder")
    spark = SparkSession.builder.appName(f"statline {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if result is None:
        print(f"{args.job}: ok")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
