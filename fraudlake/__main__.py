"""Run one named job from the command line.

    python -m fraudlake daily_summary /data/tables --show 20
    python -m fraudlake ingest_batch /data/tables --out /data/out/silver_rows
    python -m fraudlake gold_refresh /data/tables --day 2026-03-07
    python -m fraudlake card_lookup /data/tables --card CARD-1 --first-day 2026-03-01 --last-day 2026-03-07

The job's result is shown, or written as Parquet to ``--out``. Jobs that write
tables put them under the session's ``spark.checkpoint.dir``. ``--day`` and
``--as-of`` default to the current UTC date.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from fraudlake import queries

PARAMETERS = {
    "day": (dt.date.fromisoformat, "day to work on"),
    "first_day": (dt.date.fromisoformat, "first day of a range"),
    "last_day": (dt.date.fromisoformat, "last day of a range"),
    "as_of": (dt.date.fromisoformat, "date on which retention is judged"),
    "card": (str, "card to look up"),
}


def jobs() -> dict:
    """Every public job of :mod:`fraudlake.queries`: functions of (spark, folder) and optional parameters."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
            out[name] = fn
    return out


def parameters(job, args: argparse.Namespace) -> dict:
    """Arguments of ``job`` from the command line; ``ValueError`` for one it does not take or cannot do without."""
    taken = list(inspect.signature(job).parameters)[2:]
    given = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    if unknown := [name for name in given if name not in taken]:
        raise ValueError(f"{job.__name__} takes no {', '.join(unknown)}")
    today = dt.datetime.now(dt.timezone.utc).date()
    given = {name: today for name in ("day", "as_of") if name in taken} | given
    if "card" in taken and (missing := [name for name in taken if name not in given]):
        raise ValueError(f"{job.__name__} needs {', '.join(missing)}")
    return given


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m fraudlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available), metavar="JOB",
                        help="one of: " + ", ".join(sorted(available)))
    parser.add_argument("tables", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    for name, (kind, text) in PARAMETERS.items():
        parser.add_argument("--" + name.replace("_", "-"), type=kind, help=text)
    args = parser.parse_args(argv)
    try:
        given = parameters(available[args.job], args)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"fraudlake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
