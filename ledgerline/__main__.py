"""Run one job from the command line, e.g. with spark-submit.

    spark-submit -m ledgerline po_totals /data/erp --out /out/po_totals
    python -m ledgerline --list

Every job module exposes ``run_<job>(spark, tables_folder)``; the job name is the part
after ``run_``. The result is written to ``--out`` as Parquet (or JSON lines with
explicit nulls), or shown when no output is given.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import ledgerline.plans
import ledgerline.streaming
from ledgerline.session import build_session


def jobs() -> dict:
    """Every ``run_<job>`` function of the job and stream modules, by job name."""
    found = {}
    for package in (ledgerline.plans, ledgerline.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for attr in dir(module):
                fn = getattr(module, attr)
                if attr.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                    found[attr[len("run_"):]] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. po_totals")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="output folder; the result is shown when omitted")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = build_session(f"ledgerline-{args.job}")
    result = available[args.job](spark, args.tables)
    if args.out is None:
        result.show(20, truncate=False)
    elif args.format == "json":
        result.write.mode("errorifexists").option("ignoreNullFields", "false").json(args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
