"""Run one job from the command line.

    python -m ledgerflow reports.top_expenses_latest_quarter /data/tables --show 10
    python -m ledgerflow ingest.load_ledger_files /data/tables --out /data/out/ledger_lines

``<module>.<job>`` names a function of ``ledgerflow.plans.<module>`` (or
``streaming.<job>`` for ``ledgerflow.streaming.jobs``) taking ``(spark,
data_dir)``. The result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib


def resolve(name: str):
    module, _, job = name.rpartition(".")
    path = "ledgerflow.streaming.jobs" if module == "streaming" else f"ledgerflow.plans.{module}"
    fn = getattr(importlib.import_module(path), job, None)
    if fn is None or job.startswith("_") or not callable(fn):
        raise SystemExit(f"no job {name!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<job>, e.g. reports.top_expenses_latest_quarter")
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    from ledgerflow.session import build_session

    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
