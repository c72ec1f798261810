"""Run one job from the command line, for example under ``spark-submit``.

    python -m shipcheck decision_run s3://bucket/raw --output s3://bucket/runs/2026-04-27
    python -m shipcheck activation_ab_test /data/raw --show 20

The job's result is written as Parquet to ``--output`` when given, else shown.
"""

from __future__ import annotations

import argparse
import inspect

from shipcheck.plans import analysis, audits, behaviour, cleaning, decisions, scenarios, storage, streams
from shipcheck.session import build_session

JOB_MODULES = (analysis, cleaning, decisions, scenarios, storage, audits, behaviour, streams)


def jobs() -> dict:
    """Every public job of the plans modules, by name: it needs a session and a folder, and returns rows."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            needed = [p for p in signature.parameters.values() if p.default is p.empty]
            is_job = len(needed) == 2 and needed[0].name == "spark" and signature.return_annotation == "DataFrame"
            if fn.__module__ == module.__name__ and not name.startswith("_") and is_job:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shipcheck", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("source_dir", help="folder with raw_users.parquet, raw_events.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"shipcheck-{args.job}")
    result = jobs()[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
