"""Command line: run one job over a data folder and store its result, or gate a
landing drop with an exit status a scheduler can act on.

    python -m orderlake run churn_labels /data/retail --output /lake/churn_labels
    python -m orderlake gate /data/retail --run-date 2023-12-29
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlake.operators.quality import QualityGateError, enforce_gate
from orderlake.plans import baskets, churn, churn_model, crm, gold, live, monitoring, nightly, publishing, quality, refresh
from orderlake.session import build_session, size_shuffles

JOB_MODULES = (baskets, churn, quality, refresh, gold, crm, churn_model, monitoring, live, nightly, publishing)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="run a job and store its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="folder for the result; printed when omitted")
    run.add_argument("--run-date", help="run date for jobs that take one (YYYY-MM-DD)")
    run.add_argument("--lake", help="folder of the tables that a job keeps from run to run")
    gate = commands.add_parser("gate", help="exit 1 when a landing drop fails the quality gate")
    gate.add_argument("data_dir")
    gate.add_argument("--run-date", help="run date (default: every landing line)")
    args = parser.parse_args(argv)

    spark = build_session()
    size_shuffles(spark, args.data_dir)
    if args.command == "gate":
        report = quality.landing_quality_gate(spark, args.data_dir, args.run_date)
        report.show(truncate=False)
        try:
            enforce_gate(report)
        except QualityGateError as error:
            print(error, file=sys.stderr)
            return 1
        return 0
    job = find_job(args.job)
    options = {}
    for name, value in (("run_date", args.run_date), ("lake", args.lake)):
        if value:
            if name not in inspect.signature(job).parameters:
                raise SystemExit(f"{args.job} takes no {name.replace('_', ' ')}")
            options[name] = value
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
