"""Command line for the scheduled jobs.

    python -m jobpulse.cli weekly   --tables DIR --warehouse DIR [--as-of YYYY-MM-DD]
    python -m jobpulse.cli backfill --tables DIR --warehouse DIR
    python -m jobpulse.cli merge    --tables DIR --warehouse DIR

`--tables` holds the input tables as Parquet (vacancies, profession, ...); the
reports are written below `--warehouse`. The session comes from spark-submit (or
`--master` for a local run). The weekly job is meant to run on Mondays: the run
date defaults to today, and the report covers the seven days before it.
"""

import argparse
import datetime as _dt

from jobpulse.plans import jobs
from jobpulse.session import build_session
from jobpulse.sources.tables import inputs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="jobpulse")
    parser.add_argument("job", choices=["weekly", "backfill", "merge"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--as-of", default=_dt.date.today().isoformat())
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"jobpulse-{args.job}", args.master)
    t = inputs(spark, args.tables)
    if args.job == "weekly":
        summary = jobs.weekly_load_job(spark, t.vacancies, t.profession, args.warehouse, args.as_of)
    elif args.job == "backfill":
        summary = jobs.backfill_load_job(spark, t.vacancies, t.profession, args.warehouse)
    else:
        summary = jobs.metrics_merge_job(spark, t.vacancies, t.profession, f"{args.warehouse}/metrics_merged")
        summary = summary.groupBy("source").count()
    for row in summary.collect():
        print(row.asDict())


if __name__ == "__main__":
    main()
