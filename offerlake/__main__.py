"""Run one offerlake job from the command line.

    python -m offerlake channel_effectiveness /data/landing
    python -m offerlake full_refresh /data/landing --lake-root /shared/lake
    python -m offerlake customer_metrics /data/landing --out /shared/reports/customer_metrics

The session comes from spark-submit or the cluster's defaults. Without --out
the first rows are shown; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from offerlake import jobs


#: Arguments that go to the job if it takes them.
OPTIONS = ("lake_root", "layer", "customer_id", "offer_id", "source_file", "requests", "landing_format")


def job_names() -> list[str]:
    """Public functions of offerlake.jobs that take (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="offerlake", description="Run one offerlake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the landing tables")
    parser.add_argument("--lake-root", help="lake folder for jobs that write tables")
    parser.add_argument("--layer", help="layer that rerun_layer rebuilds: bronze, silver or gold")
    parser.add_argument("--customer-id", help="customer for customer_offer_history")
    parser.add_argument("--offer-id", help="offer for customer_offer_history")
    parser.add_argument("--source-file", help="event file for withdraw_event_file")
    parser.add_argument("--requests", help="Parquet table with the customer_id of each customer for erase_customers")
    parser.add_argument("--landing-format", choices=("parquet", "csv"), help="format of the landing tables for full_refresh")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"offerlake-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    given = {name: getattr(args, name) for name in OPTIONS}
    kwargs = {name: v for name, v in given.items() if v and name in inspect.signature(fn).parameters}
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    if args.job == "quality_gate" and not result.where("not passed").isEmpty():
        raise SystemExit("a quality rule failed; silver was not written")


if __name__ == "__main__":
    main()
