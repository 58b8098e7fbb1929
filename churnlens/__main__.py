"""Command-line runner.

    python -m churnlens refresh --data <staged folder> --warehouse <folder> [--as-of YYYY-MM-DD]
    python -m churnlens run <job name> --data <staged folder> --warehouse <folder> [--out <folder>]

``refresh`` rebuilds the whole warehouse into a new run and prints the row
counts; ``run`` executes one named job and writes its result as Parquet (or
prints the first rows when ``--out`` is omitted).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from churnlens.plans import jobs, warehouse
from churnlens.settings import DEFAULT_AS_OF, DEFAULT_LOADED_AT, as_date, as_datetime
from churnlens.sources.tables import WAREHOUSE_DIR_KEY


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild every warehouse table into a new run")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("name", choices=job_names())
    run.add_argument("--out", help="folder to write the result to as Parquet")
    for p in (refresh, run):
        p.add_argument("--data", required=True, help="folder holding the staged feeds (stg_*.parquet)")
        p.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    refresh.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    refresh.add_argument("--loaded-at", default=DEFAULT_LOADED_AT.isoformat(sep=" "))
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"churnlens-{args.command}").getOrCreate()
    spark.conf.set(WAREHOUSE_DIR_KEY, args.warehouse)
    if args.command == "refresh":
        counts = warehouse.refresh_warehouse(
            spark, args.data, f"{args.warehouse.rstrip('/')}/warehouse",
            loaded_at=as_datetime(args.loaded_at), as_of=as_date(args.as_of),
        )
        counts.show(40, truncate=False)
    else:
        result = getattr(jobs, f"{args.name}_job")(spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)


if __name__ == "__main__":
    main()
