"""Run one job from the command line.

    python -m tickwright JOB LANDED_FOLDER [--out PATH] [--show N]

JOB is a function name in ``tickwright.jobs`` without the ``_job`` suffix
(for example ``coin_daily_bars``). The result is written as Parquet to
``--out`` when given, otherwise its first rows are printed. Works the same
under ``spark-submit``, which supplies the cluster's session settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tickwright import jobs


def job_names() -> list[str]:
    return sorted(name.removesuffix("_job") for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickwright", description="Run a tickwright job over landed tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the landed Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickwright-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
