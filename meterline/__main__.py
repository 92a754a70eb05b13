"""Run one job and store its result.

    python -m meterline plans.warehouse:monthly_zone_revenue <tables folder> <output folder>

Options of a job follow as name=value, so a dated run for another window or service needs no code:

    python -m meterline plans.windowed_run:windowed_trip_report_run <tables> <output> start=2020-03-01 end=2020-04-01 services=green

The job is named by its module below ``meterline`` and its function; the
result is written as Parquet to the output folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m meterline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function below meterline, e.g. plans.warehouse:monthly_zone_revenue")
    parser.add_argument("tables", help="folder holding the landed tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("options", nargs="*", help="name=value for each of the job's own arguments")
    args = parser.parse_args()
    options = dict(option.split("=", 1) for option in args.options)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"meterline.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"meterline {args.job}").getOrCreate()
    job(spark, args.tables, **options).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
