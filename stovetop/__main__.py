"""Run the batch jobs from the command line (for example through ``spark-submit``).

    python -m stovetop etl   (--tables DIR | --input PATH) --output DIR [--filter-id N | --keyword beef]
    python -m stovetop adhoc (--tables DIR | --input PATH) --output DIR [--keyword beef]

``--input`` is a JSON-lines text file or a folder of them.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever the launcher configured.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from stovetop.plans.jobs import run_recipe_analysis_job, run_recipe_etl_job
from stovetop.sources.filter_configs import DEFAULT_KEYWORD


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stovetop", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    etl = jobs.add_parser("etl", help="config-driven keyword, Parquet export and two CSV reports")
    adhoc = jobs.add_parser("adhoc", help="keyword given directly, matching count, two CSV reports")
    for job in (etl, adhoc):
        job.add_argument("--tables", help="folder holding the landed tables as Parquet")
        job.add_argument("--input", help="JSON-lines text file, or a folder of them, to read instead of the landed feed")
        job.add_argument("--output", required=True, help="folder for the job's outputs")
        job.add_argument("--keyword", help=f"ingredient keyword (default: the config's, or {DEFAULT_KEYWORD!r} without one)")
    etl.add_argument("--filter-id", type=int, default=None, help="filter config id (default: the 'default' config)")
    args = parser.parse_args(argv)
    if not (args.tables or args.input):
        parser.error("give --tables or --input")
    keyword = args.keyword
    if keyword is None and (args.job == "adhoc" or not args.tables):
        keyword = DEFAULT_KEYWORD

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"stovetop-{args.job}").getOrCreate()
    if args.job == "etl":
        reports = run_recipe_etl_job(spark, args.tables, args.output, args.filter_id, args.input, keyword)
    else:
        reports = run_recipe_analysis_job(spark, args.tables, args.output, keyword, args.input)
    for row in reports.collect():
        print(row.asDict())


if __name__ == "__main__":
    main()
