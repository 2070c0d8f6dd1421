"""Command-line interface for the corpus jobs: ``python -m playmart.llm <job>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.cli import build_job_parser, run_job, summary
from playmart.llm import jobs

JOBS = (
    jobs.language_mixtures,
    jobs.quality_grades,
    jobs.simhash_groups,
    jobs.substring_dedup,
    jobs.embedding_groups,
    jobs.benchmark_overlaps,
    jobs.bpe_round_trip,
    jobs.byte_shards,
    jobs.token_record_round_trip,
    jobs.warc_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job in the given Spark session, or in a new one if none is given."""
    parser = argparse.ArgumentParser(
        "playmart.llm", description="Jobs on a text corpus."
    )
    add_subparser = parser.add_subparsers(required=True, metavar="job").add_parser
    for job in JOBS:
        add_subparser(
            job.__name__, parents=[build_job_parser()], help=summary(job)
        ).set_defaults(job=job)
    args = parser.parse_args(argv)
    run_job(args.job, parser, args, spark)
