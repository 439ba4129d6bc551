"""Run a corpus query: ``python -m starforge.llm <name> --data <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starforge.llm import queries
from starforge.session import build_session

QUERIES = (
    queries.benchmark_decontamination,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.shard_placement,
    queries.license_scan,
    queries.best_fit_packing,
    queries.toxicity_scores,
    queries.html_extraction,
    queries.simhash_near_dedup,
    queries.embedding_near_dedup,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge.llm")
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.query(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
