"""Run a corpus job on a directory of tables: ``python -m wearwatch.llm JOB DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearwatch.llm import queries
from wearwatch.session import build_session
from wearwatch.sources.tables import write_table

JOBS = {
    "quality-rules": queries.quality_verdicts,
    "quality-scores": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "languages": queries.language_predictions,
    "licenses": queries.license_report,
    "near-duplicates": queries.near_duplicate_groups,
    "repeated-passages": queries.deduplicated_texts,
    "benchmark-leaks": queries.benchmark_leaks,
    "packing": queries.packed_pieces,
    "sequences": queries.training_sequences,
    "token-files": queries.token_file_index,
}


def main(argv: Sequence[str] | None = None) -> DataFrame:
    """Run the job specified on the command line and return its output table."""
    parser = argparse.ArgumentParser(
        prog="wearwatch.llm",
        description="Report on a corpus of documents, or tokenize it.",
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, and labels.parquet or benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder that gets a table named after the job"
    )
    parser.add_argument(
        "--files", help="the new folder in which token-files puts its files"
    )
    args = parser.parse_args(argv)
    if bool(args.files) != (args.job == "token-files"):
        parser.error("token-files needs --files, and no other job takes it")
    paths = [args.data, args.files] if args.files else [args.data]
    return write_table(JOBS[args.job](build_session(), *paths), args.output, args.job)


if __name__ == "__main__":
    main().show(10)
