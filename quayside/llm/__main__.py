"""Run one corpus report: ``python -m quayside.llm NAME --corpus FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.llm import queries
from quayside.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.exact_copies,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.repeated_bytes,
        queries.benchmark_leaks,
        queries.languages,
        queries.personal_data,
        queries.secrets,
        queries.token_counts,
        queries.sampled_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and write its full result as Parquet."""
    parser = ArgumentParser(
        prog="quayside.llm", description="Report on every document of a text corpus."
    )
    parser.add_argument("name", choices=REPORTS)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    REPORTS[options.name](spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
