"""Run a corpus query over a directory of Parquet tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from voltrail.llm.queries import QUERIES
from voltrail.session import get_session


def run_command(
    spark: SparkSession | None = None, argv: Sequence[str] | None = None
) -> None:
    parser = ArgumentParser(prog="python -m voltrail.llm", description=__doc__)
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels, embeddings"
    )
    parser.add_argument(
        "--output", help="new folder for the result; else some rows are shown"
    )
    args = parser.parse_args(argv)

    result = QUERIES[args.query](
        spark or get_session(f"voltrail {args.query}"), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    run_command()
