"""Run one corpus operator on a data directory: ``python -m meterworks.llm QUERY DATA_DIR DESTINATION``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterworks.llm import queries
from meterworks.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet. Fail if the destination already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m meterworks.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data_dir", help="the folder of the corpus tables")
            subparser.add_argument(
                "destination", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(args.query.__name__)
    args.query(spark, args.data_dir).write.parquet(args.destination)


if __name__ == "__main__":
    main()
