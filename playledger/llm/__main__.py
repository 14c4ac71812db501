"""Run one corpus query over a folder of input tables, and write its whole result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playledger.llm import queries
from playledger.session import build_session

QUERIES = dict(
    inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query, creating a Spark session if ``spark`` is not provided."""
    parser = ArgumentParser(prog="python -m playledger.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
