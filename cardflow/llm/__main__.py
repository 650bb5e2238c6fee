"""Runs a named query on the text tables of a data folder and writes its result as Parquet."""

import argparse
import inspect

from cardflow.llm import queries
from cardflow.session import job_session


def main() -> None:
    """Parse command-line arguments and run the query in a dedicated Spark session."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="cardflow.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args()
    with job_session(f"cardflow {args.query}") as spark:
        queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
