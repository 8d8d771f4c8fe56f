"""``python -m skytally.llm NAME TABLES OUTPUT`` runs a text query on a data folder and writes Parquet."""

import argparse
import inspect

from skytally.llm import queries
from skytally.session import get_session
from skytally.sources.locations import Location


def main() -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(
        prog="skytally.llm", description="Prepare text for training language models."
    )
    parser.add_argument("name", choices=registry)
    parser.add_argument("tables", help="folder of Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args, spark = parser.parse_args(), get_session()
    Location(spark, args.output).require_absent()
    registry[args.name](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
