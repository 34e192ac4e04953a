"""CLI entry point: run one corpus query on a data directory and write the result."""

import argparse
import inspect
from collections.abc import Sequence

from cohortlab.llm import queries
from cohortlab.session import build_session
from cohortlab.sources.tables import write_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write the result to a table named after it, and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m cohortlab.llm",
        description="Prepare a text corpus for training.",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="QUERY", help="see below")
    parser.add_argument("--data", required=True, help="a folder of <table>.parquet")
    parser.add_argument("--output", required=True, help="the folder to write to")
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit)"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](build_session(args.master), args.data)
    write_table(result_df, args.output, args.name).show(truncate=60)


if __name__ == "__main__":
    main()
