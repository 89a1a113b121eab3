"""Run one corpus query on a folder of tables, and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from cellwake.llm import queries
from cellwake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected query."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m cellwake.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data", help="the folder of the corpus tables")
    parser.add_argument("out", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
