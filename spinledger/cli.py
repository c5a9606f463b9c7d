"""Run any report, model, job or stream from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import SparkSession

from spinledger.registry import Query, discover_queries
from spinledger.session import build_session
from spinledger.settings import Period
from spinledger.sources.outputs import OutputFolder
from spinledger.sources.store import FILE_FORMATS, FolderStore

# Maps the type annotation of a query's keyword parameter to its argparse options.
_ARGUMENT_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "DAY"},
    Period: {"type": Period.parse, "metavar": "FIRST..LAST"},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query, or list all queries if no name is given."""
    queries = discover_queries()
    args = _build_parser(queries).parse_args(argv)
    if args.query is None:
        print(_format_query_list(queries))
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spinledger").setLevel(logging.INFO)
    query = queries[args.query]
    spark = spark or build_session(f"spinledger {args.query}", args.master)
    store = FolderStore(spark, args.source, args.source_format, strict=True)
    query_kwargs = {p.name: getattr(args, p.name) for p in _get_query_parameters(query)}
    if _writes_tables(query):
        result = query(spark, store, args.output, **query_kwargs)
    else:
        result = query(spark, store, **query_kwargs)
        if args.output:
            output_folder = OutputFolder(spark, args.output, store)
            result = output_folder.publish(args.query, result, args.output_format)
    result.show(args.show, truncate=False)


def _build_parser(queries: dict[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinledger", description=__doc__)
    commands = parser.add_subparsers(
        dest="query", metavar="QUERY", help="omit to list all queries"
    )
    for name, query in queries.items():
        command = commands.add_parser(
            name,
            description=inspect.getdoc(query),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument("source", help="folder that holds the store's tables")
        command.add_argument("--source-format", choices=FILE_FORMATS, default="parquet")
        command.add_argument(
            "--output", required=_writes_tables(query), help="folder for results"
        )
        if not _writes_tables(query):
            command.add_argument(
                "--output-format", choices=FILE_FORMATS, default="parquet"
            )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        command.add_argument(
            "--master", help='such as "local[*]"; omit under spark-submit'
        )
        for parameter in _get_query_parameters(query):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGUMENT_TYPES[parameter.annotation],
            )
    return parser


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(query).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _writes_tables(query: Query) -> bool:
    return "output" in inspect.signature(query).parameters


def _format_query_list(queries: dict[str, Query]) -> str:
    lines = []
    for module, module_queries in groupby(
        queries.values(), key=lambda query: query.__module__
    ):
        lines.append(module)
        for query in module_queries:
            lines.append(
                f"  {query.__name__:32}{inspect.getdoc(query).splitlines()[0]}"
            )
    return "\n".join(lines)
