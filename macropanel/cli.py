"""Command-line interface: ``python -m macropanel run | query | list``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from macropanel.plans.job import run_job
from macropanel.queries import catalog
from macropanel.session import build_session
from macropanel.sinks.tables import FILE_FORMATS, write_table
from macropanel.sources.settings_files import load_settings


def _run_analysis(arguments: argparse.Namespace) -> None:
    settings = run_job(
        build_session(),
        arguments.settings,
        arguments.output,
        file_format=arguments.format,
    )
    print(f"Analysed {settings.data_source}; the tables are in {arguments.output}")


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    query = catalog()[arguments.name]
    query_params = inspect.signature(query).parameters
    options = {}
    if "output_dir" in query_params:
        options["output_dir"] = arguments.output
    if arguments.settings:
        if "settings" not in query_params:
            raise ValueError(f"{arguments.name} takes no settings")
        options["settings"] = load_settings(spark, arguments.settings)
    write_table(
        query(spark, arguments.data, **options),
        arguments.output,
        "result",
        arguments.format,
    )
    print(f"The result of {arguments.name} is in {arguments.output}/result")


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="macropanel", description="Analyse yearly GDP panels."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run the main job from a settings file"
    )
    run_parser.add_argument(
        "settings", nargs="?", default="config.json", help="a JSON settings file"
    )
    run_parser.set_defaults(action=_run_analysis)

    query_parser = subparsers.add_parser(
        "query", help="run one query over a folder of stored tables"
    )
    query_parser.add_argument(
        "name", choices=catalog(), metavar="NAME", help="see the command 'list'"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the stored tables"
    )
    query_parser.add_argument(
        "--settings", help="a JSON settings file with the continent and years"
    )
    query_parser.set_defaults(action=_run_query)

    for subparser in (run_parser, query_parser):
        subparser.add_argument(
            "--output", default="output", help="the folder to write to"
        )
        subparser.add_argument("--format", default="parquet", choices=FILE_FORMATS)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        action=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (FileNotFoundError, ValueError) as error:
        print(f"macropanel: {error}", file=sys.stderr)
        return 1
    return 0
