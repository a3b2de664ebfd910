"""Command-line interface that exposes each query as a subcommand and its parameters as options."""

import argparse
import dataclasses
import datetime
import importlib
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType, NoneType

from pyspark.sql import DataFrame

from borrowdesk.config import from_mapping
from borrowdesk.session import build_session

type Queries = dict[str, Callable[..., DataFrame]]

_PACKAGES = (
    "plans",
    "panel",
    "desk",
    "dashboard",
    "quality",
    "research",
    "models",
    "streaming",
)


def discover_queries() -> Queries:
    """Return the ``queries`` modules' public functions by name. Each takes a SparkSession and a data directory."""
    return collect_queries(
        *(
            importlib.import_module(f"borrowdesk.{package}.queries")
            for package in _PACKAGES
        )
    )


def collect_queries(*modules: ModuleType) -> Queries:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    queries: Queries | None = None,
    description: str = "Securities-lending analytics on Spark.",
) -> None:
    queries = queries or discover_queries()
    options = vars(_build_parser(queries, description).parse_args(argv))
    query_name = options.pop("query")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("borrowdesk").setLevel(logging.INFO)
    result = queries[query_name](build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def _build_parser(queries: Queries, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="borrowdesk", description=description)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, **_argument_options(parameter)
            )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` options for a query parameter. Settings objects are parsed from JSON."""
    kind, default = parameter.annotation, parameter.default
    if NoneType in typing.get_args(kind):
        kind = typing.get_args(kind)[0]
    if dataclasses.is_dataclass(kind):
        help_text = f"default: {json.dumps(dataclasses.asdict(default or kind()))}"
        return {
            "type": lambda text: _parse_settings(kind, text),
            "metavar": "JSON",
            "help": help_text,
        }
    if typing.get_origin(kind) is Mapping:
        # Read from a file to keep passwords out of process lists and shell history.
        return {
            "type": lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
            "metavar": "JSON_FILE",
        }
    if typing.get_origin(kind) is Sequence:
        return {"nargs": "+"}
    converter = datetime.date.fromisoformat if kind is datetime.date else kind
    return {
        "type": converter,
        "help": None if default is None else f"default: {default}",
    }


def _parse_settings(kind: type, text: str):
    try:
        return from_mapping(kind, json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
