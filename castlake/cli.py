"""Run the film catalog's jobs.

A source is a JDBC URL, a folder of NAME.parquet tables, a warehouse, dump:PATH or catalog:SCHEMA.
A destination is a JDBC URL or a warehouse, which is any folder that Spark can write to.
"""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from castlake.catalog import DEFAULT_TITLE
from castlake.commands import inspection, loading, upkeep
from castlake.commands.locations import open_destination, open_source
from castlake.queries import all_queries
from castlake.runtime.session import build_session
from castlake.sources.warehouse import Warehouse
from castlake.streaming.jobs import STREAM_JOBS

COMMANDS = (*loading.COMMANDS, *upkeep.COMMANDS, *inspection.COMMANDS)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _utc_instant(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=datetime.timezone.utc)
    )


_POSITIONALS = {
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "see the command queries",
    },
    "subject": {"choices": upkeep.PROPOSAL_SUBJECTS},
    "path": {},
    "text": {},
}
_OPTIONS = {
    "source": {"required": True},
    "destination": {"required": True},
    "warehouse": {"required": True},
    "tables": {"nargs": "+", "help": "only these tables"},
    "title": {
        "default": DEFAULT_TITLE,
        "help": "the title that specific_movie looks up",
    },
    "run_id": {
        "help": "repeat the id of a stopped run to finish it without doubling anything"
    },
    "suite": {
        "type": _json_file,
        "help": "JSON file of the form {table: {rule: [column]}}",
    },
    "fraction": {
        "type": float,
        "default": 0.1,
        "help": "each film's chance to be chosen",
    },
    "landing": {
        "required": True,
        "help": "folder with a subfolder of Parquet files per feed",
    },
    "interval": {"help": "such as '1 minute'; by default, stop when caught up"},
    "batch_bytes": {"type": int, "help": "most input bytes per batch and feed"},
    "cutoff": {
        "type": _utc_instant,
        "required": True,
        "help": "such as 2026-03-22, in UTC",
    },
    "keep": {
        "type": int,
        "default": 0,
        "help": "replaced versions to keep of each table",
    },
    "output": {
        "help": "write the whole result to this new folder instead of showing its start"
    },
}
_JDBC_OPTIONS = {
    "type": _json_file,
    "help": "JSON file of JDBC options, such as the password",
}
_STORE_OPENERS = {"source": open_source, "destination": open_destination}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("castlake").setLevel(logging.INFO)

    spark, command = spark or build_session(), args["command"]
    parameters = inspect.signature(command).parameters
    return command(*(_resolve_argument(spark, name, args) for name in parameters)) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="castlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            if name in _POSITIONALS:
                subparser.add_argument(name, **_POSITIONALS[name])
            if name in _OPTIONS:
                subparser.add_argument(f"--{_to_kebab_case(name)}", **_OPTIONS[name])
            if name in _STORE_OPENERS:
                subparser.add_argument(f"--{name}-options", **_JDBC_OPTIONS)
    return parser


def _resolve_argument(spark: SparkSession, name: str, args: dict[str, Any]) -> Any:
    """Return the value for a command parameter, resolving locations to data stores."""
    if name == "spark":
        return spark
    if name == "warehouse":
        return Warehouse(spark, args[name])
    if name in _STORE_OPENERS:
        return _STORE_OPENERS[name](spark, args[name], args[f"{name}_options"])
    return args[name]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
