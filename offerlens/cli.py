"""Run a single job or report against a warehouse. Scheduling is handled externally."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from offerlens import commands
from offerlens.plans import lookup, questions
from offerlens.session import build_session
from offerlens.settings import ForestSettings, Site
from offerlens.sources import schemas
from offerlens.sources.warehouse import Warehouse

REPORTS = (
    questions.products,
    questions.product,
    questions.prices,
    questions.compare,
    questions.predict,
    questions.anomalies,
    questions.stats,
    lookup.lookup,
)


def forest_settings(text: str) -> ForestSettings:
    """Parse isolation forest settings from a JSON object."""
    return ForestSettings(**json.loads(text))


def table_named(name: str) -> schemas.Table:
    """Look up a table definition by name."""
    candidates = [*vars(schemas).values(), *schemas.INTAKE_TABLES]
    tables = {obj.name: obj for obj in candidates if isinstance(obj, schemas.Table)}
    if name not in tables:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(sorted(tables))}")
    return tables[name]


# argparse settings for job and report parameters, keyed by parameter name.
ARGUMENTS: dict[str, dict[str, object]] = {
    "slug": dict(help="the product's slug"),
    "table": dict(type=table_named, help="a stored table, such as outbox"),
    "live_table": dict(choices=commands.LIVE_TABLES),
}
OPTIONS: dict[str, dict[str, object]] = {
    "inputs": dict(help="folder of <table>.parquet inputs"),
    "inbox": dict(help="folder with a subfolder of arriving files per table"),
    "out": dict(help="folder to write to; nothing in it is overwritten"),
    "connection": dict(
        type=Path, help="JSON file with the JDBC url and its properties"
    ),
    "name": dict(help="names this run; the same name again resumes it"),
    "site": dict(type=Site, help="address of the captured site"),
    "product_card": dict(
        action="append", help="a further data-testid of product cards"
    ),
    "offer_card": dict(
        action="append", help="a further part of the class of offer cards"
    ),
    "forest": dict(
        type=forest_settings, help='like {"trees": 200, "flagged_share": 0.02}'
    ),
    "now": dict(
        type=datetime.fromisoformat, help="UTC time (default: the last collection)"
    ),
    "every": dict(help="like '5 minutes' (default: work off what has arrived and end)"),
    "round_by_round": dict(action="store_true", help="commit each round on its own"),
    "retry_unlisted": dict(
        action="store_true", help="judge again the pages without a listing"
    ),
    "remember_sent": dict(
        action="store_true", help="do not announce the same offer again"
    ),
    "category": dict(help="only products of exactly this category"),
    "limit": dict(type=int, help="how many rows to give"),
    "offset": dict(type=int, help="how many rows to skip"),
    "days": dict(type=int, help="how many days to look ahead"),
    "hours": dict(
        type=int, help="leave out younger folders, which a job may still be writing"
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and report. Omitted options keep their defaults."""
    parser = argparse.ArgumentParser(prog="offerlens", description=__doc__)
    parser.add_argument("warehouse", help="root folder of the stored tables")
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for handler in (*commands.JOBS, *REPORTS):
        command = subcommands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(run=handler)
        for name, parameter in list(inspect.signature(handler).parameters.items())[1:]:
            if name in ARGUMENTS:
                command.add_argument(name, **ARGUMENTS[name])
            else:
                flag = "--" + name.replace("_", "-")
                required = parameter.default is parameter.empty
                command.add_argument(flag, required=required, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report, if any, as JSON Lines. Reports are small."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("offerlens").setLevel(logging.INFO)
    handler = args.pop("run")
    warehouse = Warehouse(build_session(), args.pop("warehouse"))
    report = handler(warehouse.snapshot() if handler in REPORTS else warehouse, **args)
    if report is not None:
        as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        for (line,) in report.select(as_json).collect():
            print(line)
