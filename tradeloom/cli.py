"""Run the jobs and ready-made queries from the command line."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans.base_tables import run_base_tables
from tradeloom.plans.end_to_end import run_end_to_end
from tradeloom.plans.future_tables import run_extension, run_future_tables
from tradeloom.plans.loading import LoadedExtracts, run_loading
from tradeloom.plans.publishing import publish_exports, publish_folders
from tradeloom.quality.constraints import ConstraintError
from tradeloom.risk.model import STANDARD_MODEL, RiskModel
from tradeloom.session import build_session
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import Book
from tradeloom.sources.warehouse import NotStoredError, Warehouse

QUERY_PACKAGES = (
    "plans",
    "entities",
    "trades",
    "synthetic",
    "quality",
    "risk",
    "models",
    "streaming",
)
EXTRACTS = ("entities", "blocks", "allocations")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"tradeloom.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_setting_overrides(args: argparse.Namespace) -> dict[str, object]:
    return {
        field.name: getattr(args, field.name)
        for field in fields(Settings)
        if hasattr(args, field.name)
    }


def _build_settings(
    args: argparse.Namespace, defaults: Settings = DEFAULTS
) -> Settings:
    return replace(
        defaults,
        **{
            "as_of": datetime.combine(date.today(), time(12)),
            **_get_setting_overrides(args),
        },
    )


def _risk_rules(path: str) -> RiskModel:
    try:
        return STANDARD_MODEL.changed(
            **json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the three CSV extracts into a warehouse."""
    return run_loading(
        {name: getattr(args, name) for name in EXTRACTS}, Warehouse(spark, args.output)
    )


def _base(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build, store and export the master, blocks and allocations."""
    warehouse = Warehouse(spark, args.output)
    source = Book(spark, args.input) if args.input else LoadedExtracts(warehouse)
    return run_base_tables(source, warehouse, _build_settings(args))


def _future(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild and export the future tables."""
    warehouse = Warehouse(spark, args.output)
    source = Book(spark, args.input) if args.input else warehouse
    return run_future_tables(source, warehouse, _build_settings(args)).orderBy(
        "trade_date"
    )


def _extend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add generated days to the stored future tables, and export them again."""
    warehouse = Warehouse(spark, args.output)
    source = Book(spark, args.input) if args.input else warehouse
    return (
        run_extension(source, warehouse, _build_settings(args))
        .groupBy("run_date")
        .count()
        .orderBy("run_date")
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish exported future tables and the risk views in the catalog."""
    publish_args = args.scoring_date, args.database, _build_settings(args).risk
    if args.folders:
        return spark.table(
            publish_folders(spark, *args.folders, *publish_args).statistics
        )
    with Warehouse(spark, args.warehouse).change() as transaction:
        return spark.table(publish_exports(transaction, *publish_args).statistics)


def _all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run base, future and publish in order."""
    warehouse = Warehouse(spark, args.output)
    source = Book(spark, args.input) if args.input else LoadedExtracts(warehouse)
    return run_end_to_end(
        source, warehouse, _build_settings(args), args.database
    ).orderBy("product_risk", "due_date_risk")


def _table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a stored table of a warehouse."""
    return Warehouse(spark, args.warehouse).read(args.name)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a warehouse's current table and export folders, its notes and its obsolete folders as JSON."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshot = warehouse.snapshot()
    status = {
        "tables": {name: table.parts for name, table in snapshot.tables.items()},
        "merged": {name: table["log"] for name, table in snapshot.merged.items()},
        "exports": snapshot.exports,
        "published": snapshot.published,
        "notes": snapshot.notes,
        "obsolete": warehouse.obsolete_folders(),
    }
    print(json.dumps(status, indent=2))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one ready-made query on a book."""
    query = named_queries()[args.name]
    query_params = inspect.signature(query).parameters
    query_kwargs = {}
    if "settings" in query_params:
        query_kwargs["settings"] = _build_settings(
            args, query_params["settings"].default
        )
    elif _get_setting_overrides(args):
        raise SystemExit(
            f"tradeloom: {args.name} has no settings, so it cannot use {', '.join(_get_setting_overrides(args))}"
        )
    if "output" in query_params:
        query_kwargs["output"] = args.output
    elif args.output:
        raise SystemExit(
            f"tradeloom: {args.name} stores no tables, so it cannot use --output; try --save"
        )
    return query(spark, args.input, **query_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    result_options = argparse.ArgumentParser(add_help=False)
    result_options.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="print the first N rows of the result",
    )
    result_options.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )

    risk_options = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    risk_options.add_argument(
        "--rules",
        dest="risk",
        type=_risk_rules,
        metavar="FILE",
        help="risk rules to change, as JSON",
    )

    settings_options = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS, parents=[risk_options]
    )
    settings_options.add_argument(
        "--as-of", type=datetime.fromisoformat, help="now; by default, today's noon"
    )
    settings_options.add_argument("--seed", type=int)
    settings_options.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="the first day to generate trades for",
    )
    settings_options.add_argument("--days-ahead", type=int)
    settings_options.add_argument("--allocations-per-day", type=int)
    settings_options.add_argument(
        "--shift-months", type=int, help="how far the history is moved"
    )
    settings_options.add_argument(
        "--withdrawn-share",
        type=float,
        help="of shifted allocations that lose their confirmation",
    )
    settings_options.add_argument(
        "--dropped-lei-share", type=float, help="of master rows that lose their LEI"
    )
    settings_options.add_argument(
        "--dedupe-registry",
        action="store_true",
        help="keep one record per LEI and legal name",
    )
    settings_options.add_argument(
        "--recent-registry-share",
        type=float,
        help="use only the most recently updated records",
    )

    io_options = argparse.ArgumentParser(add_help=False)
    io_options.add_argument(
        "--input",
        help="a folder of <table>.parquet; by default, the tables already in the output",
    )
    io_options.add_argument("--output", required=True, help="the warehouse folder")

    database_options = argparse.ArgumentParser(add_help=False)
    database_options.add_argument(
        "--database", default="default", help="where to publish"
    )

    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, result_options],
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _load)
    for name in EXTRACTS:
        load_parser.add_argument(
            f"--{name}", required=True, help="a CSV file, folder or glob pattern"
        )
    load_parser.add_argument("--output", required=True, help="the warehouse folder")
    add_command("base", _base, io_options, settings_options)
    add_command("future", _future, io_options, settings_options)
    add_command("extend", _extend, io_options, settings_options)
    publish_parser = add_command("publish", _publish, database_options, risk_options)
    exports_group = publish_parser.add_mutually_exclusive_group(required=True)
    exports_group.add_argument(
        "--warehouse", help="publish this warehouse's current exports"
    )
    exports_group.add_argument(
        "--folders",
        nargs=2,
        metavar=("ALLOCATIONS", "BLOCKS"),
        help="publish these two folders",
    )
    publish_parser.add_argument(
        "--scoring-date",
        type=date.fromisoformat,
        help="by default, the day of each query",
    )
    add_command("all", _all, io_options, settings_options, database_options)
    table_parser = add_command("table", _table)
    table_parser.add_argument("warehouse")
    table_parser.add_argument("name")
    query_parser = add_command("query", _query, settings_options)
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--input", required=True, help="a folder of <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="the warehouse folder, for a query that stores tables"
    )
    status_parser = subparsers.add_parser("status", help=_status.__doc__)
    status_parser.add_argument("warehouse")
    status_parser.set_defaults(run=_status)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except (ConstraintError, NotStoredError) as error:
        raise SystemExit(f"tradeloom: {error}") from error
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=40)
