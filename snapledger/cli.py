"""Command-line interface for schedulers: ``python -m snapledger <command> ...``."""

import argparse
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from snapledger.errors import SnapledgerError
from snapledger.operators.feeds import Provider
from snapledger.plans.adopt import adopt_store
from snapledger.plans.compact import compact_store, due_for_removal
from snapledger.plans.feeds import (
    Feed,
    by_dependencies,
    by_notifications,
    by_timestamps,
)
from snapledger.plans.refresh import publish_run
from snapledger.plans.repair import repair_store
from snapledger.plans.replicate import replicate_store
from snapledger.plans.sync import sync_database
from snapledger.plans.verify import DAMAGED, verify_store
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.sources.base import ObjectName
from snapledger.sources.formats import Declaration
from snapledger.sources.tables import TableSource
from snapledger.storage.store import Store
from snapledger.storage.target import Target


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 if it is rejected or finds damaged snapshots that remain unrepaired."""
    arguments = _parser().parse_args(argv)
    spark = (
        spark
        or SparkSession.builder.appName("snapledger")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        return arguments.run(spark, arguments) or 0
    except (SnapledgerError, ValueError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1


def _run_sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the changed tables of a source into a store, and print the folders that can now be deleted."""
    store = Store(spark, arguments.store, arguments.db_name, arguments.remove_with)
    settings = Settings(arguments.keep, arguments.time_zone, arguments.parallelism)
    protected_targets = [Target(spark, folder) for folder in arguments.spare]
    run_id = sync_database(
        _source(spark, arguments),
        store,
        _resolve_feed(spark, arguments),
        settings=settings,
        spare=protected_targets,
    )
    print(
        "nothing to copy" if run_id is None else f"recorded run {run_id}",
        file=sys.stderr,
    )
    for folder in due_for_removal(store, protected_targets):
        print(folder)


def _source(spark: SparkSession, arguments: argparse.Namespace) -> TableSource:
    if arguments.catalog:
        return TableSource.from_catalog(spark, arguments.source.split(","))
    return TableSource.from_folder(
        spark, arguments.source, ignore=arguments.ignore, declared=arguments.declared
    )


def _resolve_feed(spark: SparkSession, arguments: argparse.Namespace) -> Feed | None:
    if arguments.notifications:
        table, schema, time_zone = arguments.notifications
        return by_notifications(table, Provider(schema, time_zone), arguments.since)
    return (
        spark.read.parquet(arguments.feed) if arguments.feed else arguments.derived_feed
    )


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a run's snapshots under their original table names."""
    target = Target(spark, arguments.target, catalog_prefix=arguments.catalog_prefix)
    store = Store(spark, arguments.store, read_only=arguments.read_only)
    print(
        f"published run {publish_run(store, target, arguments.run_id, skip_missing=arguments.skip_missing)}"
    )


def _run_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Expire snapshots not referenced by a recent run or a target, and print the folders that can be deleted."""
    store = Store(spark, arguments.store, remove=arguments.remove_with)
    compact_store(
        store,
        arguments.keep,
        spare=[Target(spark, folder) for folder in arguments.spare],
        report=print,
    )


def _run_pins(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Release the given targets' pins, then list the runs that each remaining target protects from compaction."""
    pins = Store(spark, arguments.store).pins
    for target in arguments.release:
        pins.release(target)
    snapshot_counts_df = (
        pins.read().groupBy("target", "run_id").agg(F.count_distinct("location"))
    )
    for target, run_id, snapshot_count in snapshot_counts_df.orderBy(
        "target", "run_id"
    ).toLocalIterator():
        print(f"{target}: {snapshot_count} snapshots of run {run_id}")


def _run_verify(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Re-read a run's snapshots, and print those that are missing or altered."""
    report_df = verify_store(Store(spark, arguments.store), arguments.run_id)
    exit_code = 0
    for finding in report_df.filter(DAMAGED).toLocalIterator():
        print(f"{finding.status}: {finding.table_schema}.{finding.table_name}")
        exit_code = 1
    return exit_code


def _run_repair(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Re-copy objects whose current snapshots are missing or altered, and print the outcome for each."""
    store = Store(spark, arguments.store)
    targets = [Target(spark, folder) for folder in arguments.refresh]
    settings = Settings(
        time_zone=arguments.time_zone, parallelism=arguments.parallelism
    )
    findings_df = repair_store(
        _source(spark, arguments), store, targets, settings=settings
    ).findings
    exit_code = 0
    for finding in findings_df.filter(DAMAGED).toLocalIterator():
        print(
            f"{'repaired' if finding.repaired else finding.status}: {finding.table_schema}.{finding.table_name}"
        )
        exit_code |= not finding.repaired
    return exit_code


def _run_adopt(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Import the Parquet object log and snapshots from a previous installation."""
    store = Store(spark, arguments.store, arguments.db_name)
    adopt_store(spark.read.parquet(arguments.log), arguments.snapshots, store)


def _run_replicate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally copy a store to its replica."""
    store = Store(spark, arguments.store)
    replicate_store(store, Store(spark, arguments.replica, store.db_name))


def _resolve_callable(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_declarations(file: str) -> dict[ObjectName, Declaration]:
    schemas = json.loads(Path(file).read_text())
    return {
        (schema, name): Declaration(**config)
        for schema, tables in schemas.items()
        for name, config in tables.items()
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snapledger", description="Versioned, auditable copies of whole databases."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *folder_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder_arg in folder_args:
            subparser.add_argument(folder_arg, help=f"folder of the {folder_arg}")
        return subparser

    sync = add_command("sync", _run_sync, "source", "store")
    refresh = add_command("refresh", _run_refresh, "store", "target")
    compact = add_command("compact", _run_compact, "store")
    verify = add_command("verify", _run_verify, "store")
    repair = add_command("repair", _run_repair, "source", "store")
    adopt = add_command("adopt", _run_adopt, "log", "snapshots", "store")
    pins = add_command("pins", _run_pins, "store")
    add_command("replicate", _run_replicate, "store", "replica")

    for subparser in (sync, repair):
        subparser.add_argument(
            "--catalog",
            action="store_true",
            help="the source is catalog schemas, as in a,b",
        )
        subparser.add_argument(
            "--ignore",
            action="append",
            default=[],
            help="pattern for names that are not data",
        )
        subparser.add_argument(
            "--declared",
            type=_load_declarations,
            metavar="FILE",
            help='JSON such as {"MAIN": {"prices": {"format": "csv", "columns": "id int", "options": {"sep": ";"}}}}',
        )
        subparser.add_argument(
            "--time-zone",
            default=DEFAULT_SETTINGS.time_zone,
            help="zone of the dates in namespace names",
        )
        subparser.add_argument(
            "--parallelism",
            type=int,
            default=DEFAULT_SETTINGS.parallelism,
            help="tables copied at a time",
        )
    feed_group = sync.add_mutually_exclusive_group()
    feed_group.add_argument(
        "--feed",
        help="Parquet table of copy requests; without any feed every table is fingerprinted",
    )
    for flag, feed, help_text in (
        (
            "--by-timestamps",
            by_timestamps,
            "copy the tables whose files have a new time",
        ),
        (
            "--by-dependencies",
            by_dependencies,
            "copy the tables that were rewritten, and the views that read them",
        ),
    ):
        feed_group.add_argument(
            flag, action="store_const", dest="derived_feed", const=feed, help=help_text
        )
    feed_group.add_argument(
        "--notifications",
        nargs=3,
        metavar=("TABLE", "SCHEMA", "ZONE"),
        help="copy what a provider has announced",
    )
    sync.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default="2000-01-01",
        help="ignore notifications loaded before this",
    )
    refresh.add_argument(
        "--catalog-prefix",
        help="also keep SQL views in the schemas that start with this",
    )
    refresh.add_argument(
        "--read-only",
        action="store_true",
        help="write no pins into the store, as for a replica",
    )
    refresh.add_argument(
        "--skip-missing",
        action="store_true",
        help="leave out objects whose snapshots are lost",
    )
    pins.add_argument(
        "--release",
        action="append",
        default=[],
        help="a target that nobody reads any more",
    )
    repair.add_argument(
        "--refresh",
        action="append",
        default=[],
        help="a target to refresh if it shows the damage",
    )
    for subparser in (sync, adopt):
        subparser.add_argument(
            "--db-name", help="the database's name in the logs, fixed by the first call"
        )
    for subparser in (sync, compact):
        subparser.add_argument(
            "--keep", type=int, default=DEFAULT_SETTINGS.keep_runs, help="runs to keep"
        )
        subparser.add_argument(
            "--spare",
            action="append",
            default=[],
            help="a target that has no pins in the store",
        )
        subparser.add_argument(
            "--remove-with",
            type=_resolve_callable,
            metavar="MODULE:FUNCTION",
            help="consent to delete: the owner's function, which is called with the URI of each folder that is due",
        )
    for subparser in (refresh, verify):
        subparser.add_argument(
            "--run",
            dest="run_id",
            type=int,
            default=0,
            help="run id, or 0, -1, ... from the newest",
        )
    return parser
