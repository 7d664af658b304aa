"""Run the warehouse from a shell or a scheduler. Every command is safe to rerun."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tillhouse.jobs import get_all_jobs, summary
from tillhouse.models.staging import STG_USERS
from tillhouse.plans.lineage import select_models
from tillhouse.plans.nightly import run_nightly
from tillhouse.plans.warehouse import RefreshStrategy, RunResult, Warehouse
from tillhouse.quality.audits import freshness
from tillhouse.quality.rules import QualityReport
from tillhouse.session import build_session, get_local_settings
from tillhouse.sources.bronze import BronzeStore
from tillhouse.sources.documents import land_documents, read_documents
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.exports import Exports
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.retention import find_expired_folders
from tillhouse.storage import files
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import PartitionGranularity

SUCCEEDED, CHECK_FAILED = 0, 1
MAX_DISPLAY_ROWS = 50

type Command = Callable[[SparkSession, Namespace], int]


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    catalog = Catalog(spark, args.warehouse, args.prefix)
    return Warehouse(
        BronzeStore(spark, args.warehouse),
        args.warehouse,
        catalog,
        PartitionGranularity(args.period),
    )


def _print_test_report(report: QualityReport) -> None:
    for outcome in report.outcomes:
        if not outcome.passed:
            print(
                f"failed   {outcome.table_name}.{outcome.column_name} {outcome.rule}: {outcome.failures}"
            )
    if report.outcomes:
        print(report)


def _finish_run(result: RunResult, args: Namespace) -> int:
    for model, status in result.statuses.items():
        print(f"{status:8} {model}")
    _print_test_report(result.tests)
    return CHECK_FAILED if args.strict and not result.tests.passed else SUCCEEDED


def land(spark: SparkSession, args: Namespace) -> int:
    """Write one day's fetched documents to the landing zone as JSON Lines with ingestion metadata."""
    landing_zone = LandingZone(spark, args.landing)
    for entity in ENTITIES:
        entity_dir = f"{args.documents}/{entity.name}"
        if files.exists(spark, entity_dir):
            documents = read_documents(spark, entity_dir).where(
                f"dt = DATE '{args.day}'"
            )
            land_documents(documents, entity, landing_zone, args.warehouse, args.at)
    return SUCCEEDED


def load(spark: SparkSession, args: Namespace) -> int:
    """Load new or changed landing partitions into bronze."""
    bronze = BronzeStore(spark, args.warehouse).load_all(
        LandingZone(spark, args.landing), args.through
    )
    for entity in ENTITIES:
        bronze.publish(entity, Catalog(spark, args.warehouse, args.prefix))
    bronze.load_log(loads=1).orderBy("dt", "entity", ascending=[False, True]).show(
        MAX_DISPLAY_ROWS
    )
    return SUCCEEDED


def adopt(spark: SparkSession, args: Namespace) -> int:
    """Bootstrap an empty warehouse's bronze tables and customer history from a folder of exports."""
    bronze = BronzeStore(spark, args.warehouse).adopt(args.exports)
    Warehouse(bronze, args.warehouse).backfill_customers(
        STG_USERS.history(Exports(spark, args.exports))
    )
    return SUCCEEDED


def build(spark: SparkSession, args: Namespace) -> int:
    """Build the silver and gold models from bronze, and test them."""
    result = _open_warehouse(spark, args).run(
        args.run_id or f"build-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
        RefreshStrategy(args.refresh),
        args.select,
        test=not args.no_tests,
        skip_after_failed_tests=args.skip_after_failed_tests,
    )
    return _finish_run(result, args)


def nightly(spark: SparkSession, args: Namespace) -> int:
    """Load the landing zone files, then refresh and test every model."""
    landing_zone = LandingZone(spark, args.landing)
    catalog = Catalog(spark, args.warehouse, args.prefix)
    return _finish_run(
        run_nightly(
            landing_zone, args.warehouse, catalog, PartitionGranularity(args.period)
        ),
        args,
    )


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality tests without building models. Exit with 1 if any test fails."""
    report = _open_warehouse(spark, args).check(select_models(args.select))
    _print_test_report(report)
    return SUCCEEDED if report.passed else CHECK_FAILED


def check_freshness(spark: SparkSession, args: Namespace) -> int:
    """Report the freshness of each bronze table. Exit with 1 if any is over 48 hours old."""
    bronze = BronzeStore(spark, args.warehouse)
    results = freshness(
        {entity.name: bronze.table(entity) for entity in ENTITIES}, args.at
    ).collect()
    for row in sorted(results):
        age = (
            "never loaded"
            if row.age_hours is None
            else f"{row.age_hours:.1f} hours old"
        )
        print(f"{row.status:8} {row.table_name}: {age}")
    return CHECK_FAILED if any(row.status == "error" for row in results) else SUCCEEDED


def check_drift(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the stored daily sales against bronze. Exit with 1 if any day differs."""
    drift_rows = _open_warehouse(spark, args).drift().orderBy("sale_date").collect()
    for row in drift_rows:
        print(
            f"{row.kind:8} {row.sale_date}: lacks {row.missing_orders} orders and {row.missing_usd:.2f} USD"
        )
    print(f"{len(drift_rows)} days differ")
    return CHECK_FAILED if drift_rows else SUCCEEDED


def list_expired(spark: SparkSession, args: Namespace) -> int:
    """List landing partitions past retention and unreferenced table folders without deleting them."""
    warehouse = _open_warehouse(spark, args)
    paths = find_expired_folders(
        LandingZone(spark, args.landing), ENTITIES, args.at.date()
    )
    index = warehouse.tables["fct_sales"].index
    for table in (
        *warehouse.bronze.stored.values(),
        *warehouse.tables.values(),
        index.orders,
        index.lines,
    ):
        paths += table.unreferenced_folders()
    for path in paths:
        print(path)
    return SUCCEEDED


def run_job(spark: SparkSession, args: Namespace) -> int:
    """Run a built-in job on a folder of exports."""
    result_df = get_all_jobs()[args.name](spark, args.exports)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)
    return SUCCEEDED


def _parse_utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _validate_selector(text: str) -> str:
    try:
        select_models([text])
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the warehouse's tables",
    },
    "--landing": {
        "required": True,
        "help": "the folder of <entity>/dt=<day>/ files of JSON lines",
    },
    "--documents": {
        "required": True,
        "help": "the folder of <entity>/dt=<day>/ fetched JSON documents",
    },
    "--exports": {"required": True, "help": "a folder of Parquet exports"},
    "--output": {
        "help": "a new folder to write the result to, instead of showing its first rows"
    },
    "--prefix": {"default": "", "help": "text to put before each catalog namespace"},
    "--at": {"type": _parse_utc_time, "help": "the time of the run (default: now)"},
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day to land, or to land again",
    },
    "--through": {"type": date.fromisoformat, "help": "load no day after this one"},
    "--select": {
        "nargs": "+",
        "type": _validate_selector,
        "help": "layers or models; 'model+' adds all built on it",
    },
    "--refresh": {
        "choices": [mode.value for mode in RefreshStrategy],
        "default": RefreshStrategy.LOSSLESS.value,
    },
    "--period": {
        "choices": [period.value for period in PartitionGranularity],
        "help": "the dates in a folder of the fact",
    },
    "--run-id": {"help": "a name for the run; give the same one again to resume it"},
    "--no-tests": {"action": "store_true", "help": "build without testing"},
    "--skip-after-failed-tests": {
        "action": "store_true",
        "help": "skip the models built on a table that fails",
    },
    "--strict": {"action": "store_true", "help": "exit with 1 if a data test fails"},
}
FOLDER_OPTIONS = ("warehouse", "landing", "documents", "exports", "output")

COMMANDS: dict[str, tuple[Command, str]] = {
    "land": (land, "--documents --landing --warehouse --day --at"),
    "adopt": (adopt, "--exports --warehouse"),
    "load": (load, "--landing --warehouse --prefix --through"),
    "build": (
        build,
        "--warehouse --prefix --select --refresh --period --run-id --no-tests --skip-after-failed-tests --strict",
    ),
    "nightly": (nightly, "--landing --warehouse --prefix --period --strict"),
    "test": (check, "--warehouse --select"),
    "freshness": (check_freshness, "--warehouse --at"),
    "drift": (check_drift, "--warehouse"),
    "expired": (list_expired, "--landing --warehouse --at"),
    "job": (run_job, "--exports --output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--local",
        action="store_true",
        help="use this machine's cores instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, flags) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for flag in flags.split():
            subparser.add_argument(flag, **OPTIONS[flag])
        subparser.set_defaults(
            action=action,
            prefix="",
            period=PartitionGranularity.DAY.value,
            at=datetime.now(UTC),
        )

    jobs = get_all_jobs()
    job_parser = subparsers.choices["job"]
    job_parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    job_parser.epilog = "\n".join(
        f"{name:32}{summary(job)}" for name, job in jobs.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tillhouse").setLevel(logging.INFO)
        spark = build_session(
            get_local_settings(os.cpu_count()) if args.local else None
        )
    # Paths are persisted in views and commits, so they must not depend on the working directory.
    for name in FOLDER_OPTIONS:
        if getattr(args, name, None):
            setattr(args, name, files.qualify_path(spark, getattr(args, name)))
    return args.action(spark, args)
