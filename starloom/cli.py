"""Load and maintain a user-registration star, and run reports and audits on it."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import LoadError
from starloom.jobs import Job, discover_jobs, get_job_summary
from starloom.operators.sizes import get_shuffle_partitions
from starloom.plans.ingest.fetch import build_daily_requests, fetch
from starloom.plans.ingest.purge import purge_log
from starloom.plans.landing.erasure import erase_users
from starloom.plans.landing.retention import RETENTION_DAYS
from starloom.plans.quality.assertions import collect_assertions
from starloom.plans.warehouse.backfill import load_runs, filter_loadable_runs
from starloom.plans.warehouse.daily import DailyLoad
from starloom.plans.warehouse.dimensions import CALENDAR_START_DATE, CALENDAR_END_DATE
from starloom.plans.warehouse.maintenance import delete_users
from starloom.plans.warehouse.publishing import publish_star
from starloom.plans.warehouse.recovery import recover_runs
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import LANDING_BATCH_SCHEMA
from starloom.session import build_session
from starloom.sources.catalog import LANDING_TABLE, create_views
from starloom.sources.database import Database
from starloom.sources.landing import LandingFolder
from starloom.sources.service import Client

log = logging.getLogger(__name__)

# How the value of a job's setting is read, by the type of the parameter.
_SETTING_TYPES = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
    str: str,
    str | None: str,
}


class UsageError(Exception):
    """The arguments make no sense together."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The result is 0 if it did all that it was asked, and 1 if its input was refused."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except UsageError as mistake:
        parser.error(str(mistake))
    except LoadError as refusal:
        log.error("%s", refusal)
        return 1


def daily(options: argparse.Namespace) -> int:
    """Fetch, land, check and load one day, or catch up on several."""
    days = ((options.through or options.run_date) - options.run_date).days + 1
    if days < 1:
        raise UsageError("--through lies before --run-date")
    run_dates = [options.run_date + timedelta(days=offset) for offset in range(days)]
    spark, warehouse, landing = _open_warehouse(options)
    assertions = (
        collect_assertions(spark.read.parquet(options.rules)) if options.rules else {}
    )
    calendar = options.first_day, options.last_day
    job = DailyLoad(
        landing, warehouse, *calendar, options.days_to_keep, assertions, options.as_of
    )
    results = job.catch_up(run_dates, _responses(options, warehouse, run_dates))
    for result in results:
        print(
            result.run_date,
            result.outcome,
            f"{result.records} records",
            result.cause or "",
            sep="\t",
        )
    for path in results[-1].undeleted:
        log.warning("%s has expired and should be deleted", path)
    return int(any(result.outcome != "loaded" for result in results))


def backfill(options: argparse.Namespace) -> None:
    """Load the sound runs of the landing folder that the star has not taken yet."""
    _, warehouse, landing = _open_warehouse(options)
    sound = filter_loadable_runs(
        warehouse, landing.read(LANDING_BATCH_SCHEMA), options.as_of
    )
    print(
        f"{load_runs(warehouse, sound).count()} facts added from {len(sound.run_sizes)} runs"
    )


def recover(options: argparse.Namespace) -> None:
    """Load the sound records of the landed runs that cannot be loaded whole."""
    _, warehouse, landing = _open_warehouse(options, must_exist=True)
    landed = landing.read(LANDING_BATCH_SCHEMA)
    # Gating enters the runs that the daily job has blocked among the skipped ones.
    filter_loadable_runs(warehouse, landed)
    recovered = recover_runs(warehouse, landed, options.as_of)
    print(
        f"{sum(recovered.run_sizes.values())} sound records in {len(recovered.run_sizes)} skipped runs"
    )


def erase(options: argparse.Namespace) -> int:
    """Remove users from the star, staging, the logs and the landing folder. Fails if a retired batch holds one."""
    spark, warehouse, landing = _open_warehouse(options, must_exist=True)
    requests = spark.read.parquet(options.requests)
    delete_users(warehouse, requests)
    purge_log(warehouse.call_log, requests)
    runs = sorted(erase_users(landing, LANDING_BATCH_SCHEMA, requests).collect())
    for run in runs:
        counts = f"{run.rows_removed} of {run.rows_before} landed records removed, {run.rows_still_held} still held"
        print(run.run_date, counts, sep="\t")
    log.warning(
        "the erasure is complete only once the paths that 'tidy' lists are deleted"
    )
    return int(any(run.rows_still_held for run in runs))


def export(options: argparse.Namespace) -> None:
    """Publish the star to a relational database, which enforces its keys, widths and references."""
    _, warehouse, _ = _open_warehouse(options, must_exist=True)
    database = Database(
        options.jdbc_url,
        json.loads(options.properties.read_text()) if options.properties else {},
    )
    if options.staging:
        database.replace_table("staging_users", warehouse.staging.read())
    else:
        publish_star(warehouse, database)
        print(
            f"{warehouse.unpublished_rows.count()} rows set aside in unpublished_rows"
        )


def tidy(options: argparse.Namespace) -> None:
    """Compact the tables that grow by appends, and list the paths that nothing reads any more. Deletes nothing."""
    _, warehouse, landing = _open_warehouse(options, must_exist=True)
    unused = landing.retired_paths() + landing.abandoned_paths()
    for table in (*warehouse.tables.values(), *warehouse.logs):
        table.compact()
        unused += table.unused_folders()
    for path in unused + warehouse.call_log.unused_folders():
        print(path)


def bucket(options: argparse.Namespace) -> None:
    """Store the user dimension in buckets from now on, so that merging even a large batch does not shuffle it."""
    spark, warehouse, _ = _open_warehouse(options, must_exist=True)
    warehouse.users.bucket(
        "user_uuid", options.buckets or get_shuffle_partitions(spark)
    )


def jobs(_: argparse.Namespace) -> None:
    """List the reports, audits and trial loads that 'run' knows."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{get_job_summary(job)}")


def run(options: argparse.Namespace) -> None:
    """Run a job over a warehouse or a folder of exports, which it does not change."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise UsageError(f"there is no job {options.job}; 'jobs' lists them")
    settings = dict(_parse_setting(job, text) for text in options.set)
    _deliver(job(_get_spark_session(options), options.data_dir, **settings), options)


def sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the tables of a warehouse or a folder of exports."""
    spark = _get_spark_session(options)
    create_views(spark, options.data_dir)
    _deliver(spark.sql(options.query), options)


def _deliver(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, on_warehouse: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        if on_warehouse:
            added.add_argument(
                "--warehouse", required=True, help="folder of the warehouse"
            )
            added.add_argument(
                "--landing",
                help=f"landing folder; by default {LANDING_TABLE} in the warehouse",
            )
        return added

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    as_of = {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "the time (UTC) for the audit columns",
    }
    command = add(daily)
    command.add_argument("--as-of", **as_of)
    command.add_argument("--run-date", required=True, help="the day to load", **day)
    command.add_argument("--through", help="the last day, when catching up", **day)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="address of the user service")
    source.add_argument(
        "--responses", help="Parquet log of responses that were fetched earlier"
    )
    command.add_argument(
        "--calls",
        type=int,
        default=1,
        help="calls to the service per day, for 1,000 users each",
    )
    command.add_argument(
        "--fetch-tasks",
        type=int,
        default=8,
        help="tasks that call the service, 8 calls at a time",
    )
    command.add_argument(
        "--give-up-after",
        type=int,
        help="failed attempts after which a request is passed over",
    )
    command.add_argument(
        "--rules", help="Parquet table of further checks: check_name and sql_text"
    )
    command.add_argument(
        "--first-day",
        default=CALENDAR_START_DATE,
        help="first day of the calendar",
        **day,
    )
    command.add_argument(
        "--last-day", default=CALENDAR_END_DATE, help="last day of the calendar", **day
    )
    command.add_argument(
        "--days-to-keep",
        type=int,
        default=RETENTION_DAYS,
        help="how long landed batches stay readable",
    )

    add(backfill).add_argument("--as-of", **as_of)
    add(recover).add_argument("--as-of", required=True, **as_of)
    add(erase).add_argument(
        "--requests", required=True, help="Parquet table with a user_uuid column"
    )
    command = add(export)
    command.add_argument("--jdbc-url", required=True)
    command.add_argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties, such as the password",
    )
    command.add_argument(
        "--staging", action="store_true", help="replace the staging table instead"
    )
    add(tidy)
    add(bucket).add_argument(
        "--buckets", type=int, help="by default the number of shuffle partitions"
    )

    add(jobs, on_warehouse=False)
    job = add(run, on_warehouse=False)
    query = add(sql, on_warehouse=False)
    job.add_argument("job")
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    query.add_argument("query")
    for command in (job, query):
        command.add_argument(
            "--data-dir",
            required=True,
            help="a warehouse, or a folder of <table>.parquet exports",
        )
        command.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to print if there is no --output",
        )
    return parser


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _open_warehouse(
    options: argparse.Namespace, must_exist: bool = False
) -> tuple[SparkSession, Warehouse, LandingFolder]:
    spark = _get_spark_session(options)
    warehouse = Warehouse(spark, options.warehouse)
    if must_exist and not warehouse.users.exists():
        raise UsageError(f"there is no warehouse at {warehouse.path}")
    return (
        spark,
        warehouse,
        LandingFolder(spark, options.landing or f"{warehouse.path}/{LANDING_TABLE}"),
    )


def _responses(
    options: argparse.Namespace, warehouse: Warehouse, run_dates: list[date]
) -> DataFrame:
    if options.responses:
        return warehouse.spark.read.parquet(options.responses)
    client = Client(tasks=options.fetch_tasks, give_up_after=options.give_up_after)
    for run_date in run_dates:
        fetch(
            build_daily_requests(warehouse.spark, options.url, run_date, options.calls),
            client,
            warehouse.call_log,
        )
    return warehouse.call_log.read()


def _parse_setting(job: Job, text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    parameters = list(inspect.signature(job).parameters.values())[2:]
    readers = {
        each.name: _SETTING_TYPES[each.annotation]
        for each in parameters
        if each.annotation in _SETTING_TYPES
    }
    if name not in readers:
        raise UsageError(
            f"{job.__name__} has no setting {name}; it has {', '.join(readers) or 'none'}"
        )
    try:
        return name, readers[name](value)
    except ValueError as error:
        raise UsageError(f"{name}: {error}") from error
