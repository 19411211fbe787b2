"""Run a job, land files, refresh or query the processed database, load updates, follow a feed."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas
from caseload.jobs import AREAS, JOBS, STREAMS
from caseload.plans.incremental.append import UpdateArchive
from caseload.plans.incremental.restate import HospitalReportsTable
from caseload.plans.incremental.upsert import CaseReportsTable
from caseload.plans.incremental.weekly import WeeklyAdmissionsTable
from caseload.plans.processed.refresh import (
    PROCESSED_TABLES,
    refresh_tables,
    rename_tables,
)
from caseload.plans.rawzone.landing import land_folder
from caseload.session import build_session
from caseload.sinks.catalog import Database
from caseload.sinks.files import write_parquet
from caseload.sinks.serving import ServingDatabase
from caseload.sources.tables import read_table


class UsageError(ValueError):
    """Raised when the arguments parse but are invalid for the selected job."""


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _check_required(
    required: Sequence[str], provided: dict[str, str], option: str
) -> None:
    missing = sorted(set(required) - set(provided))
    if missing:
        raise UsageError(f"{option} is missing for: {', '.join(missing)}")


def _options(job) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [p.name for p in parameters if p.kind is p.KEYWORD_ONLY]


def _list_jobs() -> None:
    for area in AREAS:
        print(area.__doc__.splitlines()[0])
        for name in area.__all__:
            options = _options(JOBS[name])
            print(f"  {name}" + (f" [{', '.join(options)}]" if options else ""))
            print(f"      {JOBS[name].__doc__.splitlines()[0]}")
        print()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    options = {name: _parse_json_or_text(value) for name, value in args.set}
    if bool(args.database) != bool(args.location):
        raise UsageError("--database and --location go together")
    if args.database:
        options["database"] = Database(spark, args.database, args.location, args.format)
    if "serving" in _options(job):
        options["serving"] = ServingDatabase.configured(spark)
    unknown = sorted(set(options) - set(_options(job)))
    if unknown:
        raise UsageError(f"{args.job} has no option {', '.join(unknown)}")
    result_df = job(spark, args.data, **options)
    return write_parquet(result_df, args.save) if args.save else result_df


def _land_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    definitions_df = spark.read.schema(schemas.DATASET_DEFINITIONS).parquet(
        args.definitions
    )
    return land_folder(args.folder, definitions_df, args.target).files


def _refresh_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = [
        table
        for table in PROCESSED_TABLES
        if not args.table or table.name in args.table
    ]
    try:
        tables = rename_tables(tables, dict(args.name), dict(args.serving_name))
    except ValueError as error:
        raise UsageError(error) from error
    paths = dict(args.file)
    _check_required(
        [extract for table in tables for extract in table.inputs], paths, "--file"
    )
    database = Database(spark, args.database, args.location, args.format)
    return refresh_tables(paths, database, ServingDatabase.configured(spark), tables)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Database(spark, args.database, args.location, args.format).query(
        args.statement
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.table == "weekly_admissions" and not args.data:
        raise UsageError("weekly_admissions needs --data for its calendar")
    schema = (
        schemas.CASE_UPDATES
        if args.table == "case_reports"
        else schemas.HOSPITAL_UPDATES
    )
    updates_df = spark.read.schema(schema).parquet(args.updates)
    if args.table == "hospital_reports":
        return HospitalReportsTable(spark, args.target).restate(updates_df)
    if args.table == "update_archive":
        archive = UpdateArchive(spark, args.target, schema)
        archive.append_new(updates_df)
        return archive.log.read()
    if args.table == "case_reports":
        table = CaseReportsTable(spark, f"{args.target}/table")
    else:
        calendar_df = read_table(spark, args.data, "dim_date")
        table = WeeklyAdmissionsTable(spark, f"{args.target}/table", calendar_df)
    table.merge(updates_df)
    return table.read()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    cls, inboxes = STREAMS[args.job], dict(args.inbox)
    _check_required(cls.feeds, inboxes, "--inbox")
    if cls.static_inputs and not args.data:
        raise UsageError(f"{args.job} needs --data for {', '.join(cls.static_inputs)}")
    job = cls(
        spark,
        args.target,
        *(read_table(spark, args.data, n) for n in cls.static_inputs),
    )
    job.start(inboxes, args.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseload", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and their options")
    kv_args = {"type": _parse_assignment, "action": "append", "default": []}

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        sub.add_argument(
            "--master", help="Spark master; by default spark-submit's, else local"
        )
        sub.add_argument(
            "--conf", **kv_args, metavar="KEY=VALUE", help="a Spark setting"
        )
        sub.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        return sub

    def add_database_options(sub: argparse.ArgumentParser, required: bool) -> None:
        sub.add_argument(
            "--database", required=required, help="name of the catalog database"
        )
        sub.add_argument(
            "--location", required=required, help="folder of that database"
        )
        sub.add_argument(
            "--format", default="parquet", help="storage format of its tables"
        )

    run = add_command("run", _run_job, "run one job on a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    run.add_argument(
        "--set", **kv_args, metavar="OPTION=VALUE", help="a job option, JSON or text"
    )
    run.add_argument("--save", help="folder to overwrite with the result")
    add_database_options(run, required=False)

    land = add_command(
        "land", _land_files, "add a folder's new CSV and TSV files to a data folder"
    )
    land.add_argument("folder", help="where the files were delivered, at any depth")
    land.add_argument(
        "--definitions", required=True, help="Parquet file of dataset definitions"
    )
    land.add_argument(
        "--target", required=True, help="the data folder for the raw-zone jobs"
    )

    refresh = add_command(
        "refresh", _refresh_tables, "rebuild processed tables from delimited files"
    )
    refresh.add_argument(
        "--file", **kv_args, metavar="EXTRACT=PATH", help="an input file or folder"
    )
    names = [table.name for table in PROCESSED_TABLES]
    refresh.add_argument(
        "--table", action="append", choices=names, help="by default all five"
    )
    refresh.add_argument(
        "--name", **kv_args, metavar="TABLE=NAME", help="store under another name"
    )
    refresh.add_argument(
        "--serving-name", **kv_args, metavar="TABLE=NAME", help="serve under it"
    )
    add_database_options(refresh, required=True)

    query = add_command(
        "query", _run_query, "run SQL on the tables of a stored database"
    )
    query.add_argument(
        "statement", help="Spark SQL that names tables as DATABASE.TABLE"
    )
    add_database_options(query, required=True)

    load = add_command("load", _load, "apply a folder of updates to a stored table")
    tables = ("case_reports", "weekly_admissions", "hospital_reports", "update_archive")
    load.add_argument("table", choices=tables)
    load.add_argument(
        "--updates", required=True, help="Parquet file or folder of updates"
    )
    load.add_argument(
        "--target", required=True, help="the target of the table's first load"
    )
    load.add_argument("--data", help="folder that holds dim_date.parquet")

    stream = add_command(
        "stream", _run_stream, "follow folders that receive Parquet files"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", **kv_args, metavar="FEED=FOLDER", help="where a feed arrives"
    )
    stream.add_argument(
        "--target", required=True, help="folder for the tables and the progress"
    )
    stream.add_argument("--data", help="folder that holds the static input tables")
    stream.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    try:
        result_df = args.action(build_session(args.master, dict(args.conf)), args)
    except UsageError as error:
        parser.error(str(error))
    if args.show:
        result_df.show(args.show, truncate=40)
