"""The command line: create a history, fill a staging table from files, load, and read the run log."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from dimledger.plans.backlog import read_run_log
from dimledger.plans.procedure import call_load
from dimledger.plans.staging import QUARANTINE_SCHEMA, ingest_lines
from dimledger.session import build_session
from dimledger.sources.catalog import register_parquet_table, create_database
from dimledger.sources.stage import CsvFormat, Stage
from dimledger.sources.tables import Table
from dimledger.spec import FAR_FUTURE, HistorySpec


def _create(spark: SparkSession, options: argparse.Namespace) -> int:
    spec = HistorySpec([], options.start, options.end, options.flag)
    Table.create(
        spark, options.table, spec.history_schema(StructType.fromDDL(options.columns))
    )
    return 0


def _stage_files(spark: SparkSession, options: argparse.Namespace) -> int:
    schema = StructType.fromDDL(options.columns)
    stage = Stage(
        spark, options.folder, CsvFormat(options.delimiter, options.header_lines)
    )
    lines = stage.lines()
    staging = Table.create(spark, options.table, schema)
    if staging.latest().declared_schema != schema:
        staging = Table.create_or_replace(spark, options.table, schema)
    quarantine = Table.create(spark, f"{options.table}_rejected", QUARANTINE_SCHEMA)
    ingest_lines(
        lines, stage.csv, schema, staging, quarantine, options.keys, replace=True
    )
    print(
        json.dumps(
            {
                "rows_staged": staging.read().count(),
                "lines_rejected": quarantine.read().count(),
            }
        )
    )
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    report = call_load(
        spark,
        options.source,
        options.target,
        options.keys,
        options.start,
        options.end,
        options.flag,
        options.refresh_type,
        options.run_date,
        None if options.open_end.lower() == "null" else options.open_end,
    )
    print(report.to_json())
    return 0 if report.accepted else 1


def _log(spark: SparkSession, options: argparse.Namespace) -> int:
    for entry in (
        read_run_log(Table.open(spark, options.table))
        .orderBy("release")
        .toLocalIterator()
    ):
        print(json.dumps(entry.asDict(), default=str))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dimledger", description=__doc__)
    name_path_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "PATH"),
    }
    parser.add_argument(
        "--database",
        help="a database that the metastore does not know",
        **name_path_kwargs,
    )
    parser.add_argument(
        "--parquet", help="Parquet data to use as a source table", **name_path_kwargs
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    audit_parser = argparse.ArgumentParser(add_help=False)
    audit_parser.add_argument(
        "--start", default="start_date", help="the start date column"
    )
    audit_parser.add_argument("--end", default="end_date", help="the end date column")
    audit_parser.add_argument(
        "--flag", default="active_flag", help="the active flag column; empty for none"
    )

    create_parser = subparsers.add_parser(
        "create", parents=[audit_parser], help="create an empty history table"
    )
    create_parser.add_argument("table")
    create_parser.add_argument(
        "--columns", required=True, help="the business columns, as DDL"
    )
    create_parser.set_defaults(run=_create)

    stage_parser = subparsers.add_parser(
        "stage", help="replace a staging table by the content of a folder of CSV files"
    )
    stage_parser.add_argument("folder")
    stage_parser.add_argument("table")
    stage_parser.add_argument(
        "--columns", required=True, help="the files' fields in order, as DDL"
    )
    stage_parser.add_argument(
        "--keys", nargs="+", default=[], help="keep only each key's last line"
    )
    stage_parser.add_argument("--delimiter", default=",")
    stage_parser.add_argument("--header-lines", type=int, default=1)
    stage_parser.set_defaults(run=_stage_files)

    load_parser = subparsers.add_parser(
        "load",
        parents=[audit_parser],
        help="validate a staging table and merge it into a history",
    )
    load_parser.add_argument("source")
    load_parser.add_argument("target")
    load_parser.add_argument("--keys", nargs="+", required=True)
    load_parser.add_argument(
        "--refresh-type",
        default="delta",
        help="full also closes the keys that the source lacks",
    )
    load_parser.add_argument("--run-date", help="yyyy-MM-dd; today by default")
    load_parser.add_argument(
        "--open-end", default=FAR_FUTURE.isoformat(), help="yyyy-MM-dd or null"
    )
    load_parser.set_defaults(run=_load)

    log_parser = subparsers.add_parser(
        "log", help="print the reports of the loads that changed a history"
    )
    log_parser.add_argument("table")
    log_parser.set_defaults(run=_log)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a load is rejected."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "load" and options.target.lower() in {
        name.lower() for name, _ in options.parquet
    }:
        parser.error(
            "a --parquet table is only a source: a load would move it away from its path"
        )
    spark = build_session()
    for name, path in options.database:
        create_database(spark, name, path)
    for name, path in options.parquet:
        register_parquet_table(spark, name, path)
    return options.run(spark, options)
