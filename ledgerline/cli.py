"""Command-line interface for running a batch or streaming job against a namespace."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas
from ledgerline.models import category, forecast, merchants, segments
from ledgerline.operators.staging import StagingOptions
from ledgerline.plans import (
    analyses,
    dimensions,
    exchange,
    fetch,
    imports,
    ingest,
    ledger,
    maintenance,
    raw_index,
    review,
    staging,
    staging_table,
)
from ledgerline.plans.tables import Tables
from ledgerline.runtime import SESSION_SETTINGS
from ledgerline.sources.bank import StatementReader
from ledgerline.sources.catalog import Namespace
from ledgerline.sources.database import Database
from ledgerline.sources.files import download_documents, read_documents
from ledgerline.sources.http import HttpTransport, TokenFiles
from ledgerline.streaming import loads as load_streams
from ledgerline.streaming import review as review_streams
from ledgerline.streaming import statements as statement_streams
from ledgerline.streaming.notices import start_open_notices
from ledgerline.streaming.runner import (
    StreamOptions,
    read_table_stream,
    read_landing_stream,
)

JOBS = (
    ledger.poll_bank,
    ledger.ingest_and_stage,
    ledger.catch_up,
    fetch.track_account,
    fetch.fetch_statements,
    fetch.refetch_gaps,
    ingest.ingest_transactions,
    dimensions.land_edition,
    dimensions.refresh_dimensions,
    dimensions.check_dictionary_files,
    dimensions.check_rule_files,
    dimensions.record_rule_history,
    dimensions.propose_rules,
    staging.stage_transactions,
    staging.stage_late_rows,
    staging.restate_pending_rows,
    staging.repair_staging,
    staging.fold_edits,
    staging_table.publish_staging_view,
    review.review_cycle,
    review.apply_patches,
    review.apply_bulk_edits,
    maintenance.validate_raw,
    maintenance.compact_raw,
    maintenance.upsert_statement_rows,
    maintenance.sketch_activity,
    maintenance.merge_loads,
    raw_index.rebuild_raw_index,
    exchange.import_tables,
    imports.import_account,
    imports.import_databases,
    exchange.export_staging,
    exchange.create_database_staging,
    exchange.sync_new_rows,
    exchange.sync_decisions,
    analyses.publish_analysis,
    category.predict_categories,
    segments.segment_accounts,
    forecast.forecast_spend,
    merchants.resolve_merchants,
    statement_streams.start_polling,
    statement_streams.start_ingest,
    statement_streams.start_statements_to_notices,
    statement_streams.start_outage_watch,
    load_streams.start_staging,
    load_streams.start_late_row_capture,
    load_streams.start_daily_spend,
    review_streams.start_review_feed,
    start_open_notices,
    review_streams.start_decision_log,
    review_streams.start_category_ranking,
    review_streams.start_reminders,
    review_streams.pass_deadlines,
)

# Schemas for streaming inputs (Parquet landing directories), keyed by job parameter name.
_STREAM_INPUTS = {
    "responses": schemas.RESPONSES_SCHEMA,
    "raw": schemas.RAW_SCHEMA,
    "staged": schemas.STAGING_SCHEMA,
    "replies": schemas.REPLIES_SCHEMA,
    "patches": schemas.PATCHES_SCHEMA,
}
# These streams tolerate out-of-order and duplicate rows, so they default to reading the namespace's tables.
_DOWNSTREAM_STREAMS = (review_streams.start_review_feed, start_open_notices)
_SCALAR_PARSERS = {int: int, int | None: int, str: str, date: date.fromisoformat}
_SCALAR_HELP = {
    "as_of": "the epoch second to take as now",
    "call_seconds": "how long to make calls before leaving the rest to the next run",
    "run": "this run's number, which is stored with the rows that it writes",
    "most_time_drift": "the most seconds by which the bank ever moves a transaction's time",
    "month": "any day of the month, as yyyy-mm-dd",
    "name": "the table",
    "schema": "the schema in the relational database",
    **dict.fromkeys(
        ("since", "start_unix", "train_before", "until"), "an epoch second"
    ),
}


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the command-line options for one job parameter."""
    key_value_kwargs = {"type": _pair, "action": "append", "default": []}
    if parameter.annotation is Namespace:
        subparser.add_argument(
            "--namespace", required=True, help="the catalog database"
        )
        subparser.add_argument("--location", help="its folder, if it has to be created")
    elif parameter.annotation is Tables:
        subparser.add_argument(
            "--table",
            metavar="ROLE=NAME",
            help="such as staging=ledger",
            **key_value_kwargs,
        )
    elif parameter.annotation is StagingOptions:
        subparser.add_argument("--language", choices=("en", "ua"), default="en")
        subparser.add_argument(
            "--numeric-codes", action="store_true", help="let 742 match '0742'"
        )
        subparser.add_argument(
            "--zone", help="a time zone to use instead of UTC plus two hours"
        )
    elif parameter.annotation is StreamOptions:
        subparser.add_argument("--poll-seconds", type=int)
        subparser.add_argument(
            "--drain", action="store_true", help="take what is there and stop"
        )
    elif parameter.annotation is StatementReader:
        subparser.add_argument("--bank-url", required=True)
        subparser.add_argument(
            "--token-folder", required=True, help="one secret file per owner id"
        )
    elif parameter.annotation is Database:
        subparser.add_argument(
            "--jdbc-url", required=True, help="user and password are session settings"
        )
    elif parameter.name == "analysis":
        subparser.add_argument("analysis", choices=analyses.ANALYSES)
    elif parameter.name == "documents":
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--file", metavar="KIND=PATH", **key_value_kwargs)
        source_group.add_argument("--url", metavar="KIND=URL", **key_value_kwargs)
    elif parameter.name in _STREAM_INPUTS:
        defaults_to_table = subparser.get_default("job") in _DOWNSTREAM_STREAMS
        help_text = (
            "where the rows land"
            + ", instead of the namespace's table" * defaults_to_table
        )
        subparser.add_argument(
            f"--{parameter.name}",
            required=not defaults_to_table,
            metavar="FOLDER",
            help=help_text,
        )
    elif parameter.annotation in _SCALAR_PARSERS:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_SCALAR_PARSERS[parameter.annotation],
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=_SCALAR_HELP.get(parameter.name),
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, given: argparse.Namespace
) -> Any:
    """Resolve one job parameter from the parsed options registered by ``_add_options``."""
    if parameter.annotation is Namespace:
        return Namespace(spark, given.namespace, given.location)
    if parameter.annotation is Tables:
        return Tables(**dict(given.table))
    if parameter.annotation is StagingOptions:
        return StagingOptions(given.language, given.numeric_codes, given.zone)
    if parameter.annotation is StreamOptions:
        return StreamOptions(given.poll_seconds, given.drain)
    if parameter.annotation is StatementReader:
        return StatementReader(
            HttpTransport.for_statements(given.bank_url, TokenFiles(given.token_folder))
        )
    if parameter.annotation is Database:
        return Database.from_settings(spark, given.jdbc_url)
    if parameter.name == "documents":
        reader, locations = (
            (read_documents, given.file)
            if given.file
            else (download_documents, given.url)
        )
        return reader(spark, dict(locations))
    if parameter.name in _STREAM_INPUTS:
        schema = _STREAM_INPUTS[parameter.name]
        if landing_dir := getattr(given, parameter.name):
            return read_landing_stream(spark, landing_dir, schema)
        table = getattr(
            Tables(**dict(given.table)),
            "staging" if parameter.name == "staged" else parameter.name,
        )
        return read_table_stream(
            Namespace(spark, given.namespace, given.location), table, schema
        )
    return getattr(given, parameter.name, parameter.default)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its name, docstring and signature."""
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
    return parser


def run(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a batch job and print its report as JSON, or run a streaming query until it terminates."""
    job: Callable = given.job
    parameters = inspect.signature(job).parameters.values()
    result = job(
        **{
            parameter.name: _resolve_argument(spark, parameter, given)
            for parameter in parameters
        }
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(
            json.dumps(
                {
                    "job": result.job,
                    "rows_written": result.rows_written,
                    **result.figures,
                }
            )
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a Spark session with a persistent Hive catalog."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerline").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(args.job.__name__).config(
        map=SESSION_SETTINGS
    )
    run(builder.enableHiveSupport().getOrCreate(), args)
