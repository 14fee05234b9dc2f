"""CLI for running jobs from a scheduler or ``spark-submit``. Exits with code 1 if a quality gate fails."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.definitions import discover_queries
from centavo.plans import bronze, erasure, extract, gold, history, merchants, silver
from centavo.plans.ingest import Upload
from centavo.plans.refresh import full_refresh, incremental_refresh
from centavo.quality.gate import DataQualityError, QualityRun, run_gate
from centavo.quality.quarantine import quarantine_transactions
from centavo.quality.suites import ALL_CHECKS, GATE_CHECKS
from centavo.reports.dashboards import DASHBOARDS, publish_dashboard
from centavo.session import build_session
from centavo.sketches.active_users import load_daily_sketches
from centavo.sources.raw import read_raw, read_raw_from_catalog, stream_raw
from centavo.sources.warehouse import LAYERS, Warehouse
from centavo.streaming.aggregates import (
    ActiveUsersByIncome,
    FailureRates,
    HourlyFigures,
    UserMetrics,
)
from centavo.streaming.feeds import LateUpdates, TransactionUpserts
from centavo.streaming.fraud import FraudMatches
from centavo.streaming.layers import TransactionLayers
from centavo.streaming.monitor import QualityMonitor
from centavo.streaming.sessions import UserSessions

log = logging.getLogger(__name__)

UPLOADS = {"transactions": Upload.of_transactions, "users": Upload.of_users}

# Streaming job name -> (job class, source tables).
STREAMS = {
    "transaction_layers": (TransactionLayers, ["raw_transactions"]),
    "hourly_figures": (HourlyFigures, ["raw_transactions"]),
    "user_metrics": (UserMetrics, ["raw_transactions"]),
    "failure_rates": (FailureRates, ["raw_transactions"]),
    "active_users_by_income": (ActiveUsersByIncome, ["raw_transactions"]),
    "quality_monitor": (QualityMonitor, ["raw_transactions"]),
    "user_sessions": (UserSessions, ["raw_transactions"]),
    "transaction_upserts": (TransactionUpserts, ["transaction_updates"]),
    "late_updates": (LateUpdates, ["transaction_updates"]),
    "fraud_matches": (FraudMatches, ["raw_transactions", "fraud_reviews"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(options)
    except DataQualityError as error:
        log.error("Quality gate failed: %s", error)
        return 1
    return 0


def _run_refresh(options: Namespace) -> None:
    """Rebuild the bronze, silver and gold tables from the raw tables and any uploads, then run the quality gate."""
    warehouse = _warehouse(options)
    raw_users = Upload.of_users(warehouse).added_to(
        _read_input_table(options, "raw_users")
    )
    raw_transactions = Upload.of_transactions(warehouse).added_to(
        _read_input_table(options, "raw_transactions")
    )
    refresh = full_refresh(
        warehouse, raw_users, raw_transactions, options.as_of, options.run_id
    )
    refresh.report().show(truncate=False)
    _report_and_enforce_quality(warehouse, refresh.quality)


def _run_merge(options: Namespace) -> None:
    """Incrementally update silver users and both gold tables from the change feeds, then run the quality gate."""
    warehouse = _warehouse(options)
    user_updates = _read_change_feed(options, "user_updates", options.after_user_update)
    transaction_updates = _read_change_feed(
        options, "transaction_updates", options.after_transaction_update
    )
    incremental_refresh(warehouse, user_updates, transaction_updates, options.as_of)
    for entity, updates in (
        ("user", user_updates),
        ("transaction", transaction_updates),
    ):
        max_update_id = updates.agg(F.max("update_id")).first()[0]
        if max_update_id is not None:
            log.info(
                "The next merge can start with --after-%s-update %d",
                entity,
                max_update_id,
            )
    _report_and_enforce_quality(warehouse, run_gate(warehouse))


def _run_quality_gate(options: Namespace) -> None:
    """Validate the silver and gold tables, report all results, and fail if any check fails."""
    warehouse = _warehouse(options)
    _report_and_enforce_quality(
        warehouse,
        run_gate(warehouse, ALL_CHECKS if options.with_bronze else GATE_CHECKS),
    )


def _run_load_files(options: Namespace) -> None:
    """Load uploaded CSV transactions or JSON users into a typed raw table, quarantining malformed records."""
    upload = UPLOADS[options.kind](_warehouse(options))
    upload.load_files(options.files)
    upload.outcomes().groupBy("reject_reason").count().show()


def _run_export(options: Namespace) -> None:
    """Overwrite the extract used by the dashboards."""
    warehouse = _warehouse(options)
    extract.export_transactions(
        warehouse, warehouse.read(gold.FACT_TRANSACTIONS), warehouse.read(silver.USERS)
    )


def _run_dashboards(options: Namespace) -> None:
    """Rebuild the dashboard tables from the fact table and user dimension."""
    warehouse = _warehouse(options)
    reviews = (
        read_raw(warehouse.spark, options.data, "fraud_reviews")
        if options.data
        else None
    )
    for dashboard in options.only or DASHBOARDS:
        publish_dashboard(warehouse, dashboard, options.as_of, reviews)


def _quarantine(options: Namespace) -> None:
    """Split the silver transactions into accepted and quarantine tables."""
    warehouse = _warehouse(options)
    quarantine = quarantine_transactions(warehouse, warehouse.read(silver.TRANSACTIONS))
    quarantine.groupBy("reasons").count().orderBy("count", ascending=False).show(
        truncate=False
    )


def _run_history(options: Namespace) -> None:
    """Rebuild the user attribute history from bronze users and the full change feed."""
    warehouse = _warehouse(options)
    users = silver.clean_users(warehouse.read(bronze.USERS), options.as_of)
    history.load_user_history(
        warehouse,
        users,
        silver.clean_users(_read_input_table(options, "user_updates"), options.as_of),
    )


def _run_merchants(options: Namespace) -> None:
    """Rebuild the merchant dimension from the fact table."""
    warehouse = _warehouse(options)
    merchants.load_dim_merchants(warehouse, warehouse.read(gold.FACT_TRANSACTIONS))


def _run_sketches(options: Namespace) -> None:
    """Rebuild the daily active user sketches from the fact table."""
    warehouse = _warehouse(options)
    load_daily_sketches(warehouse, warehouse.read(gold.FACT_TRANSACTIONS))


def _run_erase(options: Namespace) -> None:
    """Erase deleted accounts from the warehouse layers and list the superseded folders that still need removal."""
    warehouse = _warehouse(options)
    erasure.erase_users(
        warehouse, erasure.deleted_accounts(_read_input_table(options, "user_updates"))
    ).show(truncate=False)
    for path in erasure.list_superseded_folders(warehouse):
        print(path)


def _run_compact(options: Namespace) -> None:
    """Compact tables that have reached the append threshold. Run only while no stream, merge or upload is active."""
    warehouse = _warehouse(options)
    for name in warehouse.table_names():
        if warehouse.table(name).current().appends >= options.min_appends:
            warehouse.compact(name)
            log.info("Compacted %s", name)


def _list_unused_folders(options: Namespace) -> None:
    """List folders no longer referenced by any table, for a retention job to delete while no other job is running."""
    warehouse = _warehouse(options)
    for name in warehouse.table_names():
        for path in warehouse.table(name).unused_folders():
            print(path)


def _run_stream(options: Namespace) -> None:
    """Start or resume a streaming job. Without --every, stop after processing all available data."""
    warehouse = _warehouse(options)
    job_class, source_tables = STREAMS[options.job]
    static_tables = (
        [warehouse.read(silver.USERS)] if job_class is ActiveUsersByIncome else []
    )
    job = job_class(warehouse, *static_tables)
    streams = [
        stream_raw(warehouse.spark, options.data, table) for table in source_tables
    ]
    if options.every:
        job.start(*streams, processingTime=options.every)
        warehouse.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*streams).show()


def _run_query(options: Namespace) -> None:
    """Run a predefined query on a data folder, then preview the result or write it as Parquet."""
    result = discover_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__}")


def _report_and_enforce_quality(warehouse: Warehouse, quality_run: QualityRun) -> None:
    quality_run.add_to_history(warehouse)
    quality_run.summary().show()
    quality_run.enforce()


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, dict(options.schema))


def _parse_layer_and_schema(text: str) -> tuple[str, str]:
    layer, _, schema = text.partition("=")
    if layer not in LAYERS or not schema:
        raise ArgumentTypeError(
            f"expected LAYER=NAME, with a layer among {', '.join(LAYERS)}"
        )
    return layer, schema


def _read_input_table(options: Namespace, table: str) -> DataFrame:
    if options.data:
        return read_raw(build_session(), options.data, table)
    return read_raw_from_catalog(build_session(), options.data_schema, table)


def _read_change_feed(
    options: Namespace, table: str, last_update_id: int | None
) -> DataFrame:
    updates = _read_input_table(options, table)
    return (
        updates
        if last_update_id is None
        else updates.where(updates.update_id > last_update_id)
    )


def _build_parser() -> ArgumentParser:
    data_help = "folder that holds the input tables as <table>.parquet"
    warehouse_args, input_args, folder_args, date_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--schema",
        action="append",
        type=_parse_layer_and_schema,
        default=[],
        metavar="LAYER=NAME",
        help="a layer's schema",
    )
    source_group = input_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=data_help)
    source_group.add_argument(
        "--data-schema", help="catalog schema that holds the input tables"
    )
    folder_args.add_argument("--data", required=True, help=data_help)
    date_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="day to report on (today)",
    )

    parser = ArgumentParser(prog="centavo", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh", _run_refresh, warehouse_args, input_args, date_args
    )
    refresh.add_argument(
        "--run-id", help="name of the run; give it again to restart a stopped run"
    )
    merge = add_command("merge", _run_merge, warehouse_args, input_args, date_args)
    for entity in ("user", "transaction"):
        merge.add_argument(
            f"--after-{entity}-update",
            type=int,
            metavar="ID",
            help="last update_id merged before",
        )
    gate = add_command("gate", _run_quality_gate, warehouse_args)
    gate.add_argument(
        "--with-bronze", action="store_true", help="check the bronze tables too"
    )
    load_files = add_command("load-files", _run_load_files, warehouse_args)
    load_files.add_argument("kind", choices=UPLOADS)
    load_files.add_argument("files", help="file, folder or pattern of the uploads")
    add_command("export", _run_export, warehouse_args)
    dashboards = add_command("dashboards", _run_dashboards, warehouse_args, date_args)
    dashboards.add_argument(
        "--only",
        action="append",
        choices=DASHBOARDS,
        help="a dashboard to publish (all)",
    )
    dashboards.add_argument(
        "--data",
        help="folder with fraud_reviews.parquet, for the risk dashboard's fraud tables",
    )
    add_command("quarantine", _quarantine, warehouse_args)
    add_command("history", _run_history, warehouse_args, input_args, date_args)
    add_command("merchants", _run_merchants, warehouse_args)
    add_command("sketches", _run_sketches, warehouse_args)
    add_command("erase", _run_erase, warehouse_args, input_args)
    compact = add_command("compact", _run_compact, warehouse_args)
    compact.add_argument(
        "--min-appends",
        type=int,
        default=100,
        help="appends from which a table is rewritten (100)",
    )
    add_command("unused-folders", _list_unused_folders, warehouse_args)
    stream = add_command("stream", _run_stream, warehouse_args, folder_args)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every e.g. '1 minute'",
    )
    query = add_command("query", _run_query, folder_args)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--output", help="new folder to write the result to, as Parquet")
    add_command("list", _list_queries)
    return parser
