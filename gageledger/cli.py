"""Command-line interface. Run `python -m gageledger <command> --help` for details on each job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gageledger import schemas
from gageledger.catalog import QUERIES
from gageledger.functions.dates import utc_now
from gageledger.plans import (
    database_loads,
    edits,
    export,
    headers,
    lifecycle,
    maintenance,
    normalized,
    publish,
    snapshot,
    summary,
)
from gageledger.sinks.database import (
    JDBC_SETTINGS_PREFIX,
    Database,
    DatabaseUnreachable,
    get_configured_database,
)
from gageledger.sources.dataset import open_dataset
from gageledger.sources.documents import read_documents, read_payload_files
from gageledger.sources.landing import Archive, FileSource, Landing
from gageledger.store import Store, Version, adopt_tables
from gageledger.streaming import loads, monitors


def _parquet_reader(table: schemas.Table) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, path: spark.read.schema(table.schema).parquet(path)


def _open_workbook_source(spark: SparkSession, path: str) -> FileSource:
    is_archive = path.rstrip("/").endswith(".parquet")
    return (
        Archive(_parquet_reader(schemas.WORKBOOKS)(spark, path))
        if is_archive
        else Landing(spark, path)
    )


# Input type -> (help text for its path, reader function).
_INPUTS = {
    "landing": (
        "folders of .xlsx workbooks, or an archive of them named *.parquet",
        _open_workbook_source,
    ),
    "rows": ("sheet rows as Parquet", _parquet_reader(schemas.SHEET_ROWS)),
    "headed_rows": (
        "header-named rows as Parquet",
        _parquet_reader(schemas.HEADED_ROWS),
    ),
    "payloads": ("payloads as Parquet", _parquet_reader(schemas.PAYLOADS)),
    "documents": ("payload bodies as JSON Lines", read_documents),
    "payload_files": ("payloads as JSON Lines of seq and body", read_payload_files),
    "edits": ("reading edits as Parquet", _parquet_reader(schemas.MEASUREMENT_EDITS)),
    "requests": (
        "delete requests as Parquet",
        _parquet_reader(schemas.DELETE_REQUESTS),
    ),
}

# Command -> (store job, *input types).
_JOBS = {
    "import-workbooks": (normalized.import_workbooks, "landing"),
    "import-rows": (normalized.import_sheet_rows, "rows"),
    "import-new-events": (normalized.import_new_events, "rows"),
    "import-payloads": (normalized.import_payloads, "payloads"),
    "import-documents": (normalized.import_payloads, "documents"),
    "import-payload-files": (normalized.import_payloads, "payload_files"),
    "sync-workbooks": (snapshot.sync_snapshot_from_workbooks, "landing"),
    "sync-rows": (snapshot.sync_snapshot, "rows"),
    "insert-workbooks": (headers.import_workbooks_by_header, "landing"),
    "insert-rows": (headers.import_by_header, "headed_rows"),
    "apply-edits": (edits.upsert_measurements, "edits"),
    "delete": (maintenance.cascade_delete, "requests"),
    "remove-doubles": (maintenance.remove_doubled_history,),
    "merge-serials": (maintenance.merge_serial_variants,),
    "migrate-snapshot": (maintenance.migrate_snapshot,),
    "compact": (maintenance.compact,),
    "write-summary": (summary.write_summary,),
    "refresh-summary": (summary.refresh_summary, "edits", "requests"),
    "rebuild": (lifecycle.rebuild_store, "rows", "payloads"),
}

# Command -> (job that loads into the configured database, input type).
_DATABASE_LOADS = {
    "import-workbooks-database": (database_loads.import_workbooks, "landing"),
    "import-payloads-database": (database_loads.import_payloads, "payload_files"),
    "sync-database": (database_loads.sync_rows, "rows"),
    "sync-workbooks-database": (database_loads.sync_workbooks, "landing"),
    "insert-database": (database_loads.import_by_header, "headed_rows"),
}

_STREAMS = {
    "workbooks": lambda store, folder, interval: loads.stream_workbooks(
        store, Landing(store.spark, folder), interval
    ),
    "rows": loads.stream_sheet_rows,
    "snapshot": loads.stream_snapshot,
    "payloads": loads.stream_payloads,
    "edits": loads.stream_edits,
    "daily-counts": monitors.monitor_daily_counts,
    "open-failures": monitors.monitor_open_failures,
    "master-alerts": monitors.monitor_masters,
}


def _require_current_version(spark: SparkSession, root: str) -> Version:
    """Return the store's current version. Raises if there is none, so a mistyped path is not read as an empty store."""
    version = Store(spark, root).current()
    if not version.number:
        raise FileNotFoundError(f"There is no store at {root}")
    return version


def _require_new_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if store.current().number:
        raise FileExistsError(f"There is a store at {root} already")
    return store


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, *input_types = _JOBS[args.command]
    inputs = (
        _INPUTS[input_type][1](spark, getattr(args, input_type))
        for input_type in input_types
    )
    print(json.dumps(Store(spark, args.store).run(job, *inputs, load_id=args.load_id)))


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store with empty tables, or truncate the tables of an existing one."""
    lifecycle.reset_store(Store(spark, args.store))


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a store from a dataset's four stored tables without copying them."""
    _require_new_store(spark, args.store).run(
        adopt_tables, open_dataset(spark, args.dataset), *schemas.STORED_TABLES
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Dry-run insert-workbooks and write the records it would insert as JSON Lines."""
    print(
        json.dumps(
            {
                "records": headers.preview_by_header(
                    _open_workbook_source(spark, args.landing), args.output
                )
            }
        )
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the store as JSON Lines that import-documents can read."""
    export.export_payloads(
        *map(
            _require_current_version(spark, args.store).read, schemas.NORMALIZED_TABLES
        ),
        args.output,
    )


def _connect_database(spark: SparkSession) -> Database:
    if database := get_configured_database(spark):
        return database
    raise DatabaseUnreachable(
        f"Name the database with --conf {JDBC_SETTINGS_PREFIX}.url=..."
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the normalized tables into the configured database."""
    tables = map(
        _require_current_version(spark, args.store).read, schemas.NORMALIZED_TABLES
    )
    if args.refresh:
        changes = publish.refresh_store(
            _connect_database(spark), *tables, args.held_back
        )
        report = changes.groupBy("table_name", "action").count()
    else:
        report = publish.publish_store(
            _connect_database(spark), *tables, args.held_back
        )
    report.show(truncate=False)


def _publish_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the snapshot table into the configured database."""
    snapshot_df = _require_current_version(spark, args.store).read(schemas.SNAPSHOT)
    publish.create_filled(_connect_database(spark), {schemas.SNAPSHOT: snapshot_df})


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    job, input_type = _DATABASE_LOADS[args.command]
    database = _connect_database(spark)
    source = _INPUTS[input_type][1](spark, getattr(args, input_type))
    print(
        json.dumps(job(database, Store(spark, args.staging), source, utc_now()).counts)
    )


def _copy_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a store from the normalized tables of the configured database."""
    print(
        json.dumps(
            _require_new_store(spark, args.store).run(
                publish.copy_from_database, _connect_database(spark)
            )
        )
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files currently available in a directory, or keep polling it for new ones."""
    _STREAMS[args.name](
        Store(spark, args.store), args.folder, args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a dataset or store without modifying it."""
    query, query_kwargs = QUERIES[args.name], {}
    if "as_of" in inspect.signature(query).parameters:
        query_kwargs["as_of"] = args.as_of or utc_now().date()
    elif args.as_of:
        raise SystemExit(f"{args.name} does not depend on a report date")
    _write_or_show(query(spark, args.dataset, **query_kwargs), args.output)


def _read_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a store table, such as rejected_rows, with each row's lineage (source input or version)."""
    _write_or_show(
        _require_current_version(spark, args.store).read(
            schemas.TABLES[args.name], lineage=True
        ),
        args.output,
    )


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories that the store's current version does not use. Nothing is deleted."""
    _require_current_version(spark, args.store)
    print(*Store(spark, args.store).unused_folders(), sep="\n")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=80)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gageledger")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *path_args: str,
        doc_source: Callable | None = None,
        choices=None,
    ):
        description = inspect.getdoc(doc_source or handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=list(choices), metavar="name", help=", ".join(choices)
            )
        for path in path_args:
            subparser.add_argument(
                path, help=_INPUTS[path][0] if path in _INPUTS else "a folder"
            )
        return subparser

    for name, (job, *input_types) in _JOBS.items():
        subparser = add_command(name, _run_job, *input_types, "store", doc_source=job)
        subparser.add_argument(
            "--load-id",
            help="a name for this load; it is not run again once it has finished",
        )
    add_command("reset", _reset, "store")
    add_command("unused", _list_unused_folders, "store")
    add_command("adopt", _adopt, "dataset", "store")
    add_command("preview", _preview, "landing", "output")
    add_command("export", _export, "store", "output")
    publish_parser = add_command("publish", _publish, "store", "held_back")
    publish_parser.add_argument(
        "--refresh",
        action="store_true",
        help="make an earlier copy equal to the store again",
    )
    add_command("publish-snapshot", _publish_snapshot, "store")
    add_command("copy-database", _copy_database, "store")
    for name, (job, input_type) in _DATABASE_LOADS.items():
        subparser = add_command(name, _load_database, input_type, doc_source=job)
        subparser.add_argument(
            "staging",
            help="a new folder; it becomes a store that logs what was refused",
        )
    stream_parser = add_command(
        "stream", _run_stream, "folder", "store", choices=_STREAMS
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for new files at this interval, such as '1 minute'",
    )
    query_parser = add_command("query", _run_query, "dataset", choices=QUERIES)
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the report date as YYYY-MM-DD; by default today",
    )
    for read_parser in (
        query_parser,
        add_command("table", _read_table, "store", choices=schemas.TABLES),
    ):
        read_parser.add_argument(
            "--output",
            help="write all rows to this new folder instead of showing the first",
        )
    subparsers.add_parser("queries", help="List the queries with what each returns.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            *(
                f"{name}: {inspect.getdoc(query).splitlines()[0]}"
                for name, query in QUERIES.items()
            ),
            sep="\n",
        )
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gageledger").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false"} | dict(args.conf)
    spark = (
        SparkSession.builder.appName(f"gageledger {args.command}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    try:
        args.run(spark, args)
    except (DatabaseUnreachable, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error
