"""The command line: ``python -m tickmere <command>``.

A TABLE is a folder if it contains a slash, and otherwise a ``database.table`` name. Names outlive the
command only if Spark is configured with a persistent catalog.
"""

from __future__ import annotations

import argparse
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere import plans, trades
from tickmere.operators import offsets
from tickmere.operators.charts import preview
from tickmere.session import build_session
from tickmere.sources.logs import FileLog, KafkaLog, Log
from tickmere.streaming import repair as repairs
from tickmere.streaming.batches import Pace, wait_for
from tickmere.streaming.ingest import INGEST_TRIGGER, Feed, start_trade_ingest
from tickmere.streaming.publish import PARTITIONS, publish_trades
from tickmere.tables import (
    Catalog,
    PartitionField,
    Table,
    TableError,
    inspection,
    maintenance,
    migration,
    rewriting,
)
from tickmere.tables.loading import load_daily
from tickmere.tables.views import create_views

Arguments = argparse.Namespace

_KAFKA_PREFIX = "kafka://"


def _open_table(spark: SparkSession, name_or_folder: str) -> Table:
    return (
        Table.open(spark, name_or_folder)
        if "/" in name_or_folder
        else Catalog(spark).open(name_or_folder)
    )


def _open_log(address: str) -> Log:
    return (
        KafkaLog(address.removeprefix(_KAFKA_PREFIX))
        if address.startswith(_KAFKA_PREFIX)
        else FileLog(address)
    )


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return (moment - (moment.utcoffset() or timedelta(0))).replace(tzinfo=None)


def _partition_field(text: str) -> PartitionField:
    name, _, buckets = text.partition(":")
    return PartitionField(name, int(buckets) if buckets else None)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic of JSON trades into the append table and the keyed table, exactly once."""
    pace = Pace(timedelta(seconds=args.interval), args.max_rows, args.drain)
    folders = args.append_table, args.keyed_table, args.checkpoint
    started = start_trade_ingest(
        Catalog(spark),
        Feed(_open_log(args.log), args.topic),
        *folders,
        args.database,
        pace,
    )
    wait_for(*started.queries)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish Parquet trade loads to a file log. Repeating a delivery adds nothing."""
    log = FileLog(args.log, args.rows_per_file)
    added = publish_trades(
        spark.read.parquet(args.loads), log, args.topic, args.delivery, args.partitions
    )
    print(f"{args.delivery} {'is' if added else 'was already'} published")


def peek(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the first messages of a topic."""
    first = offsets.get_earliest_messages(
        _open_log(args.log).read(spark, args.topic), args.rows
    )
    return first.withColumns(
        {name: first[name].cast("string") for name in ("msg_key", "msg_value")}
    )


def topics(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a log's topics and partitions with their offsets."""
    return offsets.get_offset_ranges(_open_log(args.log).read(spark)).orderBy(
        "topic", "log_partition"
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Load Parquet trade loads into a table folder, one version per day, or part of a day, that it lacks."""
    table = (trades.keyed_table if args.keyed else trades.append_table)(
        spark, args.folder
    )
    versions = load_daily(
        table,
        spark.read.parquet(args.loads),
        "load_date",
        trades.ARRIVAL_ORDER,
        args.part,
    )
    print(f"committed {len(versions)} versions")


def insert(spark: SparkSession, args: Arguments) -> None:
    """Insert the rows of a SQL query or VALUES list as one version. Columns match by position."""
    table = _open_table(spark, args.table)
    version = table.insert(spark.sql(args.statement).toDF(*table.columns))
    print(f"committed version {version.number}")


def delete(spark: SparkSession, args: Arguments) -> None:
    """Delete the rows for which a SQL condition holds, as one version."""
    print(
        f"committed version {rewriting.delete(_open_table(spark, args.table), args.condition).number}"
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Put back the messages of a log that a table lacks. Run it once the table's stream has read the whole log."""
    version = repairs.repair(
        Feed(_open_log(args.log), args.topic), _open_table(spark, args.table)
    )
    print(
        f"restored {version.added_rows} rows as version {version.number}"
        if version
        else "nothing is missing"
    )


def register(spark: SparkSession, args: Arguments) -> None:
    """Give the table in a folder a name, or bring that name up to date."""
    Catalog(spark).register(args.name, args.folder)


def browse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Preview a table. For a name, also list the databases and that database's tables."""
    rows = _open_table(spark, args.table).read(args.version)
    if "/" not in args.table:
        catalog = Catalog(spark)
        database = args.table.partition(".")[0]
        print("databases:", ", ".join(catalog.databases()))
        print(f"tables in {database}:", ", ".join(catalog.tables(database)))
    return preview(
        rows, args.rows, "trade_time" if "trade_time" in rows.columns else None
    )


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over registered tables. --table T=TABLE adds the views T, T_v<version>, T_versions, T_history,
    T_commits, T_files, T_partitions, T_buckets and T_schemas."""
    for alias, _, table in (given.partition("=") for given in args.table):
        create_views(
            _open_table(spark, table),
            alias.lower(),
            only=re.findall(r"\w+", args.statement.lower()),
        )
    return spark.sql(args.statement)


def inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report on a stored table."""
    return inspection.REPORTS[args.report](_open_table(spark, args.table))


def changes(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the net changes between two versions."""
    return _open_table(spark, args.table).changes(args.start, args.end)


def rollback(spark: SparkSession, args: Arguments) -> None:
    """Make an earlier version current, chosen by number or by time."""
    table = _open_table(spark, args.table)
    table.rollback(args.version if args.time is None else table.version_at(args.time))
    print(f"version {table.current_version} is current")


def alter(spark: SparkSession, args: Arguments) -> None:
    """Add, rename or drop a column, or lay out later loads differently. No file is rewritten."""
    table = _open_table(spark, args.table)
    if args.add:
        table.add_column(*args.add)
    elif args.rename:
        table.rename_column(*args.rename)
    elif args.drop:
        table.drop_column(args.drop)
    else:
        table.set_layout(args.layout)


def restore(spark: SparkSession, args: Arguments) -> None:
    """Copy a version into a new table folder, under an earlier schema if dropped columns should return."""
    migration.copy_table(
        _open_table(spark, args.table), args.folder, args.version, args.schema
    )


def _prepare_file_list(files: DataFrame) -> DataFrame:
    count, size = (
        files.filter("NOT removed").agg(F.count("*"), F.sum("size_bytes")).first()
    )
    if count:
        print(
            f"{count} unneeded files of {size} bytes stem from earlier runs and were not deleted"
        )
    return files


def repartition(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a named table into a new folder and layout, and move the name there; lists the old table's files."""
    return _prepare_file_list(
        migration.repartition_and_swap(
            Catalog(spark), args.name, args.folder, args.layout
        )
    )


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a table's small files; lists the files as they were before."""
    table = _open_table(spark, args.table)
    before = inspection.files(table)
    version = maintenance.compact(table, args.full, args.target_mb << 20)
    print(f"committed version {version.number}" if version else "nothing to compact")
    return before


def expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Expire versions older than a time, or else by the table's retention; lists the files that only they needed."""
    expiry = maintenance.expire(_open_table(spark, args.table), args.older_than)
    print("expired versions:", [version.number for version in expiry.versions])
    return _prepare_file_list(expiry.files)


def orphans(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the old files in a table's folder that no version uses."""
    return maintenance.remove_orphans(
        _open_table(spark, args.table), timedelta(days=args.days), dry_run=True
    )


def maintain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a table and expire its old versions; lists the files that can be deleted."""
    table = _open_table(spark, args.table)
    age = timedelta(days=args.days)
    return _prepare_file_list(
        maintenance.maintain(table, args.full, args.older_than, age)
    )


def upkeep(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Expire old versions of every table in a database; lists the files that can be deleted."""
    expiries = maintenance.vacuum_database(
        Catalog(spark), args.database, args.older_than, timedelta(days=args.days)
    )
    lists = [
        expiry.files.select(F.lit(name).alias("table_name"), "*")
        for name, expiry in expiries.items()
    ]
    return _prepare_file_list(reduce(DataFrame.union, lists)) if lists else None


def job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made job over a folder of input datasets."""
    return plans.discover_jobs()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickmere", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positional: str, shows_rows: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in positional:
            options.add_argument(name, metavar=name.upper())
        if shows_rows:
            options.add_argument(
                "--rows", type=int, default=10, help="how many rows to show"
            )
            options.add_argument(
                "--output",
                help="write the whole result to this new Parquet folder instead",
            )
        return options

    options = command(ingest, "log", "append_table", "keyed_table", "checkpoint")
    options.add_argument("--topic", default=trades.TOPIC)
    options.add_argument("--database", default=trades.DATABASE)
    options.add_argument(
        "--interval",
        type=float,
        default=INGEST_TRIGGER.interval.seconds,
        help="seconds per commit",
    )
    options.add_argument(
        "--max-rows",
        type=int,
        default=INGEST_TRIGGER.max_rows,
        help="most messages per commit",
    )
    options.add_argument(
        "--drain", action="store_true", help="stop once the log is read"
    )

    options = command(publish, "loads", "log", "delivery")
    options.add_argument("--topic", default=trades.TOPIC)
    options.add_argument("--partitions", type=int, default=PARTITIONS)
    options.add_argument(
        "--rows-per-file", type=int, help="cut files smaller than Spark would"
    )

    command(peek, "log", shows_rows=True).add_argument("--topic", default=trades.TOPIC)
    command(topics, "log", shows_rows=True)
    command(repair, "log", "table").add_argument("--topic", default=trades.TOPIC)

    options = command(load, "loads", "folder")
    options.add_argument("--keyed", action="store_true")
    options.add_argument(
        "--part",
        default="",
        help="a name for further rows of days that are loaded already",
    )

    command(insert, "table", "statement")
    command(delete, "table", "condition")
    command(register, "name", "folder")
    command(browse, "table", shows_rows=True).add_argument("--version", type=int)
    command(sql, "statement", shows_rows=True).add_argument(
        "--table", action="append", default=[]
    )
    command(inspect, "table", shows_rows=True).add_argument(
        "report", choices=inspection.REPORTS
    )

    options = command(changes, "table", shows_rows=True)
    options.add_argument("start", type=int)
    options.add_argument("end", type=int)

    target = command(rollback, "table").add_mutually_exclusive_group(required=True)
    target.add_argument("--version", type=int)
    target.add_argument("--time", type=_utc_time)

    layout = {"nargs": "*", "type": _partition_field, "metavar": "COLUMN[:BUCKETS]"}
    change = command(alter, "table").add_mutually_exclusive_group(required=True)
    change.add_argument("--add", nargs=2, metavar=("COLUMN", "TYPE"))
    change.add_argument("--rename", nargs=2, metavar=("COLUMN", "NEW_NAME"))
    change.add_argument("--drop", metavar="COLUMN")
    change.add_argument("--layout", **layout)
    command(repartition, "name", "folder", shows_rows=True).add_argument(
        "layout", **layout
    )

    options = command(restore, "table", "folder")
    options.add_argument("--version", type=int)
    options.add_argument("--schema", type=int)

    options = command(compact, "table", shows_rows=True)
    options.add_argument("--full", action="store_true", help="rewrite large files too")
    options.add_argument(
        "--target-mb", type=int, default=maintenance.TARGET_FILE_BYTES >> 20
    )

    command(expire, "table", shows_rows=True).add_argument(
        "--older-than", type=_utc_time
    )
    age = {
        "type": float,
        "default": maintenance.ORPHAN_AGE.days,
        "help": "least age of an orphan",
    }
    command(orphans, "table", shows_rows=True).add_argument("--days", **age)

    options = command(maintain, "table", shows_rows=True)
    options.add_argument("--full", action="store_true", help="rewrite large files too")
    options.add_argument("--older-than", type=_utc_time)
    options.add_argument("--days", **age)

    options = command(upkeep, "database", shows_rows=True)
    options.add_argument("--older-than", type=_utc_time)
    options.add_argument("--days", **age)

    options = command(job, shows_rows=True)
    options.add_argument(
        "name",
        choices=sorted(plans.discover_jobs()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    options.add_argument("data_dir", metavar="DATA_DIR")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickmere").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except TableError as refusal:
        print(f"tickmere: {refusal}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
