"""Run the ledger, listening and contact jobs from the command line."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import Query, discover_queries, get_query_parameters
from tallyhouse.operators.adhoc import run_sql
from tallyhouse.operators.rules import RuleSet, build_rule_sets
from tallyhouse.plans.ledger import corrections, reports
from tallyhouse.plans.ledger.entries import TRANSACTION_KEY, parse_entries
from tallyhouse.plans.ledger.relational import RelationalLedger
from tallyhouse.plans.ledger.stored_report import IncrementalReport
from tallyhouse.plans.ledger.warehouse import LedgerWarehouse, make_sql_labeller
from tallyhouse.plans.ledger.withdrawal import roll_back_batches
from tallyhouse.plans.listening.answer_files import ResponseFileLoader
from tallyhouse.plans.listening.items import LOCAL_ZONE, URL_KEY
from tallyhouse.plans.listening.live_tables import HourlyPlays, StoredSessions
from tallyhouse.plans.listening.relational import RelationalStar
from tallyhouse.plans.listening.warehouse import PlayWarehouse
from tallyhouse.plans.statements import jobs
from tallyhouse.scratch import release_scratch
from tallyhouse.session import build_session
from tallyhouse.sources.datasets import read_bounded, read_file
from tallyhouse.sources.export import write_export
from tallyhouse.sources.jdbc import Connection
from tallyhouse.sources.responses import read_responses
from tallyhouse.sources.rosters import read_rosters
from tallyhouse.sources.statements import CARD, PREAMBLE, Layout, build_layouts
from tallyhouse.sources.tables import WRITE_MODES, Database
from tallyhouse.streaming.ledger import stream_monthly_totals, stream_statements
from tallyhouse.streaming.listening import (
    stream_hourly_counts,
    stream_plays,
    stream_sessions,
    stream_star_schema,
)
from tallyhouse.streaming.runner import Watch

_LISTENING_STREAMS = {
    "plays": (stream_plays, PlayWarehouse),
    "sessions": (stream_sessions, StoredSessions),
    "hours": (stream_hourly_counts, HourlyPlays),
}
_STAGED_HELP = "table of stamped rows, as Parquet or JSON Lines"


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    chosen = discover_queries()[args.name]
    _output_result(
        chosen(spark, args.data, **_parse_query_arguments(spark, chosen, args.set)),
        args,
    )


def load_statements(spark: SparkSession, args: Namespace) -> None:
    """Add the unseen transactions of a folder of bank exports to the stored ledger."""
    ledger = _build_ledger_warehouse(spark, args)
    rules = _load_rule_set(spark, args)
    layouts = _build_layouts(args)
    if args.checkpoint:
        stream_statements(
            _build_watch_config(args), ledger, rules, layouts
        ).awaitTermination()
    else:
        jobs.load_statements(args.folder, args.stamp, rules, ledger, layouts)
    if args.export:
        ledger.publish(args.export)


def load_staged(spark: SparkSession, args: Namespace) -> None:
    """Add the unseen transactions among rows that another system staged to the stored ledger."""
    _build_ledger_warehouse(spark, args).load(
        _read_staged_transactions(spark, args), _load_rule_set(spark, args).label
    )


def load_sql(spark: SparkSession, args: Namespace) -> None:
    """Add staged rows to the raw ledger, and pass those that a table lacks through SQL text."""
    ledger = replace(
        _build_ledger_warehouse(spark, args),
        label_schema=args.columns,
        keeps_rows=False,
    )
    if args.staged:
        ledger.store_new(_read_staged_transactions(spark, args))
    ledger.label_pending(make_sql_labeller(args.text))


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Load, label and publish staged rows with both ledger tables in a relational database."""
    ledger = RelationalLedger(
        spark, _load_connection(args), args.raw_table, args.labelled_table
    )
    ledger.run(
        _read_staged_transactions(spark, args),
        _load_rule_set(spark, args).label,
        args.export,
    )


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take the batches of a period back out of the stored ledger, and deliver the log."""
    _output_result(
        roll_back_batches(
            _build_ledger_warehouse(spark, args),
            _read_staged_transactions(spark, args),
            args.start,
            args.end,
        ),
        args,
    )


def categorize(spark: SparkSession, args: Namespace) -> None:
    """Label a folder of bank exports at three levels and export it, keeping no state."""
    rules = _load_rule_set(spark, args)
    levels = read_file(spark, args.levels, "category_levels")
    layouts = _build_layouts(args)
    jobs.categorize_ledger(
        spark, args.folder, args.stamp, rules, levels, args.export, layouts
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Replace the CSV export of the stored ledger."""
    _build_ledger_warehouse(spark, args).publish(args.export)


def monthly_report(spark: SparkSession, args: Namespace) -> None:
    """Total the stored raw ledger by month, under a rule list of the report's own."""
    raw = _build_ledger_warehouse(spark, args).raw.read()
    _output_result(
        reports.monthly_category_report(raw, _load_rule_set(spark, args), args.exclude),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL text in which {ledger} is the stored labelled ledger."""
    _output_result(
        run_sql(args.text, ledger=_build_ledger_warehouse(spark, args).labelled.read()),
        args,
    )


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Apply a rule list to the stored history, and deliver the log of changes."""
    _output_result(
        corrections.relabel(
            _build_ledger_warehouse(spark, args),
            _load_rule_set(spark, args),
            args.revision,
        ),
        args,
    )


def merge_reviews(spark: SparkSession, args: Namespace) -> None:
    """Let the owners' own labels outrank the rules in the stored ledger."""
    reviews = read_file(spark, args.reviews, "category_reviews")
    corrections.merge_reviews(_build_ledger_warehouse(spark, args), reviews)


def mirror(spark: SparkSession, args: Namespace) -> None:
    """Append the stored transactions that a table in a relational database lacks."""
    ledger = _build_ledger_warehouse(spark, args)
    copy = RelationalLedger(spark, _load_connection(args), args.table)
    copy.load(ledger.raw.read())
    if args.labels_to:
        replace(copy, labelled_table=args.labels_to).labelled.insert_new(
            ledger.labelled.read()
            .dropna(subset=TRANSACTION_KEY)
            .dropDuplicates(list(TRANSACTION_KEY))
        )


def status(spark: SparkSession, args: Namespace) -> None:
    """Show the size and the latest stamp of the ledger's tables."""
    _output_result(_build_ledger_warehouse(spark, args).status(), args)


def reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the raw and the labelled ledger with their logs, and create them afresh."""
    _build_ledger_warehouse(spark, args).reset(args.keep_reviews)


def load_plays(spark: SparkSession, args: Namespace) -> None:
    """Add a folder of the music service's answers to the play, album and artist tables."""
    star = _build_play_warehouse(spark, args)
    if args.checkpoint:
        stream_star_schema(_build_watch_config(args), star).awaitTermination()
    else:
        star.load_folder(args.folder)


def load_answers(spark: SparkSession, args: Namespace) -> None:
    """Add answers that were saved bare, one to a file, and log what each file added."""
    ResponseFileLoader(_build_play_warehouse(spark, args), args.log_table).load(
        args.folder
    )


def load_plays_database(spark: SparkSession, args: Namespace) -> None:
    """Add a folder of answers to play, album and artist tables in a relational database."""
    star = RelationalStar(
        spark, _load_connection(args), args.zone, args.url_key, *args.tables
    )
    star.load_responses(read_responses(spark, args.folder))


def live_report(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of monthly totals current from a folder of staged rows."""
    report = IncrementalReport(
        _build_database(spark, args), _load_rule_set(spark, args), args.exclude
    )
    stream_monthly_totals(_build_watch_config(args), report).awaitTermination()


def live_listening(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of plays, sessions or hourly counts current from a folder of decoded polls."""
    start, tables = _LISTENING_STREAMS[args.table]
    start(
        _build_watch_config(args), tables(_build_database(spark, args))
    ).awaitTermination()


def import_rosters(spark: SparkSession, args: Namespace) -> None:
    """Write the contacts of a folder of CSV files to a table."""
    _build_database(spark, args).write(
        read_rosters(spark, args.folder), args.table, args.mode
    )


def build_parser() -> ArgumentParser:
    """Describe the commands. A parsed command has the function to call as ``run``."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> Callable:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        for add_options in option_groups:
            add_options(own)
        return own.add_argument

    for add_commands in (_query_commands, _ledger_commands, _other_commands):
        add_commands(command)
    return parser


def _query_commands(command: Callable) -> None:
    add = command(query, _output_options)
    add(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    add("--data", required=True, help="folder with one <table>.parquet per input table")
    add(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="override one of the query's defaults; write lists, numbers and booleans as JSON",
    )


def _ledger_commands(command: Callable) -> None:
    add = command(
        load_statements, _file_options, _rule_options, _ledger_options, _watch_options
    )
    add("--export", help="folder to publish the ledger to afterwards")

    add = command(load_staged, _rule_options, _ledger_options)
    add("staged", help=_STAGED_HELP)

    add = command(load_sql, _ledger_options)
    add("text", help="selects the columns of {raw} and a category")
    add("--staged", help=_STAGED_HELP)
    add(
        "--columns",
        default="",
        help="further columns that the text adds, like 'run_no INT'",
    )

    add = command(
        load_database, _rule_options, _table_name_options, _connection_options
    )
    add("staged", help=_STAGED_HELP)
    add("--export", required=True, help="folder of the CSV export")

    add = command(withdraw, _ledger_options, _output_options)
    add("staged", help="the stamped rows of all loads so far")
    add(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="first stamp to withdraw",
    )
    add(
        "--end",
        type=datetime.fromisoformat,
        required=True,
        help="first stamp to keep again",
    )

    add = command(categorize, _file_options, _rule_options)
    add(
        "--levels",
        required=True,
        help="table of coarser labels, as Parquet or JSON Lines",
    )
    add("--export", required=True, help="folder of the CSV export")

    add = command(publish, _ledger_options)
    add("--export", required=True, help="folder of the CSV export")

    add = command(monthly_report, _rule_options, _ledger_options, _output_options)
    add("--exclude", default=reports.EXTERNAL_TRANSFER, help="category to leave out")

    add = command(live_report, _rule_options, _database_options, _watch_options)
    add("folder", help="folder in which staged rows land as Parquet")
    add("--exclude", default=reports.EXTERNAL_TRANSFER, help="category to leave out")

    add = command(sql, _ledger_options, _output_options)
    add("text", help="the statement")

    add = command(relabel, _rule_options, _ledger_options, _output_options)
    add("--revision", required=True, help="name under which the changes are logged")

    add = command(merge_reviews, _ledger_options)
    add("reviews", help="table of reviews, as Parquet or JSON Lines")

    add = command(mirror, _ledger_options, _connection_options)
    add("--table", default="raw_ledger", help="database table for the raw rows")
    add("--labels-to", help="database table for the labelled rows")

    command(status, _ledger_options, _output_options)
    add = command(reset, _ledger_options)
    add(
        "--keep-reviews",
        action="store_true",
        help="apply the stored reviews again at the next merge",
    )


def _other_commands(command: Callable) -> None:
    add = command(load_plays, _star_options, _watch_options)
    add("folder", help="folder of answers, as JSON Lines")

    add = command(load_answers, _star_options)
    add("folder", help="folder of files like listener_id=7/20220701T090500Z_123.json")
    add("--log-table", default="answer_log")

    add = command(load_plays_database, _play_options, _connection_options)
    add("folder", help="folder of answers, as JSON Lines")

    add = command(live_listening, _database_options, _watch_options)
    add("table", choices=_LISTENING_STREAMS)
    add("folder", help="folder in which decoded polls land as Parquet")

    add = command(import_rosters, _database_options)
    add("folder", help="folder of contact lists")
    add("--table", default="contacts")
    add("--mode", choices=WRITE_MODES, default="append")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, function in discover_queries().items():
            settable = "".join(
                f" [{parameter}]" for parameter in get_query_parameters(function)
            )
            print(f"{name:<30}{inspect.getdoc(function).splitlines()[0]}{settable}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    # Spark's default catalog forgets its tables when the process ends.
    settings = {"spark.sql.catalogImplementation": "hive"} if "database" in args else {}
    with build_session(settings=settings) as spark:
        try:
            args.run(spark, args)
        finally:
            release_scratch(spark)


def _parse_query_arguments(
    spark: SparkSession, chosen: Query, given: list[list[str]]
) -> dict:
    """Convert ``--set`` values to the types that the query declares."""
    readers = {
        str: str,
        str | None: str,
        datetime: datetime.fromisoformat,
        Database | None: lambda name: Database(spark, name),
    }
    declared = get_query_parameters(chosen)
    for name, _ in given:
        if name not in declared:
            raise SystemExit(
                f"{chosen.__name__} has no parameter {name!r}, only {list(declared)}."
            )
    return {
        name: readers.get(declared[name], json.loads)(value) for name, value in given
    }


def _output_options(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group()
    target.add_argument(
        "--export", help="folder for the result as CSV; without one, a preview"
    )
    target.add_argument("--parquet", help="new folder for the result as Parquet")


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.export:
        write_export(result, args.export)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(truncate=False)


def _database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", required=True, help="catalog database of the tables"
    )
    parser.add_argument(
        "--location", help="where to create the database if it is missing"
    )


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(spark, args.database, args.location)


def _table_name_options(parser: ArgumentParser) -> None:
    parser.add_argument("--raw-table", default="raw_ledger")
    parser.add_argument("--labelled-table", default="labelled_ledger")


def _bucket_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--buckets", type=int, help="of a new table; by default one per two cores"
    )


def _ledger_options(parser: ArgumentParser) -> None:
    for add_options in (_database_options, _table_name_options, _bucket_options):
        add_options(parser)
    parser.add_argument(
        "--key", nargs="+", default=TRANSACTION_KEY, help="columns that make a copy"
    )


def _build_ledger_warehouse(spark: SparkSession, args: Namespace) -> LedgerWarehouse:
    names = (args.raw_table, args.labelled_table)
    buckets = args.buckets or "auto"
    return LedgerWarehouse(
        _build_database(spark, args), *names, tuple(args.key), buckets=buckets
    )


def _read_staged_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_entries(read_bounded(spark, args.staged, "staged_transactions"))


def _play_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    names = ("plays", "albums", "artists")
    add("--zone", default=LOCAL_ZONE, help="time zone of the local play time")
    add("--url-key", default=URL_KEY, help="which of an item's external URLs to keep")
    add(
        "--tables",
        nargs=3,
        default=names,
        metavar=names,
        help="names of the three tables",
    )


def _star_options(parser: ArgumentParser) -> None:
    for add_options in (_database_options, _play_options, _bucket_options):
        add_options(parser)
    parser.add_argument(
        "--key-basis",
        choices=("local", "utc"),
        default="local",
        help="clock of the play key",
    )


def _build_play_warehouse(spark: SparkSession, args: Namespace) -> PlayWarehouse:
    clock = args.zone, args.key_basis
    return PlayWarehouse(
        _build_database(spark, args),
        *clock,
        args.url_key,
        *args.tables,
        args.buckets or "auto",
    )


def _connection_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "connection", type=Path, help="JSON file with the JDBC 'url' and options"
    )


def _load_connection(args: Namespace) -> Connection:
    options = json.loads(args.connection.read_text(encoding="utf-8"))
    return Connection(options.pop("url"), options)


def _rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules", required=True, help="rule table, as Parquet or JSON Lines"
    )
    parser.add_argument("--rule-set", required=True, help="which of its lists to use")


def _load_rule_set(spark: SparkSession, args: Namespace) -> RuleSet:
    lists = build_rule_sets(read_file(spark, args.rules, "category_rules"))
    if args.rule_set not in lists:
        raise SystemExit(
            f"{args.rules} has no rule set {args.rule_set!r}, only {sorted(lists)}."
        )
    return lists[args.rule_set]


def _file_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("folder", help="folder of bank exports")
    add(
        "--stamp",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="load time",
    )
    for option, layout, kind in (
        ("--bank-names", CARD, "card and checking files"),
        ("--preamble-names", PREAMBLE, "files with a summary above the header"),
    ):
        add(
            option,
            nargs="+",
            default=layout.name_tokens,
            help=f"words in the names of {kind}",
        )


def _build_layouts(args: Namespace) -> list[Layout]:
    return build_layouts(args.bank_names, args.preamble_names)


def _watch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", help="read only new files, saving progress in this folder"
    )
    parser.add_argument(
        "--interval", help="with --checkpoint, keep watching, e.g. '5 minutes'"
    )


def _build_watch_config(args: Namespace) -> Watch:
    if not args.checkpoint:
        raise SystemExit("Watching a folder needs --checkpoint.")
    return Watch(args.folder, args.checkpoint, args.interval)
