"""Load, validate, publish, analyse and mine business review data with Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, size

from mainstreet.jobs import (
    analysis,
    audit,
    cleaning,
    compaction,
    consolidation,
    dependencies,
    erasure,
    ingest,
    keyed_load,
    load,
    manifest_load,
    merge,
    mining,
    publish,
    recovery,
    refresh,
)
from mainstreet.jobs.deliveries import read_delivery
from mainstreet.operators import cohort
from mainstreet.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from mainstreet.plans.catalog import discover_queries
from mainstreet.schema import FEED_NAMES, TABLES
from mainstreet.session import build_session
from mainstreet.sources import files
from mainstreet.sources.store import DECLARED_SCHEMAS, Store
from mainstreet.streaming import reports, runner, tables

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Maps each stream name to its job and input table.
STREAMING_JOBS = {
    "feed-load": (tables.load_feeds, "feed_lines"),
    "business-upsert": (tables.upsert_businesses, "feed_lines"),
    "checked-tips": (tables.publish_checked_tips, "tip"),
    "unique-checkins": (tables.append_unique_checkins, "checkin"),
    "votes": (reports.track_votes, "review"),
    "holidays": (reports.track_holidays, "checkin"),
    "daily-reviews": (reports.track_daily_reviews, "feed_lines"),
    "category-support": (reports.track_category_support, "feed_lines"),
}


def _resolve_output_path(spark: SparkSession, args: Arguments) -> str:
    """Return the output path. Jobs reuse existing results, so a non-empty one needs --resume."""
    if files.has_data(spark, args.output) and not args.resume:
        raise SystemExit(
            f"{args.output} is not empty; take a new folder or pass --resume"
        )
    return args.output


def _read_feed_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_delivery(
        Store(spark, args.store), args.feeds, args.delivery, args.skip_unmatched
    )


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load feed files into tables, validate their keys and publish documents."""
    summary = ingest.ingest(
        spark, args.feeds, args.store, args.delivery, args.skip_unmatched
    )
    return summary.orderBy("stage", "name")


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append feed files to a store's tables."""
    lines = _read_feed_lines(spark, args)
    store = Store(spark, args.store)
    if args.whole_files:
        report = load.load_whole_files(lines, store, args.delivery, args.iso_times)
        return report.orderBy(desc("status"))
    load.load_delivery(lines, store, args.delivery, iso_times=args.iso_times)
    return load.quarantine(store).read().groupBy("feed", "reason", "bad_keys").count()


def _load_declared_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append each feed's declared files exactly once, and report the other files."""
    manifest = {feed: getattr(args, feed) for feed in FEED_NAMES}
    store = Store(spark, args.store)
    report = manifest_load.load_stated(
        args.folder, manifest, store, args.delivery, args.iso_times, args.skip_copies
    )
    return report.orderBy(desc("status"), "file_name")


def _load_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append each file of the named deliveries once, rejecting files redelivered with changes."""
    folders = dict(args.deliveries)
    store = Store(spark, args.store)
    report = manifest_load.load_deliveries(
        folders, store, args.iso_times, args.skip_copies
    )
    return report.orderBy(desc("status"), "delivery", "file_name")


def _load_with_key_checks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append feed files, rejecting any file that violates a primary key."""
    lines = _read_feed_lines(spark, args)
    report = keyed_load.append_keyed(
        lines, _open_store_with_base(spark, args), args.delivery
    )
    return report.orderBy("accepted", "file_name")


def _open_store_with_base(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, base=Store(spark, args.base) if args.base else None)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge feed files into a store's tables."""
    lines = _read_feed_lines(spark, args)
    merge.merge_delivery(lines, _open_store_with_base(spark, args), args.delivery)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge businesses and users, and rewrite only the partitions whose documents changed."""
    output = _resolve_output_path(spark, args)
    lines = _read_feed_lines(spark, args)
    store = _open_store_with_base(spark, args)
    changes_path = f"{output}/changes"
    report = refresh.publish_changes(
        lines, store, args.delivery, args.published, changes_path
    )
    refresh.apply_changes(spark, args.published, changes_path)
    return report.groupBy("collection", "change").count()


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact tables fragmented by many small appends into fewer files."""
    return compaction.compact_store(Store(spark, args.store), args.rows_per_file)


def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Repair and append the quarantined lines that are recoverable."""
    recovered = recovery.recover(Store(spark, args.store), args.iso_times)
    return recovered.groupBy("feed").sum(
        "values_cleared", "tokens_dropped", "rows_added"
    )


def _consolidate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge duplicate listings and write the businesses and their child tables."""
    source = Store(spark, args.tables)
    output = Store(spark, _resolve_output_path(spark, args))
    return consolidation.consolidate(source, output).orderBy(desc("listing_size"))


def _erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase users from a store's tables and published collections."""
    store = _open_store_with_base(spark, args)
    output = Store(spark, _resolve_output_path(spark, args))
    # Save the ids first: inactive users cannot be recomputed from a partially erased store.
    erased_users = output.table("erased_users")
    if args.ids:
        erased_users.create(spark.read.text(args.ids).toDF("user_id"))
    else:
        erased_users.create(erasure.find_inactive_users(store, args.inactive_since))
    report = erasure.erase_users(erased_users.read(), store, args.published)
    for folder in erasure.list_superseded_folders(store, args.published):
        print(f"out of use, but may still hold erased rows: {folder}")
    return report


def _clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a store that satisfies all key constraints, saving rejected rows separately."""
    counts = cleaning.clean_store(
        Store(spark, args.tables), Store(spark, _resolve_output_path(spark, args))
    )
    return counts.orderBy("table_name", "outcome")


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write reports of primary key, foreign key and value rule violations."""
    store = Store(spark, args.tables)
    output = Store(spark, _resolve_output_path(spark, args))
    audit.audit_keys(store, output)
    output.table("value_rules").create(audit.check_value_rules(store))
    return output.read("key_violations").groupBy("table_name", "problem").count()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Export the tables as documents and publish them without nulls."""
    output = _resolve_output_path(spark, args)
    publish.export(Store(spark, args.tables), f"{output}/exports")
    publish.publish(spark, f"{output}/exports", f"{output}/collections")


def _analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the five standard queries before and after optimizing the table layout."""
    return analysis.analyze(
        Store(spark, args.tables), _resolve_output_path(spark, args)
    )


def _discover_dependencies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the minimal functional dependencies of each table."""
    report = Store(spark, _resolve_output_path(spark, args)).table("dependencies")
    store = Store(spark, args.tables)
    report.create(
        dependencies.find_minimal_dependencies(store, args.names, args.max_lhs or None)
    )
    return report.read().orderBy("table_name", size("lhs"), "lhs", "rhs")


def _normalize(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the tables in third normal form."""
    store = Store(spark, args.tables)
    output = Store(spark, _resolve_output_path(spark, args))
    return dependencies.normalize(store, args.names, output)


def _mine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Mine frequent category itemsets and strong association rules per city."""
    config = cohort.CohortConfig(
        args.anchor, tuple(args.cities), dict(args.supports), tuple(args.spellings)
    )
    thresholds = Thresholds(args.confidence, args.lift)
    rules = mining.mine(
        Store(spark, args.tables), _resolve_output_path(spark, args), config, thresholds
    )
    ranked = rules.orderBy("segment", desc("lift"))
    return ranked.select("segment", "antecedent", "consequent", "confidence", "lift")


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job, table = STREAMING_JOBS[args.stream]
    stream_df = runner.read_inbox(spark, args.inbox, DECLARED_SCHEMAS[table])
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer = job(stream_df, _open_store_with_base(spark, args)).trigger(**trigger)
    runner.start(spark, writer).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a named query."""
    result = discover_queries()[args.name](spark, args.tables)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return None


def _parse_named_folder(text: str) -> tuple[str, str]:
    name, folder = text.split("=", 1)
    return name, folder


def _parse_segment(text: str) -> tuple[str, int]:
    name, _, support = text.rpartition("=")
    return name, int(support)


# Arguments shared by several commands.
_SHARED_OPTIONS = {
    "feeds": {"help": "folder of JSON Lines files, each named for its feed"},
    "tables": {"help": "folder with one NAME.parquet per table"},
    "store": {"help": "folder that is added to"},
    "output": {"help": "new folder for the results"},
    "--resume": {
        "action": "store_true",
        "help": "continue a stopped run in the output folder",
    },
    "--delivery": {
        "required": True,
        "help": "name under which these files are applied once",
    },
    "--base": {"help": "folder of tables that the store starts from; it is only read"},
    "--published": {
        "required": True,
        "help": "folder of the collections, revised in place",
    },
    "--skip-unmatched": {
        "action": "store_true",
        "help": "pass over files named for no feed",
    },
    "--skip-copies": {
        "action": "store_true",
        "help": "pass over files loaded under another name",
    },
    "--iso-times": {
        "action": "store_true",
        "help": "admit T, fractions, offsets and bare dates",
    },
    "--names": {
        "nargs": "+",
        "default": list(TABLES),
        "help": "tables (default: all eight)",
    },
    "--max-lhs": {
        "type": int,
        "default": 2,
        "help": "most determinant columns; 0 for any number",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mainstreet", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler: Command, *shared_args: str) -> Callable:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in shared_args:
            command.add_argument(argument, **_SHARED_OPTIONS[argument])
        return command.add_argument

    report_args = ("tables", "output", "--resume")
    delivery_args = ("feeds", "store", "--delivery", "--skip-unmatched")
    add_command("ingest", _ingest, *delivery_args)
    add_arg = add_command("load", _load, *delivery_args, "--iso-times")
    add_arg(
        "--whole-files", action="store_true", help="let one bad line refuse its file"
    )
    add_arg = add_command(
        "load-stated", _load_declared_files, "--iso-times", "--skip-copies"
    )
    add_arg("folder", help="folder of JSON Lines files with any names")
    add_arg("store", **_SHARED_OPTIONS["store"])
    add_arg("--delivery", help="name of the delivery (default: that of the folder)")
    for feed in FEED_NAMES:
        add_arg(
            f"--{feed}",
            nargs="+",
            default=[],
            metavar="FILE",
            help=f"the {feed} feed's files",
        )
    add_arg = add_command(
        "load-deliveries", _load_deliveries, "store", "--iso-times", "--skip-copies"
    )
    add_arg("deliveries", nargs="+", type=_parse_named_folder, metavar="NAME=FOLDER")
    add_command("load-keyed", _load_with_key_checks, *delivery_args, "--base")
    add_command("merge", _merge, *delivery_args, "--base")
    add_command(
        "refresh",
        _refresh,
        *delivery_args,
        "--base",
        "output",
        "--resume",
        "--published",
    )
    add_arg = add_command("compact", _compact, "store")
    add_arg("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    add_command("recover", _recover, "store", "--iso-times")
    add_command("consolidate", _consolidate, *report_args)
    add_command("erase", _erase, "store", "output", "--resume", "--base", "--published")
    user_selection = commands.choices["erase"].add_mutually_exclusive_group(
        required=True
    )
    user_selection.add_argument(
        "--ids", help="text file or folder with one user id per line"
    )
    user_selection.add_argument(
        "--inactive-since", type=datetime.fromisoformat, metavar="DATE"
    )
    add_command("clean", _clean, *report_args)
    add_command("audit", _audit, *report_args)
    add_command("publish", _publish, *report_args)
    add_command("analyze", _analyze, *report_args)
    add_command(
        "dependencies", _discover_dependencies, *report_args, "--names", "--max-lhs"
    )
    add_command("normalize", _normalize, *report_args, "--names")

    add_arg = add_command("mine", _mine, *report_args)
    add_arg(
        "--anchor",
        default=cohort.ANCHOR_CATEGORY,
        help="category that a business must have",
    )
    add_arg(
        "--cities",
        nargs="+",
        default=cohort.CITIES,
        help="substrings of the cities to take",
    )
    add_arg(
        "--supports",
        nargs="+",
        type=_parse_segment,
        default=cohort.MIN_SUPPORT_BY_SEGMENT,
        metavar="CITY=COUNT",
    )
    add_arg(
        "--spellings",
        nargs="+",
        default=cohort.CITY_SPELLINGS,
        help="accepted city names",
    )
    add_arg("--confidence", type=Fraction, default=DEFAULT_THRESHOLDS.confidence)
    add_arg("--lift", type=Fraction, default=DEFAULT_THRESHOLDS.lift)

    add_arg = add_command("stream", _run_stream, "--base")
    add_arg("stream", choices=STREAMING_JOBS)
    add_arg("inbox", help="folder in which Parquet files arrive")
    add_arg("store", **_SHARED_OPTIONS["store"])
    add_arg("--every", metavar="INTERVAL", help="keep running, as in '1 minute'")

    add_arg = add_command("query", _query)
    add_arg(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    add_arg("tables", **_SHARED_OPTIONS["tables"])
    add_arg(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of printing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:36}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mainstreet").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        result.show(args.show, truncate=60)
