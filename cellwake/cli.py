"""Run the jobs from a shell or a scheduler.

A TABLE is a Parquet path (anything with a slash), a catalog table (database.table), or a table in
a relational database (jdbc:...#table). A target written versioned:PATH keeps its history, and an
input versioned:PATH@N is its version N. Existing versioned and bucketed folders are recognised.
"""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellwake.functions.collation import case_blind, exact
from cellwake.plans.ingest import queries as ingest_queries
from cellwake.plans.ingest.database import DATABASE_COLUMNS
from cellwake.plans.ingest.extract import extract_cohort_days
from cellwake.plans.ingest.ledger import ResumableLoad
from cellwake.plans.ingest.loads import load_files
from cellwake.plans.mobility import queries as mobility_queries
from cellwake.plans.mobility.calendar import STUDY_CALENDAR, Calendar
from cellwake.plans.mobility.jobs import ProfileStore, build_profile_table
from cellwake.plans.mobility.profile import PROFILE_SCHEMA
from cellwake.plans.mobility.restatement import Restatement
from cellwake.plans.models import queries as model_queries
from cellwake.plans.quality import queries as quality_queries
from cellwake.plans.quality.reports import report_daily_coverage
from cellwake.plans.quality.spellings import KEYED_TABLES, standardise_keys
from cellwake.plans.stations import queries as station_queries
from cellwake.plans.stations.corrections import VisitorIndex
from cellwake.plans.storage import queries as storage_queries
from cellwake.plans.storage.days import DailySignalStore
from cellwake.plans.storage.erasure import ErasureRequest
from cellwake.plans.storage.history import fetch_history, store_by_subscriber
from cellwake.plans.subscribers import queries as subscriber_queries
from cellwake.plans.traffic import queries as traffic_queries
from cellwake.plans.traffic.daily import DailyTraffic
from cellwake.plans.traffic.rollup import Backfill, roll_up_load
from cellwake.session import build_session
from cellwake.sources import delimited, schemas
from cellwake.sources.bucketed import BucketedTable
from cellwake.sources.compaction import TARGET_BYTES, compact
from cellwake.sources.files import Files
from cellwake.sources.targets import (
    CatalogTable,
    DatabaseTable,
    FolderTable,
    Target,
    build_range_predicates,
)
from cellwake.sources.versions import VersionedTable
from cellwake.streaming import queries as stream_queries
from cellwake.streaming.ingest import DistinctEvents, LoadedFiles
from cellwake.streaming.mobility import DailyMoves, PresenceSessions
from cellwake.streaming.runner import start, read_parquet_stream
from cellwake.streaming.stations import LastKnownStation, StationLoad
from cellwake.streaming.traffic import CohortTraffic, HourlyActivity
from cellwake.workspace import materialize

_QUERY_MODULES = (
    ingest_queries,
    traffic_queries,
    mobility_queries,
    station_queries,
    subscriber_queries,
    storage_queries,
    quality_queries,
    model_queries,
    stream_queries,
)

_FEED_NAMES = ("signals", "flows")
_VERSIONED_PREFIX = "versioned:"

# Each maintained table, with the feeds that it follows and the standing tables that it needs.
_STREAMS = {
    "distinct-events": (DistinctEvents, ["signals"], []),
    "daily-moves": (DailyMoves, ["signals"], []),
    "presence": (PresenceSessions, ["signals"], []),
    "station-load": (StationLoad, ["signals"], []),
    "last-known-station": (LastKnownStation, ["signals"], ["stations"]),
    "profiles": (ProfileStore, ["signals"], ["stations", "categories"]),
    "daily-traffic": (DailyTraffic, ["flows"], []),
    "cohort-traffic": (CohortTraffic, ["flows"], ["cohort"]),
    "hourly-activity": (HourlyActivity, ["signals", "flows"], []),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that runs on a warehouse folder, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Commands:
    """One method per subcommand. Its docstring is the subcommand's help."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def query(self) -> None:
        """Run a named query on a warehouse folder, and show or store its result."""
        self._deliver(get_named_queries()[self.args.name](self.spark, self.args.data))

    def coverage(self) -> None:
        """List every day of a range with what each feed delivered for it."""
        days = [(self.args.first_day, self.args.last_day)]
        report = materialize(
            report_daily_coverage(self._input("flows"), self._input("signals"), days)
        )
        self._deliver(report.orderBy("datelabel"), shown=report.count())

    def extract(self) -> None:
        """Write the cohort's signalling for a range of days as daily files for the loader."""
        signals = self._input("signals")
        cohort = self._input("cohort")
        days = self.args.first_day, self.args.last_day
        for day, records in extract_cohort_days(
            signals, cohort, *days, self.args.target
        ).items():
            print(f"{day}\t{records}")

    def rollup(self) -> None:
        """Replace a table with the cohort's traffic totals for one load."""
        target = self._table(self.args.target, schemas.FLOW_TOTALS)
        flows = self._feed("flows")
        cohort = self._input("cohort")
        roll_up_load(flows, cohort, self.args.datelabel, self.args.loadstamp, target)

    def backfill(self) -> None:
        """Total the cohort's traffic for every load in a manifest; run again to resume."""
        backfill = Backfill(self.spark, self.args.target, self.args.progress)
        backfill.run(self._input("flows"), self._input("cohort"), self.args.manifest)

    def load(self) -> None:
        """Append delimited files to a table."""
        layout = self._layout()
        target = self._table(self.args.target, layout.schema)
        rejects = (
            self._table(self.args.rejects, delimited.REJECTS_SCHEMA)
            if self.args.rejects
            else None
        )
        source = self.args.source
        add_columns = self.args.add_columns
        totals = load_files(self.spark, source, layout, target, rejects, add_columns)
        print(f"loaded {totals.accepted} of {totals.records} records")

    def load_once(self) -> None:
        """Load those files of a folder that no earlier run has finished."""
        load = ResumableLoad(self.spark, self.args.state, self._layout())
        print(f"loaded {load.run(self.args.source)} files")

    def profile(self) -> None:
        """Append a mobility profile for every subscriber of a signalling table."""
        build_profile_table(
            self._feed("signals"),
            *map(self._input, ("stations", "categories")),
            calendar=self._calendar(),
            target=self._table(self.args.target, PROFILE_SCHEMA),
            bad_times=self._table(self.args.bad_times, schemas.SIGNALS),
            collation=case_blind if self.args.ignore_case else exact,
        )

    def restate(self) -> None:
        """Restate stored profiles under a corrected station dimension; run again to resume."""
        restatement = Restatement(
            self._table(self.args.target, PROFILE_SCHEMA), self.args.progress
        )
        dimensions = self._input("stations"), self._input("corrected", schemas.STATIONS)
        signals = self._feed("signals")
        categories = self._input("categories")
        index = VisitorIndex(self.spark, self.args.index) if self.args.index else None
        restatement.run(signals, *dimensions, categories, self._calendar(), index)

    def index_visitors(self) -> None:
        """Index which subscribers each station has seen, to spare restatements a scan."""
        signals = self._input("signals")
        if self.args.delivery:
            VisitorIndex(self.spark, self.args.target).add(self.args.delivery, signals)
        else:
            VisitorIndex.build(signals, self.args.target)

    def bucket(self) -> None:
        """Store a feed by subscriber, for fetches and for jobs that then shuffle no facts."""
        feed = self._input("signals" if self.args.signals else "flows")
        if self.args.delivery:
            BucketedTable(self.spark, self.args.target).append(self.args.delivery, feed)
        else:
            store_by_subscriber(feed, self.args.target, buckets=self.args.buckets)

    def fetch(self) -> None:
        """Show or store one subscriber's rows from a feed that is stored by subscriber."""
        rows = fetch_history(BucketedTable(self.spark, self.args.store), self.args.mdn)
        self._deliver(rows.orderBy("event_no"), shown=1000)

    def deliver(self) -> None:
        """File signalling loads under the days on which their rows happened, once per name."""
        DailySignalStore(self.spark, self.args.store).deliver(
            self.args.name, self._input("signals")
        )

    def compact(self) -> None:
        """Pack a versioned table's small files, and report each partition; run again to resume."""
        table = VersionedTable(self.spark, self.args.store)
        report = compact(table, self.args.target_bytes, self.args.keep_versions)
        self._deliver(report, shown=report.count())

    def versions(self) -> None:
        """List the versions of a table, after rolling it back to one if asked to."""
        table = VersionedTable(self.spark, self.args.store)
        if self.args.roll_back is not None:
            table.roll_back(self.args.roll_back)
        for version in map(table.version, table.numbers()):
            rows = sum(part.rows for part in version.parts)
            print(f"{version.number}\t{version.change}\t{rows} stored rows")

    def erase(self) -> None:
        """Erase a list of subscribers from Parquet folders; run again to resume."""
        paths = dict(named.split("=", 1) for named in self.args.tables)
        tables = {name: self._plain_folder(path) for name, path in paths.items()}
        erasure = ErasureRequest(tables, self.args.progress)
        erasure.run(self._input("keys", schemas.COHORT))
        for path in erasure.leftovers():
            print(f"a stopped run has left {path} behind, which should be removed")
        report = materialize(erasure.report())
        self._deliver(report.orderBy("table_name", "datelabel"), shown=report.count())

    def repair_keys(self) -> None:
        """Copy a warehouse's feeds and master tables with one spelling for each key."""
        spark = self.spark
        data = self.args.data
        target = self.args.target
        tables = {name: schemas.read_table(spark, data, name) for name in KEYED_TABLES}
        if Files(spark).names(target):
            raise SystemExit(f"--target: {target} is not empty")
        copies = {
            n: FolderTable(spark, f"{target}/{n}.parquet", schemas.TABLES[n])
            for n in tables
        }
        self._deliver(
            standardise_keys(tables, copies).where("spelling != standard_spelling")
        )

    def stream(self) -> None:
        """Keep a table current from the Parquet files that land in watched folders."""
        kind, feeds, standing = _STREAMS[self.args.table]
        if missing := [
            name for name in feeds + standing if not getattr(self.args, name)
        ]:
            raise SystemExit(f"{self.args.table} needs --" + " and --".join(missing))
        table = kind(self.spark, self.args.state, *map(self._input, standing))
        streams = [
            read_parquet_stream(self.spark, getattr(self.args, f), schemas.TABLES[f])
            for f in feeds
        ]
        stream = streams[0] if len(streams) == 1 else kind.combine(*streams)
        start(stream, table, self.args.every).awaitTermination()

    def stream_files(self) -> None:
        """Load delimited files as they land in a watched folder."""
        layout = delimited.LAYOUTS[self.args.layout]
        records = delimited.stream_records(self.spark, self.args.source, layout)
        table = LoadedFiles(self.spark, self.args.state, layout)
        start(records, table, self.args.every).awaitTermination()

    def _layout(self) -> delimited.Layout:
        layout = delimited.LAYOUTS[self.args.layout]
        return replace(layout, multiline=True) if self.args.multiline else layout

    def _calendar(self) -> Calendar:
        calendar = Calendar(
            self.args.workdays, self.args.rest_days, self.args.by_weekday
        )
        return STUDY_CALENDAR if calendar == Calendar() else calendar

    def _deliver(self, result: DataFrame, shown: int = 20) -> None:
        if self.args.out:
            self._table(self.args.out, result.schema).append(result)
        else:
            result.show(shown, truncate=40)

    def _feed(self, name: str) -> DataFrame | BucketedTable:
        return self._bucketed(getattr(self.args, name)) or self._input(name)

    def _bucketed(self, address: str) -> BucketedTable | None:
        is_folder = "/" in address and not address.startswith(
            ("jdbc:", _VERSIONED_PREFIX)
        )
        if is_folder and BucketedTable.exists_at(self.spark, address):
            return BucketedTable(self.spark, address)
        return None

    def _plain_folder(self, path: str) -> FolderTable:
        if self._bucketed(path) or VersionedTable.exists_at(self.spark, path):
            raise SystemExit(
                f"{path} is not a plain Parquet folder; build it anew from one"
            )
        return FolderTable.existing(self.spark, path)

    def _input(self, name: str, schema: StructType | None = None) -> DataFrame:
        address = getattr(self.args, name)
        if bucketed := self._bucketed(address):
            return bucketed.read()
        if versioned := re.fullmatch(rf"{_VERSIONED_PREFIX}(.*?)(?:@(\d+))?", address):
            path, number = versioned.groups()
            return VersionedTable(self.spark, path).read(number and int(number))
        table = self._table(address, schema or schemas.TABLES[name])
        # A folder table that does not exist reads as empty, which would hide a mistyped input.
        if isinstance(table, FolderTable) and not table.exists():
            raise SystemExit(f"--{name}: {table.path} does not exist")
        if not isinstance(table, DatabaseTable):
            return table.read()
        if name in _FEED_NAMES:
            if not (self.args.split_by and self.args.split_at):
                raise SystemExit(
                    f"--{name}: a feed in a database needs --split-by and --split-at"
                )
            table.predicates = build_range_predicates(
                self.args.split_by, self.args.split_at
            )
        # Jobs scan their inputs more than once, and a database may change in between.
        return materialize(table.read())

    def _table(self, address: str, schema: StructType) -> Target:
        if address.startswith("jdbc:"):
            url, _, table = address.rpartition("#")
            file = self.args.jdbc_options
            options = json.loads(file.read_text()) if file else {}
            names = DATABASE_COLUMNS if schema == schemas.SIGNALS else {}
            return DatabaseTable(self.spark, url, table, options, names)
        if "/" not in address:
            return CatalogTable(self.spark, address)
        if address.startswith(_VERSIONED_PREFIX) or VersionedTable.exists_at(
            self.spark, address
        ):
            return VersionedTable(
                self.spark, address.removeprefix(_VERSIONED_PREFIX), schema
            )
        if self._bucketed(address):
            raise SystemExit(
                f"{address} is a bucketed table; add rows with bucket --delivery"
            )
        if Files(self.spark).names(address):
            return FolderTable.existing(self.spark, address)
        return FolderTable(self.spark, address, schema)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run one job."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in get_named_queries().items():
            print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cellwake").setLevel(logging.INFO)
    args.run(Commands(build_session(), args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellwake", description=__doc__)
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="a JSON object of JDBC options, such as user and password",
    )
    parser.add_argument(
        "--split-by",
        metavar="SQL",
        help="a text expression, such as start_time, that divides a feed in a database among tasks",
    )
    parser.add_argument(
        "--split-at",
        type=lambda cuts: sorted(cuts.split(",")),
        metavar="A,B,...",
        help="the values of --split-by at which a new task begins",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    subcommands.add_parser("list", help="List the named queries.").set_defaults(
        run=None
    )

    def command(
        run: Callable[[Commands], None], **required: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = subcommands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for option, kind in required.items():
            sub.add_argument(
                f"--{option.replace('_', '-')}", required=True, metavar=kind
            )
        return sub

    query = command(Commands.query, data="FOLDER")
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    days = dict.fromkeys(["first_day", "last_day"], "yyyyMMdd")
    coverage = command(Commands.coverage, flows="TABLE", signals="TABLE", **days)
    command(Commands.extract, signals="TABLE", cohort="TABLE", **days, target="FOLDER")

    command(
        Commands.rollup,
        flows="TABLE",
        cohort="TABLE",
        datelabel="yyyyMMdd",
        loadstamp="HH",
        target="TABLE",
    )
    command(
        Commands.backfill,
        flows="TABLE",
        cohort="TABLE",
        manifest="FILE",
        target="FOLDER",
        progress="FOLDER",
    )

    load = command(Commands.load, source="PATH", target="TABLE")
    load.add_argument(
        "--rejects", metavar="TABLE", help="without it, a bad record stops the load"
    )
    load.add_argument(
        "--add-columns", action="store_true", help="widen the target if need be"
    )
    load_once = command(Commands.load_once, source="FOLDER", state="FOLDER")

    tables = dict.fromkeys(["signals", "stations", "categories", "target"], "TABLE")
    profile = command(Commands.profile, **tables, bad_times="TABLE")
    restate = command(Commands.restate, **tables, corrected="TABLE", progress="FOLDER")
    profile.add_argument(
        "--ignore-case", action="store_true", help="and trailing spaces, in all keys"
    )
    restate.add_argument(
        "--index", metavar="FOLDER", help="as written by index-visitors"
    )
    index = command(Commands.index_visitors, signals="TABLE", target="FOLDER")

    bucket = command(Commands.bucket, target="FOLDER")
    layout = bucket.add_mutually_exclusive_group()
    layout.add_argument(
        "--buckets", type=int, metavar="N", help="by default from the feed's size"
    )
    for growing in (index, layout):
        growing.add_argument(
            "--delivery", metavar="NAME", help="add to the target, once per name"
        )
    one_feed = bucket.add_mutually_exclusive_group(required=True)
    for feed in _FEED_NAMES:
        one_feed.add_argument(f"--{feed}", metavar="TABLE")
    fetch = command(Commands.fetch, store="FOLDER", mdn="KEY")
    command(Commands.deliver, signals="TABLE", store="FOLDER", name="DELIVERY")
    pack = command(Commands.compact, store="FOLDER")
    pack.add_argument("--target-bytes", type=int, default=TARGET_BYTES, metavar="N")
    pack.add_argument("--keep-versions", type=int, default=1, metavar="N")
    command(Commands.versions, store="FOLDER").add_argument(
        "--roll-back", type=int, metavar="N"
    )
    erase = command(Commands.erase, keys="TABLE", progress="FOLDER")
    erase.add_argument("tables", nargs="+", metavar="NAME=FOLDER")
    repair = command(Commands.repair_keys, data="FOLDER", target="FOLDER")

    stream = command(Commands.stream, state="FOLDER")
    stream.add_argument("table", choices=_STREAMS)
    for feed in _FEED_NAMES:
        stream.add_argument(f"--{feed}", metavar="FOLDER")
    for standing in ("stations", "categories", "cohort"):
        stream.add_argument(f"--{standing}", metavar="TABLE")
    stream_files = command(Commands.stream_files, source="FOLDER", state="FOLDER")

    for sub in (query, coverage, fetch, pack, erase, repair):
        sub.add_argument("--out", metavar="TABLE", help="append the result here")
    for sub in (profile, restate):
        sub.add_argument("--workdays", nargs="+", default=(), metavar="yyyy-MM-dd")
        sub.add_argument("--rest-days", nargs="+", default=(), metavar="yyyy-MM-dd")
        sub.add_argument(
            "--by-weekday", action="store_true", help="type all other dates too"
        )
    for sub in (load, load_once, stream_files):
        sub.add_argument("--layout", required=True, choices=delimited.LAYOUTS)
    for sub in (load, load_once):
        sub.add_argument(
            "--multiline", action="store_true", help="quotes may hold line breaks"
        )
    for sub in (stream, stream_files):
        sub.add_argument(
            "--every", metavar="INTERVAL", help="without it, catch up once and stop"
        )
    return parser
