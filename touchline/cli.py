"""The jobs as commands: ``python -m touchline COMMAND``, or ``touchline/__main__.py`` under ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas, settings
from touchline.catalog import discover_queries
from touchline.operators import requests
from touchline.plans import loading, maintenance, staged, update, weekly
from touchline.plans.backfill import NUM_COMMITS, Backfill
from touchline.plans.queries import PAGE_TABLES, STAGED_TABLES
from touchline.sources import page_files, pages
from touchline.sources.store import Store
from touchline.sources.tables import read_tables, get_table_path
from touchline.streaming.feeds import read_file_stream
from touchline.streaming.ingest import PageIngest


@dataclass(frozen=True)
class Commands:
    """One method per command, named after it. Each returns what is printed."""

    spark: SparkSession
    data_dir: str
    store: Store

    def update(
        self,
        competitions: list[str],
        seasons: list[str],
        max_gameweek: str | None,
        strict: bool,
    ) -> object:
        """Load whatever is new in some competitions and seasons."""
        request = requests.build_single_request(
            self.spark, competitions, seasons, max_gameweek
        )
        if bad := requests.find_invalid_items(request).first():
            raise SystemExit(f"{bad['item']!r} is not valid in {bad['argument']}")
        return update.update_all(self.store, request, *self._read(*PAGE_TABLES), strict)

    def serve_requests(self, strict: bool) -> object:
        """Run the update for all rows of the load_requests table in one pass."""
        return update.update_all(
            self.store, *self._read("load_requests", *PAGE_TABLES), strict
        )

    def backfill(
        self,
        progress: str,
        competitions: list[int] | None,
        seasons: list[str] | None,
        max_gameweek: int | None,
        commits: int,
    ) -> object:
        """Load many seasons in batches. Given the same progress folder again, it resumes."""
        captured = self._read(*PAGE_TABLES)
        return Backfill(self.store, progress).run(
            *captured, competitions, seasons, max_gameweek, commits
        )

    def weekly(self, step: str | None) -> object:
        """Run the weekly job, or one of its steps."""
        return getattr(weekly.WeeklyJob(self.store, self.data_dir), step or "run")()

    def load_staged(self) -> object:
        """Load the new games of the calendar_rows table."""
        return staged.load(self.store, *self._read(*STAGED_TABLES))

    def ingest(self, progress: str, every: str | None, max_bytes: int) -> None:
        """Load the files that arrive in the two page tables, as a stream."""
        folders = (get_table_path(self.data_dir, name) for name in PAGE_TABLES)
        feeds = (
            read_file_stream(self.spark, folder, schemas.PAGES, max_bytes)
            for folder in folders
        )
        PageIngest(self.store, progress).start(*feeds, every).awaitTermination()

    def import_pages(self, folder: str, table: str) -> object:
        """Add the unseen captures in a folder of HTML files to a page table."""
        return page_files.import_pages(
            folder, pages.PageTable(self.spark, get_table_path(self.data_dir, table))
        )

    def quarantine(self) -> None:
        """Count what loads have set aside, by table and reason."""
        self.store.quarantine_counts().orderBy("table_name", "reason").show(
            100, truncate=False
        )

    def repair(self) -> object:
        """Append the reports that stored games lack."""
        return maintenance.repair_reports(self.store, *self._read(*STAGED_TABLES))

    def load_players(self) -> object:
        """Append the players' figures from the match pages to the player_reports table."""
        return loading.load_players(self.store, *self._read("match_pages"))

    def retract(self) -> object:
        """Publish the games and reports without the games that the site has since annulled."""
        return [
            table.path
            for table in maintenance.retract_annulled_games(
                self.store, *self._read("schedule_pages")
            )
        ]

    def archive(self, folder: str) -> object:
        """Add the unseen captures of the two page tables to an archive, which can serve as a data folder."""
        tables = pages.archive(self.spark, folder)
        return {
            kind: table.append_new(*self._read(f"{kind}_pages"))
            for kind, table in tables.items()
        }

    def compact(self, target: str) -> object:
        """Rewrite the store into a new folder, with one row per id."""
        return maintenance.compact(self.store, Store(self.spark, target))

    def query(self, name: str, output: str | None) -> None:
        """Run a query on the data folder. Its first rows are shown, or all are written as Parquet."""
        rows = discover_queries()[name](self.spark, self.data_dir)
        if output:
            rows.write.parquet(output)
        else:
            rows.show()

    def _read(self, *names: str) -> list[DataFrame]:
        return read_tables(self.spark, self.data_dir, *names)


def _comma_list(text: str) -> list[str]:
    return text.split(",")


def _integer_list(text: str) -> list[int]:
    return [int(item) for item in text.split(",")]


def build_parser() -> argparse.ArgumentParser:
    """The arguments of each command are those of its method in ``Commands``."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Load, check and analyse football statistics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, **options: object) -> Callable:
        summary = inspect.getdoc(method)
        own = commands.add_parser(
            method.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            **options,
        )
        own.set_defaults(method=method)
        own.add_argument(
            "--data",
            help=f"folder of the input tables (default: the setting {settings.DATA_DIR_CONF})",
        )
        own.add_argument(
            "--store",
            help=f"folder or catalog:DATABASE (default: {settings.STORE_DIR_CONF}, or --data)",
        )
        return own.add_argument

    strict = {
        "action": "store_true",
        "help": "fail on any bad page or game, and write nothing",
    }
    argument = command(Commands.update)
    argument("competitions", type=_comma_list, help="such as 9,11")
    argument("seasons", type=_comma_list, help="such as 2022-2023,2023-2024")
    argument("max_gameweek", nargs="?", help="the last gameweek to load")
    argument("--strict", **strict)

    command(Commands.serve_requests)("--strict", **strict)

    argument = command(Commands.backfill)
    argument("progress", help="folder for the plan and the committed batches")
    argument(
        "--competitions", type=_integer_list, help="default: all that are captured"
    )
    argument("--seasons", type=_comma_list, help="default: all that are captured")
    argument("--max-gameweek", type=int)
    argument(
        "--commits",
        type=int,
        default=NUM_COMMITS,
        help="a stop loses one of so many parts (default: %(default)s)",
    )

    command(Commands.weekly)("--step", choices=weekly.STEPS)
    command(Commands.load_staged)

    argument = command(Commands.ingest)
    argument("progress", help="folder for the stream's progress and for whatever waits")
    argument(
        "--every",
        help='keep running at this interval, such as "10 minutes" (default: catch up and stop)',
    )
    argument(
        "--max-bytes",
        type=int,
        default=16 * 2**30,
        help="the most of each table in one batch (default: 16 GiB)",
    )

    argument = command(Commands.import_pages)
    argument("folder", help="holds html/ and manifest/")
    argument("table", choices=[*PAGE_TABLES, "listing_pages"])

    command(Commands.quarantine)
    command(Commands.repair)
    command(Commands.load_players)
    command(Commands.retract)
    command(Commands.archive)("folder", help="folder of the archive")
    command(Commands.compact)("target", help="folder of the new store")

    purposes = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    argument = command(
        Commands.query,
        epilog=purposes,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those listed below",
    )
    argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = settings.build_session()
    data_dir = arguments.pop("data") or spark.conf.get(settings.DATA_DIR_CONF, None)
    if not data_dir:
        parser.error(f"give --data, or set {settings.DATA_DIR_CONF}")
    store = Store.at(
        spark,
        arguments.pop("store") or spark.conf.get(settings.STORE_DIR_CONF, data_dir),
    )
    try:
        result = arguments.pop("method")(Commands(spark, data_dir, store), **arguments)
    except update.UpdateRefused as refusal:
        raise SystemExit(str(refusal)) from refusal
    if result is not None:
        print(result)
