"""The data store: append-only tables of teams, games and game reports, plus quarantine tables for rejects."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit, regexp_extract
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.functions.values import null_if_empty
from touchline.operators.requests import Scope
from touchline.runtime import new_scratch_dir
from touchline.schemas import INTEGER, SEASON_KEY, TEXT, struct
from touchline.sources.tables import (
    AppendOnlyTable,
    CatalogTable,
    VersionedTable,
    get_table_path,
)

QUARANTINE_SCHEMAS = {
    "requests": struct(request_id=INTEGER, argument=TEXT, item_no=INTEGER, item=TEXT),
    "schedule_pages": struct(page_id=INTEGER, url=TEXT, fault=TEXT),
    "schedule_rows": struct(page_id=INTEGER, pos=INTEGER, column_name=TEXT, fault=TEXT),
    "match_pages": struct(page_id=INTEGER, game_id=TEXT, element=TEXT, fault=TEXT),
    "match_cells": struct(
        page_id=INTEGER,
        game_id=TEXT,
        element=TEXT,
        column_name=TEXT,
        cell_no=INTEGER,
        fault=TEXT,
        cell_text=TEXT,
    ),
    "calendar_rows": struct(
        row_id=INTEGER, run_id=INTEGER, column_name=TEXT, fault=TEXT
    ),
    "new_teams": struct(id=TEXT, name=TEXT, fault=TEXT),
    "waiting_games": struct(id=TEXT, reason=TEXT),
    "conflicting_teams": schemas.TEAMS_SCHEMA,
    "conflicting_games": schemas.GAMES_SCHEMA,
    "conflicting_game_reports": schemas.GAME_REPORTS_SCHEMA,
    "struck_games": StructType([*schemas.GAMES_SCHEMA, *struct(note=TEXT)]),
    "struck_game_reports": StructType(
        [*schemas.GAME_REPORTS_SCHEMA, *struct(note=TEXT)]
    ),
}
REASON_COLUMNS = ("fault", "reason", "argument", "note")
CATALOG_PREFIX = "catalog:"


def _extract_start_year(season: Column) -> Column:
    """Return a season's four leading digits, or "0000". Other text could be unsafe in a directory name."""
    return coalesce(
        null_if_empty(regexp_extract(season, r"\A[0-9]{4}", 0)), lit("0000")
    )


class GamesTable(AppendOnlyTable):
    """The games table. File names are prefixed with the season's start year, and rows are sorted by competition.

    Partitioning by competition and season would create millions of directories of a few hundred rows each.
    """

    def in_scope(self, scope: Scope) -> DataFrame:
        """Read the games of the competitions and seasons in ``scope``, pruning files by year and skipping row groups."""
        if scope.seasons is None:
            return self.read().where(scope.covers())
        file_year = regexp_extract("_metadata.file_name", r"\Afrom([0-9]{4})-", 1)
        year_filter = file_year.isin(
            "", *(_extract_start_year(lit(season)) for season in scope.seasons)
        )
        return self._read_all(
            self.origin, self._location(), in_files=year_filter
        ).where(scope.covers())

    def _in_files(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", "season")

    def _file_prefix(self) -> Column:
        return concat(lit("from"), _extract_start_year(col("season")))

    def _row_order(self) -> list[str]:
        return SEASON_KEY


class CatalogGamesTable(CatalogTable):
    """The catalog-backed equivalent of ``GamesTable``."""

    def in_scope(self, scope: Scope) -> DataFrame:
        """Read the games of the competitions and seasons in ``scope``. Pruning depends on the table's own layout."""
        return self.read().where(scope.covers())


@dataclass(frozen=True)
class Store:
    """The tables under ``root``, which need not exist yet. Set ``origin`` to make it a shallow clone of another store.

    If ``database`` is set, the three main tables resolve to tables of the same names in the session catalog.
    """

    spark: SparkSession
    root: str
    origin: str | None = None
    database: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Store":
        """Open the store at a directory path, or in a database given as ``catalog:NAME``.

        A catalog store keeps its quarantine tables under the database's location.
        """
        if not location.startswith(CATALOG_PREFIX):
            return cls(spark, location)
        database = location.removeprefix(CATALOG_PREFIX)
        return cls(
            spark,
            f"{spark.catalog.getDatabase(database).locationUri}/touchline-files",
            database=database,
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> "Store":
        """Create an empty store on shared scratch storage."""
        return cls(spark, new_scratch_dir(spark, "store"))

    @classmethod
    def copy_of(cls, spark: SparkSession, origin: str) -> "Store":
        """Create a writable shallow clone on shared scratch storage. ``origin`` is never modified."""
        return cls(spark, new_scratch_dir(spark, "store"), origin)

    @property
    def teams(self) -> AppendOnlyTable:
        return self._table("teams", AppendOnlyTable)

    @property
    def game_reports(self) -> AppendOnlyTable:
        return self._table("game_reports", AppendOnlyTable)

    @property
    def games(self) -> GamesTable | CatalogGamesTable:
        return self._table("games", GamesTable, CatalogGamesTable)

    @property
    def player_reports(self) -> AppendOnlyTable:
        path = get_table_path(self.root, "player_reports")
        return AppendOnlyTable(
            self.spark, path, schemas.PLAYER_REPORTS_SCHEMA, key=schemas.PLAYER_KEY
        )

    def tables(self) -> dict[str, AppendOnlyTable]:
        """Return the three main tables by name, in the order that loads append to them."""
        return {
            "teams": self.teams,
            "game_reports": self.game_reports,
            "games": self.games,
        }

    def quarantine(self, name: str) -> AppendOnlyTable:
        """Return a table from ``QUARANTINE_SCHEMAS``. Rejects that are already stored are not appended again."""
        schema = QUARANTINE_SCHEMAS[name]
        return AppendOnlyTable(
            self.spark,
            get_table_path(f"{self.root}/quarantine", name),
            schema,
            schema.names,
        )

    def quarantine_counts(self) -> DataFrame:
        """Count the rejected rows by quarantine table and reason."""

        def read_reasons(name: str) -> DataFrame:
            rejects = self.quarantine(name).read()
            reason_expr = next(
                (column for column in REASON_COLUMNS if column in rejects.columns),
                "'conflicting_rows'",
            )
            return rejects.selectExpr(
                f"'{name}' AS table_name", f"{reason_expr} AS reason"
            )

        all_reasons = reduce(
            DataFrame.unionByName, map(read_reasons, QUARANTINE_SCHEMAS)
        )
        return all_reasons.groupBy("table_name", "reason").agg(
            count("*").alias("rejects")
        )

    def view(self, name: str, schema: StructType) -> VersionedTable:
        """Return a materialized view stored under ``views/``. Loads never read it."""
        return VersionedTable(self.spark, f"{self.root}/views/{name}", schema)

    def _table(
        self,
        name: str,
        table_cls: type[AppendOnlyTable],
        catalog_cls: type[CatalogTable] = CatalogTable,
    ):
        if self.database:
            return catalog_cls(
                self.spark,
                f"{self.database}.{name}",
                schemas.TABLE_SCHEMAS[name],
                may_repeat_keys=True,
            )
        origin = self.origin and get_table_path(self.origin, name)
        return table_cls(
            self.spark,
            get_table_path(self.root, name),
            schemas.TABLE_SCHEMAS[name],
            origin=origin,
            may_repeat_keys=True,
        )
