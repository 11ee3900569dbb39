"""Batch query wrappers for the streaming jobs. Each replays a data directory's tables through a job,
restarting it after every increment, and reads back the output."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.requests import Scope
from touchline.plans.weekly import WEEKLY_SCOPE
from touchline.runtime import run_concurrently, new_scratch_dir
from touchline.schemas import STATS
from touchline.sources.store import Store
from touchline.sources.tables import VersionedTable, read_table
from touchline.streaming import ledgers, sinks, views
from touchline.streaming.feeds import Replay, run_replays
from touchline.streaming.ingest import PageIngest

# SQL expression giving each table's arrival order. Reports have no such column, so they are ordered by hash.
ARRIVAL_ORDER = {
    "schedule_pages": "page_id",
    "match_pages": "page_id",
    "calendar_rows": "row_id",
    "game_reports": "hash(id)",
}
ViewBuilder = Callable[..., DataFrame]
StatefulProcessor = (
    ledgers.NewGameDeduplicator
    | ledgers.LeagueTotalsAggregator
    | ledgers.GamePageJoiner
)


def _build_replays(
    spark: SparkSession, data_dir: str, *names: str, without: Sequence[str] = ()
) -> list[Replay]:
    def build_replay(table_name: str) -> Replay:
        return Replay.of(
            read_table(spark, data_dir, table_name).drop(*without),
            ARRIVAL_ORDER[table_name],
        )

    return run_concurrently(
        spark, *(partial(build_replay, table_name) for table_name in names)
    )


def _run_stateful_processor(
    processor: StatefulProcessor,
    replays: Sequence[Replay],
    view: ViewBuilder = lambda df: df,
) -> DataFrame:
    def start_query(*streams: DataFrame) -> StreamingQuery:
        return sinks.start_foreach_batch_query(
            view(*streams), processor.load, f"{processor.folder}/progress"
        )

    run_replays(start_query, replays)
    return processor.table.read()


def _materialize_view(
    spark: SparkSession,
    view: ViewBuilder,
    replays: Sequence[Replay],
    key: Sequence[str],
) -> DataFrame:
    scratch_dir = new_scratch_dir(spark, "stream")
    table = VersionedTable(
        spark,
        f"{scratch_dir}/table",
        view(*(replay.rows for replay in replays)).schema,
        key,
    )

    def start_query(*streams: DataFrame) -> StreamingQuery:
        return sinks.start_upsert_query(
            view(*streams), table, f"{scratch_dir}/progress"
        )

    run_replays(start_query, replays)
    return table.read()


def stream_page_ingest(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Ingest both page streams into a copy of the store and return each appended game with its source captures."""
    ingest = PageIngest(
        Store.copy_of(spark, data_dir), new_scratch_dir(spark, "ingest"), scope
    )
    run_replays(
        ingest.start, _build_replays(spark, data_dir, "schedule_pages", "match_pages")
    )
    report_counts_df = (
        ingest.store.game_reports.appended().groupBy(col("game_id").alias("id")).count()
    )
    games_df = (
        ingest.store.games.appended()
        .join(ingest.sources.read(), "id")
        .join(report_counts_df, "id", "left")
    )
    return games_df.fillna(0, "count").withColumnRenamed("count", "reports_added")


def stream_weekly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job as a stream, loading games as their pages arrive rather than on a fixed schedule."""
    return stream_page_ingest(spark, data_dir, WEEKLY_SCOPE)


def stream_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence in the calendar stream of each game that is not already stored."""
    deduplicator = ledgers.NewGameDeduplicator(
        Store(spark, data_dir).games, new_scratch_dir(spark, "stream")
    )
    return _run_stateful_processor(
        deduplicator, _build_replays(spark, data_dir, "calendar_rows")
    )


def stream_current_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each game in the calendar stream."""
    return _materialize_view(
        spark,
        views.current_calendar,
        _build_replays(spark, data_dir, "calendar_rows"),
        ["id"],
    )


def stream_game_page_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged rows to captures of the same game fetched within a week, and include the time difference."""
    joiner = ledgers.GamePageJoiner(spark, new_scratch_dir(spark, "stream"))
    return _run_stateful_processor(
        joiner,
        _build_replays(
            spark, data_dir, "calendar_rows", "match_pages", without=["html"]
        ),
        joiner.arrivals,
    )


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of captures and failed fetches, used to detect blocking or site failures."""

    def build_view(
        schedule_pages_df: DataFrame, match_pages_df: DataFrame
    ) -> DataFrame:
        return views.capture_health(schedule=schedule_pages_df, match=match_pages_df)

    return _materialize_view(
        spark,
        build_view,
        _build_replays(spark, data_dir, "schedule_pages", "match_pages"),
        ["kind", "fetch_date"],
    )


def stream_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season totals, updated incrementally as reports arrive."""
    aggregator = ledgers.LeagueTotalsAggregator(
        Store(spark, data_dir).games, new_scratch_dir(spark, "stream")
    )
    return _run_stateful_processor(
        aggregator, _build_replays(spark, data_dir, "game_reports", without=[*STATS])
    )
