"""Split games into numbered batches, the unit in which long-running loads commit and report progress."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, least, lit, sequence

from touchline.operators.keys import look_up
from touchline.operators.ordering import with_row_number

BATCH_SIZE = 10


def batch_number(position_col: str, batch_size: int = BATCH_SIZE) -> Column:
    """Return the 1-based batch number for the 0-based position in ``position_col``."""
    return expr(f"{position_col} div {batch_size} + 1")


def batch_count(count_col: str, batch_size: int = BATCH_SIZE) -> Column:
    """Return the number of batches needed for the game count in ``count_col``."""
    return expr(f"({count_col} + {batch_size - 1}) div {batch_size}")


def _bounds(batch_size: int) -> dict[str, Column]:
    return {
        "batch_count": batch_count("games", batch_size),
        "batch_start": (col("batch_no") - 1) * batch_size,
        "batch_end": least(col("batch_no") * batch_size, "games"),
    }


def assign(
    games: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add each game's ``pos`` within its group, its batch number and the batch bounds (end exclusive)."""
    numbered = with_row_number(games, group_cols, order_cols)
    game_counts = numbered.groupBy(*group_cols).agg(count("*").alias("games"))
    batched = numbered.withColumn("batch_no", batch_number("pos", batch_size))
    return (
        look_up(batched, game_counts, group_cols)
        .withColumns(_bounds(batch_size))
        .select(*batched.columns, *_bounds(batch_size))
    )


def bounds(
    games: DataFrame, group_cols: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per group and batch, with the range of positions it covers."""
    game_counts = games.groupBy(*group_cols).agg(count("*").alias("games"))
    batches = game_counts.withColumn(
        "batch_no", explode(sequence(lit(1), batch_count("games", batch_size)))
    )
    return batches.withColumns(_bounds(batch_size)).drop("games")
