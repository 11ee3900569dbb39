"""Helpers for order-independent DataFrame comparison and query plan inspection."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from touchline.statements import render_sql


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    float_mask = [isinstance(value, float) for value in row]
    return (
        float_mask,
        non_float_keys,
        [f"{value:.6f}" for value in row if isinstance(value, float)],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the DataFrame has exactly the expected rows, columns and value types, ignoring order."""
    expected = list(expected)
    assert all(set(row) == set(df.columns) for row in expected), (
        df.columns,
        list(expected[0]),
    )
    actual_rows = collect_sorted_tuples(df)
    expected_rows = sorted(
        (tuple(row[name] for name in df.columns) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{df.columns}\n found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    expected = run_sql(data_dir, render_sql(query_name))
    assert df.columns == expected.column_names, (df.columns, expected.column_names)
    assert_rows_equal(df, expected.to_pylist())


def list_files(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_join_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the output row count of each join in its plan."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif "Join" in node.nodeName():
            counts.append(node.metrics().apply("numOutputRows").value())
        nodes += map(node.children().apply, range(node.children().size()))
    return counts


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows along with an accumulator that is incremented each time Spark reads one."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda _: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_read_udf(df.columns[0])), read_counter
