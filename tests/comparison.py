"""Test helpers for inspecting job results and query plans, and comparing results with DuckDB queries."""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import xxhash64
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

TOLERANCE = 2e-9


def run_sql(data_dir: str, query: str) -> list[dict[str, Any]]:
    """Run a DuckDB query and return its rows, registering each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: list[dict[str, Any]], expected: list[dict[str, Any]]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    if actual:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def assert_table(df, columns: str, *expected: tuple) -> None:
    """Assert that the given columns match the expected rows, which must be in ascending order."""
    actual_rows = collect_rows(df.select(columns.split()).orderBy(columns.split()))
    expected_rows = [
        [pytest.approx(value) if isinstance(value, float) else value for value in row]
        for row in expected
    ]
    assert [list(row.values()) for row in actual_rows] == expected_rows


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(collect_rows(df), run_sql(data_dir, query))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_scalable_plan(df: DataFrame, under_filter: bool = True) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs.

    Also bounds the plan size, by default after adding a filter to expose expression blow-up.
    """
    plan = get_query_plan(df.filter(xxhash64(*df.columns) != 0) if under_filter else df)
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert len(plan) < 200_000


@contextmanager
def checking_stored_plans() -> Iterator[None]:
    """Run `assert_scalable_plan` on every DataFrame checkpointed or written within this context."""

    def with_plan_check(
        method: Callable, get_df: Callable[[Any], DataFrame]
    ) -> Callable:
        def wrapper(instance: Any, *args: Any, **kwargs: Any) -> Any:
            assert_scalable_plan(get_df(instance), under_filter=False)
            return method(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            with_plan_check(ClassicDataFrame.checkpoint, lambda df: df),
        )
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_check(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield


def count_shuffled_rows(job: Callable[..., DataFrame], *args: Any) -> int:
    """Run a job and count the shuffle records written to compute its checkpoints and result."""
    checkpointed_dfs = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def count_records(node: Any) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", checkpoint_spy)
        job(*args).checkpoint()
    return sum(
        count_records(df._jdf.queryExecution().executedPlan())
        for df in checkpointed_dfs
    )


def collect_by_key(df: DataFrame, key: str) -> dict[Any, dict[str, Any]]:
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _row_sort_key(row: dict[str, Any]) -> tuple[list[str], list[str]]:
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return type(found) is type(wanted) and found == wanted
