import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from riskloom.operators import running
from riskloom.operators.quantiles import exact_median
from riskloom.session import settings
from riskloom.sources.tables import create_small_dataframe
from riskloom.staging import count_table
from tests.comparison import assert_same_rows, collect_rows


def make_skewed_rows(size: int) -> list[dict]:
    rng = random.Random(size)
    groups = ["hot"] * 6 + [None, "", 'qu"o\\te', "é"]
    return [
        {
            "group": rng.choice([*groups, f"rare {i}"]),
            "time": rng.choice([7, 7, rng.randrange(-50, 50)]),
            "no": i,
            "value": rng.choice([None, rng.randrange(-9, 10)]),
        }
        for i in range(size)
    ]


def compute_running_aggregates_brute_force(
    rows: list[dict], row: dict, keys: list[str]
) -> dict:
    def sort_key(other: dict) -> tuple:
        return other["time"], other["no"]

    group = sorted(
        (other for other in rows if all(other[key] == row[key] for key in keys)),
        key=sort_key,
    )
    non_null_rows = [other for other in group if other["value"] is not None]
    running_values = [
        other["value"] for other in non_null_rows if sort_key(other) <= sort_key(row)
    ]
    preceding_values = [
        other["value"] for other in non_null_rows if sort_key(other) < sort_key(row)
    ]
    return {
        **row,
        "number": group.index(row) + 1,
        "sum": sum(running_values) if running_values else None,
        "max": max(running_values, default=None),
        "total": (
            sum(other["value"] for other in non_null_rows) if non_null_rows else None
        ),
        "earliest": running_values[0] if running_values else None,
        "latest": running_values[-1] if running_values else None,
        "previous": preceding_values[-1] if preceding_values else None,
    }


@pytest.mark.parametrize("keys", [["group"], []])
@pytest.mark.parametrize("size", [0, 30, 41, 500])
def test_running_aggregates_match_brute_force_with_and_without_blocks(
    spark, small_tasks, size, keys
):
    rows = make_skewed_rows(size)
    value = col("value")
    result = running.with_running_aggregates(
        create_small_dataframe(
            spark, rows, "group string, time int, no int, value int"
        ),
        keys,
        ["time", "no"],
        number=running.row_number(),
        sum=running.running_sum(value),
        max=running.running_max(value),
        total=running.group_sum(value),
        earliest=running.earliest(value),
        latest=running.latest(value),
        previous=running.previous(value),
    )
    assert_same_rows(
        collect_rows(result),
        [compute_running_aggregates_brute_force(rows, row, keys) for row in rows],
    )


def test_skewed_group_with_tied_timestamps_is_split_across_partitions(
    spark, small_tasks
):
    df = spark.range(4000).withColumns({"group": lit("hot"), "time": lit(0)})
    numbered_df = running.with_running_aggregates(
        count_table(df), ["group"], ["time", "id"], no=running.row_number()
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_rows(numbered_df.withColumn("task", spark_partition_id()))
    partition_ids = [row["task"] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 1000
    assert all(row["no"] == row["id"] + 1 for row in rows)


def test_median_of_odd_even_and_tied_groups(spark):
    groups = {
        "odd": [5, 1, 3],
        "even": [1, 2, 4, 9],
        "tied": [1, 2, 2, 7],
        "halves": [1, 1, 3, 3],
    }
    groups["one"] = [8]
    rows = [
        {"group": name, "value": value}
        for name, values in groups.items()
        for value in values
    ]
    df = create_small_dataframe(spark, rows, "group string, value int")
    medians_df = exact_median(count_table(df), ["group"], "value")
    assert dict(medians_df.collect()) == {
        "odd": 3,
        "even": 3,
        "tied": 2,
        "halves": 2,
        "one": 8,
    }
