from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from riskloom.errors import RiskloomError, SourceNotFoundError
from riskloom.sources.files import Location, resolve_output_dir, ensure_shared_dir
from riskloom.sources.outputs import TOMBSTONE_COLUMN, Document, KeyedTable, Table
from riskloom.sources.tables import create_small_dataframe
from riskloom.staging import key_range_filter, checkpoint_and_count
from tests.comparison import get_query_plan


def ids(table: Table) -> list[int]:
    return sorted(row["id"] for row in table.read().collect())


def get_input_dirs(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_append_replace_and_idempotent_replay(spark, output_dir):
    table = Table(Location(spark, output_dir))
    with pytest.raises(SourceNotFoundError):
        table.read()
    table.seed(spark.range(2))
    table.seed(spark.range(50))
    table.append(spark.range(2, 3), commit=7)
    table.append(spark.range(2, 3), commit=7)
    table.append_unseen(spark.range(5), "id")
    assert ids(table) == [0, 1, 2, 3, 4]
    table.replace(spark.range(9, 10))
    assert ids(table) == [9]
    assert table.read_commit(0).count() == 2


def test_failed_write_is_not_visible_to_readers(spark, output_dir):
    table = Table(Location(spark, output_dir))
    table.replace(spark.range(3))
    failing_df = spark.range(0, 8, 1, 8).select(
        expr("if(id < 7, id, raise_error('stopped'))").alias("id")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    assert ids(table) == [0, 1, 2]
    assert spark.read.parquet(output_dir).count() == 3


def test_compaction_preserves_upserts_and_deletes(spark, output_dir):
    table, expected = (
        KeyedTable(Location(spark, output_dir), ["id"], compact_after=3),
        {},
    )
    batches = [
        {1: "a", 2: "a", None: "a"},
        {2: "b"},
        {1: None},
        {None: "c", 3: "c"},
        {1: "d", 3: None},
    ]
    for batch in batches:
        rows = (
            {"id": key, "value": value, TOMBSTONE_COLUMN: value is None}
            for key, value in batch.items()
        )
        table.upsert(
            create_small_dataframe(
                spark, rows, f"id int, value string, {TOMBSTONE_COLUMN} boolean"
            )
        )
        expected = {key: value for key, value in {**expected, **batch}.items() if value}
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(get_input_dirs(table.read())) <= 3


def test_repeated_upserts_do_not_rewrite_untouched_partitions_or_base_files(
    spark, output_dir
):
    table = KeyedTable(
        Location(spark, output_dir), ["id"], col("id") % 2, ids=["version"]
    )
    table.seed(spark.range(400_000).withColumn("version", lit(0)))
    base_files = set(table.read().inputFiles())
    for version in range(1, 37):
        table.upsert(
            spark.range(version % 5 * 2, 20, 10, 1).withColumn("version", lit(version))
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(get_input_dirs(table.read())) < 10
    )
    assert not any(
        "part=1" in path for path in set(table.read().inputFiles()) - base_files
    )

    matched_df = table.lookup(checkpoint_and_count(spark.range(0, 6, 2)), "id")
    assert sorted(map(tuple, matched_df.collect())) == [(0, 35), (2, 36), (4, 32)]
    assert all("part=0" in path for path in matched_df.inputFiles())
    assert (table.greatest("version"), table.read().count()) == (36, 400_000)


def test_appended_commits_are_compacted_and_pruned_by_id(spark, output_dir):
    table = Table(Location(spark, output_dir), ids=["id"], compact_after=4)
    for commit in range(1, 7):
        table.append(spark.range(10 * commit, 10 * commit + 5, 1, 1), commit)
    assert len(ids(table)) == spark.read.parquet(output_dir).count() == 30
    assert len(get_input_dirs(table.read())) == 3
    assert (table.read_before(6).count(), table.read_commit(5).count()) == (25, 5)

    matched_df = table.with_ids(checkpoint_and_count(spark.range(11, 62, 50)), "id")
    assert sorted(row["id"] for row in matched_df.collect()) == [11, 61]
    assert len(
        get_input_dirs(matched_df)
    ) == 2 and "LessThanOrEqual(id,11)" in get_query_plan(matched_df)


def test_small_key_lookup_filters_before_merge_shuffle(spark, output_dir):
    table = KeyedTable(Location(spark, output_dir), ["id"])
    for version in (1, 2):
        table.upsert(spark.range(100).withColumn("version", lit(version)))
    matched_df = table.lookup(checkpoint_and_count(spark.range(7, 8)), "id")
    operators_top_down = get_query_plan(matched_df).split("\n\n")[0]
    assert operators_top_down.index("Window") < operators_top_down.index(
        "BroadcastHashJoin LeftSemi"
    )
    assert [tuple(row) for row in matched_df.collect()] == [(7, 2)]


def test_lookup_pushes_range_filter_down_to_parquet(spark, output_dir):
    table = KeyedTable(Location(spark, output_dir), ["id"])
    table.upsert(spark.range(100))
    lookup_keys = checkpoint_and_count(spark.range(70, 75, 4))
    empty_keys = checkpoint_and_count(spark.range(0))
    matched_df = table.lookup(
        lookup_keys, "id", within=key_range_filter(lookup_keys, "id")
    )
    assert "GreaterThanOrEqual(id,70), LessThanOrEqual(id,74)" in get_query_plan(
        matched_df
    )
    assert sorted(row["id"] for row in matched_df.collect()) == [70, 74]
    assert table.lookup(
        empty_keys, "id", within=key_range_filter(empty_keys, "id")
    ).isEmpty()


def test_document_read_returns_latest_version(spark, output_dir):
    document = Document(Location(spark, output_dir))
    document.write({"text": "old"})
    document.write({"text": "nëw"})
    assert document.read() == {"text": "nëw"}


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first = resolve_output_dir(spark, None).path
    second = resolve_output_dir(spark, None).path
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RiskloomError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
