"""Tests that batch writes to tables are idempotent and atomic."""

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerfold.sources import store
from ledgerfold.sources.filesystem import Location
from ledgerfold.sources.store import STATE_BUCKETS, CommitLog, KeyedTable, Table
from tests.support import assert_same_rows, collect_rows, create_df

SCHEMA = "name string, amount int"


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    df = create_df(spark, SCHEMA, [("a", 1)])
    assert [
        table.append(df, batch_id)
        for batch_id in (0, "2025/03.1: a", 0, "2025/03.1: a")
    ] == [1, 1, 0, 0]
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("a", 1), ("a", 1)])


def test_failed_overwrite_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
            "second",
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    table.overwrite(spark.range(5, 6), "second")
    assert_same_rows(table.read(), [(5,)])


@pytest.mark.parametrize("unique", [True, False])
def test_keys_are_inserted_updated_and_deleted_across_compaction(
    spark, configured, tmp_path, unique
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["name"], unique=unique, compact_after=2
    )
    steps = [
        ([("a", 1), ("b", 1), (None, 1)], [], [("a", 1), ("b", 1), (None, 1)]),
        ([("a", 2), (None, None)], ["a", "b"], [("a", 2), (None, None)]),
        ([("c", 3)], [None], [("a", 2), ("c", 3)]),
        ([("b", 4)], ["c", "unknown"], [("a", 2), ("b", 4)]),
    ]
    for batch_id, (rows, delete_keys, expected) in enumerate(steps):
        with configured({STATE_BUCKETS: 1 + batch_id}):
            table.upsert(
                create_df(spark, SCHEMA, rows),
                batch_id,
                create_df(spark, "name string", [(key,) for key in delete_keys]),
            )
        assert_same_rows(table.read(), expected)
    assert len(table.commits.current()) == 2

    table.upsert(create_df(spark, SCHEMA, steps[0][0]), 0)
    assert_same_rows(
        table.read(create_df(spark, "name string", [("a",), (None,)])), [("a", 2)]
    )


def test_batch_reads_and_compacts_only_affected_buckets(
    spark, configured, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_after=2)
    rows = {f"key {i}": 0 for i in range(100)}
    table.upsert(create_df(spark, SCHEMA, rows.items()), 0)
    for batch_id in (1, 2):
        table.upsert(create_df(spark, SCHEMA, [("key 7", batch_id)]), batch_id)
    assert_same_rows(table.read(), (rows | {"key 7": 2}).items())

    initial_path, compacted_path = table.commits.current()
    assert (
        spark.read.parquet(compacted_path).count()
        < spark.read.parquet(initial_path).count() / 2
    )
    with configured({"spark.sql.maxMetadataStringLength": 1000}):
        result_df = table.read(create_df(spark, "name string", [("key 7",)]))
        result_df.explain()
    assert (
        "_bucket"
        in capsys.readouterr()
        .out.split("PartitionFilters: ")[1]
        .split("PushedFilters")[0]
    )
    assert (
        collect_rows(result_df) == [("key 7", 2)] and len(result_df.inputFiles()) == 1
    )


def test_commit_lookup_uses_constant_number_of_file_operations(
    spark, tmp_path, monkeypatch
):
    commits = CommitLog(spark, str(tmp_path))
    location_calls = []
    monkeypatch.setattr(
        store, "Location", lambda *args: location_calls.append(args) or Location(*args)
    )
    monkeypatch.delattr(Location, "names")

    def count_lookup_operations_after(batch_ids) -> int:
        for batch_id in batch_ids:
            commits.publish(
                commits.latest(), batch_id, folders=((f"folder{batch_id}", []),)
            )
        location_calls.clear()
        assert (
            commits.has(0)
            and commits.has(batch_id)
            and not commits.has("new")
            and len(commits.current()) == 1
        )
        return len(location_calls)

    assert count_lookup_operations_after(range(3)) == count_lookup_operations_after(
        range(3, 40)
    )
    Location(spark, f"{tmp_path}/commits/latest").write(overwrite=True)
    assert commits.latest().batch == "39"


def test_read_includes_folders_appended_by_earlier_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_FOLDERS_PER_COMMIT", 2)
    table = Table(spark, str(tmp_path))
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_same_rows(table.read(), spark.range(5))


def test_upsert_replaces_all_rows_for_non_unique_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], unique=False)
    table.upsert(create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("b", 2)]), 0)
    table.upsert(create_df(spark, SCHEMA, [("a", 3)]), 1)
    assert_same_rows(table.read(), [("a", 3), ("b", 1), ("b", 2)])
