"""Tests for table publishing and incremental batch tables."""

from contextlib import ExitStack
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quayside import staging, storage
from quayside.sources import manifests, sinks
from quayside.sources.batch_tables import AppendTable, KeyedTable
from quayside.staging import create_scratch_folder
from tests.builders import values, make_file_counting_landings


def test_publish_replaces_table_and_retains_previous_version(spark, tmp_path):
    table_path = str(tmp_path / "numbers")
    previous_df = sinks.publish(spark.range(5), table_path)
    assert (
        sinks.publish(spark.range(3), table_path).count()
        == sinks.read_published(spark, table_path).count()
        == 3
    )
    commit_record = sinks.read_record(spark, table_path)
    assert (commit_record["rows"], commit_record["cols"], commit_record["schema"]) == (
        3,
        1,
        "`id` bigint",
    )
    (previous_version_path,) = sinks.list_unused_versions(spark, table_path)
    assert (
        spark.read.parquet(f"{previous_version_path}/rows").count()
        == previous_df.count()
        == 5
    )
    largest_file = max(
        Path(table_path, *commit_record["folders"]).glob("*.parquet"),
        key=lambda part_file: part_file.stat().st_size,
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "SNAPPY"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table_path = str(tmp_path / "numbers")
    sinks.publish(spark.range(5), table_path)
    with pytest.raises(PySparkException):
        sinks.publish(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('made to fail'), id) AS id"
            ),
            table_path,
        )
    assert sinks.read_published(spark, table_path).count() == 5


@pytest.mark.parametrize(("record_arrives", "n_rows"), [(False, 5), (True, 3)])
def test_publish_is_atomic_when_interrupted(
    spark, tmp_path, monkeypatch, record_arrives, n_rows
):
    table_path = str(tmp_path / "numbers")
    original_move = storage.move

    def interrupt_move(spark, source, target):
        assert not storage.is_folder(spark, source)
        if record_arrives:
            original_move(spark, source, target)
        raise InterruptedError

    sinks.publish(spark.range(5), table_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", interrupt_move)
        sinks.publish(spark.range(3), table_path)
    assert sinks.read_published(spark, table_path).count() == n_rows
    sinks.publish(spark.range(3), table_path)
    assert sinks.read_published(spark, table_path).count() == 3


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    empty_df = spark.range(0).selectExpr("id AS part", "id AS value")
    published_df = sinks.publish(empty_df, str(tmp_path / "empty"), ["part"])
    assert (published_df.columns, published_df.count()) == (["part", "value"], 0)


def test_accepted_and_quarantined_rows_are_written_to_separate_partitions(
    spark, tmp_path
):
    sinks.publish_with_quarantine(
        spark.range(5).selectExpr("nullif(id, 4) AS id"), str(tmp_path / "t"), "id < 3"
    )
    (data_dir,) = tmp_path.glob("t/version-*/rows")
    assert values(spark.read.parquet(str(data_dir / "outcome=accepted"))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert values(spark.read.parquet(str(data_dir / "outcome=quarantine"))) == [
        (None,),
        (3,),
    ]


def test_task_writes_year_partitions_without_buffering_all_rows(spark, tmp_path):
    output_dir = tmp_path / "landings"
    years = [2024, 2020, 2023]
    sinks.write_year_folders(
        make_file_counting_landings(spark, output_dir, years), str(output_dir)
    )
    grouped_by_year = spark.read.parquet(str(output_dir)).groupBy("year")
    assert values(grouped_by_year.count()) == [(2020, 64), (2023, 64), (2024, 64)]
    assert values(grouped_by_year.max("besetning")) == [(2020, 3), (2023, 3), (2024, 3)]


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, tmp_path):
    df = spark.range(500, numPartitions=1).selectExpr(
        f"id % {staging.MAX_WRITERS_PER_TASK + 8} AS part", "id"
    )
    assert values(sinks.publish(df, str(tmp_path / "t"), ["part"])) == values(df)


def test_session_config_is_restored_after_last_overlapping_write(spark):
    original_value = spark.conf.get(staging.MAX_WRITERS_CONFIG_KEY)
    with ExitStack() as first_write:
        first_write.enter_context(staging._concurrent_output_writers(spark))
        with staging._concurrent_output_writers(spark):
            first_write.close()
            assert (
                int(spark.conf.get(staging.MAX_WRITERS_CONFIG_KEY))
                == staging.MAX_WRITERS_PER_TASK
            )
    assert spark.conf.get(staging.MAX_WRITERS_CONFIG_KEY) == original_value


def test_manifest_paths_and_timestamps_use_utc(spark, tmp_path):
    after_local_midnight = datetime(
        2026, 3, 1, 0, 30, 5, 999, tzinfo=timezone(timedelta(hours=1))
    )
    manifests.write_manifest(
        spark, str(tmp_path), after_local_midnight, {"panel": (7, 2)}
    )
    manifests.write_manifest(
        spark, str(tmp_path), datetime(2026, 3, 29, 2, 30), {"panel": (9, 2)}
    )
    assert (tmp_path / "manifests/2026-02-28").is_dir()
    manifests_df = manifests.read_manifests(spark, str(tmp_path))
    assert values(manifests_df, "uploaded_at") == [
        ("2026-02-28T23:30:05Z",),
        ("2026-03-29T02:30:00Z",),
    ]
    assert values(manifests.size_history(manifests_df), "rows", "rows_change") == [
        (7, None),
        (9, 2),
    ]


def test_scratch_folder_requires_shared_directory_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "stage"
        )


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"})
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    spark.range(70).write.parquet(str(tmp_path / "batch-000000000001-part"))
    assert table.read().count() == 2
    table.append(1, spark.range(2, 3))
    assert values(table.read()) == [(0,), (1,), (2,)]
    assert values(table.read(before=1)) == [(0,), (1,)]


def test_keyed_table_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"key": "string", "value": "int"},
        ["key"],
        rewrite_every=2,
    )
    steps = [
        (
            "('a', 1, false), (NULL, 1, false), ('b', 1, false)",
            [(None, 1), ("a", 1), ("b", 1)],
        ),
        ("('a', NULL, true), (NULL, 2, false), ('b', 2, false)", [(None, 2), ("b", 2)]),
        ("('b', NULL, true), ('c', 3, false)", [(None, 2), ("c", 3)]),
        ("('a', 4, false)", [(None, 2), ("a", 4), ("c", 3)]),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        table.merge(
            batch_id, spark.sql(f"VALUES {changes} AS changes(key, value, is_deleted)")
        )
        assert values(table.read()) == expected
    assert [batch.full for batch in table.batches()] == [False, False, True, False]
    assert values(table.read(before=2)) == steps[1][1]
    assert values(
        table.read(matching=spark.sql("VALUES ('a'), (NULL) AS wanted(key)"))
    ) == [(None, 2), ("a", 4)]


def test_small_merges_do_not_compact_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"], rewrite_every=2)
    for batch_id, n_rows in enumerate([100, 1, 1, 1]):
        table.merge(batch_id, spark.range(n_rows))
    assert (
        not any(batch.full for batch in table.batches()) and table.read().count() == 100
    )
