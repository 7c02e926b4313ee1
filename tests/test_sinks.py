"""Tests for table sinks and CSV output. The edge-case strings are synthetic."""

import csv
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from feedloom.session import (
    MAX_SETTINGS_ROWS,
    collect_settings,
    create_local_dataframe,
    get_shared_folder,
    new_work_path,
)
from feedloom.sinks.tables import UpsertTable, VersionedTable
from tests.compare import rows_of


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_is_idempotent_per_commit_number(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "with space"))
    assert not table.exists()
    table.append(spark.range(2), number=0)
    table.append(spark.range(100), number=0)
    table.append(spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 5]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first_commit = table.replace(spark.range(2))
    failing_df = spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("x"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df.toDF("id"), number=2)
    assert ids(table.read()) == [0, 1]
    table.replace(table.read().selectExpr("id + 10 AS id"), number=2)
    assert ids(table.read()) == [10, 11]
    assert table.log.superseded() == [first_commit.folder]


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2)
    for commit_number, keys in enumerate([["a", "b", None], ["b"], ["c", None], ["c"]]):
        rows = [{"key": key, "value": commit_number} for key in keys]
        table.upsert(
            create_local_dataframe(spark, rows, "key string, value int"), commit_number
        )
    assert sorted(table.read().collect(), key=str) == [
        ("a", 0),
        ("b", 1),
        ("c", 3),
        (None, 2),
    ]
    assert len(table.log.current()) == 2


def test_load_assigns_commit_numbers_without_listing_previous_commits(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(1), number=7)
    with table.loading(), monkeypatch.context() as patch:
        patch.setattr(
            "feedloom.sinks.folders.names_from_last", Mock(side_effect=AssertionError)
        )
        assert [table.append(spark.range(n, n + 1)).number for n in (1, 2)] == [8, 9]
    assert table.append(spark.range(3, 4)).number == 10
    assert ids(table.read()) == [0, 1, 2, 3]


def test_failed_load_keeps_commits_and_compaction_resumes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_every=1)
    with pytest.raises(InterruptedError), table.loading():
        table.append(spark.range(1), number=5)
        table.append(spark.range(1, 2))
        raise InterruptedError
    assert [commit.number for commit in table.log.current()] == [5, 6]
    table.append(spark.range(2, 3))
    assert (ids(table.read()), len(table.log.current())) == ([0, 1, 2], 1)


@pytest.mark.parametrize(
    ("size", "join"), [(1, "BroadcastHashJoin"), (2**30, "SortMergeJoin")]
)
def test_lookup_keys_are_broadcast_only_when_measured_size_is_small(
    spark, tmp_path, monkeypatch, capsys, size, join
):
    monkeypatch.setattr("feedloom.operators.groups._measured_bytes", lambda _: size)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(5))
    matched_df = table.read(only=spark.range(3, 9))
    matched_df.explain()
    assert join in capsys.readouterr().out
    assert ids(matched_df) == [3, 4]


def test_cluster_work_paths_require_configured_checkpoint_dir():
    mock_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = Mock(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=mock_context
    )
    assert new_work_path(mock_spark, "export").startswith("hdfs:///shared/export-")
    mock_context.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(Mock(conf={}, sparkContext=mock_context))


def test_collect_settings_rejects_tables_over_row_limit(spark):
    with pytest.raises(ValueError, match="more than"):
        collect_settings(spark.range(MAX_SETTINGS_ROWS + 1), "numbers")


def test_append_only_table_is_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["part"], compact_every=2)
    for number in (0, 1, 2, 2, 3):
        table.append(
            spark.range(number, number + 1).selectExpr("id", "id % 2 AS part"), number
        )
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]
    assert len(table.log.current()) == 2
