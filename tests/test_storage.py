"""Tests for stored tables, workspaces and session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from starloom.schemas import LONG, schema
from starloom.session import create_child_session, run_in_parallel
from starloom.sources.storage import (
    Folder,
    ScratchTables,
    Workspace,
    materialize,
    get_shared_scratch_dir,
)
from starloom.sources.tables import WriteStep, StoredTable
from tests.comparing import get_physical_plan, collect_sorted_rows

ID_SCHEMA = schema(id=LONG)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, tmp_path / "numbers", ID_SCHEMA)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_accepts_rows_derived_from_same_table(spark, table):
    assert not table.exists() and ids(table.read()) == []
    table.append(spark.range(2))
    original_df = table.read()
    table.replace(original_df.withColumn("id", col("id") + 10))
    assert (ids(original_df), ids(table.read())) == ([0, 1], [10, 11])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    failing_df = spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df, WriteStep("load"))
    assert ids(table.read()) == [0, 1]
    assert not table.has_applied(WriteStep("load"))


def test_write_step_is_idempotent_across_writers(spark, table):
    other_writer = StoredTable(spark, table.path, ID_SCHEMA)
    table.append(spark.range(1), WriteStep("stream", "0"))
    other_writer.append(spark.range(1), WriteStep("stream", "0"))
    other_writer.append(spark.range(1, 2), WriteStep("stream", "1"))
    table.append(spark.range(1, 2), WriteStep("stream", "1"))
    assert ids(table.read()) == [0, 1]


def test_compaction_preserves_rows_write_steps_and_old_folders(spark, table):
    table.append(spark.range(1), WriteStep("first"))
    table.append(spark.range(1, 2))
    folders_before = table.folders()
    table.compact()
    assert ids(table.read()) == [0, 1] and len(table.folders()) == 1
    assert table.has_applied(WriteStep("first"))
    assert table.unused_folders() == folders_before and all(
        Path(folder).exists() for folder in folders_before
    )


@pytest.mark.parametrize("merged_at", [2, 32])
def test_patches_upsert_by_key_and_survive_branching_and_compaction(
    spark, tmp_path, monkeypatch, merged_at
):
    monkeypatch.setattr("starloom.sources.tables.PATCHES_PER_MERGE", merged_at)
    table, branch = (
        StoredTable(spark, tmp_path / name, schema(id=LONG, value=LONG))
        for name in ("table", "branch")
    )
    table.append(
        spark.sql("FROM VALUES (1L, 10L), (2L, 20L), (null, 30L) AS rows (id, value)")
    )
    table.patch(
        spark.sql("FROM VALUES (2L, 21L), (3L, 31L) AS rows (id, value)"), ["id"]
    )
    table.patch(
        spark.sql("FROM VALUES (2L, null), (null, 32L) AS rows (id, value)"), ["id"]
    )
    branch.branch_from(table)
    table.compact()
    assert (
        collect_sorted_rows(branch.read())
        == collect_sorted_rows(table.read())
        == [(None, 32), (1, 10), (2, None), (3, 31)]
    )
    assert len(table.folders()) == 1


def test_materialized_result_survives_scratch_table_cleanup(spark):
    with ScratchTables(spark, "test") as scratch:
        result_df = materialize(scratch.keep(spark.range(2)))
        assert scratch.names()
    assert not scratch.holds("") and ids(result_df) == [0, 1]


def test_merge_does_not_shuffle_bucketed_table(spark, as_if_large, table):
    table.append(spark.range(100))
    table.bucket("id", 5)
    for range_end in (150, 200):
        merged_df = (
            StoredTable(spark, table.path, ID_SCHEMA)
            .read()
            .join(spark.range(50, range_end), "id", "full")
        )
        assert get_physical_plan(merged_df).count("Exchange") == 1
        table.replace(merged_df)
        assert ids(table.read()) == list(range(range_end))
        assert len(table.read().inputFiles()) == 5
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_adopted_source_data_is_never_modified(spark, table, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(2).write.parquet(source_path)
    table.adopt(source_path)
    table.replace(table.read().filter("id > 0"))
    assert (
        ids(spark.read.parquet(source_path)),
        ids(table.read()),
        table.unused_folders(),
    ) == ([0, 1], [1], [])
    with pytest.raises(FileExistsError):
        table.adopt(source_path)


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(TypeError, match="id:bigint"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert folder.read_text("version") == "first"


def test_workspace_rejects_removal_of_external_paths(spark, tmp_path):
    workspace = Workspace(spark, "test")
    assert workspace.path.startswith(get_shared_scratch_dir(spark))
    for path in (str(tmp_path), workspace / "../other", f"{workspace.path}-other/file"):
        with pytest.raises(PermissionError):
            workspace.remove(path)


def test_cluster_requires_configured_shared_scratch_dir():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_child_session_inherits_config_without_modifying_parent(spark, as_if_large):
    child_session = create_child_session(spark, {"spark.sql.shuffle.partitions": "77"})
    assert child_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "1"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
