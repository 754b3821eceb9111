"""Tests for stages, partitioned tables, scratch storage and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from showtide.concurrency import run_concurrently
from showtide.sources import scratch
from showtide.sources.partitioned import PartitionedTable
from showtide.sources.stages import MissingStageError, Workspace
from tests.support.comparison import to_tuples


def inject_failure(df):
    return df.withColumn(
        "id", F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("stopped"))
    )


def test_stage_is_rebuilt_only_when_config_changes(spark, workspace):
    stage = workspace.stage("numbers")
    assert stage.ensure({"size": 3}, lambda: spark.range(3)).count() == 3
    assert stage.ensure({"size": 3}, lambda: pytest.fail("built twice")).count() == 3
    assert stage.ensure({"size": 5}, lambda: spark.range(5)).count() == 5


def test_partially_written_stage_is_treated_as_missing(spark, workspace):
    stage = workspace.stage("numbers")
    stage.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        stage.write(inject_failure(spark.range(5)))
    with pytest.raises(MissingStageError):
        stage.read()


def test_external_tables_are_readable_and_user_supplied_paths_are_read_only(
    spark, workspace, tmp_path
):
    spark.range(3).write.parquet(workspace.train.path)
    assert workspace.train.read().count() == 3

    external = Workspace(
        spark,
        workspace.root,
        train=str(tmp_path / "train.parquet"),
        validation=str(tmp_path / "lost"),
    )
    pq.write_table(pa.table({"id": [1]}), external.train.path)
    version = external.train.version
    pq.write_table(pa.table({"id": [1, 2]}), external.train.path)
    assert external.train.read().count() == 2 and external.train.version != version
    with pytest.raises(PermissionError):
        external.train.write(spark.range(1))
    with pytest.raises(MissingStageError):
        external.validation.read()


def test_manifest_size_is_constant_across_streaming_batches(spark, workspace):
    table = PartitionedTable(spark, workspace.path("table"))
    sizes = set()
    for batch_id in range(4):
        table.replace([0], spark.range(1), F.lit(0), batch_id)
        sizes |= {
            manifest.stat().st_size
            for manifest in Path(table.path).glob("_table-*.json")
        }
    assert len(sizes) == 1 and [
        table.has_applied(batch_id) for batch_id in (0, 3, 4)
    ] == [True, True, False]


def test_release_deletes_only_scratch_tables(spark, workspace):
    stage_df = workspace.stage("numbers").write(spark.range(1))
    scratch_df = scratch.materialize(spark.range(1))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (stage_df, scratch_df)
    ]
    scratch.release(stage_df, scratch_df.select("id"))
    assert all(file.exists() for file in files)
    scratch.release(stage_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]


def test_record_run_preserves_previous_runs(spark, workspace):
    for size in (1, 2):
        workspace.record_run("study", {"size": size}, spark.range(size))
    assert len(list(Path(workspace.root).glob("runs/study/*/settings.json"))) == 2


def test_partition_overwrite_is_atomic(spark, workspace):
    table = PartitionedTable(spark, workspace.path("table"))
    partition_expr = F.col("id") % 3
    table.replace([], spark.range(6), partition_expr, "first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            [0, 1, 2], inject_failure(spark.range(9)), partition_expr, "second"
        )
    assert table.read().count() == 6 and not table.has_applied("second")

    table.replace([0, 1], spark.range(30, 31), partition_expr, "second")
    reopened = PartitionedTable(spark, table.path)
    assert sorted(to_tuples(reopened.read())) == [
        (2,),
        (5,),
        (30,),
    ] and reopened.has_applied("second")


def test_loop_state_uses_checkpoint_dir_and_deletes_previous_iteration(spark):
    state = scratch.LoopState()
    first, second = (
        Path(state.advance(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        for _ in range(2)
    )
    assert second.is_relative_to(scratch.get_shared_folder(spark).removeprefix("file:"))
    assert second.exists() and not first.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_other_jobs_finish_when_one_fails(spark, workspace):
    stage = workspace.stage("numbers")
    with pytest.raises(MissingStageError):
        run_concurrently(
            spark, workspace.train.read, lambda: stage.write(spark.range(3))
        )
    assert stage.is_finished
