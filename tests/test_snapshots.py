"""Tests for atomic snapshot publishing. File corruption is simulated."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from jobloom.sources.files import Location
from jobloom.sources.scratch import checkpoint, new_scratch_path, get_scratch_dir
from jobloom.sources.snapshots import (
    MANIFEST,
    QUARANTINE_MARKER,
    Snapshots,
    SupersededError,
)
from jobloom.streaming.layers import LayeredTable
from tests.support.compare import collect_column


@pytest.fixture
def snapshots(spark, tmp_path):
    return Snapshots(Location(spark, tmp_path))


def ids(df) -> list:
    return sorted(collect_column(df, "id"))


def test_read_raises_before_first_commit(spark, snapshots):
    snapshots.draft().write(spark.range(3))
    with pytest.raises(FileNotFoundError):
        snapshots.read()


def test_failed_write_preserves_previous_version_and_is_quarantined(
    spark, snapshots, tmp_path
):
    snapshots.publish(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        snapshots.publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "lost").isNull())
        )
    assert ids(snapshots.read()) == [0]
    assert snapshots.publish(spark.range(2)).number == 2
    assert len(list(tmp_path.glob(f"v000002-*/{QUARANTINE_MARKER}"))) == 1


def test_readers_have_snapshot_isolation(spark, snapshots):
    original_df = snapshots.publish(spark.range(2)).read()
    snapshots.publish(original_df.select((F.col("id") + 10).alias("id")))
    assert (ids(original_df), ids(snapshots.read())) == ([0, 1], [10, 11])


@pytest.mark.parametrize(
    ("victim", "damage", "reason"),
    [
        (
            "table/*.parquet",
            lambda path: path.write_bytes(b"torn"),
            "has changed its size",
        ),
        ("table/*.parquet", Path.unlink, "is lost"),
        (MANIFEST, lambda path: path.write_bytes(b"torn"), "unreadable"),
    ],
)
def test_read_falls_back_from_corrupt_version_and_records_reason(
    spark, snapshots, victim, damage, reason
):
    snapshots.publish(spark.range(1))
    latest = snapshots.publish(spark.range(5))
    damage(next(Path(latest.folder.path).glob(victim)))
    assert (
        ids(snapshots.read()) == [0]
        and reason in snapshots.passed_over[latest.folder.path]
    )


def test_files_not_in_manifest_are_ignored(spark, snapshots):
    version = snapshots.publish(spark.range(5))
    for name in ("_note", "note.txt", "part-copy.parquet"):
        Path(version.location().path, name).write_bytes(
            Path(version.files()[-1]).read_bytes()
        )
    assert (
        ids(snapshots.read()) == list(range(5))
        and snapshots.publish(spark.range(1)).number == 2
    )


def test_latest_version_lookup_does_not_list_data_files(spark, snapshots, monkeypatch):
    snapshots.publish(spark.range(5))
    monkeypatch.delattr(Location, "file_sizes")
    assert snapshots.latest().number == 1


def test_commit_fails_when_superseded_by_later_writer(spark, snapshots):
    stale_draft = snapshots.draft()
    stale_draft.write(spark.range(1))
    snapshots.publish(spark.range(2))
    with pytest.raises(SupersededError):
        stale_draft.commit()
    assert ids(snapshots.read()) == [0, 1]


def test_retention_only_expires_versions_from_same_run(spark, snapshots):
    snapshots.publish(spark.range(1))
    snapshots_with_retention = Snapshots(snapshots.folder, keep=2)
    for _ in range(4):
        snapshots_with_retention.publish(spark.range(1))
    assert [version.number for version in snapshots.versions()] == [5, 4, 1]


def test_read_all_merges_schemas_across_versions(spark, snapshots):
    for df in (
        spark.range(1),
        spark.range(1, 2).withColumn("note", F.lit("new")),
        spark.range(0),
        spark.range(2, 3),
    ):
        snapshots.publish(df)
    assert sorted(map(tuple, snapshots.read_all().collect())) == [
        (0, None),
        (1, "new"),
        (2, None),
    ]


def test_compacting_small_batches_does_not_rewrite_large_layer(spark, snapshots):
    table = LayeredTable(Snapshots(snapshots.folder, keep=2), lambda df: df.distinct())
    table.add(spark.range(1000), 0)
    for batch_id in range(1, 8):
        table.add(spark.range(998 + batch_id, 1000 + batch_id), batch_id)
    assert table.layers()[0].number == 1 and len(table.layers()) <= 3
    assert ids(table.read()) == list(range(1007))


def test_layered_table_skips_replayed_batch_and_rejects_batch_id_gap(spark, snapshots):
    table = LayeredTable(snapshots)
    table.add(spark.range(2), 0)
    table.add(spark.range(2), 0)
    assert ids(table.read()) == [0, 1]
    with pytest.raises(RuntimeError, match="expects batch 1"):
        table.add(spark.range(2), 2)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = checkpoint(spark.range(3))
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir) and list(
        Path(checkpoint_dir).glob("*/rdd-*")
    )
    assert ids(checkpointed_df) == [0, 1, 2]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
