"""Tests for snapshot retention and shuffle file cleanup in long-running jobs."""

import time
from pathlib import Path

from jobloom.sources.scratch import release_shuffles
from jobloom.sources.warehouse import Warehouse


def test_retention_expires_old_table_versions_but_keeps_reports(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), keep=2)
    names = ["master", "reports/batches"]
    for name in names * 3:
        warehouse.table(name).publish(spark.range(1))
    assert [len(list((tmp_path / name).iterdir())) for name in names] == [2, 3]


def test_release_shuffles_deletes_unreferenced_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3)
    shuffled_df.collect()
    assert (new_files := list_shuffle_files() - existing_files)
    del shuffled_df
    deadline = time.monotonic() + 30
    while new_files & list_shuffle_files():
        assert time.monotonic() < deadline
        release_shuffles(spark)
        time.sleep(0.5)
