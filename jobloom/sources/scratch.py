"""Intermediate results that outlive an executor: they go to the shared folder in ``spark.checkpoint.dir``."""

import atexit
import gc
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Write options for Parquet files that are read only once, where dictionary encoding costs more than it saves.
READ_ONCE_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Local mode defaults to a temp directory removed on exit."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="jobloom-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the scratch directory and truncate its lineage."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up the shuffle files of unreferenced DataFrames.

    Cleanup only runs after a driver GC, which happens just every 30 minutes when there is no memory pressure.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def cached(frame: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    ``eager`` materializes the cache up front. Without it, concurrent actions would each compute the DataFrame.
    """
    frame.persist()
    try:
        if eager:
            frame.count()
        yield frame
    finally:
        frame.unpersist()
