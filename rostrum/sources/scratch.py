"""Scratch storage for intermediate results, in the shared directory set by `spark.checkpoint.dir`.

DataFrames with truncated lineage are stored there so that they survive executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rostrum.sources import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rostrum-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_checkpoint_dir(spark)}/rostrum-{app_id}/{prefix}-{uuid.uuid4().hex}"
    _scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside this context.

    A job's result may read from them lazily, so it must be consumed before the context exits.
    """
    scratch_paths: list[str] = []
    token = _scope.set(scratch_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = filesystem.locate(spark, path)
            fs.delete(hadoop_path, True)


def stage(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize `frame` as a scratch Parquet table and read it back.

    Unlike a checkpoint, a written table gives the planner accurate size statistics, which
    determine whether it can be broadcast or ranked in a single task.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def kept_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` to executor disk and unpersist it on exit.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist()


@contextmanager
def checkpointed(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `frame`, preserving partitioning and row order, and delete the files on exit."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        fs, hadoop_path = filesystem.locate(frame.sparkSession, checkpoint_path)
        fs.delete(hadoop_path, True)
