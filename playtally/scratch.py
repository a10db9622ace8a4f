"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playtally.storage import ManagedFolders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_scope: ContextVar[ManagedFolders | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all cluster nodes.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    path = f"{get_shared_folder(spark)}/playtally/{label}-{uuid.uuid4().hex}"
    if managed_dirs := _scope.get():
        managed_dirs.add(path)
    return path


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an output path inside a new scratch directory."""
    return f"{new_scratch_folder(spark, 'output')}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    DataFrames backed by them become unreadable. Directories created outside any scope are not cleaned up.
    """
    managed_dirs = ManagedFolders()
    token = _scope.set(managed_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        managed_dirs.remove(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    Parquet also gives downstream plans accurate size statistics and column pruning.
    """
    path = new_scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost cache blocks are recomputed from the lineage."""
    # By default a cached aggregate keeps all its shuffle partitions and writes one small file for each.
    conf = rows.sparkSession.conf
    previous_value = conf.get(COALESCE_CACHED_PLANS)
    conf.set(COALESCE_CACHED_PLANS, "true")
    try:
        rows.persist()
    finally:
        conf.set(COALESCE_CACHED_PLANS, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()
