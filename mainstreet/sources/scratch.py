"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and has a known size, so Spark can
plan downstream joins from actual sizes instead of estimates.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mainstreet.sources.files import OwnedFolder, make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[list[OwnedFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def _create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _roots_lock:
        if cache_key not in _roots:
            _roots[cache_key] = make_temporary_folder(spark, parent)
    folder = OwnedFolder(spark, _roots[cache_key], label)
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch folders created inside the ``with`` block when it exits."""
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path on shared storage, deleted when its scope or the application exits."""
    return _create_scratch_folder(spark, label).path


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a DataFrame that reads them back."""
    return _write(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    folder = _create_scratch_folder(rows.sparkSession, label)
    try:
        yield _write(rows, folder.path)
    finally:
        folder.remove()


class LoopState:
    """Checkpointed state of an iterative job. Only the latest version is retained."""

    def __init__(self, label: str):
        self._label = label
        self._folder: OwnedFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint, invalidating its DataFrame."""
        folder = _create_scratch_folder(rows.sparkSession, self._label)
        checkpoint_df = _write(rows, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpoint_df
