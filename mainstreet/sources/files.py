"""File and folder utilities for any Hadoop-compatible file system configured in Spark."""

import logging
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@cache
def _java_class(jvm, name: str):
    """Resolve a class by its fully qualified name to avoid a classpath search per package."""
    return getattr(jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def entry_name_sql(spark: SparkSession, folder: str) -> str:
    """Return SQL for the name of the top-level entry in ``folder`` that a row was read from."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    path_sql = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?/', '')"
    name_sql = (
        f"split_part({path_sql}, '/', {fs.makeQualified(hadoop_path).depth() + 1})"
    )
    # The name is percent-encoded, but plus signs are literal and must not decode to spaces.
    return f"url_decode(replace({name_sql}, '+', '%2B'))"


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return sorted entry names matching the glob ``pattern``, or ``[]`` if there is no folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = _java_class(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    file_util = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    entries = file_util.stat2Paths(fs.listStatus(hadoop_path, glob_filter))
    # Fetch all names in one JVM call, since a collection may have many thousands of parts.
    array_seq = _java_class(spark._jvm, "scala.collection.immutable.ArraySeq")
    listing = array_seq.unsafeWrapArray(entries).mkString("\n")
    return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a folder with at least one entry visible to Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path) or bool(list_names(spark, path, "[!_.]*"))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a new folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/mainstreet-{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    if exists(spark, target):
        raise FileExistsError(target)
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class OwnedFolder:
    """A new, uniquely named folder in ``parent``. This library only deletes folders it owns."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Write the folder ``path`` atomically. Return False if it already exists.

    ``write`` populates a hidden staging folder next to ``path``, which is then renamed. An
    interrupted job is safe to rerun: it keeps completed output and never sees partial output.
    """
    if exists(spark, path):
        log.info("kept %s, which is already written", path)
        return False
    parent = _resolve_hadoop_path(spark, path)[1].getParent().toString() or "."
    staging = OwnedFolder(spark, parent, "_staging")
    try:
        write(staging.path)
        rename(spark, staging.path, path)
    except Exception:
        staging.remove()
        raise
    log.info("wrote %s", path)
    return True
