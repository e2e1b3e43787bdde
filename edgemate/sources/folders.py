"""Utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

import hashlib
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer options for outputs that need a _SUCCESS marker; some clusters disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_MAX_NAME_LENGTH = 200


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Check for the ``_SUCCESS`` marker, which indicates that the write completed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, failing if the target already exists."""
    copy_args = (*_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target))
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(*copy_args, False, False, spark._jsc.hadoopConfiguration())


def mkdirs(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, failing if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Fail if the target exists, to avoid overwriting it or nesting inside it."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def move_to_backup(spark: SparkSession, folder: str) -> str:
    """Move a folder to a backup path for later inspection and return that path."""
    parent, _, name = qualify(spark, folder).rpartition("/")
    backup_path = f"{parent}/_unfinished-{uuid4().hex[:8]}-{name}"
    move(spark, folder, backup_path)
    return backup_path


def safe_child_path(parent: str, name: str) -> str:
    """Build a subfolder path by escaping a name taken from input data.

    Distinct names map to distinct folders. An escaped name cannot traverse outside ``parent``,
    act as a glob pattern or be treated by Spark as a hidden file.
    """
    escaped = quote(name, safe=" ") or "%"
    if escaped[0] in "._":
        escaped = f"%{ord(escaped[0]):X}{escaped[1:]}"
    if len(escaped) > _MAX_NAME_LENGTH:
        escaped = "%%" + hashlib.sha256(name.encode()).hexdigest()
    return f"{parent}/{escaped}"


class TemporaryFolder:
    """A uniquely named temporary folder owned by this run. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()
