"""Utilities for folders and small JSON marker files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return `path` if it exists; otherwise raise FileNotFoundError naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing {what}: nothing found at {path}")
    return path


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"Cannot create {target}; is another run writing there?")


def put_in_place(spark: SparkSession, source: str, target: str) -> None:
    """Replace the file `target` with `source`, atomically if the file system supports it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _resolve_hadoop_path(spark, target)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(hadoop.Path(source), fs.makeQualified(target_path), options)


def list_paths_with_suffix(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """List the paths in `folder` that end with `suffix`, non-recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    paths = [status.getPath().toString() for status in fs.listStatus(hadoop_path)]
    return [path for path in paths if path.endswith(suffix)]


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent`. Only that folder is deleted when Spark exits."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


class TemporaryFolder:
    """A folder from `create_temporary_folder` that can be deleted before Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = create_temporary_folder(spark, parent, prefix)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def release(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in `parent`, deleted on success and kept on failure."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    yield fs.makeQualified(hadoop_path).toString()
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, failing if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON marker file atomically using `write_bytes`."""
    write_bytes(spark, path, json.dumps(content, default=str).encode())


def read_marker(spark: SparkSession, path: str) -> dict:
    """Read a JSON marker file created by `write_marker`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class Journal:
    """An append-only log of job progress, stored in one folder as JSON markers numbered from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

    def __len__(self) -> int:
        # Entry numbers are contiguous, so exponential search finds the end without a full listing.
        step = 1
        while step:
            if exists(self._spark, self._path(self._seen + step - 1)):
                self._seen += step
                step *= 2
            else:
                step //= 2
        return self._seen

    def last(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        length = len(self)
        return read_marker(self._spark, self._path(length - 1)) if length else None

    def write(self, number: int, entry: dict) -> None:
        """Write entry `number`, failing if another run has already written it."""
        write_marker(self._spark, self._path(number), entry)

    def append(self, entry: dict) -> None:
        """Append an entry to the journal."""
        self.write(len(self), entry)
