"""Materialize intermediate tables in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from staylens.sources import files

_temporary_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("temporary")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder accessible to all executors that is deleted when the application exits."""
    return files.create_temporary_folder(
        spark, get_checkpoint_folder(spark), f"staylens-{purpose}"
    )


def materialize(table: DataFrame) -> DataFrame:
    """Write `table` to Parquet and read it back, for reuse or to truncate lineage in a loop.

    Unlike a cache or an RDD checkpoint, Parquet allows column pruning and gives the optimizer
    accurate size statistics. The files are deleted when the enclosing `temporary_tables` block
    ends or, if there is none, when the application exits.
    """
    spark = table.sparkSession
    folder = files.TemporaryFolder(
        spark, get_checkpoint_folder(spark), "staylens-table"
    )
    _temporary_folders.get([]).append(folder)
    return _read_materialized(table, folder.path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete tables materialized in this block on exit. Write out any results before it ends."""
    folders = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.release()


def _read_materialized(table: DataFrame, folder: str) -> DataFrame:
    table.write.mode("append").parquet(folder, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(folder)


class IterationCheckpointer:
    """Checkpoint a DataFrame across loop iterations, keeping only the latest version on disk."""

    def __init__(self):
        self._newest: files.TemporaryFolder | None = None

    def advance(self, table: DataFrame) -> DataFrame:
        """Materialize `table`, which may read the previous checkpoint, then delete the old one."""
        spark = table.sparkSession
        folder = files.TemporaryFolder(
            spark, get_checkpoint_folder(spark), "staylens-loop"
        )
        checkpointed_df = _read_materialized(table, folder.path)
        if self._newest:
            self._newest.release()
        self._newest = folder
        return checkpointed_df


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache `table` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent Spark actions concurrently to share the cluster, and return their results."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
