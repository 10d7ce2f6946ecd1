"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from picturemill.sources import filesystem

_run_folders: dict[str, str] = {}
_scoped_folders: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "short_lived"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="picturemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return filesystem.qualify(spark, folder)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique location under this process's run folder, which is deleted at exit."""
    shared_folder = get_shared_folder(spark)
    run_folder = _run_folders.setdefault(
        shared_folder, f"{shared_folder}/picturemill-{uuid.uuid4().hex}"
    )
    folder = f"{run_folder}/{purpose}-{uuid.uuid4().hex[:12]}"
    _scoped_folders.get([]).append(folder)
    return folder


@contextlib.contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in the block when it exits. Required for long-running processes."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        _remove_folders(created_folders)


def _remove_folders(own_folders: Iterable[str]) -> None:
    for folder in own_folders:
        with contextlib.suppress(OSError):
            storage, path = filesystem.resolve(folder)
            storage.delete_dir(path)


atexit.register(_remove_folders, _run_folders.values())


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using ``spark`` if provided.

    This truncates lineage and gives Spark accurate size statistics, so the table is broadcast only if it is small.
    """
    spark = spark or rows.sparkSession
    return _write_table(rows, spark, scratch_folder(spark, "table"))


def _write_table(rows: DataFrame, spark: SparkSession, location: str) -> DataFrame:
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(location))


class IterationCheckpointer:
    """Checkpoint the state of an iterative job, deleting each checkpoint once the next is written.

    The final checkpoint lives as long as the scratch scope in which the checkpointer was created.
    """

    def __init__(self) -> None:
        self._latest: list[str] = []
        self._context = contextvars.copy_context()

    def advance(self, rows: DataFrame) -> DataFrame:
        location = self._context.run(scratch_folder, rows.sparkSession, "generation")
        checkpoint_df = _write_table(rows, rows.sparkSession, location)
        _remove_folders(self._latest)
        self._latest = [location]
        return checkpoint_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
