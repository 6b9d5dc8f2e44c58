"""Spark session setup, the shared directory, and helpers for caching and checkpointing."""

import io
import os
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablelearn.sources import files

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
LOCAL_FOLDER_ENV_VAR = "TABLELEARN_LOCAL_FOLDER"

SETTINGS = {
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Hyperparameter searches and streaming queries build many small, often identical, plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# In local mode, a Unix domain socket to the Python workers avoids a 40 ms TCP delay per task.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def start_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    settings = (
        SETTINGS | (LOCAL_SETTINGS if _is_local(master or "") else {}) | (conf or {})
    )
    builder = SparkSession.builder.appName("tablelearn").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Also sets it as the checkpoint directory. The setting is optional only in local mode, where it
    defaults to ``$TABLELEARN_LOCAL_FOLDER`` or else a directory under the Spark warehouse, so that
    saved data remains available to later sessions.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(SHARED_FOLDER_KEY, None)
    checkpoint_dir = sc.getCheckpointDir() or ""
    if not base_dir:
        if checkpoint_dir:
            return checkpoint_dir.rpartition("/")[0]
        if not _is_local(sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        base_dir = os.environ.get(LOCAL_FOLDER_ENV_VAR) or f"{warehouse_dir}/_shared"
    shared_dir = files.qualify_path(spark, base_dir)
    if not checkpoint_dir.startswith(f"{shared_dir}/"):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under the shared directory."""
    return f"{get_shared_folder(spark)}/tablelearn/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory and delete it when the ``with`` block succeeds.

    The directory is kept on failure so that the job can resume from it.
    """
    temp_dir = new_temp_path(spark, purpose)
    fs, hadoop_path = files.locate(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, inheriting the caller's Spark job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python tasks can import it without an install."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributed.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{new_temp_path(spark, 'package')}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_contexts.add(sc)


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
