"""Helpers for running this library's Python code on executors when column expressions are not enough."""

import ctypes
import io
import platform
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from urllib.parse import quote
from weakref import WeakSet

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweave.scratch import create_scratch_folder
from tallyweave.sources.filesystem import FileSystem

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 7 << 20

_shipped_applications: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application.

    Also caps the Arrow batch size to accommodate long texts, unless the session already sets a limit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext in _shipped_applications:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        # If the library was imported from an archive, --py-files has already distributed it.
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            folder = create_scratch_folder(spark, "library")
            path = f"{folder}/{folder.rsplit('/', 1)[-1]}.zip"
            FileSystem(spark, path).write_bytes(path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_applications.add(spark.sparkContext)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def release_worker_memory(spark: SparkSession) -> None:
    """Run short tasks so that idle Python workers free the memory of destroyed broadcasts.

    A worker drops its copy only on its next task, and glibc retains the pages without ``malloc_trim``.
    """

    def trim_heap(batches: Iterable) -> Iterator:
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)
        yield from batches

    n_tasks = 4 * spark.sparkContext.defaultParallelism
    map_batches(
        spark.range(n_tasks, numPartitions=n_tasks), trim_heap, "id long"
    ).collect()


def batch_by_weight(
    items: Iterable, weight_func: Callable, target_weight: int
) -> Iterator[list]:
    """Yield batches of consecutive items, flushing each once it reaches ``target_weight``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_func(item)
        if weight >= target_weight:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
