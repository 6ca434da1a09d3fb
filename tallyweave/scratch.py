"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyweave.errors import SettingError
from tallyweave.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweave-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the shared directory that is deleted on application exit."""
    scratch_dir = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    FileSystem(spark, scratch_dir).make_temporary(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, **options: str | int) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    ``options`` are passed to Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/table"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each write instead of at garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def coalesce_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most the partition count of ``reference_df``, a stored table of similar size.

    This avoids writing a shrinking result as one small file per shuffle partition.
    """
    return df.coalesce(max(reference_df.rdd.getNumPartitions(), 1))
