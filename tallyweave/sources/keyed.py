"""A merge-on-read table that supports upserts by key without a full rewrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.joins import lookup_join
from tallyweave.sources.tables import Table

# Compact a frequently upserted table once it exceeds this many writes.
MAX_WRITES = 32


class KeyedTable:
    """A table in which the rows written for a key replace all earlier rows for that key.

    An upsert appends only the new rows, and ``read`` filters out the superseded ones. If
    ``most_writes`` is set, the table is compacted whenever it exceeds that many writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        most_writes: int | None = None,
    ):
        self.keys = list(keys)
        self.most_writes = most_writes
        self._table = Table(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._table.exists()

    @property
    def tag(self) -> str | None:
        """The tag of the last tagged write."""
        return self._table.snapshot().tag

    def replace(self, df: DataFrame, tag: str | None = None) -> "KeyedTable":
        """Overwrite the entire table."""
        self._table.replace(_with_merge_flags(df, 0, cleared=False), tag)
        return self

    def upsert(
        self, df: DataFrame, tag: str | None = None, also: DataFrame | None = None
    ) -> "KeyedTable":
        """Replace the rows for every key in ``df`` and delete keys found only in ``also``."""
        snapshot = self._table.snapshot()
        df = _with_merge_flags(df, snapshot.version, cleared=False)
        if also is not None and snapshot.version:
            tombstones = _with_merge_flags(
                also.select(*self.keys), snapshot.version, cleared=True
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._table.append(df, tag)
        if self.most_writes and len(snapshot.folders) >= self.most_writes:
            self.compact()
        return self

    def read(self) -> DataFrame:
        """Return the most recently written rows for each key."""
        snapshot = self._table.snapshot()
        df = self._table.read(snapshot)
        if len(snapshot.folders) > 1:
            upserts = df.filter("_upsert > 0")
            latest_versions = upserts.groupBy(*self.keys).agg(
                F.max("_upsert").alias("_newest")
            )
            df = lookup_join(df, latest_versions, self.keys, "left")
            df = df.filter("_upsert = coalesce(_newest, 0)").drop("_newest")
        return df.filter("NOT _cleared").drop("_upsert", "_cleared")

    def compact(self) -> None:
        """Compact the table into a single write, so reads do not need a join."""
        self.replace(self.read())


def _with_merge_flags(df: DataFrame, version: int, cleared: bool) -> DataFrame:
    return df.withColumns({"_upsert": F.lit(version), "_cleared": F.lit(cleared)})
