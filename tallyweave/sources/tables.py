"""Versioned Parquet output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode
duplicates rows when a job is rerun. Here every write goes to a new directory and then commits a
small, versioned manifest of the directories to read. A job that fails before the commit leaves the
table unchanged. Files are never deleted, and each table assumes one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweave.errors import MissingInput, SchemaMismatch, WriteConflict
from tallyweave.functions.text import quoted
from tallyweave.sources.filesystem import FileSystem, escape_glob

# The partition column that identifies each write's directory.
WRITE_COLUMN = "_write"

Check = Callable[[DataFrame], None] | None


@dataclass(frozen=True)
class Snapshot:
    """The state of a table after ``version`` commits, including the most recent tag."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    tag: str | None = None

    def since(self, version: int) -> "Snapshot":
        """Return a snapshot of only the directories added after ``version``."""
        min_prefix = _partition_prefix(version + 1)
        return replace(
            self, folders=[name for name in self.folders if name >= min_prefix]
        )

    def within(self, values: Iterable) -> "Snapshot":
        """Return a snapshot pruned to the given values of the last partition column."""
        partition_values = set(map(str, values))
        folders = [
            name for name in self.folders if name.rpartition("=")[2] in partition_values
        ]
        return replace(self, folders=folders)


class Table:
    """A Parquet table with atomic writes.

    A write may carry a ``tag``, such as a batch ID. The write is skipped if the last tagged write
    had the same tag, which makes replaying an interrupted step idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._files = FileSystem(spark, self.path)

    def snapshot(self) -> Snapshot:
        """Load the current snapshot from the latest manifest."""
        manifest = self._files.find_last(self.path, "_version-*.json")
        return (
            Snapshot(**json.loads(self._files.read_line(manifest.path)))
            if manifest
            else Snapshot()
        )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self.snapshot().version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot (the current one by default), isolated from later writes."""
        snapshot = snapshot or self.snapshot()
        if snapshot.schema is None:
            raise MissingInput(f"no table has been written to {self.path}")
        schema = StructType.fromJson(snapshot.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(
            *(escape_glob(f"{self.path}/{name}") for name in snapshot.folders)
        )
        if self.partition_by:
            return df.select(*map(quoted, schema.names))
        return df.drop(WRITE_COLUMN)

    def replace(
        self, df: DataFrame, tag: str | None = None, check: Check = None
    ) -> "Table":
        """Overwrite the data and schema, unless ``check`` raises an error on the staged rows."""
        return self._write(df, tag, keep=None, check=check)

    def append(self, df: DataFrame, tag: str | None = None) -> "Table":
        """Append ``df`` to the table."""
        return self._write(df, tag, keep=lambda partition, new_partitions: True)

    def replace_partitions(
        self, df: DataFrame, tag: str | None = None, also: Iterable = ()
    ) -> "Table":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``also`` lists values of the first partition column to overwrite even if no row has them.
        """
        explicit_partitions = {f"{self.partition_by[0]}={value}" for value in also}

        def should_keep(partition: str, new_partitions: set[str]) -> bool:
            return (
                partition not in new_partitions
                and partition.split("/")[0] not in explicit_partitions
            )

        return self._write(df, tag, should_keep)

    def folders(self) -> list[str]:
        """List the Parquet directories in the current version, for other engines to read."""
        return [
            f"{self.path}/{folder}".rstrip("/") for folder in self.snapshot().folders
        ]

    def publish(self, view_name: str) -> "Table":
        """Expose the current version to any reader through a view in the session catalog.

        ``view_name`` may be qualified by a database. The view is updated atomically, and running
        queries keep their version. The table must consist of a single unpartitioned write.
        """
        folders = self.folders()
        if self.partition_by or len(folders) != 1:
            raise SchemaMismatch(
                f"{self.path} is not a single write and cannot be published"
            )
        view = ".".join(map(quoted, view_name.split(".")))
        source = quoted(escape_glob(self._files.qualified(folders[0])))
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS SELECT * FROM parquet.{source}")
        return self

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes, for a retention policy to expire."""
        referenced = {folder.split("/")[0] for folder in self.snapshot().folders}
        entries = self._files.find(self.path, f"{WRITE_COLUMN}=*")
        return [entry.path for entry in entries if entry.name not in referenced]

    def _write(
        self,
        df: DataFrame,
        tag: str | None,
        keep: Callable[[str, set[str]], bool] | None,
        check: Check = None,
    ) -> "Table":
        """Write and commit a new version, retaining existing partitions that satisfy ``keep``."""
        current = self.snapshot()
        if tag is not None and tag == current.tag:
            return self
        if WRITE_COLUMN in map(str.lower, df.columns):
            raise SchemaMismatch(
                f"{self.path} cannot hold a column named {WRITE_COLUMN}"
            )
        if keep and current.schema:
            self._require_same_columns(StructType.fromJson(current.schema), df.schema)

        write_dir = _partition_prefix(current.version + 1) + uuid.uuid4().hex[:12]
        df.write.parquet(
            f"{self.path}/{write_dir}", partitionBy=self.partition_by or None
        )
        new_partitions = self._partitions_in(write_dir)
        retained = [
            f
            for f in current.folders
            if keep and keep(f.partition("/")[2], new_partitions)
        ]
        staged = Snapshot(
            version=current.version + 1,
            schema=df.schema.jsonValue(),
            folders=retained
            + [f"{write_dir}/{partition}" for partition in sorted(new_partitions)],
            tag=current.tag if tag is None else tag,
        )
        if check:
            check(self.read(staged))
        temp_path = f"{self.path}/{write_dir}/_version.json"
        self._files.write_text(temp_path, json.dumps(asdict(staged)))
        if not self._files.move(
            temp_path, f"{self.path}/_version-{staged.version:010d}.json"
        ):
            raise WriteConflict(
                f"another job wrote version {staged.version} of {self.path} first"
            )
        return self

    def _partitions_in(self, write_dir: str) -> set[str]:
        depth = len(self.partition_by)
        if not depth:
            return {""}
        entries = self._files.find(
            f"{self.path}/{write_dir}", "/".join(["*=*"] * depth)
        )
        return {"/".join(entry.path.split("/")[-depth:]) for entry in entries}

    def _require_same_columns(self, existing: StructType, incoming: StructType) -> None:
        if {f.simpleString() for f in existing} != {f.simpleString() for f in incoming}:
            raise SchemaMismatch(
                f"{self.path} holds {existing.simpleString()}, not {incoming.simpleString()}"
            )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns; Spark splits large partitions and coalesces small ones."""
    return df.hint("rebalance", *partition_by)


def _partition_prefix(version: int) -> str:
    return f"{WRITE_COLUMN}={version:010d}-"
