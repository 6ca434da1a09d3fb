"""The raw zone: delivered files stored byte for byte by object key."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.errors import FailedCheck, MissingInput, step
from tallyweave.operators.joins import lookup_join
from tallyweave.scratch import materialize
from tallyweave.sources.filesystem import FileSystem
from tallyweave.sources.keyed import KeyedTable
from tallyweave.workers import map_batches, resolve_filesystem

KEY_PREFIX = "raw"
MAX_NAME_LENGTH = 255

_REPORT_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "outcome": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "error": pa.string(),
    }
)


class RawZone:
    """An object store backed by a Parquet table with ``object_key`` and ``content`` columns.

    Most files are only a few lines long. Packing them into a table scales to billions of files
    without a write request per file or a directory listing to look them up.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.objects = KeyedTable(spark, path, ["object_key"])

    def land(self, files: DataFrame) -> "RawZone":
        """Upsert each file under the object key ``raw/<delivery>/<path>``."""
        key = F.concat_ws(
            "/", F.lit(KEY_PREFIX), F.col("delivery_id").cast("string"), "file_path"
        )
        content = F.col("file_text").cast("binary")
        with step("land files"):
            self.objects.upsert(
                files.select(key.alias("object_key"), content.alias("content"))
            )
        return self

    def manifest(self) -> DataFrame:
        """Return the size and checksum of every object, computed from the stored content."""
        return self.objects.read().selectExpr(
            "object_key",
            "bigint(length(content)) AS n_bytes",
            "sha2(content, 256) AS sha256",
        )

    def restore(self, target_dir: str, keys: DataFrame | None = None) -> DataFrame:
        """Restore all objects, or only those in ``keys.object_key``, under ``target_dir``.

        Each object is written to a file named by its key, overwriting any existing copy. Returns a
        report with the size and checksum of each file as read back. A key is ``refused`` if it is
        not a plain relative path or is also a parent directory of another key. An unknown key
        raises ``MissingInput`` and a failed write raises ``FailedCheck``.
        """
        objects = self.objects.read()
        stored_keys = objects.select("object_key")
        if keys is not None:
            keys = keys.select("object_key").distinct()
            if missing := keys.subtract(stored_keys).orderBy("object_key").first():
                raise MissingInput(
                    f"the raw zone holds no object {missing.object_key!r}"
                )
            objects = lookup_join(objects, keys, keys.columns, "left_semi")
        target_uri = FileSystem(objects.sparkSession, target_dir).qualified(target_dir)

        def restore_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root_dir = resolve_filesystem(target_uri)
            for batch in batches:
                results = [
                    _restore_file(filesystem, root_dir, **row)
                    for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(results, _REPORT_SCHEMA)

        flagged = lookup_join(
            objects, _find_invalid_keys(stored_keys), stored_keys.columns, "left"
        )
        report = materialize(
            map_batches(flagged, restore_batches, from_arrow_schema(_REPORT_SCHEMA))
        )
        if failed := report.where("error IS NOT NULL").orderBy("object_key").first():
            raise FailedCheck(f"{failed.object_key} was not restored: {failed.error}")
        return report.drop("error")


def _find_invalid_keys(keys: DataFrame) -> DataFrame:
    split_keys = keys.withColumn("parts", F.split("object_key", "/"))
    malformed = split_keys.where(f"""exists(parts, part -> part IN ('', '.', '..')
            OR octet_length(part) > {MAX_NAME_LENGTH} OR contains(part, char(0)))""")
    parent_dirs_expr = (
        "explode(transform(parts, (_, n) -> substring_index(object_key, '/', n)))"
    )
    dir_conflicts = keys.intersect(split_keys.selectExpr(parent_dirs_expr).distinct())
    return (
        malformed.drop("parts")
        .union(dir_conflicts)
        .distinct()
        .withColumn("refused", F.lit(True))
    )


def _restore_file(
    filesystem: fs.FileSystem,
    top: str,
    object_key: str,
    content: bytes,
    refused: bool | None,
) -> dict:
    """Write to a temporary file and rename it, so a retried task never leaves a partial file."""
    if refused:
        return {"object_key": object_key, "outcome": "refused"}
    path = f"{top}/{object_key}"
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    try:
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        if is_local and not Path(parent_dir).resolve().is_relative_to(
            Path(top).resolve()
        ):
            raise OSError("a link leads out of the target folder")
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        filesystem.move(temp_path, path)
        with filesystem.open_input_stream(path, compression=None) as file:
            restored = file.read()
        if restored != content:
            raise OSError("the file differs from the landed object")
    except OSError as error:
        return {"object_key": object_key, "error": str(error)}
    checksum = hashlib.sha256(restored).hexdigest()
    return dict(
        object_key=object_key,
        outcome="restored",
        n_bytes=len(restored),
        sha256=checksum,
    )
