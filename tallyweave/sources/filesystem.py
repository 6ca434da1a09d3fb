"""File listing and marker file utilities for any file system that Spark can read."""

import re
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.text import path_from_uri


@dataclass(frozen=True)
class FileEntry:
    """File or directory metadata; ``modified`` is in milliseconds since the epoch."""

    path: str
    is_file: bool
    modified: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's file sources ignore this entry because of its name."""
        return self.name.startswith((".", "_"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = spark._jvm
        self._path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._store = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as listings and Spark report it."""
        return self._store.makeQualified(self._path(path)).toString()

    def scanned_path_below(self, directory: str) -> Column:
        """Return each row's source file path relative to the scanned ``directory``."""
        path = path_from_uri(F.col("_metadata.file_path"))
        return F.substr(path, F.lit(len(self.qualified(directory).rstrip("/")) + 2))

    def describe(self, path: str) -> FileEntry:
        """Return the metadata of a file or directory."""
        return self._entry(self._store.getFileStatus(self._path(path)))

    def find(self, directory: str, pattern: str) -> list[FileEntry]:
        """List the entries under ``directory`` that match a glob pattern, sorted by path."""
        return [self._entry(status) for status in self._matches(directory, pattern)]

    def find_last(self, directory: str, pattern: str) -> FileEntry | None:
        """Return the last entry that ``find`` would list, without fetching the others."""
        matches = self._matches(directory, pattern)
        return self._entry(matches[len(matches) - 1]) if matches else None

    def read_line(self, path: str) -> str:
        """Return the first line of a UTF-8 file, without the line terminator."""
        io = self._java.java.io
        stream = io.InputStreamReader(self._store.open(self._path(path)), "UTF-8")
        with closing(io.BufferedReader(stream)) as reader:
            return reader.readLine() or ""

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small binary file, failing if it already exists."""
        with closing(self._store.create(self._path(path), False)) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target`` without overwriting; return True on success."""
        destination = self._path(target)
        if self._store.exists(destination):
            return False
        self._store.mkdirs(destination.getParent())
        return self._store.rename(self._path(source), destination)

    def make_temporary(self, directory: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        path = self._path(directory)
        if self._store.exists(path):
            raise FileExistsError(directory)
        self._store.mkdirs(path)
        self._store.deleteOnExit(path)

    def _matches(self, directory: str, pattern: str):
        return (
            self._store.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )

    @staticmethod
    def _entry(status) -> FileEntry:
        return FileEntry(
            status.getPath().toString(), status.isFile(), status.getModificationTime()
        )
