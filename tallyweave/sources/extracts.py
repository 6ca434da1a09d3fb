"""Read semicolon-delimited bank extracts from a working directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyweave.errors import MissingInput, SchemaMismatch
from tallyweave.functions.extract_names import (
    HEADERS,
    MOVEMENT_KEYWORD,
    OPENING_FILE,
    SEPARATOR,
    extract_kind,
)
from tallyweave.functions.numbers import money
from tallyweave.functions.text import BYTE_ORDER_MARK
from tallyweave.scratch import materialize
from tallyweave.sources.filesystem import FileEntry, FileSystem, escape_glob
from tallyweave.sources.inputs import column_names, create_stream_reader

# Column types in header order. A tax ID has up to 11 digits, so it is read as bigint.
DECLARED_TYPES = ("string", "int", "double", "string")
READ_TYPES = ("string", "bigint", "double", "string")

CSV_OPTIONS = {"sep": SEPARATOR, "header": "true", "enforceSchema": "false"}


@dataclass(frozen=True)
class Extract:
    """An opening or movement extract: one file or, if large, a directory of parts with headers."""

    kind: str
    entry: FileEntry


class ExtractFolder:
    """Reader for opening and movement extracts in ``path/*/*.txt``; other files are ignored.

    ``csv_options`` are passed to Spark's CSV reader, e.g. to override the quoting or encoding.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        csv_options: Mapping[str, str] | None = None,
    ):
        self.spark, self.path = spark, path
        self._options = {**CSV_OPTIONS, **(csv_options or {})}
        self._files = FileSystem(spark, path)

    def discover(self, complete: bool = True) -> list[Extract]:
        """List the extracts, sorted by path.

        If ``complete`` is set, the directory must contain at least two files, including the
        opening file. Incremental loads into an existing ledger do not have this requirement.
        """
        entries = [e for e in self._files.find(self.path, "*/*.txt") if not e.is_hidden]
        if complete and len(entries) < 2:
            raise MissingInput(
                f"{self.path} needs at least two */*.txt files, not {len(entries)}"
            )
        paths = pa.table(
            {"path": pa.array([entry.path for entry in entries], pa.string())}
        )
        kind_col = extract_kind(F.substring_index("path", "/", -2))
        kinds = dict(
            self.spark.createDataFrame(paths).select("path", kind_col).collect()
        )
        if complete and "opening" not in kinds.values():
            raise MissingInput(f"{self.path} holds no */{OPENING_FILE}")
        extracts = [
            Extract(kinds[e.path], e) for e in entries if kinds[e.path] in HEADERS
        ]
        if not extracts:
            raise MissingInput(f"{self.path} holds no opening or movement extract")
        return extracts

    def scan(self, strict_types: bool = False, complete: bool = True) -> DataFrame:
        """Validate the header of each extract, failing on the first mismatch, and read all rows.

        Returns bank lines. The raw text of any line that does not match the schema is kept in
        ``malformed``; see ``require_well_formed``. With ``strict_types``, each file's inferred
        types must also match the declared types, which rejects files with integer-only amounts,
        ISO dates or tax IDs that exceed 32 bits.
        """
        extracts = self.discover(complete)
        for extract in extracts:
            self._check_header(extract)
            if strict_types:
                self._check_inferred_types(extract)
        kinds = sorted({extract.kind for extract in extracts})
        return reduce(DataFrame.union, (self._lines(kind, extracts) for kind in kinds))

    def opening_balances(self) -> DataFrame:
        """Read the last opening file by path as ``opening_balances`` rows, plus ``malformed``."""
        entry = self._files.find_last(self.path, f"*/{OPENING_FILE}")
        if entry is None:
            raise MissingInput(f"{self.path} holds no */{OPENING_FILE}")
        self._check_header(Extract("opening", entry))
        df = self._csv(
            self.spark.read.schema(_build_schema("opening")), escape_glob(entry.path)
        )
        balances = df.toDF(*column_names("opening_balances"), "malformed")
        return materialize(nullify_malformed_values(balances))

    def arriving_movements(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the movement files as ``movements`` rows, plus ``malformed`` as in ``scan``.

        A header mismatch fails the stream with an error that names the file. Once the file has
        been corrected, the next run ingests it.
        """
        reader = create_stream_reader(
            self.spark, _build_schema("movement"), files_per_batch
        )
        df = self._csv(reader, f"{escape_glob(self.path)}/*/*{MOVEMENT_KEYWORD}*.txt")
        movements = df.select(self._source_file(), "*").toDF(
            *column_names("movements"), "malformed"
        )
        return nullify_malformed_values(movements)

    def _csv(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        return reader.options(**self._options).csv(
            paths, columnNameOfCorruptRecord="malformed"
        )

    def _check_header(self, extract: Extract) -> None:
        """Validate the header of the file or one part file; Spark validates the rest on read."""
        entry = extract.entry
        part = entry if entry.is_file else self._files.find_last(entry.path, "[!_.]*")
        header = (
            self._files.read_line(part.path).removeprefix(BYTE_ORDER_MARK)
            if part
            else ""
        )
        expected = HEADERS[extract.kind]
        if [name.strip('"') for name in header.split(SEPARATOR)] != expected.split(
            SEPARATOR
        ):
            raise SchemaMismatch(
                f"{entry.path} has the columns {header!r}, not {expected!r}"
            )

    def _check_inferred_types(self, extract: Extract) -> None:
        path = extract.entry.path
        df = self.spark.read.options(**self._options).csv(
            escape_glob(path), inferSchema=True
        )
        inferred_types = tuple(data_type for _, data_type in df.dtypes)
        if inferred_types != DECLARED_TYPES:
            raise SchemaMismatch(
                f"{path} has the types {inferred_types}, not {DECLARED_TYPES}"
            )

    def _lines(self, kind: str, extracts: list[Extract]) -> DataFrame:
        paths = [
            escape_glob(extract.entry.path)
            for extract in extracts
            if extract.kind == kind
        ]
        df = self._csv(self.spark.read.schema(_build_schema(kind)), paths)
        name, cpf, amount, reference_date, malformed = map(F.col, df.columns)
        return df.select(
            F.lit(kind).alias("kind"),
            self._source_file(),
            name.alias("nome"),
            cpf.alias("cpf"),
            money(amount).alias("amount"),
            reference_date.alias("data_ref"),
            malformed,
        )

    def _source_file(self) -> Column:
        relative_path = self._files.scanned_path_below(self.path)
        return F.substring_index(relative_path, "/", 2).alias("source_file")


def require_well_formed(df: DataFrame) -> DataFrame:
    """Return the scanned rows, or raise an error naming the source file if any is ``malformed``.

    The text is parsed once and materialized as Parquet, so later scans read only what they need.
    """
    parsed_df = materialize(df)
    malformed_df = parsed_df.filter(F.col("malformed").isNotNull())
    if row := malformed_df.orderBy("source_file", "malformed").first():
        raise SchemaMismatch(
            f"{row.source_file}: {row.malformed!r} does not fit the schema"
        )
    return parsed_df.drop("malformed")


def nullify_malformed_values(df: DataFrame) -> DataFrame:
    """Null out the tax ID and date of ``malformed`` rows so partially parsed rows never count."""
    is_valid = F.isnull("malformed")
    return df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in ("cpf", "data_ref")}
    )


def _build_schema(kind: str) -> str:
    columns = map(" ".join, zip(HEADERS[kind].split(SEPARATOR), READ_TYPES))
    return ", ".join([*columns, "malformed string"])
