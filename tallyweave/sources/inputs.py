"""Declared schemas and batch and streaming readers for the raw input tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyweave.errors import MissingInput
from tallyweave.sources.filesystem import escape_glob

SCHEMAS = {
    "opening_balances": "nome string, cpf bigint, saldo_inicial_cc double, data_ref string",
    "movements": (
        "source_file string, nome string, cpf bigint, movimentacao_dia double, data_ref string"
    ),
    "extract_files": (
        "delivery_id bigint, file_path string, modified_at timestamp, file_text string"
    ),
    "survey_records": "object_key string, record_no bigint, record_text string",
    "stock_listings": (
        "line_id bigint, file_name string, modified_at timestamp, symbol string, company string, "
        "last_sale string, pct_change string, market_cap string, country string, "
        "ipo_year string, sector string"
    ),
    "stock_quotes": (
        "row_id bigint, symbol string, quote_date date, open_price decimal(18,4), "
        "high_price decimal(18,4), low_price decimal(18,4), close_price decimal(18,4), "
        "volume bigint, loaded_at timestamp"
    ),
    "stock_scrapes": (
        "line_id bigint, symbol string, date_text string, open_text string, high_text string, "
        "low_text string, close_text string, volume_text string, fetched_at timestamp"
    ),
    "coin_listings": (
        "entry_id bigint, polled_at timestamp, coin_id string, ticker string, coin_name string, "
        "current_price double, market_cap double, total_volume double"
    ),
    "coin_quotes": (
        "row_id bigint, coin_id string, quote_date date, price double, market_cap double, "
        "total_volume double, loaded_at timestamp"
    ),
    "coin_charts": (
        "response_id bigint, coin_id string, fetched_at timestamp, http_status int, body string"
    ),
    "market_days": "cal_date date, is_trading boolean",
}


def column_names(table_name: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(", ")]


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema."""
    path = f"{data_dir}/{table_name}.parquet"
    try:
        return spark.read.schema(SCHEMAS[table_name]).parquet(escape_glob(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInput(f"the input table {path} does not exist") from error
        raise


def load_all(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read multiple input tables from ``data_dir``."""
    return [load(spark, data_dir, table_name) for table_name in table_names]


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    reader = create_stream_reader(spark, SCHEMAS[table_name], files_per_batch)
    # A streaming source needs a directory or a glob; the braces make a single file work as well.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{table_name}.parquet}}")


def create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader, overriding ``maxFileAge`` so old files are never skipped."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
