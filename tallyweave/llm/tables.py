"""Load corpus tables from Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.sources.filesystem import escape_glob


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, keeping its stored types and any extra columns."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))
