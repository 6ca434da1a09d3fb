"""JDBC sink for writing job output to a relational database table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyweave.errors import WriteConflict
from tallyweave.scratch import materialize

# Limit parallelism: a database supports far fewer connections than a cluster has tasks.
DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "10000"}
PARTITION_OPTIONS = ("partitioncolumn", "lowerbound", "upperbound")
MAX_LOAD_ATTEMPTS = 3


class JdbcTable:
    """A database table that supports ``replace`` and ``read`` like a Parquet ``Table``.

    ``options`` are passed to Spark's JDBC source: ``url``, ``user``, ``password`` and so on. This
    object holds no connection. Spark opens one per task and closes it when the task ends, whether
    or not it succeeded.
    """

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        self.spark, self.name = spark, name
        self._options = {
            **DEFAULT_OPTIONS,
            **options,
            "dbtable": name,
            "truncate": "false",
        }

    def replace(self, df: DataFrame) -> "JdbcTable":
        """Drop the table if it exists and recreate it with the schema and rows of ``df``.

        The input is materialized first, so an upstream failure leaves the existing table intact.
        Losing an executor just after a task commits inserts duplicate rows, so the load is retried
        if the row count does not match.
        """
        df = materialize(df)
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            df.write.format("jdbc").options(**self._options).mode("overwrite").save()
            if self.count() == expected_count:
                return self
        raise WriteConflict(
            f"{self.name} does not hold the {expected_count} rows written to it"
        )

    def read(self) -> DataFrame:
        """Read all rows, in parallel if the options set ``partitionColumn`` and its bounds."""
        return self.spark.read.format("jdbc").options(**self._options).load()

    def count(self) -> int:
        """Return the row count, pushing the aggregation down to the database."""
        options = {
            k: v for k, v in self._options.items() if k.lower() not in PARTITION_OPTIONS
        }
        options["dbtable"] = f"(SELECT count(*) AS n FROM {self.name}) counted"
        return int(self.spark.read.format("jdbc").options(**options).load().first()[0])
