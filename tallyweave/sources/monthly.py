"""A history table partitioned by month, so updates rewrite only the affected partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave.functions.dates import month_number, month_numbers
from tallyweave.sources.tables import Table, rebalance_for_write

MONTH_COLUMN = "month_no"
# Each task writes one file per month. Above this limit, a shuffle costs less than the small files.
MAX_MONTHS_PER_TASK = 12


class MonthlyTable:
    """A table partitioned by the month of its date column ``day``."""

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.day = day
        self._table = Table(spark, path, partition_by=[MONTH_COLUMN])

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._table.version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._table.exists()

    def columns(self) -> StructType:
        """Return the schema of the latest write, including column metadata."""
        return StructType.fromJson(self._table.snapshot().schema)

    def read(self, months_of: Sequence[date] | None = None) -> DataFrame:
        """Read all rows, or only the monthly partitions that contain the given dates."""
        df = self._table.read()
        if months_of is not None:
            df = df.filter(F.col(MONTH_COLUMN).isin(month_numbers(months_of)))
        return df.drop(MONTH_COLUMN)

    def replace_months(
        self, df: DataFrame, days: Sequence[date], tag: str | None = None
    ) -> None:
        """Overwrite the monthly partitions in ``df`` and clear any other months in ``days``."""
        df = partition_for_monthly_write(
            df.withColumn(MONTH_COLUMN, month_number(self.day)), [MONTH_COLUMN], days
        )
        self._table.replace_partitions(df, tag, also=month_numbers(days))


def partition_for_monthly_write(
    df: DataFrame, partition_by: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Rebalance ``df`` for a monthly write if ``days`` covers enough months to justify a shuffle."""
    needs_rebalance = len(month_numbers(days)) > MAX_MONTHS_PER_TASK
    return rebalance_for_write(df, partition_by) if needs_rebalance else df
