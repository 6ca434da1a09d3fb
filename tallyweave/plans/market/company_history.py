"""A slowly changing dimension (SCD Type 2) tracking each company's name, country and sector."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import get_latest_per_key, number_rows
from tallyweave.plans.market.stock_listings import get_download_times, with_symbol
from tallyweave.sources.tables import Table

TRACKED_COLUMNS = ["company", "country", "sector"]
# Partition value for open versions. Closed versions are partitioned by the merge that closed them.
_OPEN = 0


class CompanyHistory:
    """An SCD Type 2 table with one row per symbol and run of consecutive unchanged downloads.

    Merges are incremental: they rewrite only open versions and do not need earlier downloads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by=["ended_in"])

    def read(self) -> DataFrame:
        """Return all versions; ``valid_to`` is exclusive, ``ended_by`` is ``changed`` or ``absent``."""
        return self._table.read().drop("ended_in")

    def merge(self, listings: DataFrame) -> "CompanyHistory":
        """Merge downloads newer than the watermark (the last merged download) and skip the rest."""
        snapshot = self._table.snapshot()
        downloads = get_download_times(listings)
        sort_key = F.struct(F.unix_micros("modified_at").alias("micros"), "file_name")
        if snapshot.tag:
            micros, file_name = json.loads(snapshot.tag)
            downloads = downloads.filter(
                sort_key > F.struct(F.lit(micros).cast("long"), F.lit(file_name))
            )
        downloads = number_rows(downloads, ["modified_at", "file_name"], "place")
        new_watermark = downloads.agg(F.max(sort_key)).first()[0]
        if snapshot.version and not new_watermark:
            return self

        lines = with_symbol(listings).select(
            "symbol", "file_name", "line_id", *TRACKED_COLUMNS
        )
        sequenced_lines = lookup_join(lines, downloads, ["file_name"]).drop("file_name")
        states = get_latest_per_key(
            sequenced_lines, ["symbol", "place"], by=["line_id"]
        ).selectExpr("symbol", *TRACKED_COLUMNS, "place", "modified_at AS valid_from")
        if snapshot.version:
            open_versions = self._table.read(snapshot.within([_OPEN])).withColumn(
                "place", F.lit(0)
            )
            states = states.union(open_versions.select(*states.columns))
            states = lookup_join(states, self._ended_versions(), ["symbol"], "left")
        else:
            states = states.withColumn("n_ended", F.lit(0))

        next_downloads = downloads.selectExpr(
            "place - 1 AS place", "modified_at AS valid_to"
        )
        versions = _merge_consecutive_states(
            lookup_join(states, next_downloads, ["place"], "left")
        )
        ended_in = F.when(F.isnull("valid_to"), _OPEN).otherwise(snapshot.version + 1)
        tag = new_watermark and json.dumps(new_watermark)
        self._table.replace_partitions(
            versions.withColumn("ended_in", ended_in), tag, [_OPEN]
        )
        return self

    def _ended_versions(self) -> DataFrame:
        closed_versions = self._table.read().filter(F.col("ended_in") != _OPEN)
        return closed_versions.groupBy("symbol").agg(
            F.max("version_no").alias("n_ended")
        )


def _merge_consecutive_states(states: DataFrame) -> DataFrame:
    """Collapse a symbol's identical states in consecutive downloads into one version.

    Expects at most one row per symbol and download.
    """
    download_no = F.col("place")
    state = F.struct(*TRACKED_COLUMNS)
    window = Window.partitionBy("symbol").orderBy(download_no)
    is_same_version = (F.lag(download_no).over(window) == download_no - 1) & (
        F.lag(state).over(window) == state
    )
    flagged = states.withColumns(
        {
            "starts": F.when(is_same_version, 0).otherwise(1),
            "stays": F.lead(download_no).over(window).eqNullSafe(download_no + 1),
        }
    )
    version_no = F.coalesce("n_ended", F.lit(0)) + F.sum("starts").over(window)
    versioned = flagged.withColumn("version_no", version_no.cast("int"))
    ended_by = F.when(F.isnotnull("valid_to"), F.expr("if(stays, 'changed', 'absent')"))
    return versioned.groupBy("symbol", "version_no", *TRACKED_COLUMNS).agg(
        F.min_by("valid_from", download_no).alias("valid_from"),
        F.max_by("valid_to", download_no).alias("valid_to"),
        F.max_by(ended_by, download_no).alias("ended_by"),
    )
