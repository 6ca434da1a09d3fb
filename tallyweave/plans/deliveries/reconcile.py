"""Reconcile deliveries from unvalidated file text into a dense ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.columns import decimals_as_doubles
from tallyweave.operators.fill import forward_fill, expand_to_calendar
from tallyweave.operators.joins import find_hot_keys, lookup_join, salted_join
from tallyweave.operators.merge import aggregate_file_versions, merge_latest_versions
from tallyweave.operators.ranking import get_latest_per_key
from tallyweave.plans.deliveries.files import (
    FILE_KEY,
    HAS_SCHEMA,
    LOGICAL_FILE_KEY,
    classify_files,
)
from tallyweave.plans.deliveries.scan import get_rejected_lines, scan_lines
from tallyweave.scratch import materialize
from tallyweave.session import run_concurrently
from tallyweave.sources.keyed import KeyedTable

DELIVERY_KEY = ["delivery_id"]
CLIENT_KEY = [*DELIVERY_KEY, "nome", "cpf"]


def select_active_files(file_metadata: DataFrame) -> DataFrame:
    """Keep one classified file per logical file key and add its delivery's ``skip_reason``, if any."""

    def any_file_matches(condition: str) -> Column:
        return F.bool_or(F.expr(condition)).over(Window.partitionBy(*DELIVERY_KEY))

    skip_reason = (
        F.when(~any_file_matches("kind = 'opening'"), "no_opening")
        .when(~any_file_matches("kind = 'movement'"), "no_movement")
        .when(any_file_matches("NOT has_header"), "bad_header")
    )
    return get_latest_per_key(
        file_metadata, LOGICAL_FILE_KEY, by=["file_path"]
    ).withColumn("skip_reason", skip_reason)


def build_delivery_ledgers(valid_lines: DataFrame) -> DataFrame:
    """Return each client's balance on every date that appears in the client's delivery.

    Rows are partitioned by client, so a very large delivery does not cause skew. Only the
    calendar, an array of dates, is aggregated per delivery.
    """
    ledger_key = [*CLIENT_KEY, "ledger_day"]
    versions = decimals_as_doubles(
        aggregate_file_versions(valid_lines, ledger_key)
    ).repartition(*CLIENT_KEY)
    filled = forward_fill(
        merge_latest_versions(versions, ledger_key), CLIENT_KEY, "ledger_day", "amount"
    )
    calendars = valid_lines.groupBy(*DELIVERY_KEY).agg(
        F.sort_array(F.collect_set("ledger_day")).alias("calendar")
    )
    filled = salted_join(
        filled, calendars, DELIVERY_KEY, hot=find_hot_keys(valid_lines, DELIVERY_KEY)
    )
    return expand_to_calendar(
        filled, CLIENT_KEY, "ledger_day", "amount", F.col("calendar")
    ).drop("carried")


def reconcile_all(files: DataFrame, output_dir: str) -> DataFrame:
    """Reconcile the deliveries in ``files`` and return the stored ledgers of all deliveries.

    Writes ``ledgers``, ``skipped`` (deliveries with their skip reasons) and ``quarantine``
    (rejected lines) under ``output_dir``. All three are upserted by delivery: a run replaces the
    existing rows of its own deliveries and leaves other deliveries unchanged.

    File text is parsed in the task that reads it and is never shuffled. Lines from the few
    superseded or skipped files are filtered out afterwards.
    """
    spark = files.sparkSession
    classified_files = classify_files(files)
    file_metadata, lines = run_concurrently(
        spark,
        lambda: materialize(
            classified_files.select(*LOGICAL_FILE_KEY, "file_path", "has_header")
        ),
        lambda: materialize(scan_lines(classified_files)),
    )
    active_files = materialize(select_active_files(file_metadata))
    excluded_files = file_metadata.filter(HAS_SCHEMA).join(
        active_files.filter("skip_reason IS NULL"), FILE_KEY, "left_anti"
    )
    lines = lookup_join(lines, excluded_files.select(FILE_KEY), FILE_KEY, "left_anti")
    deliveries = active_files.select(*DELIVERY_KEY, "skip_reason").distinct()

    def upsert_table(name: str, df: DataFrame) -> KeyedTable:
        return KeyedTable(spark, f"{output_dir}/{name}", DELIVERY_KEY).upsert(
            df, also=deliveries
        )

    ledgers, _, _ = run_concurrently(
        spark,
        lambda: upsert_table(
            "ledgers", build_delivery_ledgers(lines.filter("reject IS NULL"))
        ),
        lambda: upsert_table("skipped", deliveries.filter("skip_reason IS NOT NULL")),
        lambda: upsert_table("quarantine", get_rejected_lines(lines)),
    )
    return ledgers.read()
