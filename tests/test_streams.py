"""Tests for streaming jobs with incremental file input and restarts. All data is synthetic."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyweave.cli import STREAMS
from tallyweave.operators.gaps import with_missing_days
from tallyweave.plans.deliveries.files import classify_files
from tallyweave.plans.market.responses import bad_responses, extract_daily_values
from tallyweave.plans.market.scrapes import unusable_lines
from tallyweave.sources.inputs import load, load_all, load_stream
from tallyweave.specification import load_specification, prepend_ctes
from tallyweave.streaming import history_requests, queries
from tests.compare import assert_same, rows_of, run_sql
from tests.dirty import generate_dirty_tables
from tests.stops import stop_at
from tests.tables import append_input_file, timestamp_at_hour, write_tables


@dataclass
class StreamingJobHarness:
    """Delivers a job's streaming input in three batches and restarts the job for each run."""

    spark: SparkSession
    name: str
    folder: Path
    tables: dict[str, list[tuple]]

    def __post_init__(self) -> None:
        self.job, self.streamed, self.at_rest = STREAMS[self.name]
        static_tables = {name: self.tables.get(name, []) for name in self.at_rest}
        self.input = write_tables(self.folder / "input", static_tables)

    def arrive(self, batch_index: int) -> None:
        for name in self.streamed:
            self.add(name, *self.tables[name][batch_index::3])

    def add(self, name: str, *rows: tuple) -> None:
        append_input_file(Path(self.input), name, rows)

    def run(self):
        streaming_dfs = [
            load_stream(self.spark, self.input, name) for name in self.streamed
        ]
        static_dfs = load_all(self.spark, self.input, *self.at_rest)
        return self.job(*streaming_dfs, *static_dfs, str(self.folder / "output")).run()

    def run_with_stops(self, table: str):
        """Interrupt once before and once after a commit to ``table``; check a rerun is a no-op."""
        self.arrive(0)
        self.run()
        for batch_index, after_commit in ((1, False), (2, True)):
            self.arrive(batch_index)
            with stop_at(table, after_commit):
                self.run()
            job = self.run()
        files_before = self.data_files()
        self.run()
        assert self.data_files() == files_before
        return job

    def data_files(self) -> set[Path]:
        return set((self.folder / "output").rglob("*.parquet"))

    def whole(self, name: str) -> DataFrame:
        return load(self.spark, self.input, name)

    def expected(self, query: Callable):
        return run_sql(load_specification(query), self.input)


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda name, **tables: StreamingJobHarness(
        spark, name, tmp_path, tables or generate_dirty_tables(seed=2)
    )


def make_movement_row(
    folder: str, file_day: int, day: int, amount: float, cpf: int | None = 1
) -> tuple:
    return (
        f"{folder}/movimentacao_0{file_day}_01_2024.txt",
        "Ana",
        cpf,
        amount,
        f"0{day}/01/2024",
    )


def test_movement_lines_are_loaded_or_quarantined_exactly_once(feed_of):
    harness = feed_of("movements")
    for batch_index in range(3):
        harness.arrive(batch_index)
        harness.run()
    # Delete the last checkpoint commit so Spark replays that micro-batch, as after a crash.
    for commit_file in (harness.folder / "output/progress/lines/commits").glob("*2*"):
        commit_file.unlink()
    files_before = harness.data_files()
    job = harness.run()

    assert harness.data_files() == files_before
    assert_same(job.totals(), harness.expected(queries.stream_movement_ingest))
    assert (
        job.raw().count() + job.quarantine().count()
        == harness.whole("movements").count()
    )
    reasons = {reason for (reason,) in rows_of(job.quarantine().select("reason"))}
    assert reasons == {"undated_file", "no_cpf", "no_date", "bad_date"}


def test_file_with_old_modification_time_is_ingested(feed_of):
    harness = feed_of("movements")
    harness.run()
    harness.add("movements", make_movement_row("dados", 1, 1, 1.0))
    os.utime(
        max(Path(harness.input, "movements.parquet").iterdir()),
        (0, timestamp_at_hour(0).timestamp()),
    )
    assert harness.run().raw().count() == 1


def test_late_file_does_not_override_newer_data_and_resent_file_replaces_original(
    feed_of,
):
    harness = feed_of("ledger", opening_balances=[("Ana", 1, 100.0, "01/01/2024")])

    def ingest_and_get_amounts(*rows: tuple) -> dict[int, float]:
        harness.add("movements", *rows)
        return {
            row.valid_from.day: row.amount for row in harness.run().read().collect()
        }

    assert ingest_and_get_amounts(
        make_movement_row("dados", 3, 1, 3.0), make_movement_row("dados", 3, 3, 3.0)
    ) == {1: 3, 3: 3}
    assert ingest_and_get_amounts(
        make_movement_row("dados", 2, 1, 2.0), make_movement_row("dados", 3, 3, 3.0)
    ) == {1: 3, 3: 6}
    assert ingest_and_get_amounts(
        make_movement_row("reenvio", 3, 4, 4.0, cpf=None)
    ) == {1: 2}


def test_delivery_states_do_not_double_count_files(feed_of):
    harness = feed_of("intake")
    job = harness.run_with_stops("/state")
    assert_same(job.read(), harness.expected(queries.stream_extract_intake))
    rejected_df = classify_files(harness.whole("extract_files")).filter(
        "NOT has_header"
    )
    assert_same(job.quarantine.read(), rejected_df.drop("file_date", "has_header"))


def test_each_missing_quote_is_appended_once(feed_of):
    harness = feed_of("quotes")
    job = harness.run_with_stops("/raw")
    statement = """SELECT symbol, quote_date, line_id, close_price, volume
        FROM usable_scrape ANTI JOIN stock_quotes USING (symbol, quote_date)"""
    candidates = run_sql(prepend_ctes(statement, ["market"]), harness.input)
    incremental_df = job.raw.appended.read().select(candidates.column_names)
    for appended in map(
        rows_of,
        (incremental_df, queries.stream_quote_append(harness.spark, harness.input)),
    ):
        assert set(appended) <= set(rows_of(candidates))
        assert [row[:2] for row in appended] == sorted(
            {row[:2] for row in rows_of(candidates)}
        )
    assert_same(job.quarantine.read(), unusable_lines(harness.whole("stock_scrapes")))


def test_each_listed_asset_gets_one_request(feed_of):
    harness = feed_of("requests")
    job = harness.run_with_stops("/requests")
    assert_same(job.requests.read(), harness.expected(queries.stream_history_requests))
    assert_same(job.stock_listings.read(), harness.whole("stock_listings"))


def test_request_is_deleted_once_history_is_backfilled(feed_of):
    day = date(2024, 1, 1)
    harness = feed_of("requests", market_days=[(day, False)])
    harness.add(
        "coin_listings", (1, timestamp_at_hour(0), "a", None, None, 1.0, 1.0, 1.0)
    )
    assert rows_of(harness.run().requests.read()) == [
        ("coin", "a", 1, day, day, timestamp_at_hour(0))
    ]
    harness.add("coin_quotes", (1, "a", day, None, None, None, timestamp_at_hour(1)))
    harness.add(
        "coin_listings", (2, timestamp_at_hour(2), "a", None, None, 1.0, 1.0, 1.0)
    )
    assert rows_of(harness.run().requests.read()) == []


def test_monthly_coin_prices_stay_consistent_with_raw_layer(feed_of):
    harness = feed_of("coins")
    job = harness.run_with_stops("/monthly")
    charts_df = harness.whole("coin_charts")
    assert_same(job.gold.read(), harness.expected(queries.stream_coin_gold))
    assert_same(job.quarantine(), bad_responses(charts_df))
    assert_same(job.fetched().drop("month_no"), extract_daily_values(charts_df))
    key_columns = ["coin_id", "quote_date"]
    new_keys_df = (
        extract_daily_values(charts_df)
        .select(key_columns)
        .subtract(harness.whole("coin_quotes").select(key_columns))
    )
    assert_same(job.raw.appended.read().select(key_columns), new_keys_df)


def test_listings_propagate_through_archive_and_raw_to_daily_prices(feed_of):
    harness = feed_of("stocks")
    for batch_index, table in enumerate(["/archive", "/raw", "/gold"]):
        harness.arrive(batch_index)
        with stop_at(table):
            harness.run()
        job = harness.run()
    prices_df = (
        job.prices.table.read()
        .drop("asset_class")
        .withColumnRenamed("asset_id", "symbol")
    )
    assert_same(prices_df, harness.expected(queries.stream_stock_gold))
    tables = job.raw.archive, job.raw.appended
    archived, appended = (rows_of(table.read().select("line_id")) for table in tables)
    assert archived == appended == sorted(set(appended)) != []


def test_backdated_row_rewrites_only_its_day_partition(feed_of):
    harness = feed_of("ledger", opening_balances=[])
    harness.add(
        "movements", *(make_movement_row("dados", 3, day, 1.0) for day in (1, 2, 3))
    )
    partitions_before = set(harness.run().gold.folders())
    harness.add("movements", make_movement_row("dados", 4, 2, 5.0))
    rewritten_partitions = partitions_before - set(harness.run().gold.folders())
    assert [Path(folder).name for folder in rewritten_partitions] == [
        "ledger_day=2024-01-02"
    ]


def test_history_is_aggregated_only_for_listed_asset(feed_of, monkeypatch):
    day, aggregated_rows = date(2024, 1, 1), []
    quotes = [
        (n, coin, day, 1.0, None, None, timestamp_at_hour(0))
        for n, coin in enumerate("abc")
    ]
    harness = feed_of("requests", market_days=[(day, False)], coin_quotes=quotes)

    def spy_with_missing_days(
        requested_df: DataFrame, stored_df: DataFrame, *args
    ) -> DataFrame:
        aggregated_rows.extend(rows_of(stored_df))
        return with_missing_days(requested_df, stored_df, *args)

    monkeypatch.setattr(history_requests, "with_missing_days", spy_with_missing_days)
    harness.add(
        "coin_listings", (1, timestamp_at_hour(0), "b", None, None, 1.0, 1.0, 1.0)
    )
    harness.run()
    assert aggregated_rows == [("coin", "b", day)]


def test_response_reads_only_affected_month_partitions_and_uses_latest_fetch(feed_of):
    harness = feed_of("coins", coin_quotes=[])

    def ingest_and_get_prices(response_id: int, *points: tuple) -> list[tuple]:
        body = json.dumps(
            {
                "prices": [
                    [timestamp_at_hour(24 * day).timestamp() * 1000, price]
                    for day, price in points
                ]
            }
        )
        harness.add(
            "coin_charts", (response_id, "a", timestamp_at_hour(response_id), 200, body)
        )
        return rows_of(
            harness.run().gold.read().selectExpr("month(month_start)", "last_price")
        )

    assert ingest_and_get_prices(1, (0, 1.0), (40, 2.0)) == [(1, 1.0), (2, 2.0)]
    (january_file,) = harness.folder.glob(
        "output/coin/responses/*/month_no=202401/*.parquet"
    )
    january_file.write_text("unreadable")
    assert ingest_and_get_prices(2, (40, 3.0)) == [(1, 1.0), (2, 3.0)]
