"""End-to-end CLI tests for every job. All input data is synthetic."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import tallyweave
from tallyweave import cli
from tallyweave.plans.market.archive import QuoteArchive
from tallyweave.plans.market.assets import COIN, STOCK
from tallyweave.plans.market.raw import RawQuotes
from tallyweave.plans.survey.consolidate import SETTING_PREFIX
from tallyweave.sources.folders import SCREENER_HEADERS
from tallyweave.sources.inputs import load
from tallyweave.sources.keyed import KeyedTable
from tallyweave.sources.tables import Table
from tests.compare import assert_same, rows_of
from tests.extracts import OPENING_PATH, RESTATED_EXTRACTS, make_movement_extract
from tests.tables import write_files


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, output, monkeypatch):
    """Return a CLI runner that uses a new session per command so settings do not leak."""

    def build_isolated_session(settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    monkeypatch.setattr(cli, "build_session", build_isolated_session)
    return lambda *args: cli.main([*args, "--output", output])


def test_failure_prints_error_message_and_exits_nonzero(tmp_path, output):
    folder = write_files(
        tmp_path / "in", {**RESTATED_EXTRACTS, OPENING_PATH: "Nome;CPF\n"}
    )
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "tallyweave",
            "reconcile",
            "--input",
            folder,
            "--output",
            output,
        ],
        capture_output=True,
        text=True,
        cwd=Path(tallyweave.__file__).parents[1],
        timeout=300,
    )
    assert result.returncode == 1
    assert f"{OPENING_PATH} has the columns 'Nome;CPF'" in result.stderr
    assert "Traceback" not in result.stderr


def test_reconcile_output_is_readable_as_plain_parquet(
    spark, run, tmp_path, output, capsys
):
    folder = write_files(tmp_path / "in", RESTATED_EXTRACTS)
    assert [run("reconcile", "--input", folder) for _ in range(2)] == [0, 0]
    capsys.readouterr()
    assert cli.main(["folders", "--input", output]) == 0
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 3


def test_new_files_are_merged_incrementally_into_stored_cells(
    spark, run, tmp_path, output
):
    new_files = {
        "dados/movimentacao_04_04_2022.txt": make_movement_extract(
            "Cid;3;8.0;03/04/2022"
        )
    }
    for name, files in {"first": RESTATED_EXTRACTS, "later": new_files}.items():
        folder = write_files(tmp_path / name, files)
        assert run("ledger", "--form", "cells", "--from-files", "--input", folder) == 0
    cells = Table(spark, f"{output}/cells").read()
    assert cells.count() == 5
    assert rows_of(cells.filter("cpf = 3").select("ledger_day", "amount")) == [
        (date(2022, 4, 3), 8)
    ]


def test_stream_updates_ledger_from_new_text_files(
    spark, run, tmp_path, output, caplog
):
    folder = tmp_path / "in box"
    late_path = "dados/movimentacao_04_04_2022.txt"
    command = [
        "stream",
        "ledger",
        "--from-files",
        "--input",
        write_files(folder, RESTATED_EXTRACTS),
    ]
    assert run(*command) == 0
    write_files(
        folder,
        {late_path: "CPF;Nome;Movimentacao_dia;data\n3;Cid;8.0;03/04/2022\nBob;2;3.0"},
    )
    assert run(*command) == 1
    assert late_path in caplog.text
    write_files(
        folder, {late_path: make_movement_extract("Bob;2;3.0", "Cid;3;8.0;03/04/2022")}
    )
    assert run(*command) == 0
    gold = Table(spark, f"{output}/gold").read()
    assert rows_of(gold.select("amount")) == [(-5,), (8,), (20,), (50,), (100,)]
    quarantined = spark.read.parquet(f"{output}/lines").filter("zone = 'quarantine'")
    assert rows_of(quarantined.select("source_file", "malformed", "reason")) == [
        (late_path, "Bob;2;3.0", "malformed_line")
    ]


def test_malformed_lines_are_quarantined_and_valid_lines_load(
    spark, run, tmp_path, output
):
    path = "dados/movimentacao_04_04_2022.txt"
    files = {
        **RESTATED_EXTRACTS,
        path: make_movement_extract(
            "Ana;1;2.0;04/04/2022", "Bob;2;3.0", "Cid;3;4;04/04/2022;"
        ),
    }
    assert (
        run("ledger", "--from-files", "--input", write_files(tmp_path / "in", files))
        == 0
    )
    last_day = Table(spark, f"{output}/ledger").read().filter("day(ledger_day) = 4")
    assert rows_of(last_day.select("cpf", "amount")) == [(1, 2), (2, -5), (3, 7)]
    malformed_rows = [(path, "Bob;2;3.0"), (path, "Cid;3;4;04/04/2022;")]
    assert (
        rows_of(KeyedTable(spark, f"{output}/malformed", ["source_file"]).read())
        == malformed_rows
    )


def test_deliveries_from_folders(spark, run, tmp_path, output):
    write_files(tmp_path / "in/7", RESTATED_EXTRACTS)
    assert run("deliveries", "--from-files", "--input", str(tmp_path / "in")) == 0
    assert KeyedTable(spark, f"{output}/ledgers", ["delivery_id"]).read().count() == 9
    assert KeyedTable(spark, f"{output}/raw_zone", ["object_key"]).read().count() == 3
    assert (
        run(
            "restore-files",
            "--input",
            f"{output}/raw_zone",
            f"--key=raw/7/{OPENING_PATH}",
        )
        == 0
    )
    assert (
        Path(output, "raw/7", OPENING_PATH).read_text()
        == RESTATED_EXTRACTS[OPENING_PATH]
    )


def test_consolidate_takes_source_prefix_and_table_from_settings(
    spark, run, tmp_path, capsys
):
    assert run("consolidate") == 1
    assert f"set {SETTING_PREFIX}source" in capsys.readouterr().err

    files = {"x/1.csv": "a,b\n1,u\n", "x/2.csv": "b,a\nv,2\n", "y/3.csv": "c\n3\n"}
    source = write_files(tmp_path / "in", files)
    table_path = f"{tmp_path}/table"
    settings = {"source": source, "prefix": "x/", "table": table_path}
    options = [
        f"--conf={SETTING_PREFIX}{name}={value}" for name, value in settings.items()
    ]
    assert run("consolidate", "--from-files", "--name=answers", *options) == 0
    assert rows_of(Table(spark, table_path).read()) == [(1, "u"), (2, "v")]
    assert rows_of(spark.table("answers")) == [(1, "u"), (2, "v")]


def test_stock_listing_from_download_folder(spark, run, tmp_path, output):
    lines = [
        ",".join(SCREENER_HEADERS.values()),
        "A,Made Up,$1,1%,50,,,",
        "B,Small,$1,1%,4,,,",
    ]
    folder = write_files(tmp_path / "in", {"screener.csv": "\n".join(lines)})
    assert (
        run(
            "stock-listing", "--from-files", "--input", folder, "--mega=50", "--large=5"
        )
        == 0
    )
    listing = Table(spark, f"{output}/listing").read()
    assert rows_of(listing.select("symbol", "tier")) == [("A", "mega")]


def test_market_jobs_share_one_raw_table_per_asset_class(spark, run, dirty_dir, output):
    jobs = [
        "market",
        "stream quotes",
        "stream coins",
        "stream stocks",
        "stream requests",
    ]
    for job in [*jobs, "archive", "corrections", "dashboards", "publish --name prices"]:
        assert run(*job.split(), "--input", dirty_dir) == 0

    for asset_class in (STOCK, COIN):
        raw = RawQuotes(
            asset_class, load(spark, dirty_dir, asset_class.raw_table), output
        )
        appended = raw.appended.read()
        assert rows_of(appended.select("loaded_by").distinct()) == [
            ("market 1",),
            ("stream",),
        ]
        appended_keys = appended.select(asset_class.quote_key)
        assert (
            appended_keys.count()
            == appended_keys.subtract(raw.initial.select(asset_class.quote_key)).count()
        )
        archived = QuoteArchive(spark, f"{output}/archive").table.read()
        assert appended_keys.subtract(archived.select(asset_class.quote_key)).isEmpty()
        gold = KeyedTable(
            spark, f"{raw.folder}/gold", ["asset_class", "asset_id"]
        ).read()
        published = spark.table("prices").filter(f"asset_class = '{asset_class.name}'")
        assert_same(gold.drop(asset_class.source_column), published)

    coverage = Table(spark, f"{output}/coverage").read()
    requests = KeyedTable(spark, f"{output}/requests", ["asset_class", "asset_id"])
    assert (
        coverage.filter("missing_days = 0")
        .join(requests.read(), requests.keys)
        .isEmpty()
    )
    new_assets = coverage.filter("stored_days = 0 AND added_days > 0")
    performance = Table(spark, f"{output}/dashboards/asset_performance").read()
    matched_assets = new_assets.join(performance, ["asset_class", "asset_id"])
    assert matched_assets.count() == new_assets.count() > 0


def test_restores_archived_month(spark, run, dirty_dir, tmp_path, output):
    assert cli.main(["archive", "--input", dirty_dir, "--output", str(tmp_path)]) == 0
    assert run("restore", "stock", "2024-02", "--input", f"{tmp_path}/archive") == 0
    february_quotes = load(spark, dirty_dir, "stock_quotes").filter(
        "month(quote_date) = 2"
    )
    assert rows_of(Table(spark, output).read()) == rows_of(february_quotes)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ledger", "ledger"),
        ("ledger --form intervals", "intervals"),
        ("companies", "companies"),
        ("corrections", "stock/corrected"),
        ("stream quotes --files-per-batch 1", "stock/raw"),
        ("query opening_max", ""),
    ],
)
def test_job_writes_output_table(spark, run, dirty_dir, output, command, table):
    assert run(*command.split(), "--input", dirty_dir) == 0
    assert Table(spark, f"{output}/{table}").read().count() > 0
