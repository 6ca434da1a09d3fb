"""Tests for branch delivery jobs. Account holders, tax IDs and malformed lines are synthetic."""

import hashlib
from datetime import date

import pytest

from tallyweave.errors import FailedCheck, MissingInput, StepFailed
from tallyweave.plans.deliveries.landing import RawZone
from tallyweave.plans.deliveries.reconcile import DELIVERY_KEY, reconcile_all
from tallyweave.plans.deliveries.scan import load_lines
from tallyweave.sources.keyed import KeyedTable
from tallyweave.sources.tables import Table
from tests.compare import rows_of
from tests.extracts import OPENING_PATH, make_movement_extract, make_opening_extract
from tests.stops import stop_at
from tests.tables import create_df, timestamp_at_hour

MOVEMENT_PATH = "dados/movimentacao_02_01_2024.txt"
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
VALID_FILES = {
    OPENING_PATH: make_opening_extract("Ana;1;10;01/01/2024"),
    MOVEMENT_PATH: make_movement_extract("Ana;001;;02/01/2024"),
}
FILES_WITH_MALFORMED_LINE = {
    **VALID_FILES,
    MOVEMENT_PATH: make_movement_extract("", "Ana;1;1,5;02/01/2024"),
}


@pytest.fixture
def files(table):
    return lambda deliveries: table(
        "extract_files",
        [
            (n, path, timestamp_at_hour(0), text)
            for n in deliveries
            for path, text in deliveries[n].items()
        ],
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name: rows_of(
        KeyedTable(spark, f"{tmp_path}/{table_name}", DELIVERY_KEY).read()
    )


def test_invalid_deliveries_are_reported_without_blocking_others(
    files, stored, tmp_path
):
    deliveries = {
        1: FILES_WITH_MALFORMED_LINE,
        2: {MOVEMENT_PATH: VALID_FILES[MOVEMENT_PATH]},
        3: {OPENING_PATH: VALID_FILES[OPENING_PATH]},
        4: {**VALID_FILES, MOVEMENT_PATH: ""},
        5: {"readme.md": "nothing yet"},
    }
    assert rows_of(reconcile_all(files(deliveries), str(tmp_path))) == [
        (1, "Ana", 1, FIRST, 10)
    ]
    assert dict(stored("skipped")) == {
        2: "no_opening",
        3: "no_movement",
        4: "bad_header",
        5: "no_opening",
    }
    assert stored("quarantine") == [
        (1, MOVEMENT_PATH, 3, "movement", "amount", "Ana;1;1,5;02/01/2024")
    ]


def test_rerun_overwrites_only_reprocessed_deliveries(files, stored, tmp_path):
    invalid_files = {**VALID_FILES, OPENING_PATH: ""}
    reconcile_all(
        files(
            {
                1: VALID_FILES,
                2: VALID_FILES,
                3: FILES_WITH_MALFORMED_LINE,
                4: invalid_files,
            }
        ),
        str(tmp_path),
    )
    ledgers = reconcile_all(
        files({2: invalid_files, 3: VALID_FILES, 4: VALID_FILES}), str(tmp_path)
    )
    assert rows_of(ledgers) == [
        (n, "Ana", 1, day, 10) for n in (1, 3, 4) for day in (FIRST, SECOND)
    ]
    assert stored("skipped") == [(2, "bad_header")]
    assert stored("quarantine") == []


def test_lines_are_parsed_or_quarantined_with_raw_text(spark, files, tmp_path):
    assert load_lines(files({1: FILES_WITH_MALFORMED_LINE}), str(tmp_path)).count() == 2
    lines, quarantine = (
        Table(spark, f"{tmp_path}/{name}").read() for name in ("lines", "quarantine")
    )
    assert rows_of(lines) == [(1, OPENING_PATH, 2, "opening", "Ana", 1, 10, FIRST)]
    assert quarantine.first().rejected_text == "Ana;1;1,5;02/01/2024"


def test_landing_existing_key_overwrites_content(spark, files, tmp_path):
    zone = RawZone(spark, str(tmp_path)).land(files({1: {"a": "old", "b/c": ""}}))
    zone.land(files({1: {"a": "é \r\n"}}))
    contents = {"raw/1/a": "é \r\n".encode(), "raw/1/b/c": b""}
    assert dict(rows_of(zone.objects.read())) == contents
    assert rows_of(zone.manifest()) == [
        (key, len(data), hashlib.sha256(data).hexdigest())
        for key, data in contents.items()
    ]


def test_landing_failure_raises_step_failed(spark, files, tmp_path):
    with stop_at(str(tmp_path)) as exc_info:
        RawZone(spark, str(tmp_path)).land(files({1: VALID_FILES}))
    assert exc_info.type is StepFailed


def test_restore_writes_objects_as_files_and_rejects_unsafe_paths(
    spark, table, tmp_path
):
    valid_files = {"d/é x%.gz": "a\r\n", "_empty": "", ".d/both/x": "b", "a:b": "c"}
    invalid_paths = [
        "../../../up",
        "d//x",
        "d/./x",
        ".d/both",
        "nul\0",
        "é" * 128,
        "d/",
    ]
    contents_by_path = valid_files | dict.fromkeys(invalid_paths, "x")
    files = [
        (1, path, timestamp_at_hour(0), text) for path, text in contents_by_path.items()
    ]
    zone = RawZone(spark, f"{tmp_path}/zone").land(table("extract_files", files))
    target = tmp_path / "out/files"
    for _ in range(2):
        outcomes = dict(
            rows_of(zone.restore(str(target)).select("object_key", "outcome"))
        )
        assert {key[6:] for key in outcomes if outcomes[key] == "refused"} == set(
            invalid_paths
        )
        written_paths = {
            path for path in (tmp_path / "out").rglob("*") if path.is_file()
        }
        assert {path: path.read_bytes().decode() for path in written_paths} == {
            target / "raw/1" / name: text for name, text in valid_files.items()
        }
        (target / "raw/1/_empty").write_text("an earlier copy")


def test_restore_error_identifies_missing_or_unwritable_key(spark, table, tmp_path):
    files = table(
        "extract_files", [(n, "a", timestamp_at_hour(0), "x") for n in (1, 2)]
    )
    zone = RawZone(spark, f"{tmp_path}/zone").land(files)
    target = tmp_path / "files"

    def restore(key: str):
        return zone.restore(
            str(target), create_df(spark, "object_key string", [(key,)])
        )

    assert restore("raw/1/a").count() == 1 and not (target / "raw/2").exists()
    with pytest.raises(MissingInput, match="raw/3/a"):
        restore("raw/3/a")
    (target / "raw/2").symlink_to(tmp_path)
    with pytest.raises(FailedCheck, match="raw/2/a was not restored"):
        restore("raw/2/a")
    assert not (tmp_path / "a").exists()
