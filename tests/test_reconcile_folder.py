"""Tests for file-order reconciliation of text files on disk. All holders and tax IDs are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyweave.errors import MissingInput, SchemaMismatch
from tallyweave.plans.bank.file_order import (
    compute_file_totals,
    reconcile_folder,
    build_wide_table,
    wide_to_long,
)
from tallyweave.sources.extracts import ExtractFolder, require_well_formed
from tests.compare import rows_of, has_same_rows
from tests.extracts import (
    MONTH_END_EXTRACTS,
    OPENING_PATH,
    RESTATED_EXTRACTS,
    make_movement_extract,
    make_opening_extract,
)
from tests.tables import write_files

MOVEMENT_PATH = "dados/movimentacao_02_04_2022.txt"


@pytest.fixture
def reconcile(spark, tmp_path):
    def run(files, session=spark, **options):
        folder = write_files(tmp_path / "in box", files)
        return reconcile_folder(
            ExtractFolder(session, folder), str(tmp_path / "wide"), **options
        )

    return run


def test_latest_file_takes_precedence_and_gaps_are_forward_filled(reconcile, capsys):
    wide_df = reconcile(RESTATED_EXTRACTS)
    assert wide_df.columns == [
        "Nome",
        "CPF",
        "01/04/2022",
        "02/04/2022",
        "03/04/2022",
        "lone_rank",
    ]
    assert rows_of(wide_df) == [
        ("Ana", 1, 100.0, 20.0, 20.0, -1),
        ("Bob", 2, 50.0, 50.0, -5.0, -1),
        ("Cid", 3, None, None, 7.0, -1),
    ]
    stdout = capsys.readouterr().out
    assert "| Cid|" in stdout and "seconds" in stdout and "lone_rank" not in stdout


def test_dates_within_file_are_sorted_lexicographically(reconcile):
    wide_df = reconcile(MONTH_END_EXTRACTS).drop("lone_rank")
    assert wide_df.columns == ["Nome", "CPF", "29/04/2022", "01/05/2022", "30/04/2022"]
    assert rows_of(wide_df) == [
        ("Ana", 1, 100.0, 10.0, 10.0),
        ("Bob", 2, 50.0, 50.0, 5.0),
    ]


def test_labels_allow_special_characters_and_reserved_names(reconcile):
    labels = ["${x}", "CPF", "_write", "`", "a.b", "lone_rank"]
    files = {
        OPENING_PATH: make_opening_extract(*(f"Ana;1;1;{label}" for label in labels)),
        MOVEMENT_PATH: make_movement_extract(),
    }
    long_df = wide_to_long(reconcile(files))
    assert rows_of(long_df.select("label_no", "label")) == list(
        enumerate(labels, start=1)
    )


def test_uses_only_last_copy_of_dated_file(reconcile):
    files = {
        OPENING_PATH: make_opening_extract("Ana;12345678901;1.5;d1"),
        MOVEMENT_PATH: make_movement_extract(
            "Ana;12345678901;2;d2", "Withdrawn;2;2;d3"
        ),
        "reenvio/movimentacao_02_04_2022.txt": make_movement_extract(
            "Ana;12345678901;3;d2"
        ),
        "dados/movimentacao_31_04_2022.txt": make_movement_extract("Misdated;3;4;d4"),
        "movimentacao/notes_03_04_2022.txt": "no extract",
        "reenvio/._movimentacao_02_04_2022.txt": "no extract",
    }
    assert rows_of(reconcile(files)) == [("Ana", 12345678901, 1.5, 3.0, -1)]


def test_totals_are_read_once_for_metadata_and_once_for_merge(spark, tmp_path):
    totals_df = require_well_formed(
        compute_file_totals(
            ExtractFolder(spark, write_files(tmp_path, RESTATED_EXTRACTS)).scan()
        )
    )
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row() -> bool:
        rows_read.add(1)
        return True

    assert (
        len(
            rows_of(
                build_wide_table(totals_df.filter(count_row.asNondeterministic()()))
            )
        )
        == 3
    )
    assert rows_read.value == 2 * totals_df.count()


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_includes_null_and_duplicate_lines_but_ignores_empty_extracts(
    request, reconcile, session
):
    files = {
        OPENING_PATH: make_opening_extract("Ana;1;1;d1", "Ana;1;1;d1", ";1;2;d1"),
        "dados/movimentacao_01_04_2022.txt": make_movement_extract(),
        MOVEMENT_PATH: make_movement_extract(
            "Ana;1;4;", "Ana;1;4;", "Ana;1;1;null", ";1;8;d1"
        ),
        "reenvio/movimentacao_02_04_2022.txt": make_movement_extract(),
        "dados/movimentacao_03_04_2022.txt": make_movement_extract(";;;d0"),
    }
    wide_df = reconcile(files, request.getfixturevalue(session))
    assert wide_df.columns == ["Nome", "CPF", "d1", "null", "d0", "lone_rank"]
    assert rows_of(wide_df) == [
        (None, None, None, None, None, 2),
        (None, 1, 2.0, 2.0, 2.0, 0),
        (None, 1, 8.0, 8.0, 8.0, 1),
        ("Ana", 1, 1.0, 9.0, 9.0, -1),
    ]


def test_empty_extracts_produce_empty_table(reconcile):
    wide_df = reconcile(
        {OPENING_PATH: make_opening_extract(), MOVEMENT_PATH: make_movement_extract()}
    )
    assert (wide_df.columns, rows_of(wide_df)) == (["Nome", "CPF", "lone_rank"], [])


def test_accepts_folder_with_only_opening_extract_and_unrelated_file(reconcile):
    files = {
        OPENING_PATH: make_opening_extract("Ana;1;1.5;d1"),
        "dados/notes.txt": "no extract",
    }
    assert rows_of(reconcile(files)) == [("Ana", 1, 1.5, -1)]


def test_extract_can_be_folder_of_part_files(reconcile):
    parts = {
        f"{MOVEMENT_PATH}/{name}": make_movement_extract("Ana;1;2;d2")
        for name in ("a.txt", "b.csv")
    }
    assert rows_of(
        reconcile({OPENING_PATH: make_opening_extract("Ana;1;1;d1"), **parts})
    ) == [("Ana", 1, 1, 4, -1)]


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        ({}, MissingInput, "at least two"),
        (
            {OPENING_PATH: make_opening_extract(), "too/deep/a.txt": ""},
            MissingInput,
            "at least two",
        ),
        (
            {MOVEMENT_PATH: make_movement_extract(), "dados/a.txt": ""},
            MissingInput,
            "tabela_saldo_inicial",
        ),
        (
            {
                OPENING_PATH: make_opening_extract(),
                MOVEMENT_PATH: make_opening_extract(),
            },
            SchemaMismatch,
            MOVEMENT_PATH,
        ),
        (
            {OPENING_PATH: "", MOVEMENT_PATH: make_movement_extract()},
            SchemaMismatch,
            OPENING_PATH,
        ),
        (
            {
                OPENING_PATH: make_opening_extract(),
                MOVEMENT_PATH: make_movement_extract("Ana;1;10,5;d"),
            },
            SchemaMismatch,
            MOVEMENT_PATH,
        ),
        (
            {
                OPENING_PATH: make_opening_extract("Ana;1;10"),
                MOVEMENT_PATH: make_movement_extract(),
            },
            SchemaMismatch,
            OPENING_PATH,
        ),
    ],
)
def test_invalid_input_folder_fails_before_writing(
    reconcile, tmp_path, files, error, message
):
    with pytest.raises(error, match=message):
        reconcile(files)
    assert not (tmp_path / "wide").exists()


@pytest.mark.parametrize(
    "line",
    ["Ana;12345678901;10.5;02/04/2022", "Ana;1;10.5;2022-04-02", "Ana;1;10;02/04/2022"],
)
def test_strict_types_rejects_inferred_schema_mismatch(reconcile, line):
    with pytest.raises(SchemaMismatch, match=f"{MOVEMENT_PATH} has the types"):
        reconcile(
            {**RESTATED_EXTRACTS, MOVEMENT_PATH: make_movement_extract(line)},
            strict_types=True,
        )


def test_strict_types_accepts_declared_schema(reconcile):
    assert reconcile(RESTATED_EXTRACTS, strict_types=True).count() == 3


def merge_files_sequentially(files: list[list[tuple]]) -> list[tuple]:
    """Compute the reference result: pivot each file, upsert it in order, then forward-fill."""
    labels, wide = [], defaultdict(dict)
    for rank, lines in enumerate(files):
        pivot = defaultdict(list)
        for name, cpf, amount, day in lines:
            row_key = (name, cpf, rank if name is None or cpf is None else -1)
            pivot[row_key, day or "null"] += [] if amount is None else [amount]
        new_labels = {label for _, label in pivot} - set(labels)
        labels += sorted(new_labels, key=lambda label: (label != "null", label))
        for (row_key, label), amounts in pivot.items():
            wide[row_key] |= (
                {label: sum(amounts) if rank else max(amounts)} if amounts else {}
            )

    cells = []
    for row_key, amounts in wide.items():
        amount = None
        for label_no, label in enumerate(labels, start=1):
            amount = amounts.get(label, amount)
            cells.append((*row_key, label, label_no, amount))
    return cells


@pytest.mark.parametrize(
    ("seed", "session"), [(0, "spark"), (1, "spark"), (2, "strained")]
)
def test_random_files_match_sequential_merge(request, reconcile, seed, session):
    rng = Random(seed)
    labels = ["30/04/2022", "01/05/2022", "1.5.2022", "null", "NULL", None, "2", "3"]

    def generate_rows() -> list[tuple]:
        amounts = [-2.5, 2.5, 7.0, None]
        choices = ["Ana", "Zoé", None], [1, 2, None], amounts, rng.sample(labels, 3)
        return [tuple(map(rng.choice, choices)) for _ in range(25)]

    def to_csv_lines(rows: list[tuple]) -> list[str]:
        return [
            ";".join("" if field is None else str(field) for field in row)
            for row in rows
        ]

    days = ["31_12_2021", "02_01_2022", "01_02_2022", "03_02_2022"]
    files = [generate_rows() for _ in range(1 + len(days))]
    extracts = {OPENING_PATH: make_opening_extract(*to_csv_lines(files[0]))}
    extracts |= {
        f"d/movimentacao_{d}.txt": make_movement_extract(*to_csv_lines(f))
        for d, f in zip(days, files[1:])
    }

    wide_df = reconcile(extracts, request.getfixturevalue(session))

    assert has_same_rows(wide_to_long(wide_df), merge_files_sequentially(files))
