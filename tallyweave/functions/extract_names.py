"""Parse bank extract file names and look up their expected headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.dates import parse_date
from tallyweave.functions.text import matches

# The bank's file conventions: names, separator, headers and date formats.
OPENING_FILE = "tabela_saldo_inicial.txt"
MOVEMENT_KEYWORD = "movimentacao"
SEPARATOR = ";"
HEADERS = {
    "opening": "Nome;CPF;Saldo_Inicial_CC;data",
    "movement": "Nome;CPF;Movimentacao_dia;data",
}
DATE_SUFFIX_FORMAT = "dd_MM_yyyy.txt"
DAY_FORMAT = "dd/MM/yyyy"


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def file_date(path: Column | str) -> Column:
    """Parse a movement file's date suffix, ignoring folder names; null for other files."""
    suffix = F.when(
        base_name(path).contains(MOVEMENT_KEYWORD), F.substring_index(path, "_", -3)
    )
    return parse_date(suffix, DATE_SUFFIX_FORMAT)


def extract_kind(path: Column | str) -> Column:
    """Classify a path relative to a working folder.

    Only ``folder/name.txt`` is an extract; any other path is ``ignored``. An extract is an
    ``opening``, a ``movement``, an ``undated`` movement file or some ``other`` text file.
    """
    name = base_name(path)
    return (
        F.when(~matches(path, r"[^/]+/[^/]+\.txt"), "ignored")
        .when(name == OPENING_FILE, "opening")
        .when(file_date(path).isNotNull(), "movement")
        .when(name.contains(MOVEMENT_KEYWORD), "undated")
        .otherwise("other")
    )


def expected_header(kind: Column) -> Column:
    """Return the expected header of an opening or movement extract; null for other kinds."""
    return F.when(kind == "opening", HEADERS["opening"]).when(
        kind == "movement", HEADERS["movement"]
    )
