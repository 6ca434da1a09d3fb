"""Small sets of bank extract files. All account holders and tax ids are synthetic test data."""

from tallyweave.functions.extract_names import HEADERS, OPENING_FILE

OPENING_PATH = f"dados/{OPENING_FILE}"


def make_opening_extract(*lines: str) -> str:
    return "\n".join([HEADERS["opening"], *lines, ""])


def make_movement_extract(*lines: str) -> str:
    return "\n".join([HEADERS["movement"], *lines, ""])


# A day that is summed within one file and restated by the next, plus a client with no opening balance.
RESTATED_EXTRACTS = {
    OPENING_PATH: make_opening_extract(
        "Ana;1;100.0;01/04/2022", "Bob;2;50.0;01/04/2022"
    ),
    "dados/movimentacao_02_04_2022.txt": make_movement_extract(
        "Ana;1;10.5;02/04/2022", "Ana;1;4.5;02/04/2022"
    ),
    "dados/movimentacao_03_04_2022.txt": make_movement_extract(
        "Ana;1;20.0;02/04/2022", "Bob;2;-5.0;03/04/2022", "Cid;3;7.0;03/04/2022"
    ),
}
# One file spanning a month boundary, where lexicographic and chronological date order differ.
MONTH_END_EXTRACTS = {
    OPENING_PATH: make_opening_extract(
        "Ana;1;100.0;29/04/2022", "Bob;2;50.0;29/04/2022"
    ),
    "dados/movimentacao_01_05_2022.txt": make_movement_extract(
        "Ana;1;10.0;01/05/2022", "Bob;2;5.0;30/04/2022"
    ),
}
