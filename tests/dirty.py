"""Generators for small random input tables with a high proportion of dirty data.

All names, tax ids, companies and corrupted texts here are synthetic test data. Values are drawn from
short lists, so that ties, duplicates and restatements are common.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tallyweave.functions.extract_names import HEADERS, OPENING_FILE
from tests.tables import timestamp_at_hour

NAN, INFINITY = float("nan"), float("inf")
NAMES = [
    "Ana",
    "Ana",
    "ana",
    " A na",
    "Zoé",
    "ZOÉ",
    "Zoé",
    "Bob",
    "",
    " ",
    None,
    "𝒜",
    "ｚ",
]
SPECIAL_CASE_NAMES = ['semi;colon "quoted"', "line\nbreak", "back\\slash", "null"]
TAX_IDS = [1, 1, 1, 2, 3, 99_999_999_999, None]
AMOUNTS = [
    0.1,
    0.2,
    -0.3,
    0.0,
    5.0,
    -5.0,
    1234.56,
    None,
    None,
    NAN,
    INFINITY,
    1e14,
    9e13,
]
DAYS = [
    "20/12/2023",
    "31/12/2023",
    "01/01/2024",
    "31/01/2024",
    "02/02/2024",
    "29/04/2024",
]
INVALID_DAYS = [
    None,
    "",
    "null",
    "NULL",
    "30/02/2024",
    "1/1/2024",
    " 01/01/2024",
    "01.01.2024",
    "cpf",
]
MOVEMENT_FILES = [
    "dados/movimentacao_31_12_2023.txt",
    "dados/movimentacao_01_01_2024.txt",
    "reenvio/movimentacao_01_01_2024.txt",
    "dados/nova movimentacao (1)_31_01_2024.txt",
    "dados/movimentacao_02_02_2024.txt",
    "dados/movimentacao_05_02_2024.txt",
]
MISNAMED_FILES = [
    "dados/movimentacao_30_02_2024.txt",
    "movimentacao/saldo_03_01_2024.txt",
    "dados/Movimentacao_04_01_2024.txt",
    "dados/movimentacao_06_01_2024.csv",
    "a/b/movimentacao_07_01_2024.txt",
    "movimentacao_08_01_2024.txt",
    OPENING_FILE,
]
SYMBOLS = ["AAA", "BBB", "bbb", "NULL", "C^A", "DDD", "EEE", "FFF"]
COINS = ["AAA", "alpha", "Alpha", "flat", *(f"coin-{n}" for n in range(10))]
MARKET_CAPS = [
    "200000000000",
    "$10,000,000,000.00",
    "9999999999.996",
    "30000000000.005",
    "5",
    "0",
    "-3",
    "N/A",
    "1e12",
    None,
]
NUMERIC_STRINGS = [
    "$1,204.50",
    "12.00005",
    " 3 ",
    "-1.250%",
    "0",
    "2019",
    "N/A",
    "",
    ".5",
    None,
]
FIRST_DAY = date(2023, 12, 20)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = Random(seed)
    tables = {
        **_generate_bank_tables(rng),
        "extract_files": _generate_extract_files(rng),
        "survey_records": _generate_survey_records(rng),
        **_generate_stock_tables(rng),
        **_generate_coin_tables(rng),
        "market_days": [
            (_day(n), _day(n).weekday() < 5) for n in range(3, 70) if n != 30
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def _with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-3)]


def _generate_bank_tables(rng: Random) -> dict[str, list[tuple]]:
    def make_line(days: list[str]) -> tuple:
        common_client = rng.choice(NAMES + SPECIAL_CASE_NAMES), rng.choice(TAX_IDS)
        rare_client = f"Holder {rng.randrange(40)}", rng.randrange(100, 160)
        client = rng.choice(
            [
                common_client,
                common_client,
                common_client,
                ("Ana", 1),
                (None, 2),
                rare_client,
            ]
        )
        return *client, rng.choice(AMOUNTS), rng.choice(days * 6 + INVALID_DAYS)

    files = MOVEMENT_FILES * 5 + MISNAMED_FILES
    movements = [(rng.choice(files), *make_line(DAYS)) for _ in range(500)]
    invalid_resent_line = (
        "reenvio/movimentacao_05_02_2024.txt",
        "Ana",
        None,
        1.0,
        DAYS[0],
    )
    return {
        "opening_balances": [make_line(DAYS[:3]) for _ in range(80)],
        "movements": [*movements, *movements[:40], invalid_resent_line],
    }


def _generate_extract_files(rng: Random) -> list[tuple]:
    def make_line() -> str:
        fields = [
            rng.choice(["Ana", "Ana", "Bob", "", ' "Zoé']),
            rng.choice(
                ["1", "001", "2", "99999999999"] * 3 + ["", "-1", "123456789012"]
            ),
            rng.choice(["1.5", "-0.005", "7", "", "0.10"] * 3 + ["1,5", "1e3", " 1"]),
            rng.choice(DAYS * 3 + ["2024-01-01", "31/11/2023", ""]),
        ]
        return rng.choice(
            [";".join(fields)] * 12 + ["", "total", ";".join([*fields, ""])]
        )

    def make_content(path: str) -> str:
        header = HEADERS["movement" if "movimentacao_" in path else "opening"]
        header = rng.choice(
            [header] * 30 + [header.lower(), header + ";", "Nome;CPF", ""]
        )
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [header, *(make_line() for _ in range(rng.choice([0, 1, 2, 12])))]
        return line_ending.join(lines) + rng.choice(["", line_ending])

    standard_paths = [f"dados/{OPENING_FILE}", *MOVEMENT_FILES]
    edge_case_paths = [f"reenvio/{OPENING_FILE}", *MISNAMED_FILES]
    return [
        (delivery_id, path, timestamp_at_hour(rng.randrange(3)), make_content(path))
        for delivery_id in range(-1, 40)
        for paths, probability in (
            (standard_paths, rng.choice([0.1, 0.6, 0.8])),
            (edge_case_paths, 0.12),
        )
        for path in paths
        if rng.random() < probability
    ]


def _generate_survey_records(rng: Random) -> list[tuple]:
    answers = {
        "respondent": ["1", "2", '"2"', "003", "4"],
        "survey_year": ["2021", "2022", "2022", "2023", "2022.0", "soon"],
        "country": ["Utopia", " Utopia", '"Far, Away"', "Ünland"],
        "languages": ["a;b", " a ; a;;", ";", '"b;c, d"', "A"],
        "data_stores": ["x", "x;y"],
        "annual_pay": ["100", "250.5", "100", "0", "-5", "99999999999999", "1e5"],
        "years_coding": ["1", "07", "12"],
        "hours/week": ["40", "37.5"],
        "job sat. (0-10)": ["7", "10"],
        "remarks": [
            '"said ""hi""\nand left"',
            "back\\slash",
            '""""',
            " ",
            "😀",
            '"N/A "',
        ],
        "Country": ["elsewhere"],
        "`odd`": ["1"],
    }

    def make_record(columns: list[str]) -> str:
        fields = [
            rng.choice(answers[name] * 4 + ["", "NA", '"null"', '""'])
            for name in columns
        ]
        text = ",".join(fields)
        malformed = [
            "",
            text + ",",
            text + ',"cut',
            f'stray"{text}',
            f'"a"b,{text}',
            fields[0],
        ]
        return rng.choice([text] * 20 + malformed)

    rows = []
    for file_index, prefix in enumerate(
        ["survey/"] * 9 + ["survey_pilot/"] * 2 + ["Survey/"]
    ):
        columns = [
            "respondent",
            "survey_year",
            *rng.choices(list(answers), k=file_index),
        ]
        rng.shuffle(columns)
        header = ",".join(rng.choice([name, f'"{name}"']) for name in columns)
        records = [header, *(make_record(columns) for _ in range(30))]
        rows += [
            (f"{prefix}{file_index}.csv", 2 * position, text)
            for position, text in enumerate(records)
        ]
    return [
        *rows,
        ("survey/header_only.csv", 0, "respondent,never_answered"),
        ("survey/no_header.csv", 1, "1,2022"),
        ("survey/empty_header.csv", 0, ""),
        ("survey/empty_header.csv", 1, "1"),
        ("survey/cut_header.csv", 0, 'respondent,"country'),
        ("survey/cut_header.csv", 1, ""),
    ]


def _generate_stock_tables(rng: Random) -> dict[str, list[tuple]]:
    def make_listing() -> tuple:
        downloads = [("z.csv", -100), ("b.csv", 23.5), ("a.csv", 600), ("c.csv", 600)]
        file_name, hour = rng.choice(downloads)
        return (
            file_name,
            timestamp_at_hour(hour + rng.randrange(2)),
            rng.choice([*SYMBOLS, " AAA ", "NEW", "", " ", None]),
            rng.choice(["Made Up Inc.", "Other, Ltd.", None]),
            *rng.choices(NUMERIC_STRINGS, k=2),
            rng.choice(MARKET_CAPS),
            rng.choice(["Utopia", None]),
            rng.choice(NUMERIC_STRINGS),
            rng.choice(["Tools"] * 6 + ["tools", None]),
        )

    def make_quote() -> tuple:
        prices = [
            Decimal(text)
            for text in ("1.5", "2.25", "3", "4.0001", "1204.5", "0", "-1")
        ]
        return (
            rng.choice([*SYMBOLS[:3] * 5, *SYMBOLS[3:6], " AAA "]),
            _day(rng.randrange(75)),
            *rng.choices([*prices, None], k=4),
            rng.choice([0, 3, 2019, None]),
            timestamp_at_hour(rng.randrange(2)),
        )

    def make_scrape() -> tuple:
        day = f"{_day(rng.randrange(75)):%m/%d/%Y}"
        return (
            rng.choice([*SYMBOLS, "NEW", " AAA "]),
            rng.choice([day] * 12 + ["02/30/2024", "1/2/2024", day + "\n", None]),
            *rng.choices(NUMERIC_STRINGS, k=5),
            timestamp_at_hour(rng.randrange(2)),
        )

    return {
        "stock_listings": _with_row_ids([make_listing() for _ in range(130)]),
        "stock_quotes": _with_row_ids([make_quote() for _ in range(600)]),
        "stock_scrapes": _with_row_ids([make_scrape() for _ in range(700)]),
    }


def _generate_coin_tables(rng: Random) -> dict[str, list[tuple]]:
    values = [1e-9, 0.5, 2.0, 2.0, 3.25, 7.0, 40.0, 0.0, -1.0, None]

    def sample_values(n: int) -> list[float | None]:
        return rng.choices([*values, NAN, INFINITY], k=n)

    def make_listing() -> tuple:
        names = rng.choices(["abc", "Made Up Coin", None], k=2)
        return (
            timestamp_at_hour(rng.choice([0, 48, 49])),
            rng.choice(COINS),
            *names,
            *sample_values(3),
        )

    def make_quote() -> tuple:
        coin = rng.choice([*COINS[:4] * 6, *COINS[4:9]])
        price = 1.0 if coin == "flat" else rng.choice([*values[1:], NAN, INFINITY])
        return (
            coin,
            _day(rng.randrange(75)),
            price,
            *sample_values(2),
            timestamp_at_hour(rng.randrange(2)),
        )

    def make_response() -> tuple:
        start_ms = int(
            timestamp_at_hour(24 * rng.randrange(-12, 60)).timestamp() * 1000
        )
        timestamps = [
            start_ms - 1,
            start_ms,
            start_ms + 1,
            start_ms + 86_399_999,
            start_ms + 86_400_000,
        ]
        series = {
            name: [
                [rng.choice(timestamps), rng.choice(values)]
                for _ in range(rng.randrange(8))
            ]
            for name in ("prices", "market_caps", "total_volumes", "other")
            if rng.random() < 0.9
        }
        body = json.dumps(series)
        malformed = [
            json.dumps({**series, "market_caps": points})
            for points in (
                None,
                3,
                [[start_ms]],
                [[start_ms, "1"]],
                [[None, 1]],
                [None],
            )
        ]
        body = rng.choice(
            [body] * 30 + [*malformed, body[:-1], body + "x", "[]", "null", None]
        )
        status = rng.choice([200] * 12 + [429, None])
        return rng.choice(COINS[2:8]), timestamp_at_hour(rng.randrange(2)), status, body

    large_cap_listings = [
        (timestamp_at_hour(49), coin, "big", "Made Up Coin", 1.0, 1e6, 1.0)
        for coin in COINS[:4]
    ]
    poll_without_caps = (timestamp_at_hour(24), "alpha", "abc", None, 1.0, None, 1.0)
    return {
        "coin_listings": _with_row_ids(
            [
                *(make_listing() for _ in range(90)),
                *large_cap_listings,
                poll_without_caps,
            ]
        ),
        "coin_quotes": _with_row_ids([make_quote() for _ in range(800)]),
        "coin_charts": _with_row_ids([make_response() for _ in range(250)]),
    }
