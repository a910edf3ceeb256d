"""Small synthetic input tables covering edge cases: ties, nulls and malformed text.

Values are sampled from short lists with a fixed seed, so key collisions are frequent.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.datasets import SCHEMAS

BOM = "\N{BYTE ORDER MARK}"
SPELLING_VARIANTS = [
    "OLD MILL DINER",
    "old mill diner",
    " Old Mill Diner ",
    "OLD MILL DINER #12 FALLS",
]
NEAR_MISSES = ["OLD MILL DINE", "OLD MILL DIN", "OLD HILL DINER 7", "COLD GEAR"]
PUNCTUATED_TEXTS = ['BOLT, NUT "AND" CO', '"', '""', "100% PETROL_1", "back\\slash"]
PATTERN_MATCH_TEXTS = [
    "CRÊPE STAND",
    "shop.EXAMPLE",
    "shop.example ",
    "shopXexample",
    "ANVIL SAVINGS",
]
NEARLY_BLANK_TEXTS = ["#1", "rod #1", "rod #12", "", " "]
UNUSUAL_TEXTS = [
    "🙂 emoji store",
    "🙃 emoji store",
    "Ａ wide letter",
    "null",
    "\\N",
    "tab\there",
]
CSV_FIELD_TEXTS = [*SPELLING_VARIANTS, *NEAR_MISSES, *PUNCTUATED_TEXTS, "Groceries", ""]
DESCRIPTIONS = [
    *(
        SPELLING_VARIANTS
        + NEAR_MISSES
        + PUNCTUATED_TEXTS
        + PATTERN_MATCH_TEXTS
        + NEARLY_BLANK_TEXTS
        + UNUSUAL_TEXTS
    ),
    *(None, "two\nlines", "cr\r\nlf\r", "long " * 300),
]
CLOSE_DATES = ["1/5/2022", "01/05/2022", " 1/6/2022 ", "1/8/2022", "1/9/2022"]
VALID_DATES = [*CLOSE_DATES, "3/6/2022", "3/7/2022", "12/31/2021"]
EDGE_CASE_DATES = [
    "2/29/2020",
    "1/5/2021",
    "11/30/2022",
    "12/1/2022",
    "12/31/1969",
    "10/2/2022",
]
INVALID_DATES = [
    None,
    "",
    "2/30/2022",
    "13/1/2022",
    "2022-01-05",
    "1/5/22",
    "1/5/2022\t",
    "１/5/2022",
]
VALID_AMOUNTS = ["-12.5", "-12.50", " -12.495", "12.50", "+12.5", "-3", "3.004"]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0.004",
    "-1,234.50",
    "1,2,3",
    "-999999999999999.99",
    "-999999999999999.97",
]
INVALID_AMOUNTS = [
    None,
    "",
    ".5",
    "5.",
    "1e3",
    "$4.50",
    "(1.00)",
    "- 1",
    "1" * 16,
    "NaN",
    "3\t",
]
TIMESTAMPS = [
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(2021, 12, 31, 23, 59, 59, 999_999, UTC),
    datetime(2022, 1, 1, tzinfo=UTC),
    datetime(2022, 3, 17, 23, 30, tzinfo=UTC),
    datetime(2022, 3, 18, 0, 0, 0, 120_000, UTC),
    datetime(2022, 7, 1, tzinfo=UTC),
    datetime(2022, 7, 1, 0, 0, 0, 1, UTC),
    datetime(2022, 10, 2, 2, 30, tzinfo=UTC),
]
RULES = [
    (None, ["%anvil%", None, "%plate%"], 1, None, "INCOME"),
    (None, None, None, "Groceries", "GROCERY"),
    ("%ANVIL%", None, -1, None, "TRANSFER_TO_EXTERNAL_ACCOUNT"),
    ("%old%", [], None, None, "DINING"),
    ("%cold%", None, None, None, "FUEL"),
    ("%OLD%", None, None, None, "HOME"),
    ("%#1", None, None, None, "TRAVEL"),
    ("_ emoji%", None, None, None, "HOME"),
    ("%bolt%co", None, None, None, "HOME"),
    ("%k\\s%", None, None, None, "FUEL"),
    ("%k\\_lash", None, None, None, "TRAVEL"),
    ("%crÊpe%", None, None, None, "DINING"),
    ("", None, None, None, "BLANK"),
    ("%", None, 0, None, "NOTHING"),
    *((f"%filler {number}%", None, None, None, "UNUSED") for number in range(30)),
]
HEADERS = [
    "Transaction Date,Post Date,Description,Category,Type,Amount,Memo".split(","),
    "Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #".split(","),
    "Date,Description,Amount,Running Bal.".split(","),
]
BANK_FILE_NAMES = [
    "bank.csv",
    "my Bank (1).TXT",
    "bank+stmt 100%",
    "Bank [é] {a,b}*.gz",
]
MALFORMED_RESPONSES = [
    None,
    "",
    "null",
    "7",
    "<html>asleep</html>",
    "{}",
    '{"error": {"status": 429}}',
    '{"items": null}',
    ' {"items" :\n[]}\n',
    '{"items": [null]}',
    '{"items": [{}]',
    '{"items": [{}]}}',
    '{"items": [{}]} trailing',
    '{"items": [{}]}{"items": []}',
    '{"items": [{}]},{"items": []}',
    '[{"items": [{}]}]',
    "{'items': [{}]}",
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    names = [
        "Ada One\nJuly 1",
        "Ada Two",
        "ada\nJuly 2",
        "Bo Two\nJuly",
        " Cy",
        "\nx",
        "",
        None,
    ]
    targets = ["box-a", "box-b", None]
    return {
        "staged_transactions": [_random_staged_row(rng) for _ in range(2_500)]
        + _make_subscription_rows(),
        "statement_files": [
            _random_statement_file(rng, file_id) for file_id in range(45)
        ],
        "category_rules": [
            (100 * set_index + index, name, (index + 5 * set_index) % 14 // 2, *rule)
            for set_index, name in enumerate(["stateless", "report", "warehouse"])
            for index, rule in enumerate(RULES[:14] if name == "report" else RULES)
        ],
        "category_levels": [
            (3, "DINING", "LATER", "LATER"),
            (1, "DINING", "FOOD", "WANTS"),
            (2, "GROCERY", "FOOD", "NEEDS"),
            (4, "HOME", "ALL", "NEEDS"),
        ],
        "category_reviews": 2
        * [
            (
                review_id,
                choice([1, 2]),
                choice(TIMESTAMPS),
                choice(DESCRIPTIONS),
                choice(["HOME", "FUEL", None]),
            )
            for review_id in range(80)
        ],
        "play_pages": [
            (*_random_poll(rng, page_id), _random_play_items(rng))
            for page_id in range(60)
        ],
        "play_responses": [
            (*_random_poll(rng, page_id), text)
            for page_id, text in enumerate(
                MALFORMED_RESPONSES
                + [
                    json.dumps({"items": _random_play_items(rng), "x": 1})
                    for _ in range(25)
                ]
            )
        ],
        "birthday_boards": [
            (
                board_id,
                choice([1, 2]),
                TIMESTAMPS[2],
                _random_list(rng, names, 7),
                _random_list(rng, targets, 5),
            )
            for board_id in range(60)
        ],
        "greeting_choices": [
            (1, "Ada"),
            (1, "Ada"),
            (1, None),
            (1, ""),
            (2, "ada"),
            (2, "Ada "),
        ],
        "roster_files": [
            (roster_id, _random_roster_csv(rng)) for roster_id in range(25)
        ],
    }


def write_data_dir(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per input table. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def _random_list(rng: Random, values: list, max_length: int) -> list | None:
    return (
        None
        if rng.random() < 0.1
        else rng.choices(values, k=rng.randint(0, max_length))
    )


def _random_date(rng: Random) -> str | None:
    return rng.choice(
        rng.choices([VALID_DATES, EDGE_CASE_DATES, INVALID_DATES], [7, 2, 1])[0]
    )


def _random_amount(rng: Random) -> str | None:
    return rng.choice(
        rng.choices([VALID_AMOUNTS, EDGE_CASE_AMOUNTS, INVALID_AMOUNTS], [8, 1, 1])[0]
    )


def _random_staged_row(rng: Random) -> tuple:
    choice = rng.choice
    ids = choice([1, 1, 2, -3]), choice([10, 11, 12])
    bank_category = choice(["None", "None", "Groceries", "groceries", "", None])
    return (
        *ids,
        choice(TIMESTAMPS),
        _random_date(rng),
        choice(DESCRIPTIONS),
        bank_category,
        _random_amount(rng),
    )


def _make_subscription_rows() -> list[tuple]:
    days = ["1/1/2022", "1/26/2022", "3/2/2022", "4/7/2022", "5/7/2022", "5/7/2022"]
    return [
        (4, 40, TIMESTAMPS[5], day, f"GYM {index}", "None", "-20")
        for index, day in enumerate(days)
    ]


def _render_csv(rng: Random, rows: list[list[str | None]]) -> str:
    def format_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(",".join(map(format_field, row)) for row in rows)
    return rng.choice(["", BOM]) + text + rng.choice(["", line_ending])


def _maybe_corrupt_row(rng: Random, row: list[str | None]) -> list[str | None]:
    return rng.choices([row, [*row, "surplus"], row[:-1], []], [12, 1, 1, 1])[0]


def _random_statement_file(rng: Random, file_id: int) -> tuple:
    def generate_value(column: str) -> str | None:
        if "Date" in column:
            return rng.choice([day, _random_date(rng)]) if file_id % 2 else day
        is_amount = column in ("Amount", "Balance", "Running Bal.")
        return _random_amount(rng) if is_amount else rng.choice(CSV_FIELD_TEXTS)

    day = _random_date(rng)
    columns = HEADERS[file_id % 3]
    header = _maybe_corrupt_row(rng, rng.sample(columns, len(columns)))
    rows = [
        header,
        *(
            _maybe_corrupt_row(rng, list(map(generate_value, header)))
            for _ in range(40)
        ),
    ]
    file_name = rng.choice(BANK_FILE_NAMES)
    if "Date" in columns:
        file_name = rng.choice(["stmt.csv", "copy of stmt (2)", "STMT.csv"])
        rows = [
            ["Summary"],
            *(["Figure", "", _random_amount(rng)] for _ in range(4)),
            [],
            *rows,
        ]
    text = _render_csv(rng, rows[: rng.choice([0, 1, 4, 9, 99, 99, 99, 99])])
    return (
        file_id,
        1 + file_id % 2,
        rng.choice([10, 11]),
        rng.choice(TIMESTAMPS),
        file_name,
        text,
    )


def _random_roster_csv(rng: Random) -> str:
    columns = ["first_name", "last_name", "email", "phone1", "zip", "city"]
    header = _maybe_corrupt_row(rng, rng.sample(columns, len(columns)))
    values = [
        "Ada",
        "07001",
        " ",
        "One, Jr.",
        'the "Owls"',
        " ada@example.com ",
    ] * 4 + [""]
    rows = [
        _maybe_corrupt_row(rng, rng.choices(values, k=len(header))) for _ in range(5)
    ]
    return _render_csv(rng, [header, *rows][: rng.randint(0, 6)])


def _random_poll(rng: Random, page_id: int) -> tuple:
    return page_id, rng.choice([1, 1, 2, 3, 4, 5]), rng.choice(TIMESTAMPS)


def _random_play_items(rng: Random) -> list | None:
    """Generate a page of plays near midnight, a DST transition or the Unix epoch."""
    start_times = [
        "2022-11-06T05:30",
        "2022-03-13T06:30",
        "2022-04-01T03:30",
        "1970-01-01T04:30",
    ]
    start = datetime.fromisoformat(rng.choice([*start_times, "2022-02-28T23:30"]) + "Z")
    count = rng.choice([None, 0, 3, 8, 49, 50, 51])
    return (
        None if count is None else [_random_play_item(rng, start) for _ in range(count)]
    )


def _random_play_item(rng: Random, start: datetime) -> dict | None:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.06 else value

    def make_entity(prefix: str, entity_id: int) -> dict:
        urls = maybe_null({"web": maybe_null(f"https://music.example/{entity_id}")})
        name = maybe_null(rng.choice(["Näme"] * 9 + ["Other"]))
        return {
            "id": maybe_null(f"{prefix}{entity_id}"),
            "name": name,
            "external_urls": urls,
        }

    def make_artists(artist_ids: range) -> list | None:
        return maybe_null(
            [
                maybe_null(make_entity("a", rng.choice(artist_ids)))
                for _ in range(rng.randint(0, 3))
            ]
        )

    offset = timedelta(minutes=rng.choice([0, 30, 60, 90, 200]))
    timestamp = start + offset + timedelta(microseconds=rng.choice([0, 0, 1, 900_000]))
    valid_timestamps = [
        timestamp.astimezone(timezone(timedelta(hours=h))).isoformat()
        for h in (0, 2, -5.5)
    ]
    invalid_timestamps = [
        "unknown",
        "2022-02-30T00:00:00Z",
        "2022-01-01T00:00:00",
        "2022-01-01T24:00:00Z",
    ]
    track_id = rng.randrange(14)
    album = make_entity("b", track_id % 4) | {
        "release_date": maybe_null("2016"),
        "total_tracks": maybe_null(track_id % 4),
        "artists": make_artists(range(2 * track_id, 2 * track_id + 4)),
    }
    track = make_entity(rng.choice("sS"), track_id) | {
        "duration_ms": maybe_null(2_000_000_000),
        "popularity": maybe_null(rng.randrange(100)),
        "artists": make_artists(range(track_id // 4 * 6, track_id // 4 * 6 + 5)),
        "album": maybe_null(album),
    }
    played_at = rng.choice(
        [*valid_timestamps, valid_timestamps[0].replace("+00:00", "Z")] * 8
        + invalid_timestamps
    )
    return maybe_null({"played_at": maybe_null(played_at), "track": maybe_null(track)})
