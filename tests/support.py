"""Test helpers for building and inspecting small synthetic DataFrames."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.rules import Rule, RuleSet
from tallyhouse.sources.datasets import SCHEMAS

RULES = RuleSet(
    [
        Rule(1, "INCOME", exclude_patterns=("%anvil%", "%plate%"), amount_sign=1),
        Rule(2, "GROCERY", bank_category="Groceries"),
        Rule(3, "TRANSFER", "%ANVIL%", amount_sign=-1),
        Rule(4, "DINING", "%old%"),
        Rule(5, "FUEL", "%cold%"),
        Rule(6, "HOME", "%Bolt%"),
        Rule(7, "SHOPPING", "%promo%"),
        Rule(8, "TRAVEL", "%#1"),
    ]
)

STATEMENTS = {
    "bank_card.csv": """\
Transaction Date,Post Date,Description,Category,Type,Amount,Memo
01/05/2022,01/06/2022,OLD MILL DINER,Food,Sale,-12.50,
01/05/2022,01/07/2022,OLD MILL DINER,Food,Sale,-12.5,
01/31/2022,02/01/2022,"BOLT, NUT AND CO",,Sale,-40.00,
""",
    "bank_checking.csv": """\
Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #
DEBIT,2/1/2022,ANVIL SAVINGS,-500.00,ACH,100.00,,
""",
    "stmt_01.csv": """\
Description,,Summary Amt.
Opening balance,,"1,000.00"
Total credits,,"2,500.00"
Total debits,,"-1,234.50"
Closing balance,,"2,265.50"

Date,Description,Amount,Running Bal.
02/01/2022,Opening balance,,"1,000.00"
02/02/2022,SALARY,"2,500.00","3,500.00"
02/03/2022,"PROMO ""BIG"" STORE","-1,234.50","2,265.50"
""",
}


class InjectedFailure(RuntimeError):
    """Raised by tests to simulate a failure."""


def interrupt(*_: object, **__: object) -> None:
    raise InjectedFailure


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and returning timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    assert Counter(rows(df)) == Counter(expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def write_files(directory: Path, contents_by_name: dict[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_name.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


@contextmanager
def unreadable(*scans: DataFrame) -> Iterator[None]:
    """Temporarily corrupt the input files of `scans` so that any job reading them fails."""
    paths = [
        Path(unquote(urlparse(uri).path)) for scan in scans for uri in scan.inputFiles()
    ]
    originals = [(path, path.read_bytes(), path.stat()) for path in paths]
    assert originals

    def overwrite(corrupt: bool) -> None:
        for path, content, file_stat in originals:
            path.write_bytes(b"?" * len(content) if corrupt else content)
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite(corrupt=True)
    yield
    overwrite(corrupt=False)


def create_batch_df(
    spark: SparkSession, day: int, *entries: tuple[str | None, str | None, int]
) -> DataFrame:
    """Build one owner's batch of (date, description, amount) entries, inserted on `day` of 2023-01."""
    records = [
        (
            1,
            utc(2023, 1, day),
            date_str and date.fromisoformat(date_str),
            description,
            Decimal(amount),
        )
        for date_str, description, amount in entries
    ]
    schema = """owner_id BIGINT, dwh_insert_date TIMESTAMP, date DATE, description STRING,
        amount DECIMAL(18, 2)"""
    return spark.createDataFrame(records, schema)


def item(
    played_at: str, song: str | None = "s1", album_name: str = "First", **track: object
) -> dict:
    album = {
        "id": "b1",
        "name": album_name,
        "release_date": "2016",
        "artists": [{"id": "a1"}],
    }
    artists = [{"id": "a1", "name": "Ann"}, {"id": "a2", "name": "Bob"}]
    return {
        "played_at": played_at,
        "track": {"id": song, "album": album, "artists": artists, **track},
    }


def page(
    spark: SparkSession, page_id: int, *items: dict, listener: int = 1
) -> DataFrame:
    """Build a single-row `play_pages` DataFrame. A higher `page_id` gives a later fetch time."""
    record = page_id, listener, utc(2023, 1, page_id), list(items)
    return spark.createDataFrame([record], SCHEMAS["play_pages"])
