"""Tests for jobs that ingest files from directories."""

from datetime import date

import pytest
from tallyhouse.plans.ledger.reports import monthly_category_report
from tallyhouse.sources import text_files
from tallyhouse.sources.rosters import read_rosters
from tests import odd_tables
from tests.support import assert_rows_equal, utc, write_files

BATCH_TIMESTAMP = utc(2023, 3, 1)


@pytest.fixture
def odd_folder(tmp_path) -> str:
    """Write the edge-case statement files to a temporary directory and return its path."""
    files = {
        f"owner_id={owner_id}/file_id={file_id}/{file_name}": content
        for file_id, owner_id, _, _, file_name, content in odd_tables.generate_tables()[
            "statement_files"
        ]
    }
    return write_files(tmp_path / "odd", files)


def test_roster_columns_are_read_by_header_name_as_strings(spark, tmp_path):
    # The contacts are synthetic test data.
    header = "first_name,last_name,email,phone1,zip"
    files = {
        "roster_id=1/a.csv": f"{header}\nAda,One,ada@example.com,,07001",
        "roster_id=2/a.csv": 'zip,city,first_name\r\n\r\n00100,Town,"Bo, Jr."\r\n',
        "roster_id=3/a.csv": "",
    }
    assert_rows_equal(
        read_rosters(spark, write_files(tmp_path, files)),
        [
            (1, 2, "Ada", "One", "ada@example.com", None, "07001"),
            (2, 3, "Bo, Jr.", None, None, None, "00100"),
        ],
    )


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 1])
def test_both_readers_strip_cr_only_before_lf(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    expected_lines = {"b\r": "b\r", "b\r\n": "b", "b\r\r\n": "b\r", "b": "b"}
    cases = [
        (bom, raw_line)
        for bom in ("", "\N{BYTE ORDER MARK}")
        for raw_line in expected_lines
    ]
    input_dir = write_files(
        tmp_path,
        {str(n): f"{bom}a\r\n{raw_line}" for n, (bom, raw_line) in enumerate(cases)},
    )
    lines_df = text_files.read_lines(spark, input_dir, lambda df: df, 1).filter(
        "line_no = 2"
    )
    expected = [
        (str(n), expected_lines[raw_line]) for n, (_, raw_line) in enumerate(cases)
    ]
    assert_rows_equal(lines_df.select("file_name", "line"), expected)
