"""Unit tests for column expressions, using hand-written inputs."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhouse.functions import clock, csv_text, nested, parsing, text
from tallyhouse.session import session_settings
from tests.support import rows, utc


def assert_column_mapping(spark, column_fn, cases: dict) -> None:
    input_df = spark.createDataFrame([(value,) for value in cases], "value STRING")
    assert dict(rows(input_df.select("value", column_fn(col("value"))))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount_rounds_half_away_from_zero_and_rejects_invalid_formats(
    spark, ansi
):
    valid_cases = {
        "1,234.50": "1234.5",
        " -12.5 ": "-12.5",
        "+7": "7",
        "0.005": "0.01",
        "-2.675": "-2.68",
    }
    invalid_inputs = [None, "", ".5", "5.", "1e3", "$4", "(4)", "4\n", "4\t", "1" * 16]
    cases = {key: Decimal(value) for key, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_mapping(spark, parsing.parse_amount, cases)


def test_parse_us_date_rejects_invalid_dates(spark):
    valid_cases = {"1/5/2022": date(2022, 1, 5), " 02/29/2020 ": date(2020, 2, 29)}
    invalid_inputs = [
        None,
        "",
        "2/29/2022",
        "13/1/2022",
        "1/5/22",
        "2022-01-05",
        "1/1/0000",
        "1/5/2022\n",
    ]
    assert_column_mapping(
        spark, parsing.parse_us_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_instant_requires_utc_offset(spark):
    valid_cases = {
        "2022-07-01T16:00:56Z": utc(2022, 7, 1, 16, 0, 56),
        "2022-07-01T18:00:56.25+02:00": utc(2022, 7, 1, 16, 0, 56, 250_000),
    }
    invalid_inputs = [
        "2022-07-01T16:00:56",
        "2022-07-01T16:00:60Z",
        "2022-07-01T16:00:56.1234567Z",
        None,
    ]
    assert_column_mapping(
        spark, parsing.parse_instant, valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_local_time_and_event_key_handle_dst(spark, session_zone):
    cases = [
        (
            utc(2022, 1, 15, 3, 0, 7, 250_000),
            datetime(2022, 1, 14, 22, 0, 7, 250_000),
            "s-1642197607",
        ),
        (utc(2022, 7, 1, 16, 0, 56), datetime(2022, 7, 1, 12, 0, 56), "s-1656676856"),
        (
            utc(2022, 11, 6, 5, 30, 0, 900_000),
            datetime(2022, 11, 6, 1, 30, 0, 900_000),
            "s-1667698200",
        ),
        (utc(2022, 11, 6, 6, 30), datetime(2022, 11, 6, 1, 30), "s-1667698200"),
        (utc(1970, 1, 1, 4, 59, 59, 1), datetime(1969, 12, 31, 23, 59, 59, 1), "s--1"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        timestamps_df = spark.createDataFrame(
            [case[:1] for case in cases], "at TIMESTAMP"
        )
        time_zone = "America/New_York"
        derived_cols = clock.to_local_time("at", time_zone), clock.event_key(
            lit("s"), "at", time_zone
        )
        assert rows(timestamps_df.select("at", *derived_cols)) == cases


def test_format_utc_timestamp_is_unaffected_by_session_zone_dst_gap(spark):
    cases = {
        "2022-10-02T02:30:00Z": "2022-10-02 02:30:00.000000",
        "1969-12-31T23:59:59.12Z": "1969-12-31 23:59:59.120000",
    }
    assert_column_mapping(
        spark,
        lambda value: clock.format_utc_timestamp(parsing.parse_instant(value)),
        cases,
    )


def test_merchant_name_ends_at_store_number(spark):
    cases = {
        " CAFÉ Mill #12 TOWN": "café mill",
        "Shop 7": "shop",
        "7 Shop": "",
        None: None,
    }
    assert_column_mapping(spark, text.merchant_of, cases)


def test_first_token_ends_at_a_space_or_line_break(spark):
    cases = {
        "Ada One\nJuly": "Ada",
        "Ada\nJuly 1": "Ada",
        " Ada": "",
        "A\xa0B C": "A\xa0B",
        None: None,
    }
    assert_column_mapping(spark, text.first_token, cases)


def test_render_template_fills_named_placeholders(spark):
    cases = {"Ada": "100% {Ada} Ada", None: None}
    assert_column_mapping(
        spark,
        lambda name: text.render_template("100% {{{who}}} {who}", who=name),
        cases,
    )
    with pytest.raises(ValueError, match="Unknown placeholder"):
        text.render_template("{other}", who=lit("Ada"))


@given(
    st.lists(st.tuples(*[st.text('a ,"\\é', max_size=6)] * 3), min_size=30, max_size=60)
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line STRING"
    )
    fields = csv_text.split_fields(col("line"))
    parsed_df = lines_df.select(
        *(csv_text.get_field(fields, position) for position in (1, 2, 3, 4))
    )
    assert rows(parsed_df) == [
        (*(field or None for field in record), None) for record in records
    ]


def test_long_quoted_csv_field_is_not_truncated(spark):
    cases = {'a,"' + 'x""' * 100_000 + '"': 'x"' * 100_000}
    assert_column_mapping(
        spark, lambda line: csv_text.get_field(csv_text.split_fields(line), 2), cases
    )


def test_parse_json_object_requires_single_complete_object(spark):
    # The invalid inputs are synthetic test data.
    invalid_inputs = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '{"n": 1}]',
        '[{"n": 1}]',
        "{'n': 1}",
        "",
    ]
    cases = {' {"other": [], "n": 1}\n': {"n": 1}, "{}": {"n": None}} | dict.fromkeys(
        invalid_inputs
    )
    assert_column_mapping(
        spark, lambda value: nested.parse_json_object(value, "n: INT"), cases
    )
