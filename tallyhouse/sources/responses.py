"""Raw API responses from a music service's recently played endpoint.

A poller writes them as JSON Lines, one envelope per response with the raw body in
``json_text``. A file holds many responses, and a malformed body cannot corrupt other records.

Responses may also be saved bare (without an envelope), one per file, with metadata in the path:
``listener_id=7/20220701T090500.120000Z_123.json`` is page 123, fetched at that UTC time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    translate,
)

from tallyhouse.functions.clock import format_utc_timestamp
from tallyhouse.functions.nested import parse_json_object
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.sources.listing import list_file_paths, check_no_hidden_files
from tallyhouse.sources.text_files import list_files

RESPONSE_SCHEMA = (
    "page_id BIGINT, listener_id BIGINT, fetched_at TIMESTAMP, json_text STRING"
)

# A malformed envelope indicates a poller bug rather than a service error, so fail the job.
ENVELOPE_OPTIONS = {
    "mode": "FAILFAST",
    "timeZone": "UTC",
    "recursiveFileLookup": "true",
    "maxStringLen": str(2**31 - 1),
}

_BARE_PATH_PATTERN = r"/listener_id=(-?[0-9]+)/(?:.*/)?([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?Z)_(-?[0-9]+)\.json\z"


def build_items_schema(urls: str = "MAP<STRING, STRING>") -> str:
    """Return the DDL schema for the fields of a response's ``items`` that the jobs read."""
    return f"""ARRAY<STRUCT<
        played_at: STRING,
        track: STRUCT<
            id: STRING, name: STRING, duration_ms: INT, popularity: INT, external_urls: {urls},
            artists: ARRAY<STRUCT<id: STRING, name: STRING, external_urls: {urls}>>,
            album: STRUCT<
                id: STRING, name: STRING, release_date: STRING, total_tracks: INT,
                external_urls: {urls}, artists: ARRAY<STRUCT<id: STRING>>>>>>"""


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder as JSON Lines."""
    responses.write.mode("append").option("timeZone", "UTC").json(
        folder, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_responses(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read responses from a landing folder or a list of files."""
    return require_envelopes(
        spark.read.schema(RESPONSE_SCHEMA).options(**ENVELOPE_OPTIONS).json(paths)
    )


def require_envelopes(responses: DataFrame) -> DataFrame:
    """Fail the job on records with missing envelope fields instead of silently ignoring them."""
    has_envelope = (
        isnotnull("page_id") & isnotnull("listener_id") & isnotnull("fetched_at")
    )
    error_message = (
        "A line lacks page_id, listener_id or fetched_at. Is it a bare answer?"
    )
    return responses.filter(assert_true(has_envelope, error_message).isNull())


def bare_response_file_name() -> Column:
    """Return the file name for a bare response within its listener's folder."""
    timestamp_str = translate(format_utc_timestamp("fetched_at"), " -:", "T")
    return concat(timestamp_str, lit("Z_"), "page_id", lit(".json"))


def list_bare_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's path and the IDs parsed from it. A malformed path raises an error."""
    check_no_hidden_files(spark, folder)
    return list_file_paths(spark, folder).select("file_path", *_parse_path_ids())


def read_bare_responses(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one response, possibly multiline, from each file. Empty files are skipped."""
    if not paths:
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    return list_files(spark, paths).select(
        *_parse_path_ids(), col("file_text").alias("json_text")
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into pages by adding ``play_items`` and ``readable``.

    A response is readable if its body is a single complete JSON object; otherwise items are null.
    """
    parsed_body = parse_json_object("json_text", f"items: {build_items_schema()}")
    return evaluate_once(responses, _answer=parsed_body).select(
        *responses.columns,
        col("_answer.items").alias("play_items"),
        col("_answer").isNotNull().alias("readable"),
    )


def _parse_path_ids() -> list[Column]:
    listener_id, fetched_at, page_id = (
        regexp_extract("file_path", _BARE_PATH_PATTERN, n) for n in (1, 2, 3)
    )
    iso_timestamp = regexp_replace(
        fetched_at, r"\A(....)(..)(..T..)(..)", "$1-$2-$3:$4:"
    )
    ids = {
        "page_id": page_id.try_cast("bigint"),
        "listener_id": listener_id.try_cast("bigint"),
        "fetched_at": iso_timestamp.try_cast("timestamp"),
    }
    error_message = concat(
        "file_path", lit(" is not like listener_id=7/20220701T090500Z_123.json")
    )
    return [
        coalesce(value, raise_error(error_message)).alias(name)
        for name, value in ids.items()
    ]
