"""Column helpers for arrays, maps and JSON strings."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "tallyhouse_end_of_text"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Convert a Python list or dict to a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def array_size_or_zero(array: Column | str) -> Column:
    """Return the size of an array, or zero if it is null."""
    return coalesce(array_size(array), lit(0))


def first_element(array: Column | str) -> Column:
    """Return an array's first element; null if the array is null or empty."""
    return get(array, 0)


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse a string that is exactly one JSON object into a struct; null for any other input.

    ``fields_ddl`` declares the struct fields, e.g. ``"id: STRING, size: INT"``. Plain ``from_json``
    returns partial results for truncated input and ignores content after the first object. To
    reject both, the input is wrapped in a two-element array ending in a sentinel, and is accepted
    only if the sentinel is parsed.
    """
    wrapped_json = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = from_json(
        wrapped_json,
        f"ARRAY<STRUCT<{fields_ddl}, {_END_SENTINEL}: BOOLEAN>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_complete(elements: Column) -> Column:
        is_complete = (array_size(elements) == 2) & get(elements, 1)[_END_SENTINEL]
        return when(is_complete, first_element(elements).dropFields(_END_SENTINEL))

    # Bind the parsed value to a lambda variable to avoid re-parsing the JSON on each reference.
    return first_element(transform(F.array(parsed), extract_if_complete))
