"""CSV line parsing for files with varying schemas.

Spark's CSV reader maps columns by position using one schema for all files. These helpers split
each line into an array, so column positions can be resolved from each file's header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers prevent
# backtracking on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line on commas outside quotes, preserving the quotes in each field."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def get_field(fields: Column, position: Column | int) -> Column:
    """Return the unquoted field at a 1-based position; null if it is empty or missing."""
    return unquote(get(fields, position - 1))


def find_header_positions(header_fields: Column, column_names: Column) -> Column:
    """Return each column name's 1-based position in the header, or 0 if there is no exact match."""

    def find_position(name: Column) -> Column:
        position = array_position(transform(header_fields, unquote), name)
        return coalesce(position, lit(0)).cast("int")

    return transform(column_names, find_position)
