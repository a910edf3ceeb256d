"""String helpers for pattern matching, extraction, hashing and templating."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    md5,
    regexp_extract,
    substring_index,
    trim,
    unhex,
)


def matches_like_pattern(lowercase_text: Column, pattern: str) -> Column:
    """Match lowercase text against a SQL LIKE pattern, ignoring the pattern's case.

    ``%`` matches zero or more characters and ``_`` exactly one. Wildcards cannot be escaped.
    """
    return lowercase_text.like(pattern.lower().replace("\\", "\\\\"))


def merchant_of(description: Column | str) -> Column:
    """Extract the lowercase merchant name before the store number (the first digit or ``#``)."""
    return trim(lower(regexp_extract(description, r"\A[^0-9#]*", 0)))


def digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 hash to use as a shuffle key instead of the full text."""
    return unhex(md5(text))


def first_token(text: Column | str) -> Column:
    """Return the first word of the first line; empty if the text starts with a separator."""
    return substring_index(substring_index(text, "\n", 1), " ", 1)


def render_template(template: str, **fields: Column) -> Column:
    """Fill the ``{name}`` placeholders of a template; null if any referenced value is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"Unknown placeholder {name!r}; choose from {sorted(fields)}."
            )
        parts.append(fields[name].cast("string"))
    return concat(*parts)
