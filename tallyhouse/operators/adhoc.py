"""Run ad hoc SQL against DataFrames without saving them as tables."""

import re

from pyspark.sql import DataFrame


def run_sql(sql_text: str, **frames: DataFrame) -> DataFrame:
    """Run a SQL query in which ``{name}`` refers to the DataFrame passed under that name.

    No table or view remains afterwards. Other braces, such as those in a regex, are preserved.
    """
    if not frames:
        raise ValueError("Pass at least one frame to query.")
    placeholder_or_brace = r"(\{(?:%s)\})|[{}]" % "|".join(map(re.escape, frames))
    escaped = re.sub(
        placeholder_or_brace, lambda match: match[1] or match[0] * 2, sql_text
    )
    return next(iter(frames.values())).sparkSession.sql(escaped, **frames)
