"""Deduplicate rows by key using an explicit sort order.

These functions use aggregations, so each task reduces its duplicates before the shuffle and a hot
key costs no more than any other. They return the key and the selected row's ``values`` columns,
including nulls. ``values`` defaults to all non-key columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

SortOrder = Sequence[Column | str]


def keep_first(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each key's first row in ascending ``order``."""
    return _deduplicate_by_key(rows, key, order, values, F.min, min_by)


def keep_last(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each key's last row in ascending ``order``."""
    return _deduplicate_by_key(rows, key, order, values, F.max, max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    values: Sequence[str] | None,
    agg_fn: Callable[..., Column],
    agg_by_fn: Callable[..., Column],
) -> DataFrame:
    values = list(values or (name for name in rows.columns if name not in key))
    if isinstance(order[0], str) and values == [order[0]]:
        # A plain min or max can use hash aggregation; a struct requires sort aggregation.
        return rows.groupBy(*key).agg(agg_fn(order[0]).alias(order[0]))
    deduped_df = rows.groupBy(*key).agg(
        agg_by_fn(struct(*values), struct(*order)).alias("_row")
    )
    return deduped_df.select(*key, "_row.*")
