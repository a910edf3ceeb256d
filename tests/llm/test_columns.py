"""Tests for limiting the memory that text operators retain in executors and Python workers."""

import pyarrow as pa
import pytest

from tallyhouse.llm.columns import with_memory_cleanup, with_text_columns
from tallyhouse.session import session_settings
from tests.support import assert_rows_equal

VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"


def build_allocator_df(spark):
    def get_allocator_names(texts):
        return [[pa.default_memory_pool().backend_name] * len(texts)]

    df = spark.sql("SELECT 'word' AS text")
    return with_text_columns(
        df, "text", "allocator STRING", lambda: get_allocator_names
    )


def test_kernels_use_system_allocator(spark):
    assert_rows_equal(build_allocator_df(spark), [("word", "system")])


def test_memory_cleanup_uses_system_allocator_and_restores_default():
    default_backend = pa.default_memory_pool().backend_name
    wrapped = with_memory_cleanup(
        lambda _: pa.table({"name": [pa.default_memory_pool().backend_name]})
    )
    assert wrapped(pa.table({})).to_pydict() == {"name": ["system"]}
    assert pa.default_memory_pool().backend_name == default_backend


@pytest.mark.parametrize(
    "chosen", [None, VECTORED_READS_KEY, f"spark.hadoop.{VECTORED_READS_KEY}"]
)
def test_vectored_reads_are_disabled_unless_explicitly_enabled(spark, chosen):
    spark.conf.unset(VECTORED_READS_KEY)
    with session_settings(spark, {chosen: "true"} if chosen else {}):
        build_allocator_df(spark)
        assert spark.conf.get(VECTORED_READS_KEY) == ("true" if chosen else "false")
    spark.conf.unset(VECTORED_READS_KEY)
