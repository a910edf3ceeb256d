"""Helpers for adding columns to a DataFrame without column name collisions."""

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes a batch of texts and returns one sequence of values per output column.
Kernel = Callable[[pa.Array], Sequence]

# Kernels allocate a few numbers per input byte, so the slice size bounds their memory usage.
# A slice can exceed this size by at most one text.
_SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each vectored read thread retains an off-heap buffer as large as a row group's text data.
_VECTORED_IO_CONF = "parquet.hadoop.vectored.io.enabled"


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add temporary columns without name clashes."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unnest_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo ``nest_row`` and append ``added_cols``, replacing any columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in passthrough_cols),
        *added_cols,
    )


def readable(text_col: str) -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def with_text_columns(
    df: DataFrame, text_col: str, schema: str, kernel_factory: Callable[[], Kernel]
) -> DataFrame:
    """Add the columns in ``schema``, computed from each row's full text without a shuffle.

    ``kernel_factory`` runs once per non-empty task. Only the text column is sent to Python workers.
    Spark's default Arrow batch size leaves both the JVM and Python holding hundreds of megabytes of
    buffers, so this function lowers it for the session. It also disables vectored Parquet reads to
    save memory. Settings explicitly configured by the caller are preserved.
    """
    conf = df.sparkSession.conf
    conf.set(
        _ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, str(_SLICE_BYTES))
    )
    vectored_io_default = conf.get(f"spark.hadoop.{_VECTORED_IO_CONF}", "false")
    conf.set(_VECTORED_IO_CONF, conf.get(_VECTORED_IO_CONF, vectored_io_default))
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _arrow_memory_scope():
            kernel = None
            for batch in batches:
                for texts in _iter_slices(batch):
                    kernel = kernel or kernel_factory()
                    pairs = zip(kernel(texts), arrow_fields, strict=True)
                    arrays = [pa.array(values, field.type) for values, field in pairs]
                    yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            del kernel
            gc.collect()

    # The inline generator blocks predicate pushdown, so later filters cannot run the kernel twice.
    added_cols = inline(array(apply_kernel(readable(text_col))))
    # Fitting and serializing the kernel's model also leaves unused buffers on the driver.
    _release_memory()
    passthrough_cols = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in output_schema.names
    )
    return df.select(*(f"`{name}`" for name in passthrough_cols), added_cols)


def with_memory_cleanup(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap an ``applyInArrow`` function so the worker releases unused memory after each group."""

    def wrapper(group: pa.Table) -> pa.Table:
        with _arrow_memory_scope():
            return func(group)

    return wrapper


@contextmanager
def _arrow_memory_scope() -> Iterator[None]:
    """Release unused memory on exit, since Python workers are reused across stages.

    Arrow's default allocator retains tens of megabytes even after ``release_unused``, so the block
    uses the system allocator. This also lets Arrow and NumPy reuse each other's freed memory.
    """
    original_pool = pa.default_memory_pool()
    original_pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        _release_memory()


def _release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    byte_lengths = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(byte_lengths, dtype=np.int64) - byte_lengths
    _, start_indices, row_counts = np.unique(
        byte_offsets // _SLICE_BYTES, return_index=True, return_counts=True
    )
    for start_index, row_count in zip(start_indices, row_counts, strict=True):
        yield texts.slice(start_index, row_count)
