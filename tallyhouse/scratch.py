"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared directory set by ``spark.checkpoint.dir``, in a randomly named
subdirectory that is unique to this process.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_RUN_FOLDER = f"tallyhouse-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_run_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage."""
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str = "rows") -> Iterator[DataFrame]:
    """Materialize ``rows`` within a ``with`` block and delete the scratch files on exit."""
    path = scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, path)
    finally:
        _remove_scratch_folder(rows.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Materialized DataFrames become unreadable."""
    _remove_scratch_folder(spark, _run_root(spark))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``, which must be a scratch path generated by this process."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _run_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/{_RUN_FOLDER}"
