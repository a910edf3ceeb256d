"""CSV exports for spreadsheets that are written in parallel and round-trip losslessly."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType, TimestampType

from tallyhouse.functions.clock import format_utc_timestamp

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Roughly the row limit of a spreadsheet.
ROWS_PER_FILE = 1_000_000
# All files go into this single partition directory, so Spark can overwrite them as a unit.
_EDITION, _CURRENT = "edition", "current"
_EXPORT_ENTRY_PATTERN = re.compile(
    rf"{_EDITION}={_CURRENT}|\.spark-staging-[0-9a-f-]+"
    r"|\.?(part-[0-9]+-[0-9a-f.-]+\.csv|_SUCCESS|_temporary)(\.crc)?"
)


def format_for_export(df: DataFrame) -> DataFrame:
    """Format timestamp columns as UTC strings so that spreadsheets cannot shift or round them."""
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    return df.withColumns(
        {name: format_utc_timestamp(name) for name in timestamp_columns}
    )


def write_export(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the export in ``folder`` and return a scan of the new export.

    Files are staged first and replace the ``edition=current`` partition only once all are
    complete, so a failed write leaves the previous export intact. Raises ``FileExistsError`` if the
    directory contains unrelated files, so a mistyped path cannot cause data loss.
    """
    spark = df.sparkSession
    formatted = format_for_export(df)
    current_path = _current_export_path(folder)
    previous_files = _list_names(spark, current_path)
    root_entries = _list_names(spark, folder)
    for name in sorted(root_entries | previous_files):
        if not _EXPORT_ENTRY_PATTERN.fullmatch(name) or (
            name in root_entries and name.endswith(".csv")
        ):
            raise FileExistsError(
                f"{folder} is not an export folder: it holds {name!r}."
            )
    writer = formatted.select("*", lit(_CURRENT).alias(_EDITION)).write.partitionBy(
        _EDITION
    )
    writer.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=ROWS_PER_FILE,
        partitionOverwriteMode="dynamic",
    )
    writer.csv(folder, mode="overwrite")
    if _list_names(spark, current_path) == previous_files:
        # Dynamic partition overwrite is a no-op for empty input, so overwrite the path directly.
        formatted.limit(0).write.options(**_CSV_OPTIONS).csv(
            current_path, mode="overwrite"
        )
    return read_export(spark, folder, formatted.schema)


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read an export, parsing empty fields as null and ``""`` as the empty string."""
    # Spark matches nullValue even in quoted fields, so use a sentinel that cannot occur in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(_current_export_path(folder))


def _current_export_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{_EDITION}={_CURRENT}"


def _list_names(spark: SparkSession, folder: str) -> set[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = file_system.listStatus(path) if file_system.exists(path) else ()
    return {status.getPath().getName() for status in statuses}
