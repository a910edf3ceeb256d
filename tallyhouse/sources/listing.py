"""File listing utilities, including detection of hidden files that Spark silently skips."""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_listing_config, session_settings

# Spark skips files and directories whose name starts with ".", or with "_" unless it contains "=".
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*)(/|\Z)")
# Checksums, success markers and temporary files written by Hadoop and Spark.
_INTERNAL_FILE_PATTERN = re.compile(
    r"/\.[^/]*\.crc\Z|/_SUCCESS\Z|/_temporary/|\._COPYING_\Z"
)
_MAX_PATHS_IN_ERROR = 10
# Maximum number of paths listed per batch when walking a directory tree.
PATHS_AT_ONCE = 1_000


class HiddenFilesError(RuntimeError):
    """Raised when Spark would skip input files because it treats their paths as hidden."""


def scan_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    name_glob: str = "*",
    **options: str,
) -> DataFrame:
    """Recursively read the files under ``paths`` whose names match ``name_glob``."""
    roots = [paths] if isinstance(paths, str) else list(paths)
    with session_settings(spark, get_listing_config(spark)):
        return spark.read.load(
            roots, pathGlobFilter=name_glob, recursiveFileLookup=True, **options
        )


def list_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` of all files under ``folder``, even empty ones, without opening them."""
    paths = scan_files(spark, folder, format="binaryFile").inputFiles()
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))


def collect_reader_paths(files: DataFrame) -> list[str]:
    """Collect the ``file_path`` column as URL-decoded, glob-escaped paths for Spark readers.

    A file scan holds the same list on the driver anyway.
    """
    paths = files.select("file_path").toArrow()["file_path"].to_pylist()
    return [escape_glob(unquote(path)) for path in paths]


def escape_glob(text: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob."""
    return "".join(f"\\{char}" if char in "\\*?[]{}," else char for char in text)


def check_no_hidden_files(
    spark: SparkSession, folder: str, name_glob: str = "*"
) -> None:
    """Raise ``HiddenFilesError`` if a matching file is hidden or in a hidden subdirectory.

    Spark cannot be configured to read these files, and skipping them would silently lose data.
    """
    hadoop = spark._jvm.org.apache.hadoop
    pattern = hadoop.fs.Path(folder)
    file_system = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    hidden_paths = []
    for status in file_system.globStatus(pattern) or ():
        root = (
            status.getPath() if status.isDirectory() else status.getPath().getParent()
        )
        root_len = len(root.toString().rstrip("/"))
        hidden_paths += [
            path
            for path in _walk(spark, file_system, status.getPath(), name_glob)
            if _HIDDEN_PATH_PATTERN.search(path, root_len)
            and not _INTERNAL_FILE_PATTERN.search(path, root_len)
        ]
    if hidden_paths:
        raise HiddenFilesError(
            f"Spark cannot read names that start with '.' or '_'. Rename or remove {len(hidden_paths)} "
            f"file(s), such as: {', '.join(sorted(hidden_paths)[:_MAX_PATHS_IN_ERROR])}"
        )


def _walk(
    spark: SparkSession, file_system: JavaObject, top: JavaObject, name_glob: str
) -> Iterator[str]:
    """Yield file paths matching ``name_glob`` depth-first, without holding the full tree in memory."""
    jvm = spark._jvm
    to_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    as_sequence = jvm.scala.Predef.genericWrapArray
    deep_equals = jvm.java.util.Objects.deepEquals
    glob_filter = jvm.org.apache.hadoop.fs.GlobFilter(name_glob)
    stack = [to_paths(file_system.listStatus(top))]
    while stack:
        paths = stack.pop()
        if (count := len(paths)) > PATHS_AT_ONCE:
            path_seq = as_sequence(paths)
            stack += [
                path_seq.take(count // 2).array(),
                path_seq.drop(count // 2).array(),
            ]
        # Listing a file returns the file itself, so repeated listing converges once only files remain.
        elif not deep_equals(
            paths, children := to_paths(file_system.listStatus(paths))
        ):
            stack.append(children)
        elif joined_paths := as_sequence(
            to_paths(file_system.listStatus(paths, glob_filter))
        ).mkString("\0"):
            yield from joined_paths.split("\0")
