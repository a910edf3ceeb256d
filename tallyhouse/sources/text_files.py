"""Read text files as numbered lines, enriched with metadata from each file's header.

All readers take a ``describe`` callback. It receives one row per file, with the first lines in
``head``, and adds the metadata columns that every line of that file needs, such as field
positions. This way a header is parsed once per file rather than once per line.

Lines end in LF or CRLF, ``line_no`` is 1-based, and a leading byte order mark (BOM) is stripped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
)

from tallyhouse.operators.partitioning import (
    balanced_join,
    estimate_size_bytes,
    repartition_if_small,
)
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.scratch import materialize, materialized
from tallyhouse.session import core_count
from tallyhouse.sources.listing import (
    escape_glob,
    collect_reader_paths,
    check_no_hidden_files,
    scan_files,
)

Describe = Callable[[DataFrame], DataFrame]

# A file up to this size is read by one task. A larger one is read in parallel splits.
WHOLE_FILE_BYTES = 8 << 20
# Maximum number of large files to read by explicit path. Above this, the folder is listed again.
_MAX_NAMED_FILES = 1_000
BLOCK_LINES = 1_000
_FULL_SPLIT_BYTES = 128 << 20
# All files are treated as plain text, but Spark's text reader would try to decompress these.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def with_head(files: DataFrame, head_lines: int) -> DataFrame:
    """Replace ``file_text`` with the array columns ``lines`` and ``head``."""
    text = col("file_text")
    has_bom = text.startswith("\N{BYTE ORDER MARK}")
    without_bom = when(has_bom, substr(text, lit(2))).otherwise(text)
    lines = split(replace(without_bom, lit("\r\n"), lit("\n")), "\n")
    files_with_lines = evaluate_once(files, lines=lines).drop("file_text")
    return files_with_lines.withColumn("head", F.slice("lines", 1, head_lines))


def split_lines(files: DataFrame, describe: Describe, head_lines: int) -> DataFrame:
    """Split ``file_text`` into one row per line, keeping the other columns.

    If the input is small enough for one long file to cause a straggler task, blocks of lines are
    repartitioned across all cores.
    """
    files_with_metadata = describe(with_head(files, head_lines)).drop("head")
    block_starts = sequence(lit(1), size("lines"), lit(BLOCK_LINES))
    blocks = files_with_metadata.withColumn("_first", explode(block_starts))
    blocks = blocks.withColumn("lines", F.slice("lines", col("_first"), BLOCK_LINES))
    partition_key = xxhash64(*blocks.columns)
    blocks = repartition_if_small(
        blocks, partition_key, estimate_size_bytes(files), _FULL_SPLIT_BYTES
    )
    return _explode_lines(blocks, col("_first")).drop("_first")


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    describe: Describe,
    head_lines: int,
    name_glob: str = "*",
) -> DataFrame:
    """Read lines recursively from the files in ``paths``, with ``file_path`` and ``file_name``."""
    files = list_files(spark, paths, name_glob)
    whole_files = _coalesce_small_files(
        files.filter(~_should_split()).drop("file_bytes")
    )
    lines = _extract_whole_file_lines(whole_files, describe, head_lines)
    large_files = (
        files.filter(_should_split()).select("file_path").take(_MAX_NAMED_FILES + 1)
    )
    if not large_files:
        return lines
    if len(large_files) <= _MAX_NAMED_FILES:
        paths = [escape_glob(unquote(row.file_path)) for row in large_files]
    text = scan_files(spark, paths, name_glob, format="text", lineSep="\n")
    return lines.unionByName(_extract_large_file_lines(text, describe, head_lines))


def decode_file_stream(files: DataFrame) -> DataFrame:
    """Decode a stream of binary files into ``file_path``, ``file_name`` and ``file_text``.

    A file that is too large for one task is not opened, and its text is null.
    """
    files = files.select("content", "_metadata")
    whole_files = files.filter(~_should_split()).select(*_file_columns(), _file_text())
    large_files = files.filter(_should_split()).select(*_file_columns())
    return whole_files.unionByName(large_files, allowMissingColumns=True)


@contextmanager
def arrived_lines(
    arrival: DataFrame, describe: Describe, head_lines: int
) -> Iterator[DataFrame]:
    """Yield the lines of a ``decode_file_stream`` micro-batch, in the format of ``read_lines``.

    Each file is opened once. Only the paths of large files are collected, to read them in splits.
    """
    with materialized(_coalesce_small_files(arrival, merged=256), "arrival") as files:
        is_large = isnull("file_text")
        lines = _extract_whole_file_lines(files.filter(~is_large), describe, head_lines)
        if large_paths := collect_reader_paths(files.filter(is_large)):
            text = scan_files(
                arrival.sparkSession, large_paths, format="text", lineSep="\n"
            )
            lines = lines.unionByName(
                _extract_large_file_lines(text, describe, head_lines)
            )
        yield lines


def list_files(
    spark: SparkSession, paths: str | Sequence[str], name_glob: str = "*"
) -> DataFrame:
    """Return one row per non-empty file matching ``name_glob``. Content is read only if used.

    ``paths`` is a folder or a list of previously discovered files. Raises an error if the folder
    contains a file that Spark would skip because a name starts with ``.`` or ``_``.
    """
    if isinstance(paths, str):
        check_no_hidden_files(spark, paths, name_glob)
    return scan_files(spark, paths, name_glob, format="binaryFile").select(
        *_file_columns(),
        col("_metadata.file_size").alias("file_bytes"),
        _file_text(),
    )


def extract_path_id(name: str, default: Column | None = None) -> Column:
    """Extract the ID from the innermost ``<name>=<number>`` folder in ``file_path``.

    If there is no such folder, fall back to ``default``, or else to a hash of the path that
    distinguishes files. A non-integer value in the folder name raises an error.
    """
    raw_id = regexp_extract("file_path", rf".*/{name}=([^/]*)/", 1)
    error_message = concat(lit(f"The {name} is not a whole number in "), "file_path")
    parsed_id = when(raw_id.rlike(r"\A-?[0-9]+\z"), raw_id.try_cast("bigint"))
    path_id = when(
        col("file_path").rlike(f"/{name}=[^/]*/"),
        coalesce(parsed_id, raise_error(error_message)),
    )
    return path_id.otherwise(xxhash64("file_path") if default is None else default)


def _coalesce_small_files(files: DataFrame, merged: int = 8) -> DataFrame:
    """Coalesce partitions to cut task overhead, as Spark packs only a few dozen files into each."""
    num_partitions = files.rdd.getNumPartitions()
    partitions_by_size = estimate_size_bytes(files) // WHOLE_FILE_BYTES
    partitions_by_cores = 2 * core_count(files.sparkSession)
    return files.coalesce(
        max(
            num_partitions // merged,
            min(num_partitions, partitions_by_size),
            partitions_by_cores,
        )
    )


def _should_split() -> Column:
    is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
    return is_large & ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)


def _file_columns() -> list[Column]:
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return [col("_metadata.file_path").alias("file_path"), name.alias("file_name")]


def _file_text() -> Column:
    return make_valid_utf8(col("content").cast("string")).alias("file_text")


def _extract_whole_file_lines(
    files: DataFrame, describe: Describe, head_lines: int
) -> DataFrame:
    return _explode_lines(describe(with_head(files, head_lines)).drop("head"), lit(1))


def _explode_lines(files: DataFrame, first_line_no: Column) -> DataFrame:
    lines = files.select("*", posexplode("lines").alias("_index", "line"))
    return lines.withColumn("line_no", first_line_no + col("_index")).drop(
        "lines", "_index"
    )


def _extract_large_file_lines(
    text: DataFrame, describe: Describe, head_lines: int
) -> DataFrame:
    """Number the lines within each split, then offset them by the line count of earlier splits."""
    # Materialize the nondeterministic sequence numbers so that both consumers see the same values.
    raw_lines = materialize(
        text.filter(_should_split()).select(
            *_file_columns(),
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_sequence"),
            make_valid_utf8("value").alias("line"),
            (octet_length("value") + 1).alias("_bytes"),
            col("_metadata.file_size").alias("_size"),
        ),
        "lines",
    )
    file_window = Window.partitionBy("file_path")
    cumulative_lines = F.sum("_lines").over(file_window.orderBy("_split"))
    # Counting one LF per line exceeds the file size by one byte if there is no trailing newline.
    # Compare modulo 3 to allow for a three-byte BOM, which the reader strips.
    no_trailing_newline = (
        pmod(F.sum("_bytes").over(file_window) - col("_size"), lit(3)) == 1
    )
    split_offsets = (
        raw_lines.groupBy("file_path", "_split", "_size")
        .agg(
            count("*").alias("_lines"),
            F.max("_sequence").alias("_last"),
            F.sum("_bytes").alias("_bytes"),
        )
        .select(
            "file_path",
            "_split",
            (cumulative_lines - col("_last")).alias("_shift"),
            when(no_trailing_newline, F.sum("_lines").over(file_window)).alias(
                "_unended"
            ),
        )
    )
    line_no = (col("_sequence") + col("_shift")).cast("int")
    without_cr = regexp_replace("line", r"\r\z", "")
    line = when(line_no == col("_unended"), col("line")).otherwise(without_cr)
    lines = raw_lines.join(split_offsets, ["file_path", "_split"])
    lines = lines.select(
        "file_path", "file_name", line_no.alias("line_no"), line.alias("line")
    )
    heads = (
        lines.filter(col("line_no") <= head_lines)
        .groupBy("file_path", "file_name")
        .agg(sort_array(collect_list(struct("line_no", "line")))["line"].alias("head"))
    )
    return balanced_join(
        lines.drop("file_name"), describe(heads).drop("head"), ["file_path"]
    )
