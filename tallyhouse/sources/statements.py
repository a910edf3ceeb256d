"""Bank exports in several CSV layouts, detected from each file's name and header.

Files come from a folder, or from a DataFrame with ``file_name`` and ``file_text``. In a folder,
IDs are parsed from the subfolders ``owner_id=<n>``, ``account_id=<n>`` and ``file_id=<n>``. The
owner and account IDs default to 0 and the file ID defaults to a hash of the path, so a single
user's flat download folder also works.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from tallyhouse.functions.csv_text import (
    get_field,
    find_header_positions,
    split_fields,
    unquote,
)
from tallyhouse.functions.nested import collection_literal
from tallyhouse.functions.parsing import parse_amount, parse_us_date
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.sources import text_files

FIELDS = (
    "date",
    "post_date",
    "description",
    "bank_category",
    "amount",
    "balance",
    "entry_type",
    "details",
    "check_number",
    "memo",
)
REQUIRED_FIELDS = ("date", "description", "amount")
NO_BANK_CATEGORY = "None"

# Field-to-header mappings shared by every layout that has these columns.
_COMMON_COLUMNS = {
    "description": "Description",
    "amount": "Amount",
    "post_date": "Post Date",
    "entry_type": "Type",
    "details": "Details",
    "check_number": "Check or Slip #",
    "memo": "Memo",
}
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "date": parse_us_date,
    "post_date": parse_us_date,
    "amount": parse_amount,
    "balance": parse_amount,
}


@dataclass(frozen=True)
class Layout:
    """Detection rules and column mapping for one export format.

    A file matches if its name contains one of ``name_tokens`` (case-sensitive) and its header
    has ``marker_column``, if one is given. If the layout has no ``bank_category`` column, that
    field defaults to the string ``"None"``.
    """

    name: str
    name_tokens: tuple[str, ...]
    columns: Mapping[str, str] = field(hash=False)
    header_line: int = 1
    marker_column: str | None = None
    newest_first: bool = True

    @property
    def schema(self) -> list[str | None]:
        """The header name of each of ``FIELDS``, or ``None`` if the layout has no such column."""
        return [self.columns.get(name, _COMMON_COLUMNS.get(name)) for name in FIELDS]

    def fits(self) -> Column:
        """Return a predicate on ``file_name`` and ``head`` matching files with this layout."""
        name_matches = lit(False)
        for token in self.name_tokens:
            name_matches |= col("file_name").contains(token)
        if self.marker_column is None:
            return name_matches
        header_names = transform(
            split_fields(_get_head_line(self.header_line)), unquote
        )
        return name_matches & array_contains(header_names, self.marker_column)


CHECKING = Layout(
    "checking",
    name_tokens=("bank", "Bank"),
    columns={"date": "Posting Date", "balance": "Balance"},
    marker_column="Details",
)
CARD = Layout(
    "card",
    name_tokens=("bank", "Bank"),
    columns={"date": "Transaction Date", "bank_category": "Category"},
)
PREAMBLE = Layout(
    "preamble",
    name_tokens=("stmt",),
    columns={"date": "Date", "balance": "Running Bal."},
    header_line=7,
    newest_first=False,
)
# Order matters: the first matching layout is used.
LAYOUTS = (CHECKING, CARD, PREAMBLE)


def build_layouts(
    bank_tokens: Sequence[str], preamble_tokens: Sequence[str]
) -> list[Layout]:
    """Return the standard layouts with custom file name tokens."""
    layout_tokens = bank_tokens, bank_tokens, preamble_tokens
    return [
        replace(layout, name_tokens=tuple(tokens))
        for layout, tokens in zip(LAYOUTS, layout_tokens)
    ]


def build_name_glob(layouts: Sequence[Layout] = LAYOUTS) -> str:
    """Return a glob matching candidate statement file names, to avoid opening other files."""
    tokens = sorted({token for layout in layouts for token in layout.name_tokens})
    return "*{%s}*" % ",".join(map(text_files.escape_glob, tokens))


def describe_files(files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add the detected ``layout``, ``header`` and field ``positions`` to each file row.

    The layout is null for files that are not statements.
    """
    heads = text_files.with_head(files, _max_header_line(layouts)).drop("lines")
    return _detect_layout(heads, layouts).drop("head")


def extract_lines(files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Split a DataFrame of files into lines, ready for ``with_fields`` or ``extract_entries``."""

    def add_file_metadata(heads: DataFrame) -> DataFrame:
        return _detect_layout(heads, layouts).drop("header")

    return text_files.split_lines(files, add_file_metadata, _max_header_line(layouts))


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Read statements recursively from ``paths`` and return their lines, like ``extract_lines``."""
    describe = _make_path_describer(layouts)
    return text_files.read_lines(
        spark, paths, describe, _max_header_line(layouts), build_name_glob(layouts)
    )


def open_batch_lines(
    batch_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> AbstractContextManager[DataFrame]:
    """Open a ``text_files.decode_file_stream`` micro-batch as lines, like ``read_lines``."""
    return text_files.arrived_lines(
        batch_df, _make_path_describer(layouts), _max_header_line(layouts)
    )


def is_data_line() -> Column:
    """Return a predicate matching non-empty lines after a statement's header."""
    below_header = coalesce(col("line_no") > col("header_line"), lit(False))
    return below_header & (col("line") != "")


def position(name: str) -> Column:
    """Return a field's 1-based position in the file's header, or 0 if the column is missing."""
    return get("positions", FIELDS.index(name))


def with_fields(lines: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Add typed fields to each line. Empty, missing or unparseable fields are null."""
    cells = when(is_data_line(), split_fields(col("line")))
    raw_columns = {name: get_field(col("_cells"), position(name)) for name in fields}
    if "bank_category" in raw_columns:
        source_category = when(col("has_bank_category"), raw_columns["bank_category"])
        raw_columns["bank_category"] = source_category.otherwise(NO_BANK_CATEGORY)
    raw_df = evaluate_once(lines, _cells=cells).withColumns(raw_columns).drop("_cells")
    typed_columns = {
        name: parse(col(name)) for name, parse in _PARSERS.items() if name in fields
    }
    return evaluate_once(raw_df, **typed_columns) if typed_columns else raw_df


def extract_entries(
    lines: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return the data lines with typed fields, keeping invalid and duplicate records."""
    return with_fields(lines.filter(is_data_line()), fields)


def _max_header_line(layouts: Sequence[Layout]) -> int:
    return max(layout.header_line for layout in layouts)


def _make_path_describer(layouts: Sequence[Layout]) -> text_files.Describe:
    ids = {
        name: text_files.extract_path_id(name, lit(0))
        for name in ("owner_id", "account_id")
    }
    ids["file_id"] = text_files.extract_path_id("file_id")

    def add_file_metadata(heads: DataFrame) -> DataFrame:
        return evaluate_once(_detect_layout(heads, layouts).drop("header"), **ids)

    return add_file_metadata


def _detect_layout(heads: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    layout_specs = collection_literal(
        [
            {"name": layout.name, "line": layout.header_line, "columns": layout.schema}
            for layout in layouts
        ],
        "ARRAY<STRUCT<name: STRING, line: INT, columns: ARRAY<STRING>>>",
    )
    match_index = coalesce(
        *(when(layout.fits(), index) for index, layout in enumerate(layouts))
    )
    layout_df = evaluate_once(heads, _layout=get(layout_specs, match_index))
    layout_df = layout_df.withColumn("header", _get_head_line(col("_layout.line")))
    columns = col("_layout.columns")
    metadata_df = evaluate_once(
        layout_df, _names=split_fields(col("header"))
    ).withColumns(
        {
            "layout": col("_layout.name"),
            "header_line": col("_layout.line"),
            "has_bank_category": get(
                columns, FIELDS.index("bank_category")
            ).isNotNull(),
            "positions": find_header_positions(col("_names"), columns),
        }
    )
    return metadata_df.drop("_layout", "_names")


def _get_head_line(line_no: Column | int) -> Column:
    return coalesce(get("head", line_no - 1), lit(""))
