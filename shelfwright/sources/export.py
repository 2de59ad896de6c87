"""Read and write catalogue exports: timestamped Shift-JIS CSV with Japanese headers."""

import logging
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.charsets import SHIFT_JIS, remove_unencodable_chars
from shelfwright.functions.text import null_to_empty, replace
from shelfwright.scaling.ordering import with_position
from shelfwright.schema import EXPORT_HEADERS, require_columns
from shelfwright.sources.csv_files import csv_reader, csv_writer
from shelfwright.sources.worker_files import file_position
from shelfwright.storage import Folder

logger = logging.getLogger(__name__)

_NUMERIC_COLUMNS = ("stock", "proper_stock")
# Schema of an export when read back.
EXPORT_SCHEMA = ", ".join(
    f"{c} {'bigint' if c in _NUMERIC_COLUMNS else 'string'}" for c in EXPORT_HEADERS
)
# After cleaning, these columns contain only digits or fixed labels, always encodable in Shift-JIS.
_ENCODABLE_COLUMNS = (
    "jan",
    "made_to_order",
    "special_order",
    "order_unit",
    *_NUMERIC_COLUMNS,
)
# Export amounts as text so the buyer also receives non-numeric values such as "ask us".
AMOUNT_TEXT_COLUMNS = {"list_price": "list_price_text", "cost": "cost_text"}
# The JIS X 0208 dash is U+2015 in the shop's text but U+2014 in the JVM's Shift-JIS mapping.
_DASH, _JVM_DASH = "\u2015", "\u2014"
_MAX_ERROR_EXAMPLES = 10


class DuplicateJanError(ValueError):
    """Raised when a catalogue being exported contains duplicate JANs."""


def _replace_if_shift_jis(text: Column, old: str, new: str, charset: str) -> Column:
    return replace(text, old, new) if charset == SHIFT_JIS else text


@cache
def _file_columns(charset: str) -> list[Column]:
    def format_column(name: str) -> Column:
        value = F.col(AMOUNT_TEXT_COLUMNS.get(name, name))
        if name in _ENCODABLE_COLUMNS:
            return value
        return _replace_if_shift_jis(
            remove_unencodable_chars(value, charset), _DASH, _JVM_DASH, charset
        )

    return [
        format_column(name).alias(header) for name, header in EXPORT_HEADERS.items()
    ]


@cache
def _table_columns(charset: str) -> list[Column]:
    def parse_column(name: str, header: str) -> Column:
        if name in _NUMERIC_COLUMNS:
            return F.col(header).try_cast("bigint")
        return _replace_if_shift_jis(null_to_empty(header), _JVM_DASH, _DASH, charset)

    return [
        parse_column(name, header).alias(name)
        for name, header in EXPORT_HEADERS.items()
    ]


def _scan_export(location: Folder, charset: str) -> DataFrame:
    df = csv_reader(location.spark, charset).csv(location.path, header=True)
    require_columns(df, EXPORT_HEADERS.values())
    return df


def read_export(location: Folder, charset: str = SHIFT_JIS) -> DataFrame:
    """Read the fourteen catalogue columns from an export file or folder, matching by header."""
    return _scan_export(location, charset).select(_table_columns(charset))


def read_numbered_export(location: Folder, charset: str = SHIFT_JIS) -> DataFrame:
    """Read an export and prepend a 1-based ``row_no``, ordered by part file name and position."""
    df = _scan_export(location, charset).select(
        file_position().alias("place"), *_table_columns(charset)
    )
    numbered_df = with_position(df, "position", order="place")
    return numbered_df.selectExpr("position + 1 AS row_no", *EXPORT_HEADERS)


def require_unique_jans(catalog_df: DataFrame) -> None:
    """Raise :class:`DuplicateJanError`, with a few examples, if any JAN is duplicated."""
    duplicates = (
        catalog_df.groupBy("jan").count().filter("count > 1").take(_MAX_ERROR_EXAMPLES)
    )
    if duplicates:
        raise DuplicateJanError(
            f"repeated JANs, such as {sorted(row.jan for row in duplicates)}"
        )


def write_export(
    catalog_df: DataFrame,
    root: Folder,
    run_time: datetime | None = None,
    charset: str = SHIFT_JIS,
) -> Folder:
    """Export cleaned records to ``csv/YYYYMMDD/HHMMSSffffff.csv`` under ``root``.

    The export is a folder of part files, each with a header. It is published atomically after a
    JAN uniqueness check and never overwrites an earlier export. Characters that ``charset`` cannot
    encode are dropped; CP932 drops fewer than Shift-JIS, but the buyer must support it.
    """
    run_time = run_time or datetime.now()
    date_folder = root / "csv" / f"{run_time:%Y%m%d}"
    name = f"{run_time:%H%M%S%f}.csv"
    if (date_folder / name).exists():
        raise FileExistsError((date_folder / name).path)

    def write_and_validate(path: str) -> None:
        csv_writer(catalog_df.select(_file_columns(charset)), charset).csv(
            path, header=True
        )
        require_unique_jans(read_export(Folder(root.spark, path), charset))

    export_folder = date_folder.publish(name, write_and_validate)
    logger.info("delivered %s", export_folder.path)
    return export_folder
