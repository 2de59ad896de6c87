"""Read and write the CP932 crawl control lists: makers, pending URLs and completed work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.charsets import (
    CP932,
    allow_japanese_charsets,
    decode_ignoring_errors,
    remove_unencodable_chars,
)
from shelfwright.operators.worklists import parse_entries_after_header
from shelfwright.sources.csv_files import csv_reader, csv_writer
from shelfwright.sources.tables import empty_table
from shelfwright.sources.worker_files import sort_for_write, file_position
from shelfwright.storage import Folder

_FILE_POSITION_TYPE = "struct<file: string, split: bigint, row: bigint>"


def write_list(
    df: DataFrame,
    path: str,
    column: str,
    *,
    header: str | None = None,
    order: str | None = None,
    per: str | None = None,
) -> None:
    """Write ``column`` as a CSV list, optionally sorted by ``order`` and partitioned by ``per``.

    Each entry is a single CP932 line, so line breaks and unencodable characters are removed.
    """
    partition_cols = [per] if per else []
    if order:
        df = sort_for_write(df, *partition_cols, order)
    entry = remove_unencodable_chars(F.translate(column, "\r\n", ""), CP932)
    entries_df = df.select(*partition_cols, entry.alias(header or column))
    csv_writer(entries_df, CP932).partitionBy(*partition_cols).csv(
        path, header=header is not None
    )


def write_maker_list(makers_df: DataFrame, path: str) -> None:
    """Write ``maker`` values as CSV, sorted by ``position``; quoting preserves line breaks."""
    names_df = sort_for_write(makers_df, "position").select(
        remove_unencodable_chars(F.col("maker"), CP932)
    )
    csv_writer(names_df.toDF("name"), CP932).csv(path, header=True)


def find_unencodable_makers(makers_df: DataFrame) -> DataFrame:
    """Return makers that CP932 cannot encode, with the name written to lists in ``saved_as``."""
    cleaned_df = makers_df.withColumn(
        "saved_as", remove_unencodable_chars(F.col("maker"), CP932)
    )
    return cleaned_df.filter("saved_as != maker")


def read_maker_list(location: Folder) -> DataFrame:
    """Read the first CSV column as ``line_id, maker``, in the :func:`write_maker_list` format."""
    reader = csv_reader(location.spark, CP932).schema("maker string")
    raw_df = reader.csv(
        location.path, header=True, multiLine=True, recursiveFileLookup=True
    )
    return raw_df.select(file_position().alias("line_id"), "maker")


def read_list(location: Folder) -> DataFrame:
    """Read the first column of lists with a header as ``line_id, entry``; empty if missing."""
    lines_df = read_list_lines(location).withColumn("file", F.col("line_id.file"))
    return parse_entries_after_header(lines_df, "file").drop("file")


def read_list_lines(location: Folder) -> DataFrame:
    """Read headerless lists as ``line_id, line``, decoded but not parsed; empty if missing."""
    if not location.exists():
        return empty_table(
            location.spark, f"line_id {_FILE_POSITION_TYPE}, line string"
        )
    allow_japanese_charsets(location.spark)
    raw_df = location.spark.read.text(location.path, recursiveFileLookup=True)
    line = decode_ignoring_errors(F.col("value").cast("binary"), CP932)
    return raw_df.select(file_position().alias("line_id"), line.alias("line"))
