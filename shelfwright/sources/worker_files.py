"""Read and write crawl worker output files: headerless lines of raw CP932 bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.sources.tables import empty_table
from shelfwright.storage import Folder

# Matches files named output_<n>.txt and files directly under a process_no=<n> partition folder.
WORKER_PATH_PATTERN = r"/(?:output_(?=-?\d+\.txt$)|process_no=(?=-?\d+/[^/]+$))(-?\d+)"
_LINES_SCHEMA = "line_id struct<file: string, split: bigint, row: bigint>, process_no bigint, line binary"
# Spark pads part file numbers to five digits; any more files would not sort correctly by name.
_MAX_PARTS = 100_000


def file_position() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file.

    Spark assigns splits to tasks by size, so a row counter alone would not preserve file order. The
    key needs no shuffle or second pass, but must be selected directly from the file scan.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )


def sort_for_write(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort ``df`` so its part files, in name order, follow ``sort_cols``."""
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_PARTS:
        return df.repartitionByRange(_MAX_PARTS, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _scan_text(location: Folder) -> DataFrame:
    return location.spark.read.text(
        location.path, lineSep="\n", recursiveFileLookup=True
    )


def _to_lines(raw_df: DataFrame, process_no: Column) -> DataFrame:
    # The text source does not validate encoding, so casting to binary returns the original bytes.
    return raw_df.select(
        file_position().alias("line_id"),
        process_no.cast("bigint").alias("process_no"),
        F.col("value").cast("binary").alias("line"),
    )


def read_worker_files(folder: Folder) -> DataFrame:
    """Recursively read worker files as ``line_id, process_no, line``, ignoring other files."""
    if not folder.exists():
        return empty_table(folder.spark, _LINES_SCHEMA)
    path = F.col("_metadata.file_path")
    raw_df = _scan_text(folder).filter(path.rlike(WORKER_PATH_PATTERN))
    return _to_lines(raw_df, F.regexp_extract(path, WORKER_PATH_PATTERN, 1))


def read_merged_file(location: Folder) -> DataFrame:
    """Read a file, or a folder of its part files, as the output of a single worker."""
    return _to_lines(_scan_text(location), F.lit(0))


def write_worker_files(lines_df: DataFrame, path: str, *sort_cols: str) -> None:
    """Write ``line`` values partitioned by ``process_no`` and sorted by ``sort_cols``.

    A high-volume worker's output spans multiple part files.
    """
    sorted_df = sort_for_write(lines_df, "process_no", *sort_cols)
    text_df = sorted_df.select("process_no", F.col("line").cast("string"))
    text_df.write.partitionBy("process_no").text(path, lineSep="\n")
