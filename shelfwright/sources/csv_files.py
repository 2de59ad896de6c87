"""Read and write spreadsheet-compatible CSV in Japanese encodings."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from shelfwright.functions.charsets import allow_japanese_charsets

# Escape quotes by doubling, preserve surrounding whitespace and write "" as an empty field.
_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Defaults to NUL, which the reader then drops. U+FFFF is not in any Japanese charset.
    "charToEscapeQuoteEscaping": chr(0xFFFF),
}


def csv_reader(spark: SparkSession, charset: str) -> DataFrameReader:
    """Return a reader configured for the CSV dialect; call ``.csv(path)`` to load data."""
    allow_japanese_charsets(spark)
    return spark.read.options(encoding=charset, **_DIALECT)


def csv_writer(df: DataFrame, charset: str) -> DataFrameWriter:
    """Return a writer configured for the CSV dialect; ``df`` must be encodable in ``charset``."""
    allow_japanese_charsets(df.sparkSession)
    return df.write.options(encoding=charset, **_DIALECT)
