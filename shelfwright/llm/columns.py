"""Helpers for passing input columns through a transformation without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_passthrough_columns(df: DataFrame, *used_cols: str) -> DataFrame:
    """Rename all columns except ``used_cols`` to avoid collisions with intermediate columns."""
    return df.toDF(
        *(c if c in used_cols else f"_aside{i}" for i, c in enumerate(df.columns))
    )


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Select the input columns under their names in ``original_df``, followed by ``result_cols``."""
    restored_cols = [
        F.col(f"_aside{i}" if f"_aside{i}" in df.columns else name).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in result_cols
    ]
    return df.select(*restored_cols, *result_cols)


def document_key() -> Column:
    """Return a key for joining results back to their text, even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
