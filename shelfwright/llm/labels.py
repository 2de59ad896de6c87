"""Join documents with their training labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.scaling.sizes import broadcast_if_small
from shelfwright.storage import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, mod ``n_folds``, is ``fold``; false for null."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``text, label`` for the documents whose ``label_col`` in ``labels`` is 0 or 1.

    Null ids and labels are ignored, duplicate labels count once, and documents with conflicting
    labels are dropped. The text is the only feature passed to a model.
    """
    consistent_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    label_lookup = broadcast_if_small(materialize(consistent_labels.drop("highest")))
    return docs.select("doc_id", "text").join(label_lookup, "doc_id").drop("doc_id")
