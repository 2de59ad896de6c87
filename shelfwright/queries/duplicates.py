"""Queries for duplicate, conflicting and missing product codes."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import dedup, identity
from shelfwright.operators.similar_names import find_similar_names
from shelfwright.queries.common import read_clean_records, read_records
from shelfwright.sources.export import require_unique_jans


def jan_repeat_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record of a duplicated JAN as the first occurrence, a duplicate or a conflict."""
    return dedup.mark_duplicates(read_clean_records(spark, data_dir))


def jan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, names, part numbers and makers for each duplicated JAN."""
    return dedup.audit_duplicates(read_clean_records(spark, data_dir))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cleaned record for each JAN, regardless of margin."""
    return dedup.keep_first(read_clean_records(spark, data_dir), "ingest_seq")


def dedup_prefer_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned records by JAN, preferring those with an order unit."""
    return dedup.keep_first_lot(read_clean_records(spark, data_dir), "ingest_seq")


def dedup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cleaned record for each JAN whose records agree on name and part number."""
    return dedup.keep_agreed(read_clean_records(spark, data_dir), "ingest_seq")


def dedup_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with the legacy export policy, which drops all but one of the conflicting JANs."""
    catalog = dedup.keep_legacy(read_clean_records(spark, data_dir), "ingest_seq")
    require_unique_jans(catalog)
    return catalog


def jan_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose cleaned JAN is not a valid barcode; padding makes any digits look like one."""
    invalid_records = identity.find_invalid_jans(read_records(spark, data_dir))
    return invalid_records.select("ingest_seq", "jan", "maker", "part_no", "problem")


def jan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record without a JAN, propose the JAN that other records of the same part agree on."""
    return identity.propose_jans(read_records(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into connected components linked by shared JANs and part numbers."""
    return identity.build_identity_groups(read_records(spark, data_dir))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of JANs from the same maker with near-duplicate names."""
    product_names = read_clean_records(spark, data_dir, "jan", "maker", "name")
    return find_similar_names(dedup.keep_first(product_names, "ingest_seq"))
