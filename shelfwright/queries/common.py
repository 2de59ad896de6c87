"""Helpers shared by the query modules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.cleaning import clean_records
from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.schema import CATALOG_FIELDS
from shelfwright.sources.snapshot import Snapshot
from shelfwright.sources.tables import read_table, table_path
from shelfwright.storage import Folder, shared_folder

logger = logging.getLogger(__name__)


def output_folder(
    spark: SparkSession, output_dir: str | None, query_name: str
) -> Folder:
    """Return the folder at ``output_dir``, or a new shared folder named after the query."""
    folder = (
        Folder(spark, output_dir) if output_dir else shared_folder(spark, query_name)
    )
    logger.info("%s writes to %s", query_name, folder.path)
    return folder


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current run's raw records."""
    return read_table(spark, data_dir, "raw_records")


def prior_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return the previous run's snapshot, if any: a plain table or one managed by the refresh job."""
    return Snapshot.latest(Folder(spark, table_path(data_dir, "prior_snapshot")))


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from the previous run's snapshot."""
    return prior_snapshot(spark, data_dir).records()


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's searchable catalogue."""
    return read_table(spark, data_dir, "site_listings")


def read_listing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings, repartitioned if needed for queries that scan every name and part number."""
    return repartition_if_needed(read_listings(spark, data_dir), "maker", "base_price")


def read_clean_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return this run's cleaned records with ``ingest_seq`` and ``columns`` (default: all 14)."""
    cleaned = clean_records(read_records(spark, data_dir))
    return cleaned.select("ingest_seq", *(columns or CATALOG_FIELDS))
