"""Queries that compare the current run with the previous snapshot and update it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.operators import delta, history, reports
from shelfwright.queries.common import (
    output_folder,
    prior_snapshot,
    read_clean_records,
    read_records,
    read_snapshot,
)
from shelfwright.schema import RECORD_FIELDS
from shelfwright.sources.lists import write_list
from shelfwright.sources.snapshot import Snapshot, replace_snapshot
from shelfwright.sources.tables import save_table
from shelfwright.storage import Folder


def _get_or_create_snapshot_table(folder: Folder, data_dir: str) -> Folder:
    """Return the snapshot table in ``folder``, seeding it from the previous run if missing."""
    if not folder.latest_version():
        save_table(read_snapshot(folder.spark, data_dir), folder)
    return folder


def new_product_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return part numbers missing from the snapshot and save their URLs as a list to crawl."""
    records_df = read_records(spark, data_dir).select(
        "part_no", "ingest_seq", "maker", "item_url"
    )
    output = output_folder(spark, output_dir, "new_product_urls")
    known_parts_df = prior_snapshot(spark, data_dir).parts()
    new_parts_df = save_table(
        delta.new_parts(records_df, known_parts_df, "ingest_seq"), output / "parts"
    )
    urls_df = new_parts_df.filter("item_url != ''")
    (output / "urls").publish_version(
        lambda dest: write_list(urls_df, dest, "item_url", header="URL")
    )
    return new_parts_df


def part_no_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new products that appear known because another maker uses the same part number."""
    return delta.part_collisions(
        read_records(spark, data_dir), read_snapshot(spark, data_dir)
    )


def snapshot_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the snapshot with this run's records and return each distinct record's count."""
    table = _get_or_create_snapshot_table(
        output_folder(spark, output_dir, "snapshot_replace"), data_dir
    )
    snapshot_df = replace_snapshot(
        read_records(spark, data_dir).select(*RECORD_FIELDS), table
    )
    return snapshot_df.groupBy(*RECORD_FIELDS).agg(F.expr("count(*) AS copies"))


def snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a partial run into the snapshot table and return all rows with their ``origin``."""
    table = _get_or_create_snapshot_table(
        output_folder(spark, output_dir, "snapshot_upsert"), data_dir
    )
    merged_df = delta.merge_by_part(
        Snapshot.latest(table).records(), read_records(spark, data_dir)
    )
    return replace_snapshot(merged_df, table)


def snapshot_symmetric_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records that occur exactly once across the snapshot and the current run."""
    return delta.symmetric_difference(
        read_snapshot(spark, data_dir), read_records(spark, data_dir)
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return JANs added, removed, or changed in price, cost or stock since the snapshot."""
    return delta.catalog_changes(
        read_snapshot(spark, data_dir), read_records(spark, data_dir)
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw fields in the snapshot and this run to catch extraction errors before saving."""
    return reports.profile_fields(
        read_snapshot(spark, data_dir), read_records(spark, data_dir)
    )


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each product's list price and cost history with validity periods."""
    observations_df = read_clean_records(
        spark, data_dir, "jan", "scraped_at", "list_price", "cost"
    )
    history_df = history.price_history(observations_df)
    return save_table(history_df, output_folder(spark, output_dir, "price_history"))
