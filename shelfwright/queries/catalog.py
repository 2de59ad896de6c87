"""Queries that transform raw records into the exported catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.operators import reports
from shelfwright.operators.cleaning import (
    clean_records,
    filter_profitable,
    margin_verdict,
)
from shelfwright.operators.dedup import keep_first
from shelfwright.operators.lines import parse_lines
from shelfwright.plans.refresh import SELLABLE_ONLY, ExportRules
from shelfwright.queries.common import output_folder, read_clean_records, read_records
from shelfwright.schema import CATALOG_FIELDS, RECORD_FIELDS
from shelfwright.shop import DEFAULT_SHOP, Shop
from shelfwright.sources.export import read_numbered_export
from shelfwright.sources.tables import read_table, save_table, table_path


def clean_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned codes and names of all records that have a JAN."""
    return read_clean_records(
        spark, data_dir, "jan", "part_no", "name", "item_url", "maker", "order_no"
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list price and cost as text and numbers, with placeholders for open or unknown prices."""
    return read_clean_records(
        spark, data_dir, "list_price_text", "list_price", "cost_text", "cost"
    )


def clean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three availability flags and the two stock quantities derived from them."""
    flag_columns = ("made_to_order", "special_order", "order_unit")
    return read_clean_records(spark, data_dir, *flag_columns, "stock", "proper_stock")


def clean_images(
    spark: SparkSession, data_dir: str, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Return absolute image URLs on the shop's host, blank for broken or placeholder images."""
    return clean_records(read_records(spark, data_dir), shop).select(
        "ingest_seq", "image_url"
    )


def records_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all cleaned records, including duplicates, as a typed table."""
    # Read with the stored schema: an explicit one would null-fill missing fields instead of failing.
    records = spark.read.parquet(table_path(data_dir, "raw_records"))
    cleaned = clean_records(records).select("ingest_seq", *CATALOG_FIELDS)
    return save_table(cleaned, output_folder(spark, output_dir, "records_clean"))


def sellable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cleaned record for each JAN, if its list price exceeds its cost."""
    return filter_profitable(
        keep_first(read_clean_records(spark, data_dir), "ingest_seq")
    )


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sellable catalogue as a dated Shift-JIS CSV and return the file's rows."""
    records = read_records(spark, data_dir).select("ingest_seq", *RECORD_FIELDS)
    export_root = output_folder(spark, output_dir, "export_csv")
    return SELLABLE_ONLY.deliver(records, export_root, "ingest_seq")


def export_arrival_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the workers' products in arrival order and return the numbered rows.

    JANs are ordered by first occurrence, so buyers can compare two exports line by line.
    """
    records = parse_lines(read_table(spark, data_dir, "worker_lines"))
    export_root = output_folder(spark, output_dir, "export_arrival_order")
    export = ExportRules(in_order=True).export(
        records, export_root, "process_no", "line_id"
    )
    return read_numbered_export(export)


def export_charset_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the characters dropped by the Shift-JIS export and whether CP932 would keep them."""
    return reports.charset_loss(read_clean_records(spark, data_dir))


def margin_verdicts(
    spark: SparkSession, data_dir: str, reject_zero_cost: bool = True
) -> DataFrame:
    """Return each cleaned record's margin and margin test result, including any failure reason."""
    verdict = margin_verdict(reject_zero_cost=reject_zero_cost)
    amounts = read_clean_records(spark, data_dir, "list_price", "cost")
    return amounts.withColumns(
        {"margin": F.expr("list_price - cost"), "verdict": verdict}
    )


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped per maker at each step of building the sellable catalogue."""
    return reports.run_funnel(read_records(spark, data_dir))


def maker_offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize availability, missing data and buying rate per maker in the sellable catalogue."""
    return reports.summarize_offers(sellable_catalog(spark, data_dir))
