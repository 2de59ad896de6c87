"""Column lists and declared schemas of the crawl tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Product record fields, in the order the workers write them.
RECORD_FIELDS = (
    "jan",
    "part_no",
    "name",
    "list_price",
    "cost",
    "order_unit",
    "stock",
    "image_url",
    "item_url",
    "maker",
    "order_no",
)

# Exported catalogue columns, in output order, mapped to their CSV headers.
EXPORT_HEADERS = {
    "part_no": "品番",
    "jan": "JAN",
    "name": "商品名",
    "list_price": "税抜き定価",
    "cost": "税抜き仕入れ値",
    "made_to_order": "受注生産",
    "special_order": "取寄せ",
    "order_unit": "発注単位",
    "stock": "在庫数",
    "proper_stock": "プロパー用在庫",
    "image_url": "画像URL",
    "item_url": "商品URL",
    "maker": "メーカー名",
    "order_no": "注文番号",
}
CATALOG_FIELDS = tuple(EXPORT_HEADERS)

RECORD_SCHEMA = ", ".join(f"{field} string" for field in RECORD_FIELDS)

TABLE_SCHEMAS = {
    "raw_records": f"ingest_seq bigint, process_no bigint, scraped_at timestamp, {RECORD_SCHEMA}",
    "prior_snapshot": RECORD_SCHEMA,
    "worker_lines": "line_id bigint, process_no bigint, line binary",
    "result_pages": (
        "page_id bigint, process_no bigint, fetched_at timestamp, "
        "request_url string, landed_url string, html string"
    ),
    "site_listings": (
        "listing_id bigint, maker string, part_no string, name string, "
        "base_price bigint, discontinued boolean"
    ),
    "search_urls": "url_id bigint, process_no bigint, url string",
    "maker_suggestions": "suggestion_id bigint, typed_kana string, maker string",
    "checkpoint_lines": "line_id bigint, process_no bigint, list_kind string, line string",
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"input lacks the columns: {', '.join(missing)}")
