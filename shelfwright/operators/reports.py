"""Run-level reports: record funnel, crawl coverage and field-level data quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions import fields
from shelfwright.functions.charsets import CP932, SHIFT_JIS, find_unencodable_chars
from shelfwright.operators.cleaning import clean_records, has_margin
from shelfwright.operators.dedup import keep_first
from shelfwright.operators.delta import both_sides
from shelfwright.schema import RECORD_FIELDS
from shelfwright.storage import materialize

FREE_TEXT_FIELDS = ("part_no", "name", "image_url", "item_url", "maker", "order_no")

# Number of equal-width histogram buckets used to locate the median cost rate (between 0 and 1).
_RATE_BUCKETS = 65_536


def run_funnel(records: DataFrame) -> DataFrame:
    """Count each maker's records by outcome: missing JAN, duplicate, no margin or sellable."""
    cleaned = clean_records(records)
    flagged = cleaned.select("jan", "ingest_seq", "maker", has_margin().alias("sells"))
    deduplicated = keep_first(flagged, "ingest_seq").selectExpr(
        "maker", "if(sells, 'sellable', 'no_margin') AS fate"
    )
    ingested = records.select(
        fields.normalize_line_breaks("maker").alias("maker"),
        F.expr("if(jan != '', 'has_jan', 'no_jan') AS fate"),
    )
    statuses = ["has_jan", "no_jan", "no_margin", "sellable"]
    by_maker = ingested.union(deduplicated).groupBy("maker")
    return by_maker.agg(
        *(F.expr(f"count_if(fate = '{s}') AS {s}") for s in statuses)
    ).selectExpr(
        "maker",
        "has_jan + no_jan AS records",
        "no_jan",
        "has_jan - no_margin - sellable AS repeated",
        "no_margin",
        "sellable",
    )


def _median_rates(rates: DataFrame) -> DataFrame:
    """Compute the exact median ``rate`` per maker without sorting or collecting all its rows.

    A histogram locates the bucket holding each middle value; only that bucket's rates are ranked.
    """
    bucketed = rates.selectExpr(
        "maker", f"floor(rate * {_RATE_BUCKETS}) AS step", "rate"
    )
    rate_counts = bucketed.groupBy("maker", "step", "rate").agg(F.expr("count(*) AS n"))
    maker_window = Window.partitionBy("maker")
    bucket_counts = rate_counts.groupBy("maker", "step").agg(F.expr("sum(n) AS n"))
    median_positions = (
        bucket_counts.withColumns(
            {
                "upto": F.sum("n").over(maker_window.orderBy("step")),
                "total": F.sum("n").over(maker_window),
            }
        )
        .selectExpr("*", "explode(array((total + 1) DIV 2, total DIV 2 + 1)) AS middle")
        .filter("middle > upto - n AND middle <= upto")
        .selectExpr("maker", "step", "middle - (upto - n) AS place")
        .distinct()
    )
    bucket_window = Window.partitionBy("maker", "step", "place").orderBy("rate")
    ranked = rate_counts.join(median_positions, ["maker", "step"]).withColumn(
        "upto", F.sum("n").over(bucket_window)
    )
    median_rows = ranked.filter("place > upto - n AND place <= upto")
    return median_rows.groupBy("maker").agg(F.expr("avg(rate) AS median_cost_rate"))


def summarize_offers(sellable: DataFrame) -> DataFrame:
    """Summarize sellable products per maker: availability, missing data and median cost rate."""
    flags = {
        "in_stock": "stock > 0",
        "made_to_order": "made_to_order != ''",
        "special_order": "special_order != ''",
        "lot_only": "order_unit != ''",
        "no_image": "image_url = ''",
        "open_price": f"list_price = {fields.OPEN_PRICE_SENTINEL}",
    }
    rate_sql = f"if(cost > 0 AND list_price != {fields.OPEN_PRICE_SENTINEL}, cost / list_price, NULL) AS rate"
    offers = materialize(
        sellable.selectExpr(
            "maker",
            rate_sql,
            *(f"{condition} AS {name}" for name, condition in flags.items()),
        )
    )
    counts = offers.groupBy("maker").agg(
        F.expr("count(*) AS products"),
        *(F.expr(f"count_if({name}) AS {name}") for name in flags),
    )
    return counts.join(
        _median_rates(offers.filter("rate IS NOT NULL")), "maker", "left"
    )


def crawl_coverage(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the fraction of each maker's active part numbers that the run collected."""
    join_keys = ["maker", "part_no"]
    active = listings.filter(
        "discontinued IS NOT TRUE AND maker IS NOT NULL AND part_no != ''"
    )
    crawled_parts = records.select(join_keys).distinct().withColumn("seen", F.lit(True))
    parts = active.select(join_keys).distinct().join(crawled_parts, join_keys, "left")
    maker_counts = parts.groupBy("maker").agg(
        F.expr("count(*) AS listed"), F.expr("count(seen) AS collected")
    )
    return maker_counts.selectExpr("*", "collected / listed AS coverage")


def profile_fields(old: DataFrame, new: DataFrame) -> DataFrame:
    """Profile each raw field in both tables: null, empty, multiline and distinct value counts."""
    values = both_sides(old, new).unpivot(
        "side", list(RECORD_FIELDS), "field_name", "value"
    )
    value_counts = values.groupBy("side", "field_name", "value").agg(
        F.expr("count(*) AS n")
    )
    # Zero-count placeholders keep an empty table in the report, the most important case to catch.
    placeholders = old.sparkSession.range(1).select(
        F.explode(F.lit(["old", "new"])),
        F.explode(F.lit(list(RECORD_FIELDS))),
        F.lit(None),
        F.lit(0),
    )
    return (
        value_counts.union(placeholders)
        .groupBy("side", "field_name")
        .agg(
            F.expr("sum(n) AS records"),
            F.expr("sum(if(value IS NULL, n, 0)) AS null_values"),
            F.expr("sum(if(value = '', n, 0)) AS empty_values"),
            F.expr(
                r"sum(if(contains(value, '\r') OR contains(value, '\n'), n, 0)) AS broken_values"
            ),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def charset_loss(cleaned: DataFrame) -> DataFrame:
    """Report the characters a Shift-JIS export drops per field, and whether CP932 encodes them."""
    texts = cleaned.unpivot("ingest_seq", list(FREE_TEXT_FIELDS), "field_name", "text")
    unencodable = texts.select(
        "ingest_seq",
        "field_name",
        F.explode(F.array(find_unencodable_chars(F.col("text"), SHIFT_JIS))).alias(
            "lost"
        ),
    )
    per_record = unencodable.filter("lost != ''").selectExpr(
        "*", "explode(array_distinct(split(lost, ''))) AS character"
    )
    per_character = per_record.groupBy("field_name", "character").agg(
        F.expr("sum(length(lost) - length(replace(lost, character))) AS occurrences"),
        F.expr("count(*) AS records"),
        F.expr("min(ingest_seq) AS first_seq"),
    )
    return per_character.select(
        "field_name",
        F.ascii("character").alias("code_point"),
        "occurrences",
        "records",
        "first_seq",
        (find_unencodable_chars(F.col("character"), CP932) == "").alias(
            "kept_by_cp932"
        ),
    )
