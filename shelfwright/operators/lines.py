"""Parse and serialize worker output lines: eleven comma-separated fields, without quoting.

Thousands separators add extra fields, so parsing uses the image path as an anchor. A line has three
leading fields, then the two amounts (of variable width), two more fields, the image path, and three
trailing fields.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.charsets import (
    CP932,
    allow_japanese_charsets,
    decode_ignoring_errors,
    remove_unencodable_chars,
)
from shelfwright.functions.text import null_to_empty, empty_to_null, replace, strip
from shelfwright.operators.cleaning import clean_fields
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.ordering import with_position, with_running_total
from shelfwright.scaling.rows import with_computed
from shelfwright.schema import RECORD_FIELDS
from shelfwright.storage import materialize

IMAGE_MARKER = ".jpg"

# A thousands group: a field with exactly three digits before any decimal point.
_THOUSANDS_GROUP = r"[0-9]{3}(?:\.[^,]*+)?+(?![^,])"
# The list price consumes thousands groups, stopping before the last amount field or after a 000.
_LIST_PRICE_PATTERN = rf"\A[^,]*+(?:(?<!\A000)(?<!,000),{_THOUSANDS_GROUP}(?=,))*+"


@cache
def _line_text() -> Column:
    return strip(decode_ignoring_errors(F.col("line"), CP932))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode ``line`` into ``line_text``, dropping invalid bytes and trimming whitespace."""
    allow_japanese_charsets(lines.sparkSession)
    return with_computed(lines, line_text=_line_text())


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_text``, ``field_count``, ``image_at`` and the rejection ``reason``, if any."""
    text = F.col("line_text")

    def count_commas(column: Column) -> Column:
        return F.octet_length(column) - F.octet_length(replace(column, ","))

    inspected = with_computed(
        decode_lines(lines),
        field_count=count_commas(text) + 1,
        image_at=F.when(
            text.contains(IMAGE_MARKER),
            count_commas(F.substring_index(text, IMAGE_MARKER, 1)),
        ),
    )
    return inspected.selectExpr(
        "*",
        f"""CASE WHEN line_text = '' THEN 'blank'
                 WHEN field_count < {len(RECORD_FIELDS)} THEN 'too_few_fields'
                 WHEN image_at IS NULL THEN 'no_image'
                 WHEN image_at < 7 THEN 'image_too_early'
                 WHEN field_count - image_at <= 3 THEN 'cut_tail' END AS reason""",
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return unparseable lines with their raw bytes, decoded text and rejection reason."""
    return inspect_lines(lines).filter("reason IS NOT NULL").drop("image_at")


@cache
def _record_columns() -> dict[str, Column]:
    cost_fields = F.expr("substr(amounts, length(price_fields) + 2)")
    return {
        "jan": F.expr("get(fields, 0)"),
        "part_no": F.expr("get(fields, 1)"),
        "name": F.expr("get(fields, 2)"),
        "list_price": empty_to_null(replace(F.col("price_fields"), ",")),
        # Append thousands groups to the cost and drop any other extra fields.
        "cost": empty_to_null(
            F.regexp_replace(cost_fields, f",(?:(?={_THOUSANDS_GROUP})|[^,]*)", "")
        ),
        "order_unit": F.expr("get(fields, image_at - 2)"),
        "stock": F.expr("get(fields, image_at - 1)"),
        "image_url": F.expr("get(fields, image_at)"),
        "item_url": F.expr("get(fields, image_at + 1)"),
        "maker": F.expr("get(fields, image_at + 2)"),
        "order_no": F.expr("get(fields, image_at + 3)"),
    }


def _with_fields(inspected: DataFrame) -> DataFrame:
    """Add the eleven record fields (null for rejected lines) and the raw ``amounts`` text."""
    return (
        inspected.withColumn(
            "fields", F.expr("if(reason IS NULL, split(line_text, ','), NULL)")
        )
        .withColumn(
            "amounts", F.expr("array_join(slice(fields, 4, image_at - 5), ',')")
        )
        .withColumn("price_fields", F.regexp_extract("amounts", _LIST_PRICE_PATTERN, 0))
        .withColumns(_record_columns())
    )


def _split_accepted(lines: DataFrame) -> DataFrame:
    return _with_fields(inspect_lines(lines).filter("reason IS NULL"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``process_no`` and the eleven record fields for each valid line."""
    return _split_accepted(lines).select("line_id", "process_no", *RECORD_FIELDS)


def validate_and_parse_lines(lines: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to invalid lines and the eleven record fields to valid ones."""
    return _with_fields(inspect_lines(lines)).select(
        *lines.columns, "reason", *RECORD_FIELDS
    )


def find_suspect_amounts(lines: DataFrame) -> DataFrame:
    """Parsed lines whose amounts may be wrong: ``473,274,283,964`` reads in three ways."""
    ambiguous = F.col("amounts").rlike(rf"\A[^,]*+(?:,{_THOUSANDS_GROUP}){{3,}}+\z")
    reason = (
        F.when(ambiguous, "ambiguous")
        .when(F.expr("cost <= 0"), "cost_not_positive")
        .when(F.expr("cost > list_price"), "cost_above_price")
    )
    records = clean_fields(_split_accepted(lines).drop("reason"))
    suspects = with_computed(records, reason=reason).filter("reason IS NOT NULL")
    return suspects.selectExpr(
        "line_id", "reason", "image_at - 5 AS amount_fields", "list_price", "cost"
    )


def number_records(records: DataFrame) -> DataFrame:
    """Add each record's global ``position`` and its ``worker_position`` within its worker."""
    records = materialize(records)
    counts = records.groupBy("process_no").count()
    offsets = with_running_total(
        counts, "start", F.col("count"), order=["process_no"], blocks=[]
    )
    joined = salted_join(
        records, offsets.drop("count"), ["process_no"], spread_by="line_id"
    )
    numbered = with_position(
        joined, "worker_position", order="line_id", by=["process_no"]
    )
    return numbered.withColumn("position", F.expr("start + worker_position")).drop(
        "start"
    )


@cache
def _joined_fields() -> Column:
    return F.concat_ws(
        ",",
        *(
            remove_unencodable_chars(null_to_empty(field), CP932)
            for field in RECORD_FIELDS
        ),
    )


def format_lines(records: DataFrame) -> DataFrame:
    """Add ``line_text`` and its CP932 encoding ``line``, dropping unencodable characters."""
    allow_japanese_charsets(records.sparkSession)
    formatted = records.withColumn("line_text", _joined_fields())
    return formatted.withColumn("line", F.encode("line_text", CP932))


def find_round_trip_losses(records: DataFrame) -> DataFrame:
    """Return the records that fail a format/parse round trip, with the cause in ``fate``.

    ``fate`` is 'line_break' if a field contains a newline, the line's rejection reason, or
    'altered', in which case ``altered_fields`` lists the changed fields. Null is treated as ''.
    """
    originals = records.selectExpr(
        "*", f"struct({', '.join(RECORD_FIELDS)}) AS original"
    )
    inspected = inspect_lines(
        format_lines(originals).select("ingest_seq", "original", "line")
    )
    diff_exprs = (
        f"if(coalesce({field}, '') != coalesce(original.{field}, ''), '{field}', NULL)"
        for field in RECORD_FIELDS
    )
    compared = with_computed(
        _with_fields(inspected),
        lost=F.expr(r"if(contains(string(line), '\n'), 'line_break', reason)"),
        altered=F.expr(f"concat_ws(',', {', '.join(diff_exprs)})"),
    )
    return compared.filter("lost IS NOT NULL OR altered != ''").selectExpr(
        "ingest_seq",
        "coalesce(lost, 'altered') AS fate",
        "if(lost IS NULL, altered, NULL) AS altered_fields",
    )
