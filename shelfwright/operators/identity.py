"""Product entity resolution on two match keys: JAN, and (maker, part number)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import fields
from shelfwright.operators.cleaning import clean_records
from shelfwright.scaling.components import connected_components
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.rows import with_computed
from shelfwright.storage import materialize

# Barcodes have 8 (short JAN), 12 (UPC), 13 (JAN) or 14 (case code) digits.
_SHORTEST_CODE, _LONGEST_CODE = 8, 14
_PART_KEYS = ["maker", "part_no"]
_HAS_PART = "maker != '' AND part_no != ''"


def _extract_match_keys(records: DataFrame) -> DataFrame:
    """Select the raw maker and part number, and the cleaned JAN as ``code`` (null if all zeros)."""
    code = F.nullif(
        fields.jan(fields.normalize_line_breaks("jan")), F.lit(fields.MISSING_JAN)
    )
    return records.select("ingest_seq", *_PART_KEYS, code.alias("code"))


def find_invalid_jans(records: DataFrame) -> DataFrame:
    """Return cleaned records with an invalid JAN, with the first failed check as ``problem``."""
    unpadded = F.regexp_extract(F.translate("jan", " \u3000\r\n", ""), "[0-9]+", 0)
    clean = clean_records(records.withColumn("digits", F.length(unpadded)))
    weighted_digit = "(ascii(substr(jan, -at, 1)) - ascii('0')) * if(at % 2 = 0, 3, 1)"
    checksum = f"aggregate(sequence(1, length(jan)), 0, (total, at) -> total + {weighted_digit})"
    problem = f"""CASE WHEN jan = '{fields.MISSING_JAN}' THEN 'no_digits'
                       WHEN length(jan) > {_LONGEST_CODE} THEN 'too_long'
                       WHEN digits < {_SHORTEST_CODE} THEN 'too_short'
                       WHEN {checksum} % 10 != 0 THEN 'wrong_check_digit' END"""
    return with_computed(clean, problem=F.expr(problem)).filter("problem IS NOT NULL")


def propose_jans(records: DataFrame) -> DataFrame:
    """Propose missing JANs from records with the same maker and part number, if unambiguous."""
    keys = _extract_match_keys(records)
    known_jans = (
        keys.filter(f"code IS NOT NULL AND {_HAS_PART}")
        .select(*_PART_KEYS, "code")
        .distinct()
    )
    candidates = known_jans.groupBy(*_PART_KEYS).agg(
        F.expr("count(*) AS candidates"), F.expr("min(code) AS code")
    )
    missing_jan = keys.filter("code IS NULL").drop("code")
    return salted_join(
        missing_jan, candidates, _PART_KEYS, "left", spread_by="ingest_seq"
    ).selectExpr(
        "ingest_seq",
        *_PART_KEYS,
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, code, NULL) AS proposed_jan",
    )


def build_identity_groups(records: DataFrame) -> DataFrame:
    """Group records linked transitively by match keys; ``group_id`` is the lowest ``ingest_seq``.

    Each key is represented by the first record that has it. For most products both keys map to the
    same record, so only renumbered products and placeholder codes produce edges to resolve.
    """
    keys = _extract_match_keys(records)

    def with_first_seq(
        df: DataFrame, join_keys: list[str], condition: str, alias: str
    ) -> DataFrame:
        first_seqs = (
            keys.filter(condition)
            .groupBy(*join_keys)
            .agg(F.min("ingest_seq").alias(alias))
        )
        return salted_join(df, first_seqs, join_keys, "left", spread_by="ingest_seq")

    by_code = with_first_seq(keys, ["code"], "code IS NOT NULL", "by_code")
    edges = materialize(
        with_first_seq(by_code, _PART_KEYS, _HAS_PART, "by_part").selectExpr(
            "ingest_seq", "coalesce(by_code, by_part, ingest_seq) AS node", "by_part"
        )
    )
    labels = connected_components(edges.selectExpr("node AS a", "by_part AS b"))
    members = materialize(
        salted_join(edges, labels, ["node"], "left", spread_by="ingest_seq").selectExpr(
            "ingest_seq", "coalesce(label, node) AS label"
        )
    )
    groups = members.groupBy("label").agg(
        F.expr("min(ingest_seq) AS group_id"), F.expr("count(*) AS group_size")
    )
    return salted_join(members, groups, ["label"], spread_by="ingest_seq").drop("label")
