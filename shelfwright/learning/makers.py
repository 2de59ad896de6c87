"""Impute the maker from a product's name and part number when its title does not include one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import normalize_text
from shelfwright.learning.holdout import HOLDOUT_JAN_CONDITION, assign_split
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.storage import materialize

# Votes are scaled to integers so that their sum does not depend on the order of addition.
_VOTE_SCALE = 1_000_000


def _with_features(products: DataFrame) -> DataFrame:
    """Add ``clues``: hashed features for the name's words and the part number's letters and stem.

    A word's ``kind`` is its length; the two part number features use -1 and -2.
    """
    normalized = products.withColumns(
        {field: normalize_text(F.col(field)) for field in ("name", "part_no")}
    )
    feature_cols = {
        "words": F.array_distinct(F.regexp_extract_all("name", F.lit(r"\p{L}+"), 0)),
        "series": F.regexp_extract("part_no", r"\p{L}+", 0),
        "stem": F.regexp_extract("part_no", "(?s)^(.*)[0-9]{2}", 1),
    }
    raw_features = """transform(words, word -> struct(length(word) AS kind, word AS text))
        || array(struct(-1 AS kind, series AS text), struct(-2 AS kind, stem AS text))"""
    hashed_features = f"""transform(filter({raw_features}, clue -> clue.text != ''),
        clue -> struct(clue.kind AS kind, xxhash64(clue.text) AS clue))"""
    return normalized.withColumns(feature_cols).withColumn(
        "clues", F.expr(hashed_features)
    )


def _explode_features(products: DataFrame) -> DataFrame:
    return products.selectExpr("jan", "maker", "inline(clues)")


def _fit_vote_weights(features: DataFrame) -> DataFrame:
    """Return each feature's most frequent maker and its ``vote`` weight.

    The weight increases with that maker's share of the feature, and with how often features of the
    same kind identify a single maker: brand names do, while colours and sizes do not.
    """
    maker_counts = features.groupBy("kind", "clue", "maker").agg(
        F.expr("count(*) AS n")
    )
    feature_stats = materialize(
        maker_counts.groupBy("kind", "clue").agg(
            F.expr("max(struct(n, maker)) AS top"), F.expr("sum(n) AS total")
        )
    )
    kind_weights = feature_stats.groupBy("kind").agg(
        F.expr(
            "(count_if(top.n = total AND total > 1) + 1) / (count_if(total > 1) + 2) AS trust"
        )
    )
    weighted = salted_join(feature_stats, kind_weights, ["kind"], spread_by="clue")
    vote_sql = f"bigint({_VOTE_SCALE} * trust * pow(top.n / (total + 0.5), 3)) AS vote"
    return weighted.selectExpr("kind", "clue", "top.maker AS candidate", vote_sql)


def impute_makers(products: DataFrame) -> DataFrame:
    """Choose each product's ``predicted_maker`` by weighted vote. Expects one row per JAN."""
    featurized = _with_features(products).select(
        "jan", assign_split("maker = ''", HOLDOUT_JAN_CONDITION), "maker", "clues"
    )
    products = repartition_if_needed(materialize(featurized), "jan")
    train = products.filter("role = 'train'")
    vote_weights = _fit_vote_weights(_explode_features(train))
    top_candidates = (
        salted_join(
            _explode_features(products), vote_weights, ["kind", "clue"], spread_by="jan"
        )
        .groupBy("jan", "candidate")
        .agg(F.expr("sum(vote) AS votes"))
        .groupBy("jan")
        .agg(F.expr("max(struct(votes, candidate)).candidate AS winner"))
    )
    fallback = (
        train.groupBy("maker")
        .count()
        .selectExpr("max(struct(count, maker)).maker")
        .scalar()
    )
    predicted = F.coalesce("winner", fallback).alias("predicted_maker")
    return products.join(top_candidates, "jan", "left").select(
        "jan", "role", "maker", predicted
    )


def compute_imputation_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the maker predictions on the test split."""
    return predictions.filter("role = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(int(predicted_maker <=> maker)) AS accuracy"
    )
