"""Predict a listing's discontinuation risk with naive Bayes over maker, price and product type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import null_to_empty
from shelfwright.learning.holdout import assign_split
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.ordering import with_running_total
from shelfwright.storage import materialize

# Smoothing pseudo-count, added to each feature at the base rate to dampen rare features.
PRIOR_LISTINGS = 20

# Weights are scaled to integers so that their sum does not depend on the order of addition.
_EVIDENCE_SCALE = 1_000_000
_RISK_BLOCKS = 4096


def _extract_features(listings: DataFrame) -> DataFrame:
    """Return one row per listing and ``trait``. Japanese compound suffixes give product type."""
    suffixes = F.regexp_extract_all(
        null_to_empty("name"), F.lit(r"\p{L}{1,2}(?!\p{L})"), 0
    )
    labelled = listings.select(
        "*",
        assign_split("discontinued IS NULL", "listing_id % 5 = 0"),
        suffixes.alias("endings"),
    )
    return labelled.selectExpr(
        "listing_id",
        "role",
        "discontinued",
        """explode(transform(array_distinct(endings), ending -> xxhash64('ending', ending))
                   || array(xxhash64('maker', maker), xxhash64('price', floor(log2(base_price))))
           ) AS trait""",
    )


def predict_discontinuation_risk(listings: DataFrame) -> DataFrame:
    """Fit on the training split and return each listing's ``role`` and ``risk`` (0 to 1)."""
    features = _extract_features(listings)
    n_pos = "count_if(discontinued)"
    n_neg = "count_if(NOT discontinued)"
    train = listings.filter("discontinued IS NOT NULL AND listing_id % 5 != 0")
    rate = train.selectExpr(f"({n_pos} + 1) / (count(*) + 2)").first()[0]
    prior = f"ln({rate / (1 - rate)}D)"
    odds = f"({n_pos} + {PRIOR_LISTINGS * rate}D) / ({n_neg} + {PRIOR_LISTINGS * (1 - rate)}D)"
    feature_weights = materialize(
        features.filter("role = 'train'")
        .groupBy("trait")
        .agg(F.expr(f"bigint((ln({odds}) - {prior}) * {_EVIDENCE_SCALE}) AS evidence"))
    )
    log_odds = f"{prior} + coalesce(sum(evidence), 0) / {_EVIDENCE_SCALE}"
    return (
        salted_join(
            features, feature_weights, ["trait"], "left", spread_by="listing_id"
        )
        .groupBy("listing_id", "role", "discontinued")
        .agg(F.expr(f"1 / (1 + exp(-({log_odds}))) AS risk"))
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC on the test split, counting ties as one half."""
    counts = (
        predictions.filter("role = 'test'")
        .groupBy("risk")
        .agg(
            F.expr("count_if(discontinued) AS gone"),
            F.expr("count_if(NOT discontinued) AS kept"),
        )
    )
    blocks = [F.floor(F.col("risk") * _RISK_BLOCKS)]
    ranked = with_running_total(
        counts, "kept_below", F.col("kept"), order=["risk"], blocks=blocks
    )
    return ranked.selectExpr(
        "coalesce(sum(gone + kept), 0) AS test_rows",
        "try_divide(sum(gone * (kept_below + kept / 2)), double(sum(gone)) * sum(kept)) AS auc",
    )
