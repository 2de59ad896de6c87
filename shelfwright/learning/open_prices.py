"""Estimate list prices for open-priced products from each maker's typical markup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.fields import OPEN_PRICE_SENTINEL
from shelfwright.learning.holdout import HOLDOUT_JAN_CONDITION, assign_split
from shelfwright.scaling.keyed import salted_join
from shelfwright.storage import materialize

# Median of ln(list_price / cost). Rounding to three decimals limits the cardinality, so the exact
# median uses bounded memory however many products a maker has.
_MEDIAN_LOG_MARKUP_SQL = "median(round(ln(list_price) - ln(cost), 3))"
_MAX_EXPONENT = 700


def estimate_list_prices(sellable: DataFrame) -> DataFrame:
    """Compute ``estimated_price`` for every sellable product with a positive cost.

    A wholesaler buys at a fixed rate per maker, so the estimate is the cost times the maker's
    median markup. Falls back to the median for the part number's letter prefix, then to the global
    median.
    """
    products = materialize(
        sellable.filter("cost > 0").select(
            "jan",
            assign_split(
                f"list_price = {OPEN_PRICE_SENTINEL}", HOLDOUT_JAN_CONDITION, "open"
            ),
            "maker",
            "cost",
            "list_price",
            F.upper(F.regexp_extract("part_no", "^[A-Za-z]*", 0)).alias("series"),
        )
    )
    train = products.filter("role = 'train'")
    enriched = products.withColumn(
        "overall", train.selectExpr(_MEDIAN_LOG_MARKUP_SQL).scalar()
    )
    for key in ("maker", "series"):
        markups = (
            train.filter(f"{key} != ''")
            .groupBy(key)
            .agg(F.expr(f"{_MEDIAN_LOG_MARKUP_SQL} AS by_{key}"))
        )
        enriched = salted_join(enriched, markups, [key], "left", spread_by="jan")
    log_price = "ln(cost) + coalesce(by_maker, by_series, overall, 0)"
    estimate = f"exp(least({log_price}, {_MAX_EXPONENT})) AS estimated_price"
    return enriched.selectExpr("jan", "role", "maker", "cost", "list_price", estimate)


def evaluate_price_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the median relative test error of the model and of a global-markup baseline."""
    train = estimates.filter("role = 'train'")
    global_markup = train.selectExpr(
        "percentile_approx(list_price / cost, 0.5)"
    ).scalar()
    test = estimates.filter("role = 'test'").withColumn(
        "baseline", F.col("cost") * global_markup
    )
    return test.selectExpr(
        "count(*) AS test_rows",
        "percentile_approx(abs(estimated_price / list_price - 1), 0.5) AS test_error",
        "percentile_approx(abs(baseline / list_price - 1), 0.5) AS baseline_error",
    )
