"""Mix sources to target weights by upsampling and downsampling documents.

Only per-source totals are shuffled. Whether a document gets an extra copy depends only on a hash of
the document, so the mix is deterministic across runs and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import null_to_empty
from shelfwright.llm.columns import (
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.llm.text import words
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.ordering import with_running_total
from shelfwright.storage import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is the target size as a multiple of the corpus word count,
    ``max_rate`` caps each source's sampling rate, and ``seed`` controls fractional sampling.
    """

    budget: float = 1.5
    max_rate: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_rate < 0:
            raise ValueError("budget and max_rate must not be negative")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over the sources by code point, nulls last."""
    prefixes = [F.substring(null_to_empty("source"), 1, length) for length in (3, 16)]
    ranked = with_running_total(
        materialize(docs.select("source").distinct()),
        "rank",
        F.lit(1),
        order=["source"],
        blocks=[F.struct(F.isnull("source"), prefixes[0]), prefixes[1]],
    )
    weight = F.lit([float(value) for value in pattern])[F.col("rank") % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each source's ``source_size`` in words, its ``target`` size and sampling ``rate``.

    The budget is allocated in proportion to ``weights`` (``source, weight``). Any excess over a
    source's cap is redistributed to the others, until none exceeds its cap or all are capped. A
    null source is treated like any other. Duplicate weights are summed, and a missing, null or
    negative weight counts as 0.
    """
    sizes = docs.select(
        "source", F.size(words("text")).alias("size"), F.lit(0.0).alias("weight")
    )
    clamped_weights = weights.selectExpr(
        "source", "int(NULL)", "greatest(double(weight), 0)"
    )
    sources = materialize(
        sizes.union(clamped_weights)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .filter("source_size IS NOT NULL")
    )
    cap = config.max_rate * F.col("source_size")
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (F.col("weight") > 0) & (words_per_weight * F.col("weight") < cap)
        capped_words = F.when(is_uncapped | (F.col("weight") == 0), 0.0).otherwise(cap)
        remaining_budget, uncapped_weight, n_uncapped = sources.agg(
            config.budget * F.sum("source_size") - F.sum(capped_words),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_uncapped = n_uncapped
    target = F.least(words_per_weight * F.col("weight"), cap)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source")
    rows = rename_passthrough_columns(docs, "doc_id", "text", "source").withColumns(
        {
            "origin": join_key,
            "size": F.size(words("text")).cast("bigint"),
            "draw": F.shiftrightunsigned(
                F.xxhash64(F.lit(config.seed), "doc_id", "text"), 11
            )
            / 2**53,
        }
    )
    targets = (
        compute_source_targets(docs, weights, config)
        .withColumn("origin", join_key)
        .drop("source")
    )
    return salted_join(rows, targets, ["origin"], spread_by="draw").withColumn(
        "copies", F.expr("floor(rate) + int(draw < rate - floor(rate))")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add a document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    A document gets as many copies as the integer part of its source's rate, plus one more with
    probability equal to the fractional part. Null and empty texts have size 0 and are sampled like
    any other; a source with no words gets no copies. Duplicate rows are counted separately and get
    the same number of copies.
    """
    planned = _with_copy_counts(docs, weights, config)
    return restore_passthrough_columns(
        planned, docs, "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per document copy planned by :func:`plan_mix`, with a 1-based ``copy_no``."""
    copy_numbers = F.expr("explode(if(copies > 0, sequence(1, copies), NULL))")
    copies = _with_copy_counts(docs, weights, config).withColumn(
        "copy_no", copy_numbers
    )
    return restore_passthrough_columns(copies, docs, "copy_no")
