"""Detect toxic passages as maximum-scoring segments of word log-odds.

Each word is scored by its log-odds of appearing in a toxic document, under an informative Dirichlet
prior (Monroe, Colaresi and Quinn, 2008); neutral words get a small negative score. A linear scan
(Ruzzo and Tompa, 1999) finds all maximal segments. The maximum score of a random text follows an
extreme-value distribution that shifts upward with text length (Karlin and Altschul, 1990 and 1993),
which gives the significance of segments both individually and combined. As a result, a short insult
is not diluted by a long text, and a long text is not flagged for isolated words.
"""

from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import text
from shelfwright.llm.columns import (
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.rows import with_computed
from shelfwright.storage import materialize, release

# One in this many examples is held out from the lexicon to calibrate its scores.
_CALIBRATION_MODULUS = 3
_SEGMENT_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("log_odds", pa.float64())]
)
_SCAN_SCHEMA = (
    "n_terms int, segments array<struct<start: int, end: int, log_odds: double>>"
)
_LEXICON_ENTRIES_TYPE = "array<struct<word: string, log_odds: double>>"


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    lower: int  # index of the nearest earlier candidate starting at a lower prefix sum, or -1


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``start, end, score`` for every maximal-scoring segment (Ruzzo-Tompa algorithm)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_CandidateSegment] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, lower = i, len(candidates) - 1
        while True:
            while (
                lower >= 0
                and prefix_sums[candidates[lower].start] >= prefix_sums[start]
            ):
                lower = candidates[lower].lower
            if lower < 0 or prefix_sums[candidates[lower].end] >= prefix_sums[i + 1]:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start, lower = merged.start, merged.lower
        candidates.append(_CandidateSegment(start, i + 1, lower))
    return [
        (start, end, prefix_sums[end] - prefix_sums[start])
        for start, end, _ in candidates
    ]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of words that indicate toxicity, with a negative default ``other`` for the rest.

    Words that exceed the size limit of ``log_odds`` are in the materialized ``overflow`` table.
    """

    log_odds: dict[str, float]
    other: float
    overflow: DataFrame | None = None

    def _with_entries(self, df: DataFrame) -> DataFrame:
        """Add the overflow ``entries`` matching each text's words, or null if there are none."""
        if self.overflow is None:
            return df.withColumn("entries", F.lit(None).cast(_LEXICON_ENTRIES_TYPE))
        keyed = df.withColumn("text_hash", F.xxhash64("text"))
        text_words = keyed.select(
            "text_hash", F.explode(text.tokenize("text")).alias("word")
        ).distinct()
        entries = materialize(
            salted_join(text_words, self.overflow, ["word"], spread_by="text_hash")
            .groupBy("text_hash")
            .agg(F.expr("collect_list(struct(word, log_odds)) AS entries"))
        )
        partition_id = F.spark_partition_id()
        return salted_join(
            keyed, entries, ["text_hash"], "left", spread_by=partition_id
        ).drop("text_hash")

    def scan(self, df: DataFrame) -> DataFrame:
        """Add each text's token count ``n_terms`` and its maximal ``segments``."""
        log_odds = self.log_odds
        default_log_odds = self.other

        @F.arrow_udf(_SCAN_SCHEMA)
        def find_segments(terms: pa.Array, entries: pa.Array) -> pa.Array:
            overflow_words, overflow_log_odds = entries.flatten().flatten()
            words = pa.concat_arrays(
                [pa.array(log_odds, overflow_words.type), overflow_words]
            )
            weights = np.concatenate(
                [[*log_odds.values()], overflow_log_odds.to_numpy(), [default_log_odds]]
            )
            scores = weights[
                pc.index_in(terms.flatten(), words).fill_null(-1).to_numpy()
            ]
            term_counts = terms.value_lengths()
            scores_by_text = np.split(scores, np.cumsum(term_counts.to_numpy())[:-1])
            segments = pa.array(
                map(maximal_segments, scores_by_text), pa.list_(_SEGMENT_TYPE)
            )
            return pa.StructArray.from_arrays(
                [term_counts, segments], ["n_terms", "segments"]
            )

        scan_columns = F.inline(
            F.array(find_segments(text.tokenize("text"), "entries"))
        )
        return self._with_entries(df).select("*", scan_columns).drop("entries")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its fitted extreme-value distribution.

    A text of n words is expected to contain ``exp(log_k) * n * exp(-decay * s)`` segments of score
    s by chance. ``base_rate`` is the fraction of toxic texts among those with no segments.
    """

    lexicon: Lexicon
    decay: float
    log_k: float
    base_rate: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and its toxic ``passages``.

        A passage is a segment expected to occur less than once by chance. It has a word range from
        ``start`` to ``end`` (exclusive), its ``log_odds`` and that ``expected`` count. The score is
        the Gumbel probability of all passages combined, or of the best segment if there are none.
        Null or empty text has no passages and scores the base rate.
        """

        def normalise_score(log_odds: Column) -> Column:
            return self.decay * log_odds - self.log_k - F.log("n_terms")

        def with_expected_count(segment: Column) -> Column:
            return segment.withField(
                "expected", F.exp(-normalise_score(segment["log_odds"]))
            )

        scanned = self.lexicon.scan(
            rename_passthrough_columns(docs, "text")
        ).withColumn(
            "passages",
            F.filter(
                F.transform("segments", with_expected_count),
                lambda s: s["expected"] < 1,
            ),
        )
        combined_score = F.when(
            F.size("passages") > 0,
            text.total(F.transform("passages.log_odds", normalise_score)),
        ).otherwise(normalise_score(F.array_max("segments.log_odds")))
        gumbel_cdf = F.coalesce(F.exp(-F.exp(-combined_score)), F.lit(0.0))
        scored = scanned.withColumn(
            "score", self.base_rate + (1 - self.base_rate) * gumbel_cdf
        )
        return restore_passthrough_columns(scored, docs, "score", "passages")


@dataclass(frozen=True)
class LexiconConfig:
    """Settings for selecting the words that indicate toxicity.

    Each word gets ``prior`` pseudocounts, split between the labels in their overall proportions. It
    is selected if its log-odds reach ``min_log_odds`` and its z-score reaches ``min_z``.
    The top ``max_words`` words by z-score are sent to every task; the rest are looked up by a join.
    """

    prior: float = 2.0
    min_log_odds: float = 2.0
    min_z: float = 2.5
    max_words: int = 100_000


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Estimate the distinct neighbour pairs of each ``word``, by ``label`` and ``calibrates``.

    Counting distinct contexts rather than occurrences means duplicated text is counted only once.
    """
    terms = F.col("terms")

    def with_context(word: Column, index: Column) -> Column:
        context = F.xxhash64(F.get(terms, index - 1), word, F.get(terms, index + 1))
        return F.struct(word.alias("word"), context.alias("context"))

    word_contexts = with_computed(examples, terms=text.tokenize("text")).select(
        "label", "calibrates", F.inline(F.transform(terms, with_context))
    )
    context_count = F.approx_count_distinct("context", 0.1).alias("count")
    return word_contexts.groupBy("word", "label", "calibrates").agg(context_count)


def _build_lexicon(counts: DataFrame, config: LexiconConfig) -> Lexicon:
    label_sums = F.expr("sum(count * label) AS toxic"), F.expr(
        "sum(count * (1 - label)) AS clean"
    )
    total_toxic, total_clean = counts.agg(*label_sums).first()
    if not total_toxic or not total_clean:
        return Lexicon({}, -1.0)
    toxic = F.col("toxic") + config.prior * total_toxic / (total_toxic + total_clean)
    clean = F.col("clean") + config.prior * total_clean / (total_toxic + total_clean)
    selected = materialize(
        counts.groupBy("word")
        .agg(*label_sums)
        .withColumn("log_odds", F.log(toxic / total_toxic) - F.log(clean / total_clean))
        .withColumn("z", F.col("log_odds") / F.sqrt(1 / toxic + 1 / clean))
        .filter(
            (F.col("log_odds") >= config.min_log_odds) & (F.col("z") >= config.min_z)
        )
    )
    n_words, selected_toxic, selected_clean = selected.selectExpr(
        "count(*)", "sum(toxic)", "sum(clean)"
    ).first()
    other_toxic_rate = 1 - (selected_toxic or 0) / (total_toxic + 1)
    other_clean_rate = 1 - (selected_clean or 0) / (total_clean + 1)
    top_words = (
        selected.orderBy(F.desc("z"), "word")
        .limit(config.max_words)
        .select("word", "log_odds")
    )
    log_odds = dict(top_words.collect())
    overflow = None
    if n_words > config.max_words:
        overflow = materialize(
            selected.select("word", "log_odds").join(top_words, "word", "left_anti")
        )
    release(selected)
    return Lexicon(log_odds, log(other_toxic_rate / other_clean_rate), overflow)


def _fit_extreme_value_distribution(scanned: DataFrame) -> tuple[float, float, float]:
    """Estimate the ``decay, log_k, base_rate`` that best fit the labels of the scanned texts.

    Texts are first binned by maximum segment score and length, into fewer than 20,000 bins. A weak
    prior keeps the decay near 1, its theoretical value for exact log-odds.
    """
    bins = (
        scanned.selectExpr(
            "least(ceil(4 * coalesce(array_max(segments.log_odds), 0)) / 4, 100) AS best",
            "round(2 * ln(greatest(n_terms, 1))) / 2 AS log_n",
            "label",
        )
        .groupBy("best", "log_n")
        .agg(F.sum("label"), F.expr("sum(1 - label)"))
    )
    histogram = np.array(sorted(bins.collect()), float).reshape(-1, 4)
    _, _, baseline_toxic, baseline_clean = histogram[histogram[:, 0] == 0].sum(axis=0)
    base_rate = (baseline_toxic + 0.5) / (baseline_toxic + baseline_clean + 1)
    max_scores, log_n, toxic_counts, clean_counts = histogram[histogram[:, 0] > 0].T
    log_ks = np.linspace(-10, 30, 161)

    def log_posterior(decay: float) -> np.ndarray:
        normalised = np.maximum(decay * max_scores - log_n - log_ks[:, None], -10)
        p_toxic = np.minimum(
            base_rate + (1 - base_rate) * np.exp(-np.exp(-normalised)), 0.999
        )
        log_likelihood = (
            np.log(p_toxic) @ toxic_counts + np.log1p(-p_toxic) @ clean_counts
        )
        return log_likelihood - (log(decay) / 0.5) ** 2 / 2 - (log_ks / 5) ** 2 / 2

    decays = np.geomspace(0.1, 10, 81)
    grid = np.array([log_posterior(decay) for decay in decays])
    row, column = np.unravel_index(grid.argmax(), grid.shape)
    return float(decays[row]), float(log_ks[column]), float(base_rate)


def fit_toxicity_model(
    examples: DataFrame, config: LexiconConfig = LexiconConfig()
) -> ToxicityModel:
    """Fit on all ``examples`` (``text, label``), as returned by :func:`labels.get_labelled_texts`.

    The distribution is fitted on a held-out third of the texts, scanned with a lexicon built from
    the rest; the final lexicon uses all texts. Unless both labels occur, the lexicon is empty and
    every text scores the base rate, which is 0.5 if there are no examples.
    """
    examples = examples.select("text", "label").filter("label IS NOT NULL")
    examples = examples.withColumn(
        "calibrates", F.xxhash64("text") % _CALIBRATION_MODULUS == 0
    )
    counts = materialize(_count_word_contexts(examples))
    train_lexicon = _build_lexicon(counts.filter("NOT calibrates"), config)
    distribution_params = _fit_extreme_value_distribution(
        train_lexicon.scan(examples.filter("calibrates"))
    )
    if train_lexicon.overflow is not None:
        release(train_lexicon.overflow)
    model = ToxicityModel(_build_lexicon(counts, config), *distribution_params)
    release(counts)
    return model
