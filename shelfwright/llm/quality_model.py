"""Quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, which reduces
training to one small linear system. Each partition computes partial sums of the normal equations,
so all labelled documents are used and only the aggregated sums are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import text
from shelfwright.llm.columns import (
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.scaling.rows import with_computed
from shelfwright.storage import materialize, release

# Statistics are clipped to this many standard deviations from their mean.
_MAX_Z_SCORE = 4.0
# Bin width for score calibration, which bounds the number of rows collected to the driver.
_SCORE_STEP = 0.005


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add a ``statistics`` array of text length, repetition and character class metrics."""
    df = with_computed(df, words=text.words("text"), lines=text.lines("text"))
    df = with_computed(df, word_chars=F.length(F.array_join("words", "")))
    words = F.col("words")
    lines = F.col("lines")
    word_chars = F.col("word_chars")

    def divide_by_size(count: Column, values: Column) -> Column:
        return count / F.greatest(F.size(values), F.lit(1))

    adjacent_duplicates = F.filter(words, lambda word, i: word == F.get(words, i + 1))
    structure_stats = F.array(
        F.log1p(F.size(words)),
        F.log1p(divide_by_size(word_chars, words)),
        F.log1p(divide_by_size(F.size(words), lines)),
        divide_by_size(text.count_repeats(words), words),
        divide_by_size(F.size(adjacent_duplicates), words),
        divide_by_size(text.count_repeats(lines), lines),
    )
    return with_computed(
        df,
        statistics=F.concat(
            structure_stats, text.character_class_ratios("text", word_chars)
        ),
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per statistics array, ending in a constant 1 for the intercept."""
        values = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        z_scores = np.clip(
            (values - self.mean) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(values))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from the text alone.

        Null text is scored as empty text, whose statistics are all 0.
        """

        @F.arrow_udf("double")
        def predict_proba(statistics: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(self.features(statistics) @ self.weights, *self.curve)
            )

        df = _with_statistics(rename_passthrough_columns(docs_df, "text"))
        return restore_passthrough_columns(
            df.withColumn("score", predict_proba("statistics")), docs_df, "score"
        )


def fit_isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``sums / counts`` (pool adjacent violators)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    total, count, width = np.transpose(pools)
    return np.repeat(total / count, width.astype(int))


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures, size: int
) -> np.ndarray:
    """Compute the Gram matrix of the features and the label, the last of its ``size`` columns."""
    upper_idx = np.triu_indices(size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            matrix = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            gram += matrix.T @ matrix
        if gram.any():
            yield pa.record_batch(
                {"cell": np.arange(len(upper_idx[0])), "value": gram[upper_idx]}
            )

    grouped_cells = train_df.mapInArrow(
        sum_partition, "cell bigint, value double"
    ).groupBy("cell")
    totals = grouped_cells.agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((size, size))
    gram[tuple(axis[totals["cell"].to_numpy()] for axis in upper_idx)] = totals[
        "value"
    ].to_numpy()
    return gram + np.triu(gram, 1).T


def _fit_calibration_curve(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on the leave-one-out scores of the training examples."""

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        matrix = features(statistics)
        leverage = np.einsum("ij,ij->i", matrix @ gram_inverse, matrix)
        return pa.array(
            np.clip(
                (matrix @ weights - leverage * label.to_numpy()) / (1 - leverage), -1, 2
            )
        )

    binned_df = train_df.select(
        F.round(score_leave_one_out("statistics", "label") / _SCORE_STEP).alias("step"),
        "label",
    )
    histogram = sorted(
        binned_df.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    )
    bins, positives, counts = np.transpose(histogram or [(0, 1, 2)])
    return bins * _SCORE_STEP, fit_isotonic_regression(positives, counts)


def fit_quality_model(
    examples_df: DataFrame,
    *,
    n_frequencies: int = 128,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all ``text, label`` rows, as returned by :func:`labels.get_labelled_texts`.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Rows are not
    deduplicated. With a single class, every text scores that label; with no examples, 0.5.
    """
    stats_df = _with_statistics(
        examples_df.select("text", "label").filter("label IS NOT NULL")
    )
    train_df = materialize(stats_df.select("statistics", "label"))
    columns = [F.col("statistics")[i] for i in range(6 + len(text.CHARACTER_CLASSES))]
    moments = train_df.select(
        *(F.array(*map(f, columns)) for f in (F.avg, F.stddev_pop))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, float))
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(mean), n_frequencies)
    )
    # Floor the standard deviation so that near-constant statistics do not dominate.
    features = FourierFeatures(mean, np.maximum(stddev, 0.01), frequencies)

    gram = _build_normal_equations(train_df, features, 2 * n_frequencies + 2)
    # Avoid inv: OpenBLAS's threaded LU can hang in a process that has forked, as PySpark's does.
    gram_inverse = np.linalg.pinv(
        gram[:-1, :-1] + ridge * np.eye(len(gram) - 1), hermitian=True
    )
    weights = gram_inverse @ gram[:-1, -1]
    curve = _fit_calibration_curve(train_df, features, weights, gram_inverse)
    release(train_df)
    return QualityModel(features, weights, curve)
