"""Quality rules that compare a text's character and word distributions to its language profile.

Symbol spam, all-caps text and tables shift the character class distribution; keyword lists,
gibberish and text in another language shift the common word distribution. Both shifts are measured
as Jensen-Shannon distances, from 0 to 1. Apart from the join with the profiles, the rules use only
row-level built-in expressions.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.text import bind_once
from shelfwright.llm import text
from shelfwright.llm.columns import (
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.rows import with_computed
from shelfwright.storage import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy.

    A text needs at least ``min_words`` words, of which at most ``max_repeat_percent`` may be in
    repeated n-grams of ``repeat_window`` words. Distances are only checked for texts that reach
    ``min_chars`` and ``min_terms``, since short texts have noisy histograms. For the same reason,
    the limits are relaxed by ``noise_factor`` times the divergence expected by chance at that length.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_chars: int = 100
    max_character_distance: float = 0.2
    min_terms: int = 50
    max_word_distance: float = 0.3
    noise_factor: float = 2.0


@dataclass(frozen=True)
class LanguageProfiles:
    """Baseline character and word distributions for each language.

    ``languages`` has the columns ``lang``, ``usual_characters``, ``common_words`` and
    ``usual_words`` (the relative frequency of each common word, then that of all other words
    combined). ``any_characters`` is the fallback for languages without a profile.
    """

    languages: DataFrame
    any_characters: list[float] | None


def fit_profiles(
    docs_df: DataFrame, n_common_words: int = 20, min_terms: int = 2000
) -> LanguageProfiles:
    """Build a profile for each ``lang`` with at least ``min_terms`` words, using all documents.

    Each character class uses its median ratio across texts, which is robust to low-quality outliers.
    """
    word_chars = F.length("text") - text.count_characters("text", r"\s")
    texts_df = docs_df.select("lang", "text").filter("text != ''")
    ratios_df = with_computed(
        texts_df, shares=text.character_class_ratios("text", word_chars)
    )
    # Rounding bounds the aggregation state of each exact median to 1,001 counters.
    class_indices = range(len(text.CHARACTER_CLASSES))
    medians = F.array(
        *(F.median(F.round(F.col("shares")[i], 3)) for i in class_indices)
    )
    char_profiles_df = materialize(
        ratios_df.rollup("lang")
        .agg(medians.alias("medians"), F.grouping("lang").alias("pooled"))
        .select(
            "lang", "pooled", text.shares(F.col("medians")).alias("usual_characters")
        )
    )

    terms_df = texts_df.select("lang", F.explode(text.tokenize("text")).alias("word"))
    counts_df = materialize(
        terms_df.filter("lang IS NOT NULL").groupBy("lang", "word").count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = (
        counts_df.withColumn("rank", rank)
        .filter(F.col("rank") <= n_common_words)
        .groupBy("lang")
        .agg(F.expr("array_sort(collect_list(struct(rank, word, count))) AS top"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("n_terms"))
    languages_df = (
        top_words_df.join(totals_df.filter(F.col("n_terms") >= min_terms), "lang")
        .join(char_profiles_df, "lang")
        .select(
            "lang",
            "usual_characters",
            F.col("top.word").alias("common_words"),
            _word_distribution(F.col("top.count"), F.col("n_terms")).alias(
                "usual_words"
            ),
        )
    )
    pooled_row = char_profiles_df.filter("pooled = 1").first()
    return LanguageProfiles(
        materialize(languages_df), pooled_row and pooled_row["usual_characters"]
    )


def _word_distribution(counts: Column, n_terms: Column) -> Column:
    counts_with_other = F.array_append(
        counts.cast("array<double>"), n_terms - text.total(counts)
    )
    return bind_once(counts_with_other, text.shares)


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two distributions."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(prob == 0, 0.0).otherwise(
            prob * F.log2(2 * prob / (prob + other_prob))
        )

    divergence = text.total(
        F.zip_with(p, q, lambda a, b: (kl_term(a, b) + kl_term(b, a)) / 2)
    )
    return F.sqrt(F.abs(divergence))


def _window_hashes(words: Column, size: int) -> Column:
    """Compute a 64-bit hash of each ``size``-word window by combining the hashes of its halves."""
    if size == 1:
        return F.transform(words, lambda word: F.xxhash64(word))

    def combine_hashes(half_hashes: Column) -> Column:
        count = F.greatest(F.size(half_hashes) - size // 2, F.lit(0))
        left = F.slice(half_hashes, 1, count)
        right = F.slice(half_hashes, 1 + size // 2, count)
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    return bind_once(_window_hashes(words, (size + 1) // 2), combine_hashes)


def _count_occurrences(vocab: Column, terms: Column) -> Column:
    """Count the occurrences of each ``vocab`` word in ``terms``, with one lookup per term."""

    def lookup_indices(vocab_csv: Column) -> Column:
        return F.array_remove(
            F.transform(terms, lambda term: F.find_in_set(term, vocab_csv)), 0
        )

    def count_indices(indices: Column) -> Column:
        return F.transform(
            vocab, lambda _, i: F.size(indices) - F.size(F.array_remove(indices, i + 1))
        )

    return bind_once(bind_once(F.array_join(vocab, ","), lookup_indices), count_indices)


def _count_repeated_words(windows: Column, size: int) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = (
                F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        return text.total(
            F.transform(
                starts,
                lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(size)),
            )
        )

    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    count = bind_once(
        bind_once(F.sort_array(indexed), find_duplicate_starts), count_covered
    )
    return F.when(text.count_repeats(windows) > 0, count).otherwise(0)


def apply_quality_rules(
    docs_df: DataFrame, profiles: LanguageProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. Requires ``text`` and ``lang``.

    Adds ``n_words`` (split on ASCII whitespace), ``word_chars`` (their total length), ``n_symbols``
    (characters typical of markup and spam), ``n_dup_lines`` (duplicates of an earlier line),
    ``n_repeat_words`` (words in repeated windows), ``character_distance``, ``word_distance`` and
    the first rejection ``reason``: too_short, repetitive, unusual_characters or unusual_words.

    Null or empty text has zero counts and is too short. A distance is null, and its check skipped,
    if the text is below the corresponding minimum length. If the language is null or has no
    profile, the word distance is also null and characters are compared with the pooled profile of
    all languages. Values exactly at a threshold pass.
    """
    df = rename_passthrough_columns(docs_df, "text", "lang")
    df = salted_join(df, profiles.languages, ["lang"], "left", spread_by="text")
    df = with_computed(df, words=text.words("text"), terms=text.tokenize("text"))
    words, terms = F.col("words"), F.col("terms")
    windows = _window_hashes(words, rules.repeat_window)
    df = with_computed(
        df,
        n_words=F.size(words),
        word_chars=F.length(F.array_join(words, "")),
        n_symbols=text.count_characters("text", _SYMBOL_PATTERN),
        n_dup_lines=bind_once(text.lines("text"), text.count_repeats),
        n_repeat_words=bind_once(
            windows, lambda hashes: _count_repeated_words(hashes, rules.repeat_window)
        ),
        n_terms=F.size(terms),
        common_counts=_count_occurrences(F.col("common_words"), terms),
    ).withColumns({name: F.col(name).cast("bigint") for name in COUNT_COLUMNS})

    n_chars = F.length("text")
    n_terms = F.col("n_terms")
    expected_char_freqs = F.coalesce(
        "usual_characters", F.lit(profiles.any_characters).cast("array<double>")
    )
    char_freqs = text.character_class_ratios("text", F.col("word_chars"))
    word_freqs = _word_distribution(F.col("common_counts"), n_terms)
    char_distance = jensen_shannon_distance(char_freqs, expected_char_freqs)
    word_distance = jensen_shannon_distance(word_freqs, F.col("usual_words"))
    df = with_computed(
        df,
        character_distance=F.when(n_chars >= max(rules.min_chars, 1), char_distance),
        word_distance=F.when(n_terms >= max(rules.min_terms, 1), word_distance),
    )

    def exceeds_limit(
        col_name: str, limit: float, n_bins: Column | int, n_samples: Column
    ) -> Column:
        sampling_noise = F.try_divide(F.lit(n_bins) - 1, 8 * log(2) * n_samples)
        return F.col(col_name) ** 2 > limit**2 + rules.noise_factor * sampling_noise

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    has_unusual_chars = exceeds_limit(
        "character_distance",
        rules.max_character_distance,
        len(text.CHARACTER_CLASSES),
        n_chars,
    )
    has_unusual_words = exceeds_limit(
        "word_distance", rules.max_word_distance, F.size("usual_words"), n_terms
    )
    reason = (
        F.when(F.col("n_words") < rules.min_words, "too_short")
        .when(is_repetitive, "repetitive")
        .when(has_unusual_chars, "unusual_characters")
        .when(has_unusual_words, "unusual_words")
    )
    flagged_df = df.withColumn("reason", reason).withColumn(
        "kept", F.col("reason").isNull()
    )
    return restore_passthrough_columns(
        flagged_df,
        docs_df,
        *COUNT_COLUMNS,
        "character_distance",
        "word_distance",
        "reason",
        "kept"
    )
