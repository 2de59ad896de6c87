"""Predefined queries over a directory of corpus tables, each taking ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import mixing, quality_rules
from shelfwright.llm.alignment import align_tokens, count_links, score_alignments
from shelfwright.llm.decontamination import mark_contaminated
from shelfwright.llm.jaccard import find_jaccard_groups
from shelfwright.llm.labels import in_fold, get_labelled_texts
from shelfwright.llm.licenses import scan_licenses
from shelfwright.llm.packing import tokenize_and_split, pack_pieces
from shelfwright.llm.quality_model import fit_quality_model
from shelfwright.llm.substrings import remove_repeated_passages
from shelfwright.llm.surrogates import replace_personal_data
from shelfwright.llm.text import words
from shelfwright.llm.toxicity import ToxicityModel, fit_toxicity_model
from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.sources.tables import table_path
from shelfwright.storage import materialize

logger = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
# Spark redacts settings with "secret" in their name wherever it lists them.
SURROGATE_KEY_SETTING = "spark.shelfwright.surrogates.secret"

# (held-out test fold, number of folds) for each model.
_QUALITY_FOLD = (0, 5)
_TOXICITY_FOLD = (1, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed for expensive text processing."""
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and use a public, trial-only default."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can test guesses", SURROGATE_KEY_SETTING
        )
    return secret or "public trial key"


def train_toxicity(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the held-out fold."""
    labels_df = read_corpus_table(docs_df.sparkSession, data_dir, "labels")
    train_labels_df = labels_df.filter(~in_fold(*_TOXICITY_FOLD))
    return fit_toxicity_model(get_labelled_texts(docs_df, train_labels_df, "toxic"))


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with exact short-phrase matches as a baseline."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrase_places)) AS n_base",
        "array_min(phrase_places.start) AS first_word",
        "array_max(phrase_places.start) AS last_word",
        "array_join(array_sort(array_distinct(phrase_places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to each document; ``base_failed`` flags length or repetition failures."""
    docs_df = read_documents(spark, data_dir)
    return quality_rules.apply_quality_rules(
        docs_df, quality_rules.fit_profiles(docs_df)
    ).selectExpr(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        "coalesce(reason IN ('too_short', 'repetitive'), false) AS base_failed",
        "kept",
        "reason",
        "character_distance",
        "word_distance",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and best-match similarity."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = mark_contaminated(read_documents(spark, data_dir), benchmark_df)
    return flagged_df.select("doc_id", "contaminated", "n_items", "similarity")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_jaccard_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without held-out labels."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(*_QUALITY_FOLD)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(get_labelled_texts(docs_df, train_labels_df, "quality"))
    return _select_predictions(model.score(docs_df), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs_df = read_documents(spark, data_dir)
    scored_df = train_toxicity(docs_df, data_dir).score(docs_df)
    return _select_predictions(
        scored_df, in_fold(*_TOXICITY_FOLD), TOXICITY_THRESHOLD, "passages"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, including repeats."""
    docs_df = read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document's text with surrogate values."""
    replaced_df = replace_personal_data(
        read_documents(spark, data_dir), get_surrogate_secret(spark)
    )
    return replaced_df.selectExpr(
        "doc_id", "text", "n_replaced", "array_join(kinds, ',') AS kinds"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining-text hash."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces_df = tokenize_and_split(read_documents(spark, data_dir))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's token alignment across two vocabularies and hash its aligned groups."""
    aligned_df = materialize(align_tokens(read_documents(spark, data_dir)))
    scored_df = score_alignments(aligned_df, count_links(aligned_df))
    digest = F.expr("if(groups = '', '', sha2(groups, 256))")
    return scored_df.withColumn("groups_sha256", digest).drop("groups")
