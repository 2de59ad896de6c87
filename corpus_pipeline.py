"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymise, mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. Stages never truncate texts, pass extra
columns through regardless of their names, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import queries
from shelfwright.llm.columns import (
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.llm.decontamination import mark_contaminated
from shelfwright.llm.jaccard import drop_near_duplicates
from shelfwright.llm.mixing import assign_cyclic_weights, mix_sources
from shelfwright.llm.surrogates import replace_personal_data
from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.storage import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null and empty texts score the same as any text without toxic words. If there are no labels,
    all rows are kept. A short toxic passage counts regardless of document length, and duplicate
    rows are kept or dropped together.
    """
    scored_df = queries.train_toxicity(docs, sf_dir).score(
        rename_passthrough_columns(docs, "text")
    )
    return restore_passthrough_columns(
        scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Rows with a null or empty text or a null id never count as duplicates and are kept. Ties on id
    are broken by text and then by the remaining columns.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Null and empty texts never match. Each row is checked independently, even if its id is null or
    duplicated.
    """
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = mark_contaminated(
        rename_passthrough_columns(docs, "doc_id", "text"), benchmark_df
    )
    return restore_passthrough_columns(flagged_df.filter("NOT contaminated"), docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars``.

    Rows without PII, including null texts, are unchanged. No rows are dropped, and duplicate rows
    get the same surrogates.
    """
    input_df = rename_passthrough_columns(docs, "doc_id", "text", "n_chars")
    pseudonymized_df = replace_personal_data(
        input_df, queries.get_surrogate_secret(spark)
    )
    n_chars = F.expr("if(n_replaced > 0, length(text), n_chars)")
    return restore_passthrough_columns(
        pseudonymized_df.withColumn("n_chars", n_chars), docs
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and number the copies.

    Null is treated as a separate source, and null and empty texts are sampled like any other.
    Duplicate rows are counted individually and get the same sampling result. An existing
    ``copy_no`` column is overwritten.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet.

    Extra columns pass through every stage, and empty input produces an empty mix.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _name, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_needed(docs, "doc_id"), sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
