"""End-to-end pipeline tests with one case per stage. Toxic terms and emails are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    assert_passed_through,
    make_documents_df,
    joined,
    generate_words,
)
from tests.support import collect_rows


def write_corpus(
    spark, path, rows: list[tuple], toxic_by_id: dict[int, int], items: list[str]
) -> str:
    make_documents_df(spark, rows).write.parquet(str(path / "documents.parquet"))
    labels = {
        "doc_id": pa.array(toxic_by_id, pa.int64()),
        "toxic": pa.array(toxic_by_id.values(), pa.int32()),
    }
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(labels), path / "labels.parquet")
    pq.write_table(pa.table(benchmark), path / "benchmark.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = joined(generate_words(999, 30))
    clean_docs = {doc_id: joined(generate_words(doc_id, 80)) for doc_id in range(300)}
    toxic_docs = {
        doc_id: joined(
            generate_words(doc_id, 40),
            "grumblox",
            generate_words(9 * doc_id, 9),
            "snarfwit",
        )
        for doc_id in range(300, 350)
    }
    dropped_docs = {
        400: clean_docs[1].upper(),
        401: clean_docs[2] + " more",
        402: joined(generate_words(402, 200), benchmark_text),
    }
    retained_docs = {
        403: None,
        404: "",
        405: joined(generate_words(405, 40_000)),
        406: "ask kim@example.org",
        None: "no id",
    }
    rows = [
        *(clean_docs | toxic_docs | dropped_docs | retained_docs).items(),
        (3, clean_docs[3]),
        (403, None),
    ]
    labels = dict.fromkeys(clean_docs, 0) | dict.fromkeys(range(300, 345), 1)

    results = collect_rows(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, rows, labels, [benchmark_text])
        )
    )

    first_copies = [row for row in results if row["copy_no"] == 1]
    texts = {row["doc_id"]: row["text"] for row in first_copies}
    assert len(first_copies) == len(texts)
    assert texts[406] != retained_docs[406] and texts[406].endswith(".org")
    assert texts == clean_docs | retained_docs | {406: texts[406]}
    assert {row["n_chars"] for row in results} == {None, len(retained_docs[406])}
    assert 1.35 < len(results) / len(first_copies) < 1.65
    assert_passed_through(results)


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {}, []))
    assert result_df.columns == [
        *DOCUMENTS_SCHEMA.names,
        *CONFLICTING_COLUMNS,
        "copy_no",
    ]
    assert result_df.count() == 0
