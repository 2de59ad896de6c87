"""Test the quality rules on handcrafted documents and against the reference SQL."""

import re
import unicodedata
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql import functions as F

from shelfwright.llm import queries
from shelfwright.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_profiles,
    jensen_shannon_distance,
)
from shelfwright.llm.statements import REPETITION_COUNTS_SQL
from shelfwright.llm.text import CHARACTER_CLASSES
from tests.llm.corpus import (
    assert_passed_through,
    collect_by_doc_id,
    make_documents_df,
    joined,
    generate_words,
    run_duckdb_query,
)
from tests.support import assert_same_rows, collect_rows

GERMAN_STOPWORDS = "der die und den von zu das mit sich des auf für".split()


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(doc_id, joined(generate_words(doc_id, 300)), "en") for doc_id in range(30)]
    rows += [
        (doc_id, joined(generate_words(doc_id, 300, GERMAN_STOPWORDS)), "de")
        for doc_id in range(30, 60)
    ]
    rows += [
        (60, joined(generate_words(60, 300)), "rare"),
        (61, None, "en"),
        (None, "a", None),
    ]
    return fit_profiles(make_documents_df(spark, rows))


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx((1, 0, 0.557923), abs=1e-6)


def test_document_distances_match_reference(spark, profiles):
    def reference_distance(counts: list[int], baseline: list[float]) -> float:
        def entropy(probs) -> float:
            return -sum(prob * log2(prob) for prob in probs if prob)

        observed = [count / sum(counts) for count in counts]
        mixture_entropy = entropy((p + q) / 2 for p, q in zip(observed, baseline))
        return sqrt(mixture_entropy - (entropy(observed) + entropy(baseline)) / 2)

    def classify_character(char: str) -> str:
        by_category = {"Ll": "letter", "Lo": "letter", "Lu": "capital", "Nd": "digit"}
        fallback = (
            "space" if char.isspace() else "punctuation" if char in ".,-" else "symbol"
        )
        return by_category.get(unicodedata.category(char), fallback)

    [english_profile] = collect_rows(profiles.languages.filter("lang = 'en'"))
    corpus_counts = Counter(
        word for doc_id in range(30) for word in generate_words(doc_id, 300)
    )
    top_words = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[
        :20
    ]
    assert english_profile["usual_words"][:-1] == pytest.approx(
        [corpus_counts[word] / 9000 for word in top_words]
    )
    prefixes = ["", "Été 2024, 日本 #1!\n", "THE-END. "]
    texts = [
        prefixes[n % 3] * n
        + joined(generate_words(n, 90), generate_words(n, 3 * n, GERMAN_STOPWORDS))
        for n in range(30)
    ]
    docs_df = make_documents_df(
        spark, [(n, text, "en") for n, text in enumerate(texts)]
    )
    for row in collect_rows(apply_quality_rules(docs_df, profiles)):
        class_counts = Counter(map(classify_character, row["text"]))
        term_counts = Counter(
            t if t in top_words else None
            for t in re.findall(r"\w+", row["text"].lower())
        )
        character_distance = reference_distance(
            [class_counts[c] for c in CHARACTER_CLASSES],
            english_profile["usual_characters"],
        )
        word_distance = reference_distance(
            [term_counts[word] for word in (*top_words, None)],
            english_profile["usual_words"],
        )
        assert row["character_distance"] == pytest.approx(character_distance)
        assert row["word_distance"] == pytest.approx(word_distance)


def test_each_rule_sets_expected_rejection_reason(spark, profiles):
    cases = {
        (1, joined(generate_words(101, 400)), "en"): None,
        (1, joined(generate_words(101, 60_000, GERMAN_STOPWORDS)), "de"): None,
        (2, joined(generate_words(102, 55)), "en"): None,
        (3, joined(generate_words(103, 400)).upper(), "en"): "unusual_characters",
        (4, " | ".join(generate_words(104, 400)), None): "unusual_characters",
        (5, joined(generate_words(105, 400, [])), "en"): "unusual_words",
        (6, joined(generate_words(106, 400, GERMAN_STOPWORDS)), "en"): "unusual_words",
        (7, joined(generate_words(107, 400, GERMAN_STOPWORDS)), "rare"): None,
        (None, joined(generate_words(108, 400)), None): None,
        (9, joined(generate_words(109, 49, [])), "en"): None,
        (10, "A B C D E F G H I J", "en"): None,
        (11, "a b c d e f g h i", "en"): "too_short",
        (12, joined(generate_words(112, 45), generate_words(112, 5)), "en"): None,
        (
            13,
            joined(generate_words(112, 44), generate_words(112, 5)),
            "en",
        ): "repetitive",
        (14, None, "en"): "too_short",
        (15, "", None): "too_short",
    }
    results = collect_rows(
        apply_quality_rules(make_documents_df(spark, [*cases, *cases]), profiles)
    )
    assert len(results) == 2 * len(cases)
    assert {(r["doc_id"], r["text"], r["lang"]): r["reason"] for r in results} == cases
    assert_passed_through(results)


def test_counts_match_expected_values_with_empty_profiles(spark):
    rows = [
        (1, "x x x x x x y"),
        (2, "é😀 <b>\n \n \né😀 <b>\né😀 <b>\r\n\u00a0"),
        (3, None),
    ]
    results = collect_by_doc_id(
        apply_quality_rules(
            make_documents_df(spark, rows), fit_profiles(make_documents_df(spark, []))
        )
    )
    assert [
        [results[doc_id][name] for name in COUNT_COLUMNS] for doc_id in (1, 2, 3)
    ] == [
        [7, 7, 0, 0, 6],
        [7, 16, 6, 1, 0],
        [0, 0, 0, 0, 0],
    ]


def test_empty_input_returns_no_rows(spark, profiles):
    assert (
        collect_rows(apply_quality_rules(make_documents_df(spark, []), profiles)) == []
    )


def test_query_matches_reference_sql(spark, crawl):
    expected = run_duckdb_query(crawl, REPETITION_COUNTS_SQL)
    assert_same_rows(
        queries.quality_verdicts(spark, crawl.dir).select(*expected[0]), expected
    )
