"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from shelfwright.llm import jaccard, queries
from shelfwright.llm.jaccard import (
    JaccardJoinConfig,
    find_jaccard_groups,
    find_jaccard_pairs,
    prefix_signatures,
)
from shelfwright.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import make_documents_df, joined, generate_words, run_duckdb_query
from tests.support import assert_same_rows, collect_rows


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def make_edge_case_rows() -> list[tuple]:
    """Build near-duplicate clusters around the threshold, a transitive chain, and edge cases."""
    rng, texts = Random(7), []
    for length in (7, 8, 12, 36, 70, 140):
        for copy_index in range(25):
            words = generate_words(length, length)[rng.randrange(1 + length // 12) :]
            for _ in range(rng.randrange(2 + length // 50)):
                words[rng.randrange(len(words))] = f"edit{copy_index % 7}"
            texts.append(joined(words))
    texts += [
        joined(generate_words(1, 400)[start : start + 74])
        for start in range(0, 300, 10)
    ]
    texts += [
        joined(generate_words(2, 30_000)),
        joined(generate_words(2, 26_000)),
        joined(generate_words(2, 19_000)),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "É",
        "é",
        "x x x x x",
        "x x x x x x",
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return rows + [rows[30], (None, texts[30]), (None, None)]


ROWS = make_edge_case_rows()
SHINGLE_SETS = {
    doc_id: shingle_set(text) for doc_id, text in ROWS if doc_id is not None
}
MIN_DOC_ID_BY_SET = {
    SHINGLE_SETS[doc_id]: doc_id
    for doc_id in sorted(SHINGLE_SETS, reverse=True)
    if SHINGLE_SETS[doc_id]
}


def find_links_brute_force(doc_ids, threshold: float) -> list[dict]:
    return [
        {"a": a, "b": b, "similarity": similarity}
        for a, b in combinations(sorted(doc_ids), 2)
        if (overlap := len(SHINGLE_SETS[a] & SHINGLE_SETS[b]))
        and (
            similarity := overlap
            / (len(SHINGLE_SETS[a]) + len(SHINGLE_SETS[b]) - overlap)
        )
        >= threshold
    ]


def test_groups_match_brute_force_connected_components(spark):
    components = {doc_id: doc_id for doc_id in SHINGLE_SETS}
    for link in find_links_brute_force(SHINGLE_SETS, 0.75):
        low, high = sorted((components[link["a"]], components[link["b"]]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set(text)),
            "component_id": components.get(doc_id),
            "representative": MIN_DOC_ID_BY_SET.get(SHINGLE_SETS.get(doc_id), doc_id),
        }
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        find_jaccard_groups(
            make_documents_df(spark, ROWS), JaccardJoinConfig(frequent_from=4)
        ),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    config = JaccardJoinConfig(threshold=0.6, frequent_from=2, combination_size=3)
    expected = find_links_brute_force(MIN_DOC_ID_BY_SET.values(), 0.6)
    assert_same_rows(
        find_jaccard_pairs(make_documents_df(spark, ROWS), config), expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9])
@pytest.mark.parametrize("combination_size", [2, 3])
def test_sets_at_similarity_threshold_share_a_signature(threshold, combination_size):
    rng = Random(3)
    config = JaccardJoinConfig(threshold, combination_size=combination_size)
    for _ in range(400):
        overlap = rng.choice([1, 3, 20, 47, 100, 250])
        global_order = [rng.getrandbits(63) for _ in range(int(overlap / config.ratio))]
        # Worst case for prefix filtering: the differing shingles sort first.
        differing = rng.sample(
            global_order[: len(global_order) - overlap + rng.randrange(3)],
            len(global_order) - overlap,
        )
        rare = set(global_order[: rng.randrange(len(differing) + 2)])
        split = rng.randint(0, len(differing))
        x, y = (
            [shingle for shingle in global_order if shingle not in excluded]
            for excluded in (set(differing[:split]), set(differing[split:]))
        )
        x_signatures, y_signatures = (
            dict(
                prefix_signatures(
                    len(shingles), len(rare & set(shingles)), shingles, config
                )
            )
            for shingles in (x, y)
        )
        assert any(
            x_signatures[s] >= len(y) and y_signatures[s] >= len(x)
            for s in x_signatures.keys() & y_signatures.keys()
        )


def test_frequent_shingles_are_indexed_only_in_combinations():
    shingles = [Random(seed).getrandbits(63) for seed in range(200)]
    signatures = dict(prefix_signatures(200, 10, shingles, JaccardJoinConfig()))
    assert signatures.keys() & set(shingles) == set(shingles[:10])
    assert len(signatures) > 51


def test_near_duplicate_groups_query_matches_duckdb(spark, crawl):
    result_df = queries.near_duplicate_groups(spark, crawl.dir)
    assert_same_rows(result_df, run_duckdb_query(crawl, NEAR_DUPLICATE_GROUPS_SQL))


def test_templated_texts_avoid_all_pairs_comparison(spark):
    rng = Random(1)
    template = generate_words(1, 200, common=[])
    texts = [
        joined(
            [
                w + str(rng.randrange(3)) if i % 10 == 5 else w
                for i, w in enumerate(template)
            ]
        )
        for _ in range(1000)
    ]
    shingle_sets, components = list(map(shingle_set, texts)), list(range(len(texts)))
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if 7 * len(x & y) >= 3 * (len(x) + len(y)):
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    released_dfs = []
    with patch.object(jaccard, "release", lambda *dfs: released_dfs.extend(dfs)):
        groups_df = find_jaccard_groups(
            make_documents_df(spark, list(enumerate(texts)))
        )
    assert [
        row["component_id"] for row in collect_rows(groups_df.orderBy("doc_id"))
    ] == components
    assert sum(
        df.count() for df in released_dfs if df.columns == ["a", "b"]
    ) < 30 * len(texts)


def test_deduplication_breaks_id_and_text_ties_on_remaining_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "same", lang) for lang in ("fr", "de", "en", "de")]
    )
    assert [
        row["lang"] for row in collect_rows(jaccard.drop_near_duplicates(docs_df))
    ] == ["de"]


def test_empty_input_returns_no_groups(spark):
    assert not collect_rows(find_jaccard_groups(make_documents_df(spark, [])))
