"""Test license scanning against a brute-force comparison of every block with every template."""

from itertools import product
from math import ceil
from random import Random

import pytest

from shelfwright.llm import queries
from shelfwright.llm.license_templates import NOTICES, LicenseTemplate
from shelfwright.llm.licenses import find_license_blocks, scan_licenses
from shelfwright.llm.statements import LICENSE_PHRASES_SQL
from tests.llm.corpus import (
    assert_passed_through,
    make_documents_df,
    joined,
    generate_words,
    run_duckdb_query,
)
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_license_blocks_match_brute_force(spark, threshold):
    rng = Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    templates = [
        rng.choices(vocabulary[:25], k=length) for length in (1, 3, 4, 9, 14, 22)
    ]
    texts = [
        rng.choices(vocabulary, range(1, 41), k=rng.randrange(120)) for _ in range(60)
    ]
    expected = []
    for (doc_id, words), (template_id, template) in product(
        enumerate(texts), enumerate(templates)
    ):
        template_words = set(template)
        stride = max(len(template), 8)
        for start in range(0, len(words), stride):
            overlap = len(template_words & set(words[start : start + 2 * stride]))
            if overlap >= ceil(threshold * len(template_words)):
                block = {"doc_id": doc_id, "template": template_id, "start": start}
                expected.append(block | {"containment": overlap / len(template_words)})
    docs_df = make_documents_df(spark, list(enumerate(map(joined, texts))))
    blocks_df = find_license_blocks(
        docs_df, [LicenseTemplate("any", joined(t)) for t in templates], threshold
    )
    assert_same_rows(blocks_df.select(*expected[0]), expected)


def test_reports_labels_and_phrase_offsets_for_edge_cases(spark):
    edited_notice = NOTICES[1].text.replace("person", "human")
    cases = {
        (1, "UNDER the\nMIT_license; cc by-nc cc BY NC"): (
            ["cc-by-nc", "mit"],
            [0, 4, 7],
        ),
        (1, "the MIT license is what this is under"): (["mit"], []),
        (2, "under the MİT license, under the mité license"): ([], []),
        (3, joined(generate_words(3, 70_001), "Apache License, Version 2.0")): (
            ["apache-2"],
            [70_001],
        ),
        (4, joined(generate_words(4, 50), edited_notice)): (["mit"], []),
        (5, "GNU Lesser General Public License, version 3"): (["lgpl"], []),
        (None, "cc by nc"): (["cc-by-nc"], [0]),
        (None, None): ([], []),
        (6, ""): ([], []),
    }
    cases |= {
        (10 + offset, "x " * offset + "under the MIT License"): (["mit"], [offset])
        for offset in range(18)
    }
    scanned = collect_rows(scan_licenses(make_documents_df(spark, [*cases, *cases])))
    assert len(scanned) == 2 * len(cases)
    for row in scanned:
        starts = [match["start"] for match in row["phrase_places"]]
        assert (row["labels"], starts) == cases[row["doc_id"], row["text"]]
        if row["doc_id"] == 4:
            assert 0.9 <= row["score"] < 1
        else:
            assert row["score"] == bool(row["labels"])
    assert_passed_through(scanned, "score")


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_license_scan_query_matches_duckdb(spark, crawl):
    expected = run_duckdb_query(crawl, LICENSE_PHRASES_SQL)
    assert_same_rows(
        queries.license_scan(spark, crawl.dir).select(*expected[0]), expected
    )
