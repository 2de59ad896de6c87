"""Test SimHash, the Hamming index and benchmark contamination detection."""

from collections import Counter
from math import log1p
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfwright.llm import queries
from shelfwright.llm.decontamination import (
    ContaminationConfig,
    find_leaks,
    mark_contaminated,
)
from shelfwright.llm.simhash import HammingIndex, with_simhash
from tests.llm.corpus import (
    assert_passed_through,
    make_documents_df,
    joined,
    generate_words,
)
from tests.support import collect_rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def make_benchmark_df(spark, rows: list[tuple]):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def find_leaks_brute_force(
    texts: list[list[str]], items: list[list[str]], config: ContaminationConfig
) -> dict:
    """Return each leak's best similarity and word offset by scoring every candidate window."""

    def make_shingles(words: list[str]) -> list[tuple]:
        return list(zip(*(words[i:] for i in range(config.shingle_words))))

    item_counts = Counter(
        shingle for item in items for shingle in set(make_shingles(item))
    )
    doc_shingles = [make_shingles(text) for text in texts]
    leaks = {}
    for item_id, item in enumerate(items):
        idf = {
            shingle: log1p(len(items) / item_counts[shingle])
            for shingle in make_shingles(item)
        }
        total_idf, width = sum(idf.values()), len(item) + 2 * (8 + len(item) // 8)
        for doc_id, text in enumerate(texts):
            scores = {
                start: round(
                    sum(idf.get(s, 0) for s in set(make_shingles(text[start:][:width])))
                    / total_idf,
                    9,
                )
                for start, shingle in enumerate(doc_shingles[doc_id])
                if shingle in idf
            }
            if scores and max(scores.values()) >= config.threshold:
                leaks[doc_id, item_id] = (
                    max(scores.values()),
                    max(scores, key=scores.get),
                )
    return leaks


def make_edited_copies(item: list[str], rng: Random) -> list[list[str]]:
    """Return copies of a benchmark item with synthetic edits applied."""
    pos, other_pos = rng.sample(range(len(item)), 2)
    n_trimmed = max(len(item) // 5, 1)
    return [
        [*item[:pos], "changed", *item[pos + 1 :]],
        [*item[:pos], "inserted", *item[pos:]],
        item[:pos] + item[pos + 1 :],
        ["changed" if i in (pos, other_pos) else word for i, word in enumerate(item)],
        item[n_trimmed:],
        item[:-n_trimmed],
        item[pos:] + item[:pos],
        item[:pos] + ["apart"] * rng.randint(10, 40) + item[pos:],
        item[:pos] * 4 + item[other_pos:],
    ]


def test_simhash_is_bitwise_majority_of_feature_hashes(spark):
    hashes_df = spark.range(64).selectExpr(
        "transform(sequence(0, id % 16 * 2), i -> xxhash64(id, i)) h"
    )
    for row in collect_rows(
        with_simhash(hashes_df.selectExpr("h", "h AS features"), "features", "print")
    ):
        votes = [sum(feature >> bit & 1 for feature in row["h"]) for bit in range(64)]
        assert row["print"] == to_signed_int64(
            sum((2 * n > len(row["h"])) << bit for bit, n in enumerate(votes))
        )


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(3, 2), HammingIndex(7, 8)]
)
def test_fingerprints_within_hamming_radius_share_a_key(spark, index):
    rng = Random(1)
    flip_masks = [
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(64), index.radius)))
        for _ in range(300)
    ]
    masks_df = spark.range(1).select(F.explode(F.lit(flip_masks)).alias("flips"))
    stored_keys = index.stored_keys(F.xxhash64("flips"), F.lit(9))
    query_fingerprint = F.xxhash64("flips").bitwiseXOR(F.col("flips"))
    match_counts = (
        F.count_if(
            F.arrays_overlap(
                stored_keys, index.lookup_keys(query_fingerprint, F.lit(f))
            )
        )
        for f in (9, 5)
    )
    assert tuple(masks_df.agg(*match_counts).first()) == (300, 0)


def test_finds_exact_copies_across_lengths_and_offsets(spark):
    items = {
        length: generate_words(length, length) for length in (*range(5, 46), 60, 300)
    }
    cases = [(length, offset) for length in items for offset in range(10)]
    rows = [
        (
            doc_id,
            joined(
                generate_words(1000 + doc_id, offset),
                items[length],
                generate_words(2000 + doc_id, offset % 3),
            ),
        )
        for doc_id, (length, offset) in enumerate(cases)
    ]
    benchmark_df = make_benchmark_df(
        spark, [(length, joined(words)) for length, words in items.items()]
    )
    leaks = collect_rows(
        find_leaks(
            make_documents_df(spark, rows),
            benchmark_df,
            ContaminationConfig(shard_rows=30_000),
        )
    )
    assert sorted(tuple(leak.values()) for leak in leaks) == [
        (doc_id, length, 1.0, offset, length >= 8)
        for doc_id, (length, offset) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "search", [ContaminationConfig(), ContaminationConfig(0.5, 3, shard_rows=1200)]
)
def test_edited_copy_leaks_match_brute_force_across_lengths_and_offsets(spark, search):
    items = [
        generate_words(length, length)
        for length in (5, 7, 8, 12, 15, 19, 20, 29, 30, 39, 40, 59, 90)
    ]
    items += [generate_words(99, 20) + generate_words(100 + i, 8) for i in range(3)] + [
        generate_words(98, 7) * 4
    ]
    rng = Random(2)
    texts = [
        generate_words(1000 + offset, offset)
        + copy
        + generate_words(2000 + offset, offset % 3)
        for item in items
        for offset in range(10)
        for copy in make_edited_copies(item, rng)
    ]
    docs_df = make_documents_df(spark, list(enumerate(map(joined, texts))))
    benchmark_df = make_benchmark_df(spark, list(enumerate(map(joined, items))))
    leaks = collect_rows(find_leaks(docs_df, benchmark_df, search))
    actual = {
        (r["doc_id"], r["item_id"]): (r["similarity"], r["first_word"]) for r in leaks
    }
    expected = find_leaks_brute_force(texts, items, search)
    assert not actual.keys() - expected.keys()
    assert len(leaks) == len(expected)
    assert actual == expected
    assert 0.5 < sum(leak["by_simhash"] for leak in leaks) / len(leaks) < 1


def test_mark_contaminated_handles_edits_shared_instructions_and_edge_cases(spark):
    instruction = generate_words(99, 40)
    items = [generate_words(i, 40 + i % 20) for i in range(60)]
    items += [instruction + generate_words(i, 8) for i in range(60, 90)]
    edge_case_items = [
        (None, joined(generate_words(98, 20))),
        (0, joined(items[0])),
        (95, None),
        (96, "?!"),
    ]
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(map(joined, items)), *edge_case_items]
    )
    edited = [
        (
            i,
            joined(
                generate_words(500 + i, i),
                items[i][:17],
                ["changed"][: i % 3],
                items[i][18 - i % 3 // 2 :],
            ),
        )
        for i in range(60)
    ]
    contaminated = [
        (100, "Q: " + ",\n".join(items[0]).upper() + "?"),
        (101, joined(generate_words(101, 80_000), items[1], "and", items[2])),
        (102, joined(generate_words(98, 20))),
        (102, joined(generate_words(98, 20))),
        (None, joined(items[61])),
    ]
    clean = [
        (102, "same id, other text"),
        (None, "no id"),
        (103, None),
        (104, ""),
        (105, "the of"),
    ]
    clean += [
        (106, joined(instruction, generate_words(106, 8))),
        (107, joined(items[19][:35])),
    ]
    clean += [
        (108, joined(sorted(items[3]))),
        (109, joined(items[4][:22], generate_words(109, 99), items[4][22:])),
    ]
    marked = collect_rows(
        mark_contaminated(
            make_documents_df(spark, edited + contaminated + clean), benchmark_df
        )
    )
    flagged = {
        (row["doc_id"], row["text"]): row for row in marked if row["contaminated"]
    }
    assert len(marked) == len(edited + contaminated + clean)
    assert flagged.keys() - set(edited) == set(contaminated)
    assert [flagged[row]["n_items"] for row in contaminated] == [1, 2, 1, 1, 1]
    similarities = [flagged[row]["similarity"] for row in edited if row in flagged]
    assert len(similarities) >= 0.9 * len(edited) and all(
        0.75 <= s < 1 for s in similarities
    )
    assert_passed_through(marked)


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_contaminated(
        make_documents_df(spark, [(1, joined(generate_words(1, 50)))]),
        make_benchmark_df(spark, []),
    )
    assert [row["contaminated"] for row in collect_rows(marked_df)] == [False]


def test_empty_corpus_returns_no_rows(spark):
    assert not collect_rows(
        mark_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "an item")])
        )
    )


def test_finds_short_items_and_items_without_spaces(spark):
    japanese = "日本で一番高い山は富士山ですが、二番目に高い山の名前と、その標高をメートルで答えなさい。理由も三十字以内で書くこと。"
    items = ["Who wrote Moby Dick?", "Define osmosis, please", "Ulan Bator", "Zymurgy"]
    items += [japanese, "水とは"]
    texts = [*items, *(f"Quiz 7: {item.upper()} (2 points)" for item in items)]
    texts += [f"次の問題です{japanese.replace('三十', '四十')}以上"]
    texts += ["Who wrote Moby or Dick?", "Bator Ulan", "水と油は"]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, list(enumerate(items))))
    actual = sorted(
        (leak["doc_id"], leak["item_id"]) for leak in collect_rows(leaks_df)
    )
    assert actual == [*((doc_id, doc_id % 6) for doc_id in range(12)), (12, 4)]


def test_contamination_query_flags_every_document_with_a_verbatim_item(spark, crawl):
    items = [row["text"] for row in crawl["benchmark"]]
    contaminated_ids = {
        doc["doc_id"]
        for doc in crawl["documents"]
        if any(item in doc["text"] for item in items)
    }
    marked = collect_rows(queries.benchmark_contamination(spark, crawl.dir))
    flagged_ids = {row["doc_id"] for row in marked if row["contaminated"]}
    assert len(marked) == len(crawl["documents"])
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(contaminated_ids)
    )
