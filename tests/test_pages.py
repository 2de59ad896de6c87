"""Tests for the page and card queries, using a real HTML parser as the reference."""

import re

import pyarrow.parquet as pq
import pytest

from shelfwright.operators.cards import extract_cards
from shelfwright.queries import pages, sql
from shelfwright.schema import RECORD_FIELDS
from shelfwright.storage import materialize
from tests import models
from tests.odd_tables import card_html, page_html
from tests.support import assert_same_rows, make_df, collect_rows


def test_cards(spark, tables):
    cards_df = materialize(pages.cards_extract(spark, tables.dir))
    assert_same_rows(cards_df, models.cards(tables))
    assert_same_rows(cards_df, tables.sql(sql.build_statement("cards_extract")))


def collect_cards(spark, html: str) -> list[dict]:
    page_df = make_df(spark, "result_pages", [{"page_id": 1, "html": html}])
    return collect_rows(
        extract_cards(page_df).orderBy("card_no").select(*RECORD_FIELDS)
    )


def test_unclosed_card_and_next_card_are_parsed_independently(spark):
    unclosed_card = card_html({"name": "first"}).removesuffix("</div>")
    html = page_html(unclosed_card + card_html({"name": "second", "jan": "2"}))
    actual = [(card["name"], card["jan"]) for card in collect_cards(spark, html)]
    assert actual == [("first", None), ("second", "2")]


@pytest.mark.parametrize(
    "filler",
    [
        "<div>" * 33 + "</div>" * 33,
        "<div>" * 500 + "</div>" * 500,
        '<b title="</div><!--"></b>',
    ],
    ids=["33 deep", "500 deep", "markup in an attribute"],
)
def test_leading_markup_does_not_truncate_card(spark, filler):
    card = card_html({"name": "棚", "jan": "1"})
    padded_card = card.replace("<section", filler + "<section", 1)
    assert filler in padded_card
    assert (
        collect_cards(spark, page_html(padded_card + card))
        == collect_cards(spark, page_html(card)) * 2
    )


def test_uses_last_label_occurrence_and_matches_one_label_per_line(spark):
    lines = "品番\nold\n品番\nnew\n品番と商品コード\nshared\nJANコード\n49\nJANコード"
    [card] = collect_cards(
        spark, f'<li class="bl_item-area"><dl class="el_info-list">{lines}</dl></li>'
    )
    assert (card["part_no"], card["order_no"], card["jan"]) == ("new", "shared", None)


def test_incomplete_cards(spark, tables):
    expected = [
        {**card, "missing_fields": missing}
        for card in models.cards(tables)
        if (
            missing := ",".join(field for field in RECORD_FIELDS if card[field] is None)
        )
    ]
    assert_same_rows(pages.cards_quarantine(spark, tables.dir), expected)


def test_page_states_and_rejected_pages(spark, tables, tmp_path):
    expected = models.pages(tables)
    states_df = pages.page_states(spark, tables.dir, str(tmp_path))
    assert_same_rows(states_df, expected)
    assert_same_rows(states_df, tables.sql(sql.build_statement("page_states")))
    rejected_ids = [
        page["page_id"]
        for page in expected
        if page["state"] in ("logged_out", "expired")
    ]
    assert sorted(pq.read_table(tmp_path)["page_id"].to_pylist()) == sorted(
        rejected_ids
    )


def test_hit_counts(spark, tables):
    counts_df = pages.page_hit_counts(spark, tables.dir)
    assert_same_rows(counts_df, models.pages(tables))
    assert_same_rows(counts_df, tables.sql(sql.build_statement("page_hit_counts")))


def test_fan_out(spark, tables):
    expected = []
    for page in models.pages(tables):
        url_without_page = re.sub("page=[^&]*&?", "", page["landed_url"] or "", count=1)
        prefix, endpoint, query = url_without_page.partition("filtering_search?")
        if endpoint and page["page_no"] == 1:
            expected += [
                {
                    **page,
                    "target_page": n,
                    "page_url": f"{prefix}{endpoint}page={n}&{query}",
                }
                for n in range(1, (page["page_count"] or 0) + 1)
            ]
    assert_same_rows(pages.page_fanout(spark, tables.dir), expected)


def test_outcomes(spark, tables):
    char_suffix = "_品番検索追加"
    name_suffix = "_商品名検索追加"
    price_suffix = "_商品名検索_減額"
    expected = []
    for page in models.pages(tables):
        params = models.parameters(page["request_url"])
        has_param = [
            name in params for name in ("base_price_under", "part_number", "keyword")
        ]
        depth = [*has_param, False].index(False)
        if page["html"] is None:
            outcome = None
        elif (models.number(params.get("base_price_under"), 999) or 0) > 10_000_000:
            outcome = "価格検索限度額終了"
        elif models.TOO_MANY_RESULTS_MESSAGE in page["text"]:
            outcome = (
                "価格検索継続" + [char_suffix, name_suffix, price_suffix][depth - 1]
                if depth
                else "価格検索開始"
            )
        elif models.NO_RESULTS_MESSAGE in page["text"]:
            outcome = (
                "価格検索継続" + ["", char_suffix, price_suffix][depth - 1]
                if depth
                else "取得不要"
            )
        else:
            outcome = "価格検索継続" if depth else "価格検索不要"
        stage = ["maker", "band", "char", "kana"][depth]
        expected.append({**page, "stage": stage, "outcome": outcome})
    assert_same_rows(pages.page_outcomes(spark, tables.dir), expected)


def test_pages_to_refetch(spark, tables):
    assert_same_rows(
        pages.pages_to_refetch(spark, tables.dir), models.unanswered_pages(tables)
    )


def test_reconciliation(spark, tables):
    ok_pages = (page for page in models.pages(tables) if page["state"] == "ok")
    expected = []
    for key, fetches in models.group_rows(ok_pages, "search_key").items():
        latest_ids = {fetch["page_no"]: fetch["page_id"] for fetch in fetches}
        latest_fetches = [
            fetch for fetch in fetches if fetch["page_id"] in latest_ids.values()
        ]
        card_count = sum(len(page["cards"]) for page in latest_fetches)
        reported_hits = [
            None,
            *(p["total_hits"] for p in latest_fetches if p["total_hits"] is not None),
        ][-1]
        if reported_hits is None:
            status = "unknown"
        elif card_count == reported_hits:
            status = "complete"
        else:
            status = "short" if card_count < reported_hits else "surplus"
        row = {
            "pages_kept": len(latest_fetches),
            "cards": card_count,
            "announced": reported_hits,
            "verdict": status,
        }
        expected.append({"search_key": key, **row})
    assert_same_rows(pages.search_reconcile(spark, tables.dir), expected)


def test_discontinued_products(spark, tables):
    known_order_nos = {row["order_no"] for row in tables["prior_snapshot"]} - {None, ""}
    cards = models.cards(
        tables,
        lambda card: card["state"] == "ok" and card["order_no"] in known_order_nos,
    )
    expected = []
    for history in models.group_rows(cards, "order_no").values():
        last_on_sale_at = max(
            (card["fetched_at"] for card in history if card["status"] == "選択"),
            default=None,
        )
        if history[-1]["status"] == "廃番":
            expected.append(
                {
                    **history[-1],
                    "seen_at": history[-1]["fetched_at"],
                    "last_on_sale_at": last_on_sale_at,
                }
            )
    assert_same_rows(pages.discontinued_products(spark, tables.dir), expected)
