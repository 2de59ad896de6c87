"""Tests comparing regex-based card extraction with depth-based tag matching."""

from random import Random
from unittest.mock import patch

from pyspark.sql import functions as F

from shelfwright.functions import html


def test_well_formed_cards_skip_depth_based_extraction(spark):
    inner_html = "a<div><DIV>b</DIV><p>c</p></div>"
    page = f'<div><div class="card">{inner_html}</div><li class="x card"></li></div>'
    with patch.object(html, "_with_elements", return_value=F.array(F.lit("paired"))):
        cards = html.extract_own_contents(F.lit(page), ".card")
    assert spark.range(1).select(cards).first()[0] == [inner_html, ""]


def test_regex_and_depth_based_extraction_match_on_random_markup(spark):
    # Synthetic markup: random tag order produces many unmatched, unclosed or nested tags.
    rng = Random(1)
    tokens = [
        '<div class="card">',
        "<li class=card>",
        '<img class="card">',
        "</img>",
        "<div/>",
    ]
    tokens += [
        "<div>",
        "<DIV a='>'>",
        "</li>",
        "<li>",
        "<divider>",
        "a",
        "<",
        *["</div>"] * 5,
    ]
    pages = ["".join(rng.choices(tokens, k=rng.randint(0, 10))) for _ in range(4000)]
    pages += [
        f'<div class="card">{"<div>x" * n}{"</div>" * n}</div>' for n in range(12)
    ]
    pages_df = spark.createDataFrame(
        [(page,) for page in [*pages, None]], "page string"
    )
    actual = html.extract_own_contents(F.col("page"), ".card")
    expected = html._extract_own_contents_by_depth(F.col("page"), ".card")
    assert pages_df.filter(~actual.eqNullSafe(expected)).take(3) == []
