"""Tests for HTML tag matching, using synthetic markup with known elements."""

import time
from random import Random

from pyspark.sql import functions as F

from shelfwright.functions import html
from tests.support import evaluate


def random_tree(rng: Random, depth: int, matches: list[dict]) -> tuple[str, str]:
    """Return random markup with and without its ``.x`` elements, appending those to ``matches`` in order."""
    full_html = own_html = rng.choice(["", "text", "<br>", "a < b"])
    for _ in range(rng.randrange(3) if depth else 0):
        tag = rng.choice(["div", "DIV", "li", "d", "img"])
        classes = rng.choice(["x", "a x", "xy", ""])
        element = {}
        if "x" in classes.split():
            matches.append(element)
        subtree = ("", "") if tag == "img" else random_tree(rng, depth - 1, matches)
        element.update(name=tag.lower(), whole=subtree[0], own=subtree[1])
        opening_tag = f'<{tag} id="{rng.random()}" class="{classes}">'
        closing_tag = f"</{tag}>" * (tag != "img")
        full_html += opening_tag + subtree[0] + closing_tag + "tail"
        own_html += (
            "" if "x" in classes.split() else opening_tag + subtree[1] + closing_tag
        ) + "tail"
    return full_html, own_html


def test_extracts_element_contents_from_random_trees(spark):
    rng = Random(1)
    matches_by_page = [[] for _ in range(2000)]
    pages = [random_tree(rng, 6, matches)[0] for matches in matches_by_page]
    extracted = F.struct(
        html.extract_own_contents(F.col("value"), ".x").alias("own"),
        html.extract_all_contents(F.col("value"), "div.x").alias("divs"),
        html.extract_first_contents(F.col("value"), ["li.x", "d.x", ".x"]).alias(
            "firsts"
        ),
    )
    for result, matches in zip(evaluate(spark, extracted, pages), matches_by_page):
        tags = ("div", "li", "d", "")
        contents_by_tag = {
            tag: [e["whole"] for e in matches if tag in ("", e["name"])] for tag in tags
        }
        assert result["own"] == [element["own"] for element in matches]
        assert result["divs"] == contents_by_tag.pop("div")
        assert result["firsts"] == [
            next(iter(contents), None) for contents in contents_by_tag.values()
        ]


def test_unbalanced_tags_do_not_affect_other_tag_names(spark):
    cases = {
        '</div><div class="x">a</div></div><div class="x">b</div>': ["a", "b"],
        '<div class="x">a<li>b</div><li class="x">c</li>d': ["a<li>b", "c"],
        '</li><div class="x">a<li class="x">b</li>c': ["ac", "b"],
        "no elements": [],
        None: None,
    }
    contents = html.extract_own_contents(F.col("value"), ".x")
    assert evaluate(spark, contents, list(cases)) == list(cases.values())


def test_extraction_time_scales_linearly_with_page_size(spark):
    def time_extraction(num_pages: int, num_elements: int, closing_tag: str) -> float:
        page = "".join(
            f'<div id="{n}" class="x"><div>{n}</div>{closing_tag}'
            for n in range(num_elements)
        )
        df = spark.createDataFrame([(page,)] * num_pages, "value string").coalesce(1)
        start = time.perf_counter()
        assert df.select(F.sum(F.size(contents))).first()[0] == num_pages * num_elements
        return time.perf_counter() - start

    contents = html.extract_own_contents(F.col("value"), ".x")
    baseline = time_extraction(5000, 10, "</div>")
    assert (
        max(time_extraction(1, 50_000, "</div>"), time_extraction(1, 50_000, ""))
        < 5 * baseline
    )
