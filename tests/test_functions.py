"""Test column expressions against the standard library. The random inputs are synthetic."""

import csv
import re
import unicodedata
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfwright.functions import charsets, fields, html, text, urls
from shelfwright.functions.csv_text import parse_csv_line
from tests import models
from tests.support import evaluate

EVERY_CHARACTER = [chr(c) for c in range(0x20100) if not 0xD800 <= c < 0xE000]


def random_texts(tokens: list[str], count: int = 5000, longest: int = 12) -> list[str]:
    rng = Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(longest))) for _ in range(count)
    ]


def test_parse_quantity_matches_nfkc_normalization(spark):
    non_nfkc_chars = [
        c for c in EVERY_CHARACTER if unicodedata.normalize("NFKC", c) != c
    ]
    values = (
        non_nfkc_chars + [f"7{c}8" for c in non_nfkc_chars] + ["1\u03012", "½個", "𝟘𝟡"]
    )
    expected = [models.clean({"stock": value})["stock"] for value in values]
    assert evaluate(spark, fields.parse_quantity(F.col("value")), values) == expected


def test_strip_removes_only_unicode_whitespace(spark):
    whitespace = [
        c for c in EVERY_CHARACTER if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    ]
    values = [f"{c}a{c}b{c}" for c in whitespace] + ["\u200ba"]
    assert evaluate(spark, text.strip(F.col("value")), values) == [
        v.strip() for v in values
    ]


def test_ngrams_count_code_points(spark):
    trigrams = evaluate(
        spark, text.ngrams(F.col("value"), 3), ["a🌸𠮷b", "aaaa", "ab", ""]
    )
    assert trigrams == [["a🌸𠮷", "🌸𠮷b"], ["aaa"], [], []]


def test_cp932_decoding_matches_python_for_all_byte_pairs(spark):
    charsets.allow_japanese_charsets(spark)
    values = [
        bytes((first, second)) + b"A\x83"
        for first in range(256)
        for second in range(256)
    ]
    # Python has its own mappings for the five bytes that CP932 leaves undefined.
    undefined_pattern = re.compile("[\x80\uf8f0-\uf8f3]")
    expected = [
        undefined_pattern.sub("", value.decode("cp932", "ignore")) for value in values
    ]
    decoded = charsets.decode_ignoring_errors(F.col("value"), charsets.CP932)
    assert evaluate(spark, decoded, values) == expected


def test_decodes_long_line_without_truncation(spark):
    charsets.allow_japanese_charsets(spark)
    line = "表a" * 200_000
    decoded = charsets.decode_ignoring_errors(F.col("value"), charsets.CP932)
    assert evaluate(spark, decoded, [line.encode("cp932") + b"\x83"]) == [line]


def test_shift_jis_keeps_only_characters_that_round_trip(spark):
    all_chars = "".join(EVERY_CHARACTER)
    encodable = charsets.remove_unencodable_chars(F.col("value"), charsets.SHIFT_JIS)
    assert evaluate(spark, encodable, [all_chars, None]) == [
        models.drop_unencodable_chars(all_chars, "shift_jis"),
        None,
    ]


def test_parse_csv_line_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for size in range(1, 7)
        for chars in product('a," \\', repeat=size)
    ]
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(spark, parse_csv_line(F.col("value")), lines) == expected


def test_canonicalize_url_matches_urllib(spark):
    escapes = [
        "%",
        "%2",
        "%25",
        "%2B",
        "%26",
        "%3d",
        "%E3%81",
        "%82",
        "%FF",
        "%ED%A0%80",
        "%F0%9F",
    ]
    tokens = [
        *"aabB==&&&+ *~?#;/あｚ🌸",
        "page",
        "a=",
        "b=",
        *escapes,
        "%C0",
        "%E0%80",
        "%F4%90",
    ]
    base_urls = [
        "HTTP://H.example/a;x/b;y;z",
        "https://h.example;x",
        "https://h.example/",
        "/p;q",
        "",
    ]
    values = [
        f"{base_urls[i % 5]}?{query}"
        for i, query in enumerate(random_texts(tokens, longest=24))
    ]
    values += [*base_urls, "https://h.example/a#b?c=d", None]
    url = F.col("value")
    canonical_urls = evaluate(
        spark, urls.canonicalize_url(url, urls.parameters(url)), values
    )
    assert canonical_urls == [models.normalize_url(value) for value in values]


@pytest.mark.parametrize(
    "markup, expected",
    [
        ('<div class="x">a<div>b<div>c</div></div>d</div>e', "abcd"),
        (
            '<div class="xy">no</div><div class="y-x">no</div><div class="a\tx b">yes</div>',
            "yes",
        ),
        ('<div data-class="x">no</div><div title=\' class="x"\'>no</div>', None),
        ("<DIV hidden CLASS = 'x'>a</DIV>b", "a"),
        ("<div class=x>a<br/>b<img alt='>'></div >c", "ab"),
        ('<div class="X">no</div><divx class="x">no</divx>', None),
        ('<div class="x"></div>', ""),
        ('<div class="x">1 < 2<!-- </div> --> > 0</div>', "1 < 2 > 0"),
        (
            '<script>"<div class=x>no</div>"</script><div class="x">never closed',
            "never closed",
        ),
        (
            '<div class="x">&amp;lt; &#39;&#x1F338;&yen; &no; &#0; &</div>',
            "&lt; '🌸¥ &no; \ufffd &",
        ),
        ('<div class="x">' + "<div>" * 30 + "a" + "</div>" * 30 + "b</div>c", "ab"),
        ('<div class="x">' + "<div><b>a</b></div>" * 50_000 + "</div>c", "a" * 50_000),
        ('<div class="x">' + "<div>" * 33 + "a" + "</div>" * 33 + "b</div>c", "ab"),
        ('<div class="x">' + "<div>" * 500 + "a" + "</div>" * 500 + "b</div>c", "ab"),
        ('<div title="幅<10cm" class="x">a</div>b', "a"),
        (
            '<div class="x"><b title="</div>">a</b><i title=\'<!--\'>b</i></div>c<!-- -->',
            "ab",
        ),
        (
            '<p title="<div class=x>">no</p><script>a="<"</script><div class="x">b="<i>c</i></div>',
            'b="c',
        ),
        ('<div class="x">&lpar;&fjlig;&NewLine;&Lt;&lt;</div>', "(fj\n≪<"),
    ],
    ids=range(18),
)
def test_extracts_text_from_first_matching_element(spark, markup, expected):
    element = html.extract_first_content(html.clean_markup(F.col("value")), "div.x")
    assert evaluate(spark, html.text_of(element), [markup]) == [expected]


def test_extracts_attribute_values(spark):
    cases = {
        '<img data-src="no" alt=" src=no" src="a?b&amp;c" src="no">': "a?b&c",
        "<img src='a\"b'>": 'a"b',
        "<img SRC=a.jpg alt=b>": "a.jpg",
        '<img src="">': "",
        '<img srcset="no">': None,
    }
    src_attribute = html.get_attribute(F.col("value"), "src")
    assert evaluate(spark, src_attribute, list(cases)) == list(cases.values())
