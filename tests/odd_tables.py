"""Generate a small edge-case crawl dataset: nulls, skewed keys, ties, large IDs and malformed text.

All data is synthetic, including the corrupted bytes and URLs.
"""

from datetime import UTC, datetime, timedelta
from html import escape
from random import Random
from urllib.parse import quote, quote_plus

from shelfwright.schema import RECORD_FIELDS

START = datetime(2024, 3, 1, tzinfo=UTC)
SEARCH = "https://shop.example/filtering_search?"

MAKERS = ["大手"] * 6 + [
    "大手 ",
    "A&B Co., Ltd.",
    'Q "Pro"',
    "100% +*~",
    "髙㈱",
    "007",
    "NA",
    "Café",
]
_NAMES = [
    "ノート あかい A4 100枚入",
    "ノート あかい A4 100枚入 ",
    "ﾉｰﾄ\u3000あかい ａ４ 100枚入り",
]
FIELD_VALUES = {
    "jan": [
        "",
        " ",
        "\u3000",
        "なし",
        "JAN:49 01",
        "49-02",
        "４９０３",
        "12345678901234",
        "0",
        "4\r\n9",
    ],
    "part_no": ["", "-", "007", "7", "ab-1", "AB-1", "AB-1 ", "ＡＢ－１", "#1", "A\nB"],
    "name": [
        *_NAMES,
        *(
            "",
            "ab",
            "\u3000\xa0 前後 \u3000",
            "後\u3000 ",
            "棚－白【受注生産】",
            "受注\r生産",
            'ペン,赤 3.5"',
        ),
        *("①髙～é🌸𠮷™", "a\\b\u2015c?", "行\n行", "長い" * 700),
    ],
    "list_price": [
        "",
        "0",
        "00",
        "OPEN価格",
        "open",
        "ー",
        "1,200円",
        "￥980",
        "１２",
        "9" * 22,
        "\n",
        ".",
    ],
    "cost": [
        "",
        "-",
        "0",
        "-0",
        "12d",
        "nan",
        "1_000",
        " 7 ",
        "1e3",
        ".5",
        "5.",
        "1,200",
        "+3",
        "7\n",
    ],
    "order_unit": ["", "1", "01", "02", "10個", "２", "1箱(12本)", "1,000枚", "9" * 30],
    "stock": [
        "",
        "取寄品",
        "取寄品 ",
        "取寄品\r",
        "在庫なし",
        "１２",
        "⑫箱",
        "3①",
        "㎡",
        "1,200",
        "9" * 20,
    ],
    "image_url": [
        "",
        "/img/0.jpg",
        "/img/.jpg?v=1",
        "/img/10.jpg",
        "/a b.jpg",
        "/a\tb.jpg",
        "/1.JPG",
    ],
    "item_url": ["", "https://shop.example/item?code=1&ref=<a>"],
    "maker": ["", "大\n手", *MAKERS],
    "order_no": ["", "1", "01"],
}


def _random_ids(rng: Random, count: int) -> list[int]:
    """Generate ascending IDs that start below zero and have widely varying gaps."""
    ids = [-70_000]
    while len(ids) < count:
        ids.append(ids[-1] + rng.choice([1, 1, 1, 2, 30_000, 1 << 38]))
    return ids


def _random_record(rng: Random) -> dict:
    product = rng.randrange(120)
    record = {
        "jan": "2999999999991" if rng.random() < 0.4 else str(4900000000000 + product),
        "part_no": f"P-{product + rng.randrange(2)}",
        "name": f"しっかり 事務いす 型番{product // 3} {'赤青白'[product % 3]}",
        "list_price": rng.choice(["1000", "1000", "2,000", "473,274", "1,000,000"]),
        "cost": rng.choice(["600", "600", "980", "1,500.5", "283,964"]),
        "order_unit": rng.choice(["1", "1", "100"]),
        "stock": rng.choice(["0", "5"]),
        "image_url": f"/img/{product + 1}.jpg",
        "item_url": f"https://shop.example/item?code={product}",
        "maker": MAKERS[product // 9],
        "order_no": str(product),
    }
    for field in RECORD_FIELDS:
        if rng.random() < 0.25:
            record[field] = rng.choice([None, *FIELD_VALUES[field]])
    return record


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(
        minutes=30 * rng.randrange(60), seconds=rng.choice([0, 0, 0, 1, 59])
    )


def _random_worker(rng: Random) -> int:
    return rng.choice([0, 2, 2, 2, 10, -1])


def _random_line(rng: Random) -> bytes:
    line = ",".join(value or "" for value in _random_record(rng).values()).encode(
        "cp932", "ignore"
    )
    line = line.replace(b"\n", b"")
    truncate_at = rng.randrange(len(line))
    malformed_lines = [
        *(
            b"",
            b" \x81\x40\r",
            line[:truncate_at],
            line + line,
            b"\t" + line + b",extra\r",
        ),
        *(
            line.split(b",", 2)[2] + b",a,b",
            line.replace(b",", b"\x83,", 1),
            b"\x85\x40" + line,
        ),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.3 else line


def _random_search_url(rng: Random) -> str:
    encode = rng.choice(
        [quote_plus, quote_plus, quote, str, lambda text: quote(quote(text))]
    )
    params = [f"maker_name={encode(rng.choice(MAKERS))}"]
    price_bounds = [
        "0",
        "50",
        "51",
        "300",
        "301",
        "1200",
        "10000000",
        "10000050",
        "9" * 19,
        "１",
        "-1",
        "",
    ]
    filter_values = {
        "base_price_over": price_bounds,
        "base_price_under": price_bounds,
        "part_number": ["A", "1", "B-1", "a", ""],
        "keyword": ["あ", "い", "あい", "🌸", " "],
    }
    for name in list(filter_values)[: rng.choice([0, 0, 1, 2, 2, 3, 4])]:
        params.append(f"{name}={encode(rng.choice(filter_values[name]))}")
    extra_params = [
        "page=1",
        "page=2",
        "page=3",
        "page=0",
        "page=x",
        "memo=50%",
        "m=%FFa",
        "x",
        "homepage=1",
    ]
    params += rng.sample(extra_params, rng.choice([0, 0, 1]))
    rng.shuffle(params)
    alt_urls = [
        "HTTPS://shop.example/filtering_search;s=1?",
        "https://shop.example/search_error?",
    ]
    return (
        rng.choice([SEARCH] * 10 + alt_urls)
        + "&".join(params)
        + rng.choice(["", "", "#a?page=9"])
    )


def card_html(record: dict, button: str = "カートに入れる") -> str:
    """Render a product card, omitting the label or element of any null field."""
    escaped = {
        name: None if text is None else escape(text) for name, text in record.items()
    }

    def render_fields(css_class: str, **labels: str) -> str:
        non_null_fields = [f for f in labels if escaped.get(f) is not None]
        rows = "".join(
            f"<dt>{labels[f]}</dt>\n<dd><b>{escaped[f]}</b></dd>\n"
            for f in non_null_fields
        )
        return f'<dl class="{css_class}">\n{rows}</dl>' if rows else ""

    def render_optional(field: str, template: str) -> str:
        return "" if escaped.get(field) is None else template.format(escaped[field])

    return "".join(
        [
            '<div title="a>b" class="is_new bl_item-area">',
            render_optional(
                "image_url",
                '<figure class="el_item-img"><img data-src="x" src="{}"></figure>',
            ),
            '<section class="bl_item-spec"><h2 class="el_lv02headline-ver03">\n&nbsp;',
            render_optional("maker", "<span>{}</span>／")
            + render_optional("name", "{}")
            + "\n</h2>",
            render_optional("item_url", '<a href="{}">詳細</a>'),
            render_fields(
                "el_info-list", order_no="商品コード", part_no="品番", jan="JANコード"
            ),
            '</section><div class="bl_item-box"><div>',
            render_fields(
                "bl_item-data",
                list_price="定価",
                cost="仕切価格",
                order_unit="最低出荷単位",
            ),
            "</div>" + render_fields("bl_stock-quantity", stock="在庫"),
            '<!-- <button class="cart_add">カートに入れる</button></div> -->',
            f'</div><button class="el_box cart_add">{button}</button></div>',
        ]
    )


def page_html(
    cards: str = "", counter: str = "", notice: str = "", dialog: str = ""
) -> str:
    """Render a result page, with extra markup a parser could mistake for a card or card image."""
    return (
        f'<html><body><div class="bl_coment-wrap"><ul><li>{notice}</li><li>ログアウトしました</li>'
        '</ul></div><div class="bl_item-area-list">'
        f'<div class="bl_hit-count">{counter}</div>{cards}'
        f'</div><figure class="el_item-img"><img src="/img/ad.jpg"></figure>{dialog}</body></html>'
    )


def _random_html(rng: Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, "", "<p>準備中</p>"])
    buttons = ["カートに入れる", "<i></i>カートに<b>入れる</b>", "廃番"]
    cards = "".join(
        card_html(_random_record(rng), rng.choice(buttons))
        for _ in range(rng.randrange(4))
    )
    counters = [
        "全2件 1/1",
        "全<b>3</b>件 1/3",
        "全１２件\u3000１／２",
        "1,234件",
        "集計中",
        "0",
        "9" * 25,
    ]
    notices = [
        "ログアウト<b>しました</b>",
        "該当商品が多すぎるので<br>検索条件を追加してください",
        "該当商品が&#x3042;りませんでした",
        "<!-- 該当商品がありませんでした -->",
    ]
    dialogs = [
        f'<div class="el_modal-wrap modal" data-modalindex="{index}"{style}></div>'
        for index in ("99", "9", "990")
        for style in ("", ' style="display : none;"', ' style="display: block"')
    ]
    html = page_html(
        cards,
        rng.choice(counters),
        rng.choice([""] * 16 + notices),
        rng.choice([""] * 9 + dialogs),
    )
    return html.replace("\r", "")


def _random_page(rng: Random, page_id: int, search_urls: list[str]) -> dict:
    url = rng.choice(search_urls)
    redirect_urls = [
        None,
        "https://shop.example/search_detail",
        "https://shop.example/login?page=1",
    ]
    return {
        "page_id": page_id,
        "process_no": _random_worker(rng),
        "fetched_at": _random_timestamp(rng),
        "request_url": url,
        "landed_url": rng.choice([url] * 15 + redirect_urls),
        "html": _random_html(rng),
    }


def _random_listing(rng: Random, listing_id: int) -> dict:
    boundary_prices = [
        None,
        -5,
        0,
        50,
        51,
        1200,
        1201,
        10_000_000,
        10_000_001,
        2**63 - 1,
        -(2**63),
    ]
    return {
        "listing_id": listing_id,
        "maker": rng.choice([*MAKERS[:9], None, "", f"小{rng.randrange(12)}"]),
        "part_no": rng.choice(
            ["AB-1", "AB-1", "A", "AA9", "ab", "", None, f"Z{rng.randrange(99)}"]
        ),
        "name": rng.choice(
            [
                "あい あ",
                "あ",
                "あん🌸",
                "ぁがア",
                "",
                None,
                chr(rng.randrange(0x3041, 0x3094)),
            ]
        ),
        "base_price": rng.choice(
            [500, 500, rng.randrange(301, 700), rng.choice(boundary_prices)]
        ),
        "discontinued": rng.choice([True, False, False, None]),
    }


def _random_list_line(rng: Random, kind: str, search_urls: list[str]) -> str:
    entry = rng.choice(
        search_urls
        if kind == "done_urls"
        else MAKERS[6:10] + ["小1", "小2", "007", "NA"]
    )
    quoted = '"' + entry.replace('"', '""') + '"'
    return rng.choice(
        [
            quoted,
            quoted,
            entry,
            "",
            '""',
            f",{quoted},x",
            quoted[:-1],
            f' "a",\\"b,{entry}',
        ]
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eight crawl tables, keyed by table name."""
    rng = Random(seed)
    records = [
        {
            "ingest_seq": seq,
            "process_no": _random_worker(rng),
            "scraped_at": _random_timestamp(rng),
            **_random_record(rng),
        }
        for seq in _random_ids(rng, 600)
    ]
    snapshot = (
        [_random_record(rng) for _ in range(90)] + rng.sample(records, 20) + [{}] * 2
    )
    search_urls = [_random_search_url(rng) for _ in range(250)]
    pages = [
        _random_page(rng, page_id, search_urls[:70])
        for page_id in _random_ids(rng, 200)
    ]
    kinds = rng.choices(
        ["done_makers", "done_urls", "maker_list", "other"], [1, 4, 6, 1], k=80
    )
    makers = [*MAKERS, None, "", "改\n行", *(f"小{n}" for n in range(16))]
    return {
        "raw_records": records,
        "prior_snapshot": snapshot + snapshot[:10],
        "worker_lines": [
            {"line_id": i, "process_no": _random_worker(rng), "line": _random_line(rng)}
            for i in _random_ids(rng, 150)
        ],
        "result_pages": pages + pages[:20] + pages[:1] * 100,
        "site_listings": [
            _random_listing(rng, listing_id) for listing_id in _random_ids(rng, 1500)
        ],
        "search_urls": [
            {
                "url_id": i,
                "process_no": _random_worker(rng),
                "url": rng.choice([None, "", *search_urls]),
            }
            for i in _random_ids(rng, 400)
        ],
        "maker_suggestions": [
            {
                "suggestion_id": i,
                "typed_kana": rng.choice("あかさ"),
                "maker": rng.choice(makers),
            }
            for i in _random_ids(rng, 90)
        ],
        "checkpoint_lines": [
            {
                "line_id": line_id,
                "process_no": _random_worker(rng),
                "list_kind": kind,
                "line": _random_list_line(rng, kind, search_urls[:70]),
            }
            for line_id, kind in zip(_random_ids(rng, len(kinds)), kinds)
        ],
    }
