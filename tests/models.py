"""Row-by-row Python reference implementations using standard library parsers and codecs."""

import csv
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise
from urllib.parse import parse_qs, unquote, urlencode, urlparse

from shelfwright.schema import CATALOG_FIELDS, RECORD_FIELDS
from shelfwright.shop import KANA, PART_CHARS, build_price_bands
from tests.support import Tables

PLACEHOLDER_JAN = "0" * 13
TOO_MANY_RESULTS_MESSAGE = "該当商品が多すぎるので検索条件を追加してください"
NO_RESULTS_MESSAGE = "該当商品がありませんでした"
ANSWERED_STATUSES = ("ok", "over_full", "no_hit")


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]].append(
            row
        )
    return dict(groups)


def _parse_int64(digits: str) -> int | None:
    return int(digits) if digits and int(digits) < 2**63 else None


def _extract_digits(text: str) -> str:
    return next(iter(re.findall("[0-9]+", text)), "")


def clean(record: dict) -> dict:
    text_fields = {
        f: (record.get(f) or "").replace("\n", "\u3000").replace("\r", "")
        for f in RECORD_FIELDS
    }
    price = text_fields["list_price"].replace(",", "")
    cost = text_fields["cost"].replace(",", "")
    if "OPEN" in price or price in ("", "0", " ", "\u3000", "ー", "-", "－"):
        price = "999999"
    cost = "-1" if cost == "-" else cost
    try:
        cost_value = float(cost) if set(cost) <= set("0123456789+-.eE ") else None
    except ValueError:
        cost_value = None
    name = (
        text_fields["name"]
        .removesuffix("\u3000")
        .removesuffix(" ")
        .replace("－", "-")
        .lstrip()
    )
    is_made_to_order = "受注生産" in name
    is_special_order = text_fields["stock"] == "取寄品"
    is_sold_in_lots = int(_extract_digits(text_fields["order_unit"]) or 0) >= 2
    quantity = (
        _parse_int64(
            _extract_digits(unicodedata.normalize("NFKC", text_fields["stock"]))
        )
        or 0
    )
    image_url = (
        text_fields["image_url"] and "https://shop.example" + text_fields["image_url"]
    )
    return {
        **record,
        **text_fields,
        "jan": _extract_digits(re.sub("[ \u3000]", "", text_fields["jan"])).zfill(13),
        "name": name,
        "list_price_text": (
            str(int(_extract_digits(price))) if _extract_digits(price) else price
        ),
        "list_price": _parse_int64(_extract_digits(price)),
        "cost_text": cost,
        "cost": cost_value,
        "made_to_order": "受注生産" * is_made_to_order,
        "special_order": "取寄" * is_special_order,
        "order_unit": "有" * is_sold_in_lots,
        "stock": (
            0 if is_made_to_order or is_special_order or is_sold_in_lots else quantity
        ),
        "proper_stock": (
            0 if is_made_to_order else 999 if is_special_order else quantity
        ),
        "image_url": (
            ""
            if re.search(r"[ \u3000\t]|shop\.example/img/0?\.jpg", image_url)
            else image_url
        ),
    }


def deduplicate_by_jan(records: Iterable[dict], *order_by: str) -> list[dict]:
    ordered = sorted(records, key=lambda record: [record[key] for key in order_by])
    return [
        rows[0]
        for rows in group_rows((clean(r) for r in ordered if r["jan"]), "jan").values()
    ]


@cache
def survives(character: str, codec: str) -> bool:
    return character.encode(codec, "ignore").decode(codec) == character


def drop_unencodable_chars(text: str, codec: str) -> str:
    return "".join(character for character in text if survives(character, codec))


def build_export_rows(
    records: Iterable[dict], *order_by: str, margin_test: bool
) -> list[dict]:
    def has_positive_margin(row: dict) -> bool:
        return (
            None not in (row["list_price"], row["cost"])
            and row["list_price"] > row["cost"]
        )

    rows = (
        {**row, "list_price": row["list_price_text"], "cost": row["cost_text"]}
        for row in deduplicate_by_jan(records, *order_by)
        if not margin_test or has_positive_margin(row)
    )
    return [
        {
            f: (
                drop_unencodable_chars(row[f], "shift_jis")
                if isinstance(row[f], str)
                else row[f]
            )
            for f in CATALOG_FIELDS
        }
        for row in rows
    ]


def export_history(exports: dict[str, list[dict]]) -> list[dict]:
    """Label each daily export row by comparing it with the previous row for the same JAN."""
    rows, latest_by_jan = [], {}
    for day in sorted(exports):
        for row in exports[day]:
            previous_day, previous = latest_by_jan.get(row["jan"], (None, None))
            change = (
                "first"
                if previous is None
                else "same" if row == previous else "changed"
            )
            rows.append(
                {
                    "export_day": day,
                    **row,
                    "previous_day": previous_day,
                    "change": change,
                }
            )
            latest_by_jan[row["jan"]] = day, row
    return rows


def line_text(record: dict) -> str:
    return drop_unencodable_chars(
        ",".join(record[field] or "" for field in RECORD_FIELDS), "cp932"
    )


def is_group(field: str) -> bool:
    return bool(re.fullmatch("[0-9]{3}", field.partition(".")[0]))


def read_line(row: dict) -> dict:
    """Return the row with its decoded text and either a rejection ``reason`` or parsed fields."""
    text = row["line"].decode("cp932", "ignore").strip()
    fields = text.split(",")
    image_index = next((i for i, field in enumerate(fields) if ".jpg" in field), -1)
    rejection_checks = {
        "blank": not text,
        "too_few_fields": len(fields) < 11,
        "no_image": image_index < 0,
        "image_too_early": image_index < 7,
        "cut_tail": len(fields[image_index + 1 :]) < 3,
    }
    reason = next((name for name, applies in rejection_checks.items() if applies), None)
    result = {**row, "line_text": text, "field_count": len(fields), "reason": reason}
    if reason:
        return result
    amounts = fields[3 : image_index - 2]
    continues_price = [
        is_group(field) and previous != "000"
        for previous, field in pairwise(amounts[:-1])
    ]
    cost_index = [*continues_price, False].index(False) + 1
    price = "".join(amounts[:cost_index])
    cost = amounts[cost_index] + "".join(filter(is_group, amounts[cost_index + 1 :]))
    values = [
        *fields[:3],
        price or None,
        cost or None,
        *fields[image_index - 2 : image_index + 4],
    ]
    return {**result, **dict(zip(RECORD_FIELDS, values)), "amounts": amounts}


def parse_valid_lines(lines: Iterable[dict]) -> list[dict]:
    return [line for line in map(read_line, lines) if not line["reason"]]


def number_parsed_lines(tables: Tables) -> list[dict]:
    """Return parsed lines sorted by worker and line ID, with global and per-worker positions."""
    records = sorted(
        parse_valid_lines(tables["worker_lines"]),
        key=lambda r: (r["process_no"], r["line_id"]),
    )
    numbered_records = [{**record, "position": i} for i, record in enumerate(records)]
    return [
        {**record, "worker_position": i}
        for worker_records in group_rows(numbered_records, "process_no").values()
        for i, record in enumerate(worker_records)
    ]


def parse_lines_with_positions(tables: Tables) -> list[dict]:
    """Parse each line and add its byte range in the worker file. Rejected lines get null fields."""
    rows, offsets = [], defaultdict(int)
    for row in sorted(tables["worker_lines"], key=lambda row: row["line_id"]):
        byte_range = {
            "byte_offset": offsets[row["process_no"]],
            "byte_count": len(row["line"]),
        }
        offsets[row["process_no"]] += len(row["line"]) + 1
        rows.append(dict.fromkeys(RECORD_FIELDS) | read_line(row) | byte_range)
    return rows


def parameters(url: str) -> dict[str, str]:
    query = url.partition("#")[0].partition("?")[2]
    return {name: unquote(values[0]) for name, values in parse_qs(query).items()}


def normalize_url(url: str | None, without: str | None = None) -> str | None:
    if url is None:
        return None
    base_url = urlparse(url)._replace(params="", query="", fragment="").geturl()
    return f"{base_url}?{urlencode(sorted(p for p in parameters(url).items() if p[0] != without))}"


def search_key(url: str | None) -> str | None:
    return normalize_url(url, without="page")


def is_usable(url: str | None) -> bool:
    return url is not None and "search_error" not in url and "/search_detail" not in url


def number(text: str | None, max_digits: int) -> int | None:
    return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text or "") else None


class Element:
    def __init__(self, tag: str = "", attributes: Iterable = ()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def all(self, tag: str, *classes: str) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                child_classes = (child.attributes.get("class") or "").split()
                if tag in ("", child.tag) and set(classes) <= set(child_classes):
                    yield child
                yield from child.all(tag, *classes)

    def first(self, tag: str, *classes: str) -> "Element":
        """Return the first matching descendant, or an empty element without a tag."""
        return next(self.all(tag, *classes), Element())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element()]

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(element := Element(tag, attrs))
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        assert self.open.pop().tag == tag

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _read_card(card: Element) -> dict:
    record = dict.fromkeys(RECORD_FIELDS)
    labels_by_class = {
        "el_info-list": {
            "商品コード": "order_no",
            "品番": "part_no",
            "JANコード": "jan",
        },
        "bl_item-data": {
            "定価": "list_price",
            "仕切価格": "cost",
            "最低出荷単位": "order_unit",
        },
        "bl_stock-quantity": {"在庫": "stock"},
    }
    for css_class, labels in labels_by_class.items():
        for line, value in pairwise(
            [*card.first("dl", css_class).text().split("\n"), None]
        ):
            if field := next(
                (labels[label] for label in labels if label in line), None
            ):
                is_amount = value and field in ("list_price", "cost")
                record[field] = value.replace(",", "") if is_amount else value
    if (title := card.first("h2", "el_lv02headline-ver03")).tag:
        parts = title.text().strip().replace("\n", "").split("／", 1)
        record["maker"], record["name"] = [None, *parts][-2:]
    record["image_url"] = (
        card.first("figure", "el_item-img").first("img").attributes.get("src")
    )
    record["item_url"] = (
        card.first("section", "bl_item-spec").first("a").attributes.get("href")
    )
    on_sale = "カートに入れる" in card.first("button", "cart_add").text()
    return {**record, "status": "選択" if on_sale else "廃番"}


def read_page(row: dict) -> dict:
    """Parse a page's HTML and return the row with its text, state, counts and product cards."""
    builder = _TreeBuilder()
    builder.feed(row["html"] or "")
    builder.close()
    page = builder.open[0]
    state_checks = {
        "no_html": not row["html"],
        "logged_out": "ログアウトしました"
        in page.first("div", "bl_coment-wrap").first("li").text(),
        "expired": any(
            dialog.attributes.get("data-modalindex") == "99"
            and "display:none"
            not in "".join(dialog.attributes.get("style", "").split())
            for dialog in page.all("div", "modal", "el_modal-wrap")
        ),
        "over_full": TOO_MANY_RESULTS_MESSAGE in page.text(),
        "no_hit": NO_RESULTS_MESSAGE in page.text(),
        "bad_url": not is_usable(row["landed_url"]),
        "ok": True,
    }
    numbers = re.findall("[0-9０-９]+", page.first("div", "bl_hit-count").text()) or [
        ""
    ]
    page_no = number(parameters(row["request_url"]).get("page"), 9)
    return {
        **row,
        "text": page.text(),
        "state": next(state for state, applies in state_checks.items() if applies),
        "search_key": search_key(row["request_url"]),
        "page_no": 1 if page_no is None else page_no,
        "total_hits": _parse_int64(numbers[0]),
        "page_count": _parse_int64(numbers[-1]),
        "cards": [_read_card(card) for card in page.all("", "bl_item-area")],
    }


@cache
def pages(tables: Tables) -> list[dict]:
    """Return parsed pages deduplicated by page ID, oldest first."""
    unique_rows = {row["page_id"]: row for row in tables["result_pages"]}.values()
    return sorted(
        map(read_page, unique_rows),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )


def cards(
    tables: Tables, predicate: Callable[[dict], bool] = lambda card: True
) -> list[dict]:
    """Return the cards matching ``predicate`` with their page columns, oldest first."""
    all_cards = (
        {**page, **card, "card_no": card_no}
        for page in pages(tables)
        for card_no, card in enumerate(page["cards"], 1)
    )
    return [card for card in all_cards if predicate(card)]


def is_on_sale(card: dict) -> bool:
    return card["state"] == "ok" and card["status"] == "選択"


def done_entries(tables: Tables, list_kind: str) -> set[str]:
    lines = (
        row["line"]
        for row in tables["checkpoint_lines"]
        if row["list_kind"] == list_kind
    )
    return {entry for line in lines for entry in next(csv.reader([line])) if entry}


def extract_resumed_cards(tables: Tables) -> list[dict]:
    """Return the cards written when the archived crawl is resumed, in write order."""
    usable_urls = {row["url"] for row in tables["search_urls"] if is_usable(row["url"])}
    pending_keys = set(map(search_key, usable_urls - done_entries(tables, "done_urls")))
    existing_jans = {
        record["jan"] for record in parse_valid_lines(tables["worker_lines"])
    }
    new_cards = cards(
        tables,
        lambda c: c["search_key"] in pending_keys
        and (c["jan"] or "") not in existing_jans,
    )
    return sorted(
        filter(is_on_sale, new_cards),
        key=lambda card: (card["page_id"], card["card_no"]),
    )


def resumed_records(tables: Tables) -> list[dict]:
    """Return the valid worker file records after appending the resumed crawl's cards."""
    existing_lines = [
        {**row, "line_id": (0, row["line_id"])} for row in tables["worker_lines"]
    ]
    new_lines = [
        {
            "line_id": (1, card_index, line_index),
            "process_no": card["process_no"],
            "line": line.encode("cp932"),
        }
        for card_index, card in enumerate(extract_resumed_cards(tables))
        for line_index, line in enumerate(line_text(card).split("\n"))
    ]
    return parse_valid_lines(existing_lines + new_lines)


def product_pages(tables: Tables) -> list[dict]:
    """Return the first record per pending product page for the resumed run's new part numbers."""
    records = sorted(
        resumed_records(tables), key=lambda row: (row["process_no"], row["line_id"])
    )
    known_parts = {row["part_no"] or "" for row in tables["prior_snapshot"]}
    new_records = [
        group[0]
        for part_no, group in group_rows(records, "part_no").items()
        if part_no not in known_parts
    ]
    done_urls = done_entries(tables, "done_urls")
    return [
        {
            **group[0],
            "origin": ("written", "harvested")[group[0]["line_id"][0]],
            "new_parts": len(group),
        }
        for url, group in group_rows(new_records, "item_url").items()
        if url and is_usable(url) and url not in done_urls
    ]


def unanswered_pages(tables: Tables) -> list[dict]:
    """Return the pages within each search's reported page count that have no valid response."""
    missing = []
    for key, fetches in group_rows(pages(tables), "search_key").items():
        counts = [f["page_count"] for f in fetches if f["state"] == "ok"]
        reported_page_count = [1, *(count for count in counts if count is not None)][-1]
        for page_no in range(1, max(reported_page_count, 1) + 1):
            states = [
                fetch["state"] for fetch in fetches if fetch["page_no"] == page_no
            ]
            if not set(states) & set(ANSWERED_STATUSES):
                row = {"attempts": len(states), "last_state": [None, *states][-1]}
                missing.append({"search_key": key, "page_no": page_no, **row})
    return missing


def narrow_search(page: dict) -> list[dict]:
    """Return the ``url``, ``maker`` and ``level`` of each refinement of the page's search."""
    params = {k: v for k, v in parameters(page["request_url"]).items() if k != "page"}
    price_keys = ("base_price_over", "base_price_under")
    low, high = (number(params.get(key), 999) for key in price_keys)
    if "maker_name" not in params or (high or 0) > 10_000_000:
        return []
    if price_keys[1] not in params:
        level, refinements = "band", [
            dict(zip(price_keys, band)) for band in build_price_bands()
        ]
    elif "part_number" not in params:
        level, refinements = "char", [{"part_number": char} for char in PART_CHARS]
    elif "keyword" not in params:
        level = "kana"
        refinements = [
            {"keyword": kana, "haiban": 1, "keyword_pattern": 2} for kana in KANA
        ]
    elif None not in (low, high) and high - low > 10:
        halves = [(low, (low + high) // 2), ((low + high) // 2 + 1, high)]
        level, refinements = "price", [dict(zip(price_keys, half)) for half in halves]
    else:
        return []
    base_url = page["search_key"].split("?")[0]
    urls = (
        f"{base_url}?{urlencode(sorted((params | refinement).items()))}"
        for refinement in refinements
    )
    return [{"url": url, "maker": params["maker_name"], "level": level} for url in urls]


def find_refined_searches(tables: Tables) -> list[dict]:
    """Return unfetched refinements of searches with too many hits, each with its first parent."""
    searches_by_url = {}
    fetched_pages = sorted(pages(tables), key=lambda page: page["page_id"])
    for page in (page for page in fetched_pages if page["state"] == "over_full"):
        parent = {"parent_page_id": page["page_id"], "process_no": page["process_no"]}
        for search in narrow_search(page):
            searches_by_url.setdefault(search["url"], search | parent)
    return [
        searches_by_url[url]
        for url in searches_by_url.keys()
        - {page["search_key"] for page in fetched_pages}
    ]
