"""Test cleaning and deduplication rules on handwritten and generated records."""

from collections import Counter

import pytest

from shelfwright.operators import dedup
from shelfwright.operators.cleaning import clean_records
from shelfwright.operators.history import price_history
from shelfwright.queries import catalog, sql
from shelfwright.shop import Shop
from shelfwright.sources.tables import read_table
from tests import models
from tests.support import (
    as_on_large_data,
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
)

CASES = [
    ({"jan": "JAN:49 01\u300023"}, {"jan": "0000000490123"}),
    ({"jan": "12345678901234"}, {"jan": "12345678901234"}),
    ({"jan": "\u3000"}, {"jan": "0000000000000"}),
    ({"jan": "４９"}, {"jan": "0000000000000"}),
    ({"name": "\u3000 棚－白 \u3000"}, {"name": "棚-白"}),
    ({"name": "棚\u3000 "}, {"name": "棚\u3000"}),
    ({"name": "棚\r\n"}, {"name": "棚"}),
    ({"list_price": "OPEN価格"}, {"list_price": 999_999}),
    ({"list_price": "open"}, {"list_price": None, "list_price_text": "open"}),
    ({"list_price": "00"}, {"list_price": 0}),
    ({"list_price": "￥1,200.5"}, {"list_price": 1200}),
    ({"list_price": "9" * 20}, {"list_price": None, "list_price_text": "9" * 20}),
    ({"cost": "-"}, {"cost": -1}),
    ({"cost": "12d"}, {"cost": None}),
    ({"cost": " 1e3 "}, {"cost": 1000}),
    (
        {"stock": "⑫箱", "order_unit": "２"},
        {"stock": 12, "proper_stock": 12, "order_unit": ""},
    ),
    (
        {"stock": "5", "order_unit": "10個"},
        {"stock": 0, "proper_stock": 5, "order_unit": "有"},
    ),
    ({"stock": "取寄品"}, {"stock": 0, "proper_stock": 999, "special_order": "取寄"}),
    (
        {"stock": "取寄品", "name": "【受注生産】"},
        {"proper_stock": 0, "made_to_order": "受注生産"},
    ),
    ({"image_url": "/img/10.jpg"}, {"image_url": "https://shop.example/img/10.jpg"}),
    ({"image_url": "/img/0.jpg?v=2"}, {"image_url": ""}),
    ({"image_url": "/img/1.jpg\n"}, {"image_url": ""}),
]


def records(spark, rows: list[dict]):
    numbered_rows = [
        {"ingest_seq": seq, "jan": "1", **row} for seq, row in enumerate(rows)
    ]
    return make_df(spark, "raw_records", numbered_rows)


def test_field_cleaning_rules(spark):
    cleaned_rows = collect_rows(
        clean_records(records(spark, [raw for raw, _ in CASES])).orderBy("ingest_seq")
    )
    expected = [fields for _, fields in CASES]
    assert [
        {name: row[name] for name in fields}
        for row, fields in zip(cleaned_rows, expected)
    ] == expected


def test_clean_records_matches_reference_model(spark, tables):
    expected = [
        models.clean(record) for record in tables["raw_records"] if record["jan"]
    ]
    assert_same_rows(
        clean_records(read_table(spark, tables.dir, "raw_records")), expected
    )


def test_host_and_placeholder_images_are_configurable(spark):
    shop = Shop(host="https://other.example", placeholder_images=("/none.png",))
    raw_df = records(spark, [{"image_url": "/none.png"}, {"image_url": "/img/0.jpg"}])
    images_df = clean_records(raw_df, shop).select("image_url")
    assert_same_rows(
        images_df, [{"image_url": ""}, {"image_url": "https://other.example/img/0.jpg"}]
    )


def test_rejects_table_with_missing_columns(spark, tmp_path):
    records(spark, [{}]).drop("cost", "maker").write.parquet(
        f"{tmp_path}/raw_records.parquet"
    )
    with pytest.raises(ValueError, match="cost, maker"):
        catalog.records_clean(spark, str(tmp_path))


def test_keeps_zero_cost_records_when_rejection_is_disabled(spark, odd):
    zero_cost_df = catalog.margin_verdicts(
        spark, odd.dir, reject_zero_cost=False
    ).filter("cost = 0")
    assert {
        row["verdict"] for row in collect_rows(zero_cost_df.filter("list_price > 0"))
    } == {"kept"}


@pytest.mark.parametrize(
    "policy, kept",
    [
        ("first", [0, 1, 3, 5, 7]),
        ("prefer_lot", [0, 1, 4, 5, 7]),
        ("strict", [0, 3, 7]),
        ("legacy", [0, 1, 7]),
    ],
)
def test_deduplication_policies(spark, policy, kept):
    rows = [
        {"jan": "1"},
        *({"jan": "2", "name": name} for name in "ab"),
        *({"jan": "3", "order_unit": unit} for unit in "15"),
        *({"jan": "4", "part_no": part_no} for part_no in ("", "p")),
        *({"jan": "5", "stock": stock} for stock in "12"),
    ]
    result_df = dedup.POLICIES[policy](
        clean_records(records(spark, rows)), "ingest_seq"
    )
    assert sorted(row["ingest_seq"] for row in collect_rows(result_df)) == kept


@pytest.mark.parametrize("slices", ["1", "7", "300"])
def test_price_history_is_independent_of_partition_count(spark, odd, slices):
    cleaned_df = clean_records(read_table(spark, odd.dir, "raw_records"))
    with as_on_large_data(spark), settings(
        spark, {"spark.sql.shuffle.partitions": slices}
    ):
        assert_same_rows(
            price_history(cleaned_df), odd.sql(sql.build_statement("price_history"))
        )


def test_charset_loss_reports_unencodable_characters(spark, tables):
    unencodable = [
        {"field_name": field, "char": char, "times": count, "seq": record["ingest_seq"]}
        for record in (models.clean(raw) for raw in tables["raw_records"] if raw["jan"])
        for field in ("part_no", "name", "image_url", "item_url", "maker", "order_no")
        for char, count in Counter(record[field]).items()
        if not models.survives(char, "shift_jis")
    ]
    expected = [
        {
            "field_name": field,
            "code_point": ord(char),
            "occurrences": sum(row["times"] for row in rows),
            "records": len(rows),
            "first_seq": min(row["seq"] for row in rows),
            "kept_by_cp932": models.survives(char, "cp932"),
        }
        for (field, char), rows in models.group_rows(
            unencodable, "field_name", "char"
        ).items()
    ]
    assert_same_rows(catalog.export_charset_loss(spark, tables.dir), expected)
