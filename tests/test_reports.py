"""Tests for audit reports, using a crawl dataset small enough to verify by hand."""

import pytest

from shelfwright.queries import snapshots
from tests.support import write_tables

ONE, TWO, THREE, NINE = (f"{code:013d}" for code in (1, 2, 3, 9))


def make_record(
    jan: str, maker: str, part_no: str, name: str, list_price: str, cost: str
) -> dict:
    fields = {"jan": jan, "maker": maker, "part_no": part_no, "name": name}
    return fields | {"list_price": list_price, "cost": cost, "stock": "5"}


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    records = [
        make_record("1", "a", "P", "shelf", "100", "60"),
        make_record("1", "a", "P", "shelf", "100", "60"),
        make_record("1", "b", "Q", "rack", "100", "70"),
        make_record("2", "a", "R", "hook", "100", "100"),
        make_record("", "a", "R", "hook", "100", "50"),
        make_record("3", "a", "S", "bolt", "200", "80"),
    ]
    snapshot = [
        make_record("3", "a", "S", "bolt", "200", "80"),
        make_record("2", "a", "R", "hook", "90", "100"),
        make_record("9", "c", "Q", "nut", "10", "5"),
    ]
    offers = [("a", "P", 100)] * 15 + [("a", "X", 9_000_000)] * 15
    offers += [("b", "PQ", 10)] * 11 + [("b", "R", 10)] * 10 + [("b", "-", 10)]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        raw_records=[
            {"ingest_seq": seq, **record} for seq, record in enumerate(records, 1)
        ],
        prior_snapshot=snapshot,
        site_listings=[
            {
                "listing_id": listing_id,
                "maker": maker,
                "part_no": part_no,
                "base_price": price,
            }
            for listing_id, (maker, part_no, price) in enumerate(offers)
        ],
    )


def test_field_profile(spark, small):
    jan_profile = snapshots.field_profile(spark, small.dir).filter("field_name = 'jan'")
    actual = jan_profile.select(
        "side", "records", "empty_values", "distinct_values", "max_length"
    )
    assert sorted(map(tuple, actual.collect())) == [
        ("new", 6, 1, 4, 1),
        ("old", 3, 0, 3, 1),
    ]
