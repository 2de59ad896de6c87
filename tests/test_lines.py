"""Tests for parsing records from the workers' unquoted, comma-separated lines."""

from itertools import product

import pyarrow.parquet as pq

from shelfwright.operators.lines import format_lines, number_records, parse_lines
from shelfwright.queries import lines
from shelfwright.schema import RECORD_FIELDS
from shelfwright.sources.tables import read_table
from tests import models
from tests.support import assert_same_rows, make_df, collect_rows


def make_lines_with_amounts(amounts: list[str]) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "process_no": 0,
            "line": f"j,p,n,{text},100,5,/a.jpg,u,m,o".encode("cp932"),
        }
        for line_id, text in enumerate(amounts)
    ]


def test_reassembles_amounts_split_on_thousands_separators(spark):
    cases = {
        "1,200,800": ("1200", "800"),
        "1,000,980,500": ("1000", "980500"),
        "12,345.5,1,000.25": ("12345.5", "1000.25"),
        "473,274,283,964": ("473274283", "964"),
        "500,": ("500", None),
        ",300": (None, "300"),
        "1,２００,x,300": ("1", "２００300"),
    }
    parsed_df = parse_lines(
        make_df(spark, "worker_lines", make_lines_with_amounts(list(cases)))
    )
    rows = collect_rows(parsed_df.orderBy("line_id"))
    assert [(row["list_price"], row["cost"]) for row in rows] == list(cases.values())
    assert {row["order_unit"] for row in rows} == {"100"}


def test_all_short_amount_field_sequences_match_reference(spark):
    tokens = ["", "1", "000", "123", "000.5", "1000"]
    amounts = [
        ",".join(fields)
        for size in (2, 3, 4, 5)
        for fields in product(tokens, repeat=size)
    ]
    rows = make_lines_with_amounts(amounts)
    assert_same_rows(
        parse_lines(make_df(spark, "worker_lines", rows)),
        models.parse_valid_lines(rows),
    )


def test_parsed_lines(spark, tables):
    assert_same_rows(
        lines.lines_parse(spark, tables.dir),
        models.parse_valid_lines(tables["worker_lines"]),
    )


def test_quarantines_rejected_lines_with_raw_bytes(spark, tables, tmp_path):
    rejected = [
        line for line in map(models.read_line, tables["worker_lines"]) if line["reason"]
    ]
    assert_same_rows(lines.lines_quarantine(spark, tables.dir, str(tmp_path)), rejected)
    stored = pq.read_table(tmp_path).to_pylist()
    assert {r["line_id"]: r["line"] for r in stored} == {
        r["line_id"]: r["line"] for r in rejected
    }


def test_suspect_amounts(spark, tables):
    expected = []
    for row in map(models.clean, models.parse_valid_lines(tables["worker_lines"])):
        amounts = row["amounts"]
        price = row["list_price"]
        cost = row["cost"]
        reasons = {
            "ambiguous": len(amounts) >= 4 and all(map(models.is_group, amounts[1:])),
            "cost_not_positive": cost is not None and cost <= 0,
            "cost_above_price": None not in (cost, price) and cost > price,
        }
        if reason := next((name for name, applies in reasons.items() if applies), None):
            expected.append({**row, "reason": reason, "amount_fields": len(amounts)})
    assert_same_rows(lines.lines_suspect_amounts(spark, tables.dir), expected)


def test_records_are_numbered_by_worker_then_line(spark, tables):
    numbered_df = number_records(
        parse_lines(read_table(spark, tables.dir, "worker_lines"))
    )
    assert_same_rows(numbered_df, models.number_parsed_lines(tables))


def test_record_without_commas_round_trips(spark):
    values = [
        "49",
        " A－1",
        "髙級 表ソ\\",
        "1200",
        "800.5",
        "100",
        "①",
        "/1.jpg",
        "",
        "㈱",
        "7",
    ]
    record = {"ingest_seq": 1, "process_no": 3, **dict(zip(RECORD_FIELDS, values))}
    formatted_df = format_lines(make_df(spark, "raw_records", [record]))
    parsed_df = parse_lines(
        formatted_df.selectExpr("ingest_seq AS line_id", "process_no", "line")
    )
    assert_same_rows(parsed_df, [{**record, "line_id": 1}])


def test_reports_round_trip_data_loss(spark, tables):
    expected = []
    for record in tables["raw_records"]:
        text = models.line_text(record)
        parsed = models.read_line({"line": text.encode("cp932")})
        if loss_reason := "line_break" if "\n" in text else parsed["reason"]:
            expected.append({**record, "fate": loss_reason, "altered_fields": None})
        elif altered_fields := [
            f for f in RECORD_FIELDS if (parsed[f] or "") != (record[f] or "")
        ]:
            expected.append(
                {
                    **record,
                    "fate": "altered",
                    "altered_fields": ",".join(altered_fields),
                }
            )
    assert_same_rows(lines.line_format_loss(spark, tables.dir), expected)
