"""Tests for line repair, using synthetic malformed lines with known ground-truth fields."""

import re

import pytest

from shelfwright.operators.line_repair import (
    fit_line_model,
    build_labelled_lines,
    repair_lines,
)
from shelfwright.queries import lines
from shelfwright.schema import RECORD_FIELDS
from shelfwright.sources.tables import read_table
from tests import models
from tests.support import assert_same_rows, collect_rows

BASE_RECORD_TEXT = "4900000000001|AB-1234|しっかり 事務いす A4|980|600|1|5|/img/1.jpg|https://a.example/1|大手紙工|1000001"


def make_record(**overrides: str) -> list[str]:
    return list(
        (dict(zip(RECORD_FIELDS, BASE_RECORD_TEXT.split("|"))) | overrides).values()
    )


def fields_of(row: dict) -> list[str]:
    return [row[field] for field in RECORD_FIELDS]


def repair_texts(spark, model, texts: list[str]) -> list[list[str]]:
    lines_df = spark.createDataFrame(list(enumerate(texts)), "at int, line_text string")
    return list(
        map(fields_of, collect_rows(repair_lines(lines_df, model).orderBy("at")))
    )


@pytest.fixture(scope="module")
def model(spark, crawl):
    return fit_line_model(
        build_labelled_lines(read_table(spark, crawl.dir, "raw_records"))
    )


def test_repairs_all_fields_that_can_contain_commas(spark, model):
    records = [
        make_record(list_price="473,274", cost="283,964"),
        make_record(list_price="1,200", cost="800"),
        make_record(list_price="￥1,000,000", cost="650,000.50", order_unit="100"),
        make_record(list_price="OPEN", cost="283,164"),
        make_record(name="しっかり 事務いす,赤,青", image_url=""),
        make_record(
            name="しっかり コピー用紙 1,000枚", order_unit="1,000枚", stock="1,200"
        ),
        make_record(
            name="しっかり 事務いす 見本.jpg付",
            maker="Tanaka Co., Ltd.",
            image_url="/1.png",
        ),
        make_record(maker="Tanaka Co., Ltd.", order_no=""),
    ]
    assert (
        repair_texts(spark, model, [",".join(fields) for fields in records]) == records
    )


def test_drops_extra_fields_and_skips_short_lines(spark, model):
    line = ",".join(make_record(cost="1,000", list_price="2,000"))
    texts = [f"{line},,", f"{line},{line}", ",".join([line] * 3000), "a,b", "", None]
    assert (
        repair_texts(spark, model, texts)
        == [make_record(cost="1,000", list_price="2,000")] * 3
    )


def test_repairs_lines_without_training_data(spark):
    untrained_model = fit_line_model(spark.createDataFrame([], "line_text string"))
    records = [
        make_record(list_price="473,274", cost="283,964"),
        make_record(maker="Tanaka Co., Ltd."),
    ]
    assert (
        repair_texts(spark, untrained_model, [",".join(fields) for fields in records])
        == records
    )


def get_original_fields(tables) -> dict[int, list[str]]:
    return {
        row["ingest_seq"]: [re.sub("[\r\n]", "", text or "") for text in fields_of(row)]
        for row in tables["raw_records"]
    }


def test_repaired_fields_form_a_prefix_of_the_source_line(spark, tables):
    texts = {
        ("test", seq): ",".join(fields)
        for seq, fields in get_original_fields(tables).items()
    }
    for line in map(models.read_line, tables["worker_lines"]):
        if line["field_count"] > 10:
            texts["file", line["line_id"]] = line["line_text"]
    rows = collect_rows(lines.lines_repair(spark, tables.dir))
    assert sorted((row["role"], row["source_id"]) for row in rows) == sorted(texts)
    for row in rows:
        assert f"{texts[row['role'], row['source_id']]},".startswith(
            ",".join(fields_of(row)) + ","
        )


def test_recovers_original_records_and_reports_accuracy(spark, crawl, folder):
    originals = get_original_fields(crawl)
    rows = collect_rows(
        lines.lines_repair(spark, crawl.dir, folder.path).filter("role = 'test'")
    )
    recovered_ids = {
        row["source_id"]
        for row in rows
        if fields_of(row) == originals[row["source_id"]]
    }
    ids_by_case = {
        "all": set(originals),
        "any": {seq for seq, fields in originals.items() if "," in "".join(fields)},
    }
    for index, field in enumerate(RECORD_FIELDS):
        ids_by_case[field] = {
            seq for seq, fields in originals.items() if "," in fields[index]
        }
    accuracies = {
        case: len(ids & recovered_ids) / len(ids)
        for case, ids in ids_by_case.items()
        if ids
    }
    assert accuracies["any"] > 0.99 and min(accuracies.values()) > 0.9
    report_df = spark.read.parquet((folder / "accuracy").latest_version().path)
    expected = [
        {"comma_in": case, "share": accuracy} for case, accuracy in accuracies.items()
    ]
    assert_same_rows(report_df.select("comma_in", "share"), expected)
