"""Tests for file format compatibility with external programs and for crash-safe writes."""

import csv
import io
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwright.functions.charsets import CP932, SHIFT_JIS, repertoire
from shelfwright.operators.cleaning import clean_records
from shelfwright.operators.worklists import parse_list_entries
from shelfwright.queries import snapshots
from shelfwright.schema import RECORD_FIELDS, RECORD_SCHEMA
from shelfwright.sources.export import DuplicateJanError, read_export, write_export
from shelfwright.sources.lists import read_list, read_list_lines
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.tables import VersionedTable
from shelfwright.sources.worker_files import read_worker_files, write_worker_files
from shelfwright.storage import materialize, shared_folder
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
    stop_before_publishing,
    write_tables,
)

HEADER = (
    "品番,JAN,商品名,税抜き定価,税抜き仕入れ値,受注生産,取寄せ,発注単位,在庫数,プロパー用在庫,"
    "画像URL,商品URL,メーカー名,注文番号"
)
RUN_TIME = datetime(2024, 3, 5, 6, 7, 8, 9)


def make_catalog_df(spark, *records: dict):
    return clean_records(make_df(spark, "prior_snapshot", list(records))).coalesce(1)


def read_export_text(export, charset: str = SHIFT_JIS) -> str:
    return "".join(part.read_text(charset) for part in Path(export.path).glob("part-*"))


def test_export_format(spark, folder):
    record = {
        "jan": "7",
        "part_no": " 007",
        "name": 'a,3.5"①\u2015\\',
        "list_price": "応相談",
        "cost": "-",
    }
    export = write_export(make_catalog_df(spark, record), folder, RUN_TIME)
    assert export.path == f"{folder.path}/csv/20240305/060708000009.csv"
    assert (
        read_export_text(export)
        == f'{HEADER}\n 007,0000000000007,"a,3.5""\u2015\\",応相談,-1,,,,0,0,,,,\n'
    )


@pytest.mark.parametrize("charset", [SHIFT_JIS, CP932])
def test_export_round_trip_preserves_encodable_characters(spark, folder, charset):
    all_chars = "".join(c for c in repertoire(charset) if c not in "\r\n")
    export = write_export(
        make_catalog_df(spark, {"jan": "1", "maker": all_chars}), folder, None, charset
    )
    assert (
        list(csv.reader(io.StringIO(read_export_text(export, charset))))[1][12]
        == all_chars
    )
    assert read_export(export, charset).first().maker == all_chars


def test_export_round_trip_preserves_csv_special_characters(spark, folder):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product('a,"\\# \t\0', repeat=size)
    ]
    rows = [
        {"jan": f"{n:013d}", "part_no": text, "order_no": text}
        for n, text in enumerate(texts)
    ]
    export = write_export(make_catalog_df(spark, *rows), folder)
    assert_same_rows(read_export(export).select("jan", "part_no", "order_no"), rows)
    csv_rows = list(csv.reader(io.StringIO(read_export_text(export))))[1:]
    assert [row[0] for row in csv_rows] == [row[-1] for row in csv_rows] == texts


def test_empty_export_includes_header(spark, folder):
    export = write_export(make_catalog_df(spark), folder)
    assert read_export_text(export) == HEADER + "\n"
    assert read_export(export).count() == 0


def test_export_with_duplicate_jan_is_not_published(spark, folder):
    with pytest.raises(DuplicateJanError, match="0000000000007"):
        write_export(make_catalog_df(spark, {"jan": "7"}, {"jan": "07"}), folder)
    assert not list(Path(folder.path).rglob("*.csv"))


def test_existing_export_is_not_overwritten(spark, folder):
    first_export = write_export(make_catalog_df(spark, {"jan": "1"}), folder, RUN_TIME)
    with pytest.raises(FileExistsError):
        write_export(make_catalog_df(spark, {"jan": "2"}), folder, RUN_TIME)
    assert read_export(first_export).first().jan == "0000000000001"


def test_read_export_resolves_columns_by_header(folder, tmp_path):
    reversed_csv = (
        ",".join(HEADER.split(",")[::-1]) + "\r\nNA,,,,2,1,,,,5,9,棚,01,007\r\n"
    )
    (tmp_path / "old.csv").write_bytes(reversed_csv.encode("shift_jis"))
    row = read_export(folder / "old.csv").first()
    assert (row.part_no, row.jan, row.stock, row.maker, row.order_no) == (
        "007",
        "01",
        1,
        "",
        "NA",
    )


def test_worker_files_preserve_line_order_across_splits(spark, folder, tmp_path):
    lines_by_worker = {
        worker: [b"%d\x83\r" % n for n in range(size)]
        for worker, size in ((2, 300), (10, 3000))
    }
    for worker, lines in lines_by_worker.items():
        (tmp_path / f"output_{worker}.txt").write_bytes(b"\n".join(lines))
    (tmp_path / "output_2_backup.txt").write_bytes(b"not a worker's output\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = collect_rows(read_worker_files(folder).orderBy("process_no", "line_id"))
    assert [(row["process_no"], row["line"]) for row in rows] == [
        (worker, line) for worker, lines in lines_by_worker.items() for line in lines
    ]


def test_worker_files_round_trip_preserves_bytes(spark, odd, folder):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines_df = make_df(spark, "worker_lines", odd["worker_lines"])
        write_worker_files(lines_df, (folder / "out").path, "line_id")
    actual = collect_rows(read_worker_files(folder).orderBy("process_no", "line_id"))
    expected = sorted(
        odd["worker_lines"], key=lambda row: (row["process_no"], row["line_id"])
    )
    assert [(r["process_no"], r["line"]) for r in actual] == [
        (r["process_no"], r["line"]) for r in expected
    ]


def test_reads_lists_with_and_without_header(folder, tmp_path):
    (tmp_path / "list.csv").write_bytes(
        'name\r\n007,x\r\n\r\n"表,""a"""\r\n NA \r\n'.encode("cp932")
    )
    first_column = collect_rows(read_list(folder / "list.csv").orderBy("line_id"))
    assert [row["entry"] for row in first_column] == ["007", '表,"a"', " NA "]
    fields = collect_rows(
        parse_list_entries(read_list_lines(folder / "list.csv")).orderBy(
            "line_id", "field_no"
        )
    )
    assert [row["entry"] for row in fields] == ["name", "007", "x", '表,"a"', " NA "]


def test_read_list_skips_first_line_per_file_and_ends_open_quotes_at_newline(
    folder, tmp_path
):
    (tmp_path / "1.csv").write_text("\nA\nB\n")
    (tmp_path / "2.csv").write_text('name\n"C\nD\nE\n')
    assert [
        row["entry"] for row in collect_rows(read_list(folder).orderBy("line_id"))
    ] == list("ABCDE")


@pytest.mark.parametrize("read", [read_list, read_list_lines, read_worker_files])
def test_missing_files_are_read_as_empty(folder, read):
    assert read(folder / "missing").count() == 0


def test_versioned_table_replace_is_atomic_and_supports_self_overwrite(spark, folder):
    table = VersionedTable(folder, "id bigint")
    assert table.read().count() == 0
    table.replace(spark.range(3))
    with stop_before_publishing("version-"):
        table.replace(spark.range(10))
    assert table.read().count() == 3
    table.replace(table.read().filter("id > 0"))
    assert_same_rows(table.read(), [{"id": 1}, {"id": 2}])


@pytest.mark.parametrize(
    "query", [snapshots.snapshot_replace, snapshots.snapshot_upsert]
)
def test_snapshot_write_is_idempotent(spark, odd, folder, query):
    table = VersionedTable(folder, RECORD_SCHEMA)
    query(spark, odd.dir, folder.path)
    first_run_rows = collect_rows(table.read())
    query(spark, odd.dir, folder.path)
    assert table.read().columns == list(RECORD_FIELDS)
    assert_same_rows(table.read(), first_run_rows)


def test_all_parts_are_listed_as_new_without_snapshot(spark, odd, folder, tmp_path):
    tables = write_tables(tmp_path / "tables", raw_records=odd["raw_records"])
    new_rows = collect_rows(snapshots.new_product_urls(spark, tables.dir, folder.path))
    assert {row["part_no"] for row in new_rows} == {
        row["part_no"] or "" for row in odd["raw_records"]
    }
    urls_df = read_list(folder / "urls").selectExpr("entry AS item_url")
    assert_same_rows(urls_df, [row for row in new_rows if row["item_url"]])


def test_only_fresh_run_backs_up_and_clears_output(folder):
    run = RunFolder(folder)
    assert run.begin() is False
    (run.output / "first").create()
    assert run.begin() is True
    assert run.output.names() == ["first"]
    run.state.mark_finished()
    with stop_before_publishing("backup"):
        run.begin()
    assert run.begin() is False
    (run.output / "second").create()
    assert run.begin() is True
    assert (run.output.names(), (run.backup / "output").names()) == (
        ["second"],
        ["first"],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}), "scratch")
