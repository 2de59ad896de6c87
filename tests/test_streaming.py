"""Tests that streams match batch results across micro-batch boundaries, crashes and replays."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from shelfwright.queries import sql, streams
from shelfwright.queries.common import prior_snapshot
from shelfwright.sources.run_folder import RunFolder
from shelfwright.streaming import pages, records
from shelfwright.streaming.job import UpsertTable, stream_table
from tests import models
from tests.odd_tables import START
from tests.support import (
    Tables,
    assert_same_rows,
    deliver,
    collect_rows,
    stop_before_publishing,
    write_tables,
)


def run_with_crash_recovery(
    spark, job, directory: Path, table: str, rows: list[dict], crash_step: str
):
    """Run three batches, crashing the second before ``crash_step`` so that it is replayed."""
    batch_size = len(rows) // 3 + 1
    for i in (0, 1):
        deliver(directory, table, i, rows[i * batch_size : (i + 1) * batch_size])
    stream = stream_table(spark, str(directory), table, files_per_batch=1)
    with stop_before_publishing(f"{crash_step}-000000000001"):
        job.catch_up(stream)
    deliver(directory, table, 2, rows[2 * batch_size :])
    return job.catch_up(stream)


def sort_raw_records(tables: Tables) -> list[dict]:
    return sorted(tables["raw_records"], key=lambda record: record["ingest_seq"])


def shuffle_rows(rows: list[dict]) -> list[dict]:
    return Random(4).sample(rows, len(rows))


def written_lines(tables: Tables) -> list[dict]:
    lines = ((record, models.line_text(record)) for record in sort_raw_records(tables))
    return [
        {**r, "line_text": text, "byte_count": len(text.encode("cp932"))}
        for r, text in lines
    ]


def cards_on_sale(tables: Tables) -> list[dict]:
    return models.cards(tables, models.is_on_sale)


def hourly_counts(tables: Tables) -> list[dict]:
    hourly_pages = (
        {**p, "hour": p["fetched_at"].replace(minute=0, second=0, microsecond=0)}
        for p in models.pages(tables)
    )
    return [
        {
            "process_no": worker,
            "hour_start": hour,
            "fetches": len(group),
            "ok_pages": sum(page["state"] == "ok" for page in group),
            "lost_sessions": sum(
                page["state"] in ("logged_out", "expired") for page in group
            ),
            "failed": sum(page["state"] in ("no_html", "bad_url") for page in group),
        }
        for (worker, hour), group in models.group_rows(
            hourly_pages, "process_no", "hour"
        ).items()
    ]


def sessions(tables: Tables) -> list[dict]:
    rows = []
    for worker, group in models.group_rows(models.pages(tables), "process_no").items():
        for i, fetched_at in enumerate(page["fetched_at"] for page in group):
            if i == 0 or fetched_at - rows[-1]["ended_at"] > timedelta(minutes=30):
                rows.append(
                    {"process_no": worker, "started_at": fetched_at, "fetches": 0}
                )
            rows[-1].update(ended_at=fetched_at, fetches=rows[-1]["fetches"] + 1)
    return rows


def completion(tables: Tables) -> list[dict]:
    rows = []
    for key, group in models.group_rows(models.pages(tables), "search_key").items():
        n_expected = max(
            [1, *(page["page_count"] or 0 for page in group if page["state"] == "ok")]
        )
        answered = {
            page["page_no"]
            for page in group
            if page["state"] in models.ANSWERED_STATUSES
        }
        n_done = sum(1 <= page_no <= n_expected for page_no in answered)
        row = {
            "pages_expected": n_expected,
            "pages_done": n_done,
            "done": n_done == n_expected,
        }
        rows.append({"search_key": key, **row})
    return rows


@pytest.mark.parametrize(
    "query, model",
    [
        (streams.stream_record_writer, written_lines),
        (streams.stream_page_harvest, cards_on_sale),
        (streams.stream_crawl_progress, hourly_counts),
        (streams.stream_worker_sessions, sessions),
        (streams.stream_search_completion, completion),
    ],
)
def test_streaming_full_table_matches_reference(spark, crawl, query, model):
    assert_same_rows(query(spark, crawl.dir), model(crawl))


@pytest.mark.parametrize(
    "job, last_step, model",
    [
        (pages.CrawlProgressJob, "hours/batch", hourly_counts),
        (pages.WorkerSessionsJob, "sessions/batch", sessions),
        (pages.SearchCompletionJob, "searches/batch", completion),
    ],
)
def test_page_jobs_recover_with_unordered_input(
    spark, odd, folder, tmp_path, job, last_step, model
):
    input_rows = shuffle_rows(odd["result_pages"])
    result = run_with_crash_recovery(
        spark, job(folder / "job"), tmp_path, "result_pages", input_rows, last_step
    )
    assert_same_rows(result, model(odd))


def test_product_extraction_recovers_from_crash_between_table_writes(
    spark, odd, folder, tmp_path
):
    job = pages.ProductExtractionJob(folder / "job")
    input_rows = shuffle_rows(odd["result_pages"])
    result = run_with_crash_recovery(
        spark, job, tmp_path, "result_pages", input_rows, "rejects/batch"
    )
    assert_same_rows(result, cards_on_sale(odd))
    rejected = [
        page for page in models.pages(odd) if page["state"] in ("logged_out", "expired")
    ]
    assert_same_rows(job.rejects.read(), rejected)


def test_late_page_merges_two_sessions(spark, folder, tmp_path):
    def run_batch(batch_id: int, *minutes: int) -> list[int]:
        rows = [
            {"page_id": m, "process_no": 0, "fetched_at": START + timedelta(minutes=m)}
            for m in minutes
        ]
        deliver(tmp_path, "result_pages", batch_id, rows)
        result = streams.stream_worker_sessions(
            spark, str(tmp_path), (folder / "job").path
        )
        return [row["fetches"] for row in collect_rows(result)]

    assert run_batch(0, 0, 60) == [1, 1]
    assert run_batch(1, 30, 60) == [3]


def test_first_seen_jans_recovers_from_crash(spark, odd, folder, tmp_path):
    job = records.FirstSeenJans(folder / "job")
    result = run_with_crash_recovery(
        spark, job, tmp_path, "raw_records", sort_raw_records(odd), "records/batch"
    )
    assert_same_rows(result, odd.sql(sql.build_statement("stream_first_seen_jan")))


def test_new_products_recovers_from_crash(spark, odd, folder, tmp_path):
    job = records.NewProductsJob(folder / "job", prior_snapshot(spark, odd.dir).parts())
    result = run_with_crash_recovery(
        spark, job, tmp_path, "raw_records", sort_raw_records(odd), "products/batch"
    )
    assert_same_rows(result, odd.sql(sql.build_statement("stream_new_products")))


def test_new_products_without_snapshot(spark, odd, tmp_path):
    tables = write_tables(tmp_path, raw_records=odd["raw_records"])
    result = streams.stream_new_products(spark, tables.dir)
    write_tables(tmp_path, prior_snapshot=[])
    assert_same_rows(result, tables.sql(sql.build_statement("stream_new_products")))


def test_latest_offers_recovers_with_unordered_input(spark, odd, folder, tmp_path):
    job = records.LatestOffersJob(folder / "job")
    input_rows = shuffle_rows(odd["raw_records"])
    result = run_with_crash_recovery(
        spark, job, tmp_path, "raw_records", input_rows, "offers/batch"
    )
    assert_same_rows(result, odd.sql(sql.build_statement("stream_latest_offer")))


def test_replaying_uncommitted_batch_does_not_write_duplicates(spark, odd, folder):
    class CrashAfterStoreJob(records.FirstSeenJans):
        def store(self, changes, batch_id):
            super().store(changes, batch_id)
            raise RuntimeError("stopped on purpose")

    stream = stream_table(spark, odd.dir, "raw_records")
    with pytest.raises(Exception, match="on purpose"):
        CrashAfterStoreJob(folder).catch_up(stream)
    result = records.FirstSeenJans(folder).catch_up(stream)
    assert_same_rows(result, odd.sql(sql.build_statement("stream_first_seen_jan")))


def test_record_writer_backs_up_and_appends_exactly_once(spark, odd, folder, tmp_path):
    run = RunFolder(folder / "run")
    output_dir = Path(run.output.path)
    output_dir.mkdir(parents=True)
    (output_dir / "output_99.txt").write_bytes(b"earlier\r\n\n")
    job = records.RecordWriterJob(run)
    expected = written_lines(odd)
    result = run_with_crash_recovery(
        spark, job, tmp_path, "raw_records", sort_raw_records(odd), "output/queue"
    )
    assert_same_rows(result, expected)

    inventory = [
        {"process_no": 99, "backup_lines": 2, "backup_bytes": 8, "current_records": 0}
    ]
    for worker, worker_lines in models.group_rows(expected, "process_no").items():
        part_files = sorted(output_dir.glob(f"*/process_no={worker}/part-*"))
        text = b"".join(part.read_bytes() for part in part_files).decode("cp932")
        assert text == "".join(line["line_text"] + "\n" for line in worker_lines)
        inventory.append(dict(zip(inventory[0], (worker, 0, 0, len(worker_lines)))))
    assert_same_rows(job.inventory(), inventory)
    assert not (output_dir / "output_99.txt").exists()

    (output_dir / f"output_{worker}.txt").write_bytes(b"a line that the ledger lacks\n")
    with pytest.raises(Exception, match="ledger differs"):
        job.inventory().collect()


def test_upsert_table_compaction_preserves_rows(spark, folder):
    table = UpsertTable(folder, ["key"], max_parts=2)
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4):
        changes = [{"key": key, "value": batch_id} for key in (0, batch_id + 1)]
        assert_same_rows(table.write(spark.createDataFrame(changes), batch_id), changes)
        expected |= {row["key"]: row for row in changes}
        assert_same_rows(table.read(), expected.values())
    assert all("000000000004-full" in file for file in table.read().inputFiles())
