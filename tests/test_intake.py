"""The first-arrival streams give the same rows for any layout of files, in bounded batches."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfwright.queries import sql, streams
from shelfwright.streaming.job import stream_table
from shelfwright.streaming.records import FirstSeenJans
from tests.support import (
    assert_same_rows,
    deliver,
    collect_rows,
    stop_before_publishing,
    write_tables,
)


@pytest.mark.parametrize(
    "query, files, batch_rows",
    [
        (streams.stream_first_seen_jan, 1100, 1500),
        (streams.stream_new_products, 50, 400),
    ],
)
def test_interleaved_files_with_reversed_times_and_stops(
    spark, crawl, tmp_path, query, files, batch_rows
):
    write_tables(tmp_path, prior_snapshot=crawl["prior_snapshot"])
    ordered = sorted(crawl["raw_records"], key=lambda record: record["ingest_seq"])
    for number in range(files):
        deliver(tmp_path, "raw_records", files - number, ordered[number::files])
    job = tmp_path / "job"
    for step in ("released/backlog-000000000000-000000001", "/batch-000000000002"):
        with stop_before_publishing(step):
            query(spark, str(tmp_path), str(job), batch_rows)
    expected = crawl.sql(sql.build_statement(query.__name__))
    assert_same_rows(query(spark, str(tmp_path), str(job), batch_rows), expected)

    def sequence_numbers(pattern: str) -> list[list[int]]:
        return [
            pq.read_table(part)["ingest_seq"].to_pylist()
            for part in sorted(job.glob(pattern))
        ]

    taken = sequence_numbers("intake/released/*")
    appended = sequence_numbers("*/batch-*")
    # Only the range that was finished before the first stop has been discarded.
    assert (
        len(taken) + 1 == len(appended) > 2 and max(map(len, taken)) < 1.3 * batch_rows
    )
    firsts = sorted(row["ingest_seq"] for row in expected)
    assert [number for batch in appended for number in sorted(batch)] == firsts


def make_record(ingest_seq: int, jan: str) -> dict:
    return {"ingest_seq": ingest_seq, "jan": jan}


def test_a_running_job_corrects_itself_for_a_record_that_comes_too_late(spark, folder):
    directory = Path(folder.path)
    job = FirstSeenJans(folder / "job")
    deliver(directory, "raw_records", 0, [make_record(5, "a"), make_record(6, "b")])
    query = job.start(stream_table(spark, folder.path, "raw_records"))
    try:
        query.processAllAvailable()
        deliver(
            directory,
            "raw_records",
            1,
            [make_record(1, "a"), make_record(7, "b"), make_record(8, "c")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    firsts = [make_record(1, "a"), make_record(6, "b"), make_record(8, "c")]
    assert_same_rows(job.read().select("ingest_seq", "jan"), firsts)
    assert [
        row["ingest_seq"]
        for row in collect_rows(job.passed.read().filter("supersedes"))
    ] == [1]
    assert not spark.streams.active and not job.released.names()


@pytest.mark.parametrize("trigger", [{}, {"processingTime": "200 milliseconds"}])
def test_the_state_stays_loaded_from_one_backlog_to_the_next(spark, folder, trigger):
    directory = Path(folder.path)
    job = FirstSeenJans(folder / "job")
    query = job.start(stream_table(spark, folder.path, "raw_records"), **trigger)
    try:
        for n in range(3):
            deliver(
                directory,
                "raw_records",
                n,
                [make_record(2 * n, "a"), make_record(2 * n + 1, str(n))],
            )
            while not (job.passed.folder / f"batch-{n:012d}").exists():
                query.processAllAvailable()
    finally:
        query.stop()
    batches = [report for report in job.progress if report.numInputRows]
    assert len({report.runId for report in batches}) == 1
    assert [report.stateOperators[0].numRowsTotal for report in batches] == [2, 3, 4]
    assert not spark.streams.active


def test_a_job_that_is_stopped_through_the_session_leaves_no_query_behind(
    spark, folder
):
    job = FirstSeenJans(folder / "job")
    deliver(Path(folder.path), "raw_records", 0, [make_record(1, "a")])
    query = job.start(stream_table(spark, folder.path, "raw_records"))
    query.processAllAvailable()
    assert len(spark.streams.active) == 2
    spark.streams.get(query.id).stop()
    deadline = time.monotonic() + 60
    while spark.streams.active and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not spark.streams.active
