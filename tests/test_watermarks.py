"""Tests for watermarked streams: results, crash recovery and state eviction."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from shelfwright.queries import streams
from shelfwright.streaming.deadlines import OverduePagesJob
from shelfwright.streaming.expiry import DailyJanDedupJob
from shelfwright.streaming.job import stream_table
from tests import models
from tests.odd_tables import SEARCH, START, card_html, page_html
from tests.support import (
    Tables,
    assert_same_rows,
    deliver,
    collect_rows,
    stop_before_publishing,
    write_tables,
)

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)


def make_fetched_page(
    page_id: int, offset: timedelta, html: str | None, query="", worker=0
) -> dict:
    page = {
        "page_id": page_id,
        "process_no": worker,
        "fetched_at": START + offset,
        "html": html,
    }
    return page | dict.fromkeys(("request_url", "landed_url"), SEARCH + query)


def reference_verdicts(tables: Tables) -> list[dict]:
    rows, seen_keys = [], set()
    sorted_pages = sorted(models.pages(tables), key=lambda page: page["page_id"])
    for worker, group in models.group_rows(sorted_pages, "process_no").items():
        for i, page in enumerate(group):
            is_late = any(
                other["fetched_at"] - page["fetched_at"] > DAY for other in group[:i]
            )
            for card_no, card in enumerate(page["cards"], 1):
                if models.is_on_sale(page | card):
                    key = worker, page["fetched_at"].date(), card["jan"] or ""
                    verdict = (
                        "late"
                        if is_late
                        else "repeat" if key in seen_keys else "passed"
                    )
                    seen_keys |= set() if is_late else {key}
                    verdict_fields = {
                        "card_no": card_no,
                        "jan": key[2],
                        "verdict": verdict,
                    }
                    rows.append(page | card | verdict_fields)
    return rows


def reference_overdue_pages(tables: Tables, time_limit: timedelta) -> list[dict]:
    rows = []
    for group in models.group_rows(models.pages(tables), "search_key").values():
        for first_page in (
            page for page in group if (page["state"], page["page_no"]) == ("ok", 1)
        ):
            start, due = first_page["fetched_at"], first_page["fetched_at"] + time_limit
            window_pages = [
                page for page in group if start <= page["fetched_at"] <= due
            ]
            for page_no in range(2, (first_page["page_count"] or 0) + 1):
                attempts = [page for page in window_pages if page["page_no"] == page_no]
                if not any(
                    page["state"] in models.ANSWERED_STATUSES for page in attempts
                ):
                    alert = {
                        "announced_at": start,
                        "due_at": due,
                        "failed_fetches": len(attempts),
                    }
                    rows.append({**first_page, "page_no": page_no, **alert})
    return rows


def test_dedup_evicts_state_by_per_worker_watermark_across_restarts(
    spark, folder, tmp_path
):
    rng, pages = Random(1), []
    for page_id in range(150):
        worker = rng.randrange(3)
        hours = 6 * (page_id * worker // 6 - rng.choice([0, 0, 0, 4, 5]))
        offset = timedelta(hours=hours) - rng.choice([0, 0, 1]) * MICROSECOND
        cards = (
            card_html({"jan": rng.choice([None, "", "1", "1", "01", "2"])})
            for _ in range(2)
        )
        html = rng.choice([None, *[page_html("".join(cards))] * 5])
        pages.append(make_fetched_page(page_id, offset, html, worker=worker))
    job = DailyJanDedupJob(folder / "job", shards=2, batch_rows=130)
    deliver(tmp_path, "result_pages", 0, pages[:80][::-1] + pages[:3])
    stream = stream_table(spark, folder.path, "result_pages")
    with stop_before_publishing("counts/batch-000000000001"):
        job.catch_up(stream)
    deliver(tmp_path, "result_pages", 1, pages[75:])
    with stop_before_publishing("waiting/backlog-000000000001"):
        job.catch_up(stream)

    expected = reference_verdicts(write_tables(tmp_path / "whole", result_pages=pages))
    assert_same_rows(job.catch_up(stream), expected)
    assert_same_rows(
        job.records.read(), [row for row in expected if row["verdict"] == "passed"]
    )
    assert_same_rows(job.skipped.read(), pages[75:80])
    counts = []
    for worker, group in models.group_rows(expected, "process_no").items():
        watermark = (
            max(page["fetched_at"] for page in pages if page["process_no"] == worker)
            - DAY
        )
        totals = Counter(
            (row["verdict"], row["fetched_at"].date() < watermark.date())
            for row in group
        )
        jan_counts = {
            "remembered_jans": totals["passed", False],
            "forgotten_jans": totals["passed", True],
        }
        late_count = sum(row["verdict"] == "late" for row in group)
        counts.append({"process_no": worker, "late_cards": late_count, **jan_counts})
    assert_same_rows(job.counts.read(), counts)

    state_df = spark.read.format("statestore").load((job.folder / "checkpoint").path)
    [[state_size]] = state_df.selectExpr("sum(size(value.groupState.jans))").collect()
    assert (
        state_size
        == sum(row["remembered_jans"] for row in counts)
        < job.records.read().count() / 2
    )


def test_overdue_pages_recovers_from_crash_with_small_batches(spark, odd, folder):
    options = {
        "output_dir": folder.path,
        "time_limit": 300 * MINUTE,
        "batch_rows": 1200,
    }
    with stop_before_publishing("alerts/batch-000000000003"):
        streams.stream_overdue_pages(spark, odd.dir, **options)
    expected = reference_overdue_pages(odd, options["time_limit"])
    assert_same_rows(streams.stream_overdue_pages(spark, odd.dir, **options), expected)


def test_overdue_pages_emits_alerts_incrementally_and_evicts_state(
    spark, folder, tmp_path
):
    def run_batch(batch_id: int, *pages: dict) -> list[tuple]:
        deliver(tmp_path, "result_pages", batch_id, list(pages))
        alerts = collect_rows(
            job.catch_up(stream_table(spark, folder.path, "result_pages"))
        )
        return sorted(
            (row["page_id"], row["page_no"], row["failed_fetches"]) for row in alerts
        )

    job = OverduePagesJob(folder / "job")
    ok_html = page_html()
    first_page = make_fetched_page(1, MINUTE, page_html(counter="50件 1/5"))
    failed_page = make_fetched_page(3, MINUTE, None, "page=4")
    assert (
        run_batch(
            0,
            make_fetched_page(0, MINUTE - MICROSECOND, ok_html, "page=5"),
            first_page,
            failed_page,
        )
        == []
    )
    assert run_batch(
        1,
        *(
            first_page,
            failed_page,
            make_fetched_page(2, MINUTE, ok_html, "page=2", worker=7),
        ),
        make_fetched_page(4, 11 * MINUTE, ok_html, "page=3"),
        make_fetched_page(5, 11 * MINUTE + MICROSECOND, ok_html, "page=4"),
        make_fetched_page(6, 12 * MINUTE, ok_html, "maker_name=other"),
    ) == [(1, 4, 1), (1, 5, 0)]
    assert [state.numRowsTotal for state in job.progress[-1].stateOperators] == [0, 0]

    assert (
        len(
            run_batch(
                2, make_fetched_page(7, 13 * MINUTE, page_html(counter="20件 1/2"))
            )
        )
        == 2
    )
    assert job.close().count() == job.close().count() == 3
    with pytest.raises(Exception, match="takes no more pages"):
        run_batch(3, make_fetched_page(8, 14 * MINUTE, ok_html, "page=2"))
