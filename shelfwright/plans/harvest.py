"""Extract records from the pages of pending searches and append them to the worker output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import urls
from shelfwright.functions.text import null_to_empty
from shelfwright.operators.cards import filter_on_sale, scan_pages
from shelfwright.operators.fetches import (
    describe_fetches,
    page_progress,
    search_progress,
    materialize_fetches,
    find_unanswered_pages,
)
from shelfwright.operators.frontier import is_retry_exhausted, summarize_search_status
from shelfwright.operators.lines import format_lines
from shelfwright.operators.pages import lost_sessions
from shelfwright.operators.searches import with_search
from shelfwright.operators.worklists import skip_done
from shelfwright.plans.narrowing import stage_refined_searches, publish_refined_searches
from shelfwright.plans.progress import Passes, Progress
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.sizes import broadcast_if_small
from shelfwright.schema import RECORD_FIELDS, RECORD_SCHEMA
from shelfwright.sources.lists import write_list
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.tables import save_table
from shelfwright.sources.worker_files import write_worker_files
from shelfwright.storage import materialize

_HARVEST_SCHEMA = f"page_id bigint, card_no int, process_no bigint, {RECORD_SCHEMA}"


def get_pending_urls(progress: Progress) -> DataFrame:
    """Return each distinct, usable to-do ``url`` that is not marked done."""
    usable_urls = (
        progress.todo_urls.toDF("url")
        .filter(urls.is_usable_url(F.col("url")))
        .distinct()
    )
    return skip_done(usable_urls, "url", progress.done_urls)


def get_pending_searches(progress: Progress) -> DataFrame:
    """Return the pending URLs with their ``search_key``."""
    return with_search(get_pending_urls(progress), "url").drop("params")


def _filter_pages_by_search(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter pages to the given searches by URL alone, before any HTML is read.

    The result retains ``params`` and ``search_key`` so that each URL is decoded only once.
    """
    digest = F.unhex(F.sha2("search_key", 256)).alias("search")
    search_digests = broadcast_if_small(materialize(searches.select(digest).distinct()))
    keyed_pages = with_search(pages, "request_url").select("*", digest)
    return keyed_pages.join(search_digests, "search", "left_semi").drop("search")


def drop_exhausted_searches(
    run: RunFolder, searches: DataFrame, pages: DataFrame, attempt_limit: int
) -> DataFrame:
    """Filter the result of :func:`get_pending_searches` to searches with a page left to try.

    Pages that have failed ``attempt_limit`` times are reported in ``current/given_up``.
    """
    fetches = materialize_fetches(_filter_pages_by_search(searches, pages))
    unanswered_pages = materialize(find_unanswered_pages(fetches))
    save_table(
        unanswered_pages.filter(is_retry_exhausted(attempt_limit)),
        run.current / "given_up",
    )
    closed_searches = summarize_search_status(
        unanswered_pages, fetches, attempt_limit
    ).filter("status != 'open'")
    return salted_join(
        searches, closed_searches, ["search_key"], "left_anti", spread_by="url"
    )


def _filter_new_records(
    cards: DataFrame, written_jans: DataFrame, harvested: DataFrame
) -> DataFrame:
    """Return on-sale cards, excluding JANs already written and cards harvested by earlier passes."""
    keyed_cards = filter_on_sale(cards).withColumn("entry", null_to_empty("jan"))
    unwritten_cards = salted_join(
        keyed_cards,
        written_jans.distinct(),
        ["entry"],
        "left_anti",
        spread_by="page_id",
    )
    new_cards = unwritten_cards.join(harvested, ["page_id", "card_no"], "left_anti")
    return new_cards.select("page_id", "card_no", "process_no", *RECORD_FIELDS)


def harvest_pages(
    run: RunFolder, pages: DataFrame, *, inherited: Progress | None = None
) -> DataFrame:
    """Append new products from the pages of pending searches to the output of each page's worker.

    Searches that exceed the result cap have their refined searches added to the to-do lists. A URL
    is marked done after its refined searches and records are written, and only if all its pages
    were answered. Pages with a lost session are listed in the pass's ``refetch`` table. Returns all
    records harvested by this run, including earlier attempts.
    """
    passes = Passes.of_harvest(run)

    def stage_pass(path: str) -> None:
        progress = Progress.of_run(run, inherited)
        pending_searches = materialize(get_pending_searches(progress))
        page_columns = ("search_key", "page_no", "page_count", "answered")
        cards = materialize(
            scan_pages(
                describe_fetches(_filter_pages_by_search(pending_searches, pages)),
                *page_columns,
            )
        )
        records = _filter_new_records(
            cards, progress.written_jans, passes.read("records", _HARVEST_SCHEMA)
        )
        finished_searches = search_progress(page_progress(cards)).filter("done")
        finished_urls = salted_join(
            pending_searches,
            finished_searches,
            ["search_key"],
            "left_semi",
            spread_by="url",
        )
        records.write.parquet(f"{path}/records")
        lost_sessions(cards).write.parquet(f"{path}/refetch")
        finished_urls.select("url").write.parquet(f"{path}/finished")
        stage_refined_searches(path, cards, pages, progress)

    def publish_pass(pass_name: str) -> None:
        lines = format_lines(passes.read("records", _HARVEST_SCHEMA, pass_name))
        finished_urls = passes.read("finished", "url string", pass_name)
        run.output.publish(
            pass_name,
            lambda path: write_worker_files(lines, path, "page_id", "card_no"),
        )
        publish_refined_searches(run, passes, pass_name)
        run.done_urls.publish(
            pass_name, lambda path: write_list(finished_urls, path, "url")
        )

    passes.run(stage_pass, publish_pass)
    return passes.read("records", _HARVEST_SCHEMA)
