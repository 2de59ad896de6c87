"""Tests for crawl planning driven solely by the shop's responses."""

from collections import Counter
from urllib.parse import quote_plus, urlencode

from shelfwright import cli
from shelfwright.operators.frontier import STATUSES
from shelfwright.plans.progress import Progress
from shelfwright.queries import planning, sql
from shelfwright.sources.lists import read_list
from shelfwright.sources.run_folder import RunFolder
from tests import models
from tests.odd_tables import SEARCH, START
from tests.support import (
    Tables,
    assert_same_rows,
    collect_rows,
    stop_before_publishing,
    write_tables,
)

PRODUCTS_HTML = "<p>棚</p>"


def maker_search_url(maker: str) -> str:
    return f"{SEARCH}maker_name={quote_plus(maker)}"


def search(**params) -> str:
    return SEARCH + urlencode(sorted(params.items()))


def make_fetched_pages(*responses: tuple[str, str | None]) -> list[dict]:
    fetch_metadata = {"process_no": 7, "fetched_at": START}
    return [
        {
            "page_id": i,
            "request_url": url,
            "landed_url": url,
            "html": html,
            **fetch_metadata,
        }
        for i, (url, html) in enumerate(responses)
    ]


def make_suggestions(*makers: str) -> list[dict]:
    return [
        {"suggestion_id": i, "typed_kana": "あ", "maker": m}
        for i, m in enumerate(makers)
    ]


def reference_requests(tables: Tables) -> list[dict]:
    fetched_pages = sorted(models.pages(tables), key=lambda page: page["page_id"])
    last_worker_by_key = {
        page["search_key"]: page["process_no"] for page in fetched_pages
    }
    todo_rows = sorted(
        tables.sql(sql.build_statement("resume_urls")), key=lambda row: row["url_id"]
    )
    requests = {
        (page["search_key"], page["page_no"]): (
            "refetch",
            last_worker_by_key[page["search_key"]],
        )
        for page in models.unanswered_pages(tables)
    }
    makers = tables.sql(sql.build_statement("resume_makers"))
    for key, *reason_and_worker in [
        *(
            (row["url"], "finer", row["process_no"])
            for row in models.find_refined_searches(tables)
        ),
        *(
            (models.search_key(row["url"]), "listed", row["process_no"])
            for row in todo_rows
        ),
        *((maker_search_url(row["maker"]), "maker", row["worker"]) for row in makers),
    ]:
        if key not in last_worker_by_key:
            requests.setdefault((key, 1), reason_and_worker)
    done_keys = set(map(models.search_key, models.done_entries(tables, "done_urls")))
    done_keys -= {models.search_key(row["url"]) for row in todo_rows}
    return [
        {
            "search_key": key,
            "page_no": page_no,
            "url": key if page_no == 1 else key.replace("?", f"?page={page_no}&", 1),
            "reason": reason,
            "process_no": worker,
        }
        for (key, page_no), (reason, worker) in requests.items()
        if key not in done_keys
    ]


def reference_completion(tables: Tables) -> list[dict]:
    pages_by_key = models.group_rows(models.pages(tables), "search_key")
    rows = []
    for maker in {row["maker"] for row in tables["maker_suggestions"]} - {None, ""}:
        statuses, queue = {}, [maker_search_url(maker)]
        for url in queue:
            states = {page["state"] for page in pages_by_key.get(url, [])}
            if "over_full" in states:
                refined_urls = [
                    row["url"] for row in models.narrow_search(pages_by_key[url][0])
                ]
                statuses[url] = "split" if refined_urls else "stuck"
                queue += refined_urls
            else:
                fallback_status = "empty" if "no_hit" in states else "open"
                statuses[url] = "fitting" if "ok" in states else fallback_status
        counts = Counter(statuses.values())
        by_status = {f"{status}_searches": counts[status] for status in STATUSES}
        rows.append({"maker": maker, **by_status, "done": not counts["open"]})
    return rows


def test_crawl_frontier_matches_reference(spark, tables):
    assert_same_rows(
        planning.crawl_frontier(spark, tables.dir), reference_requests(tables)
    )


def test_close_out_reports_status_of_every_search(spark, tables, folder):
    unanswered = {
        (row["search_key"], row["page_no"]): row
        for row in models.unanswered_pages(tables)
    }
    requests = [
        r | unanswered.get((r["search_key"], r["page_no"]), {})
        for r in reference_requests(tables)
    ]
    requests_by_key = models.group_rows(requests, "search_key")
    fetches_by_key = models.group_rows(models.pages(tables), "search_key")
    expected = []
    for key in requests_by_key | fetches_by_key:
        given_up_count = sum(
            bool(row.get("attempts")) for row in requests_by_key.get(key, [])
        )
        pending_count = len(requests_by_key.get(key, [])) - given_up_count
        answered_page_nos = [
            p["page_no"]
            for p in fetches_by_key.get(key, [])
            if p["state"] in models.ANSWERED_STATUSES
        ]
        status = (
            "open"
            if pending_count
            else (
                "done"
                if not given_up_count
                else "partial" if answered_page_nos else "lost"
            )
        )
        page_counts = {
            "good_pages": len(set(answered_page_nos)),
            "pending_pages": pending_count,
            "given_up_pages": given_up_count,
        }
        failed_count = len(fetches_by_key.get(key, [])) - len(answered_page_nos)
        expected.append(
            {
                "search_key": key,
                "status": status,
                **page_counts,
                "failed_fetches": failed_count,
            }
        )
    assert_same_rows(
        planning.crawl_close_out(spark, tables.dir, output_dir=folder.path), expected
    )
    version = (folder / "current" / "frontier").latest_version()
    given_up_df = spark.read.parquet((version / "given_up").path)
    assert_same_rows(given_up_df, [row for row in requests if row.get("attempts")])
    pending_df = read_list(version / "lists").selectExpr("entry AS url")
    assert_same_rows(pending_df, [row for row in requests if not row.get("attempts")])


def test_maker_completion_matches_reference(spark, tables):
    assert_same_rows(
        planning.maker_completion(spark, tables.dir), reference_completion(tables)
    )


def test_frontier_is_seeded_with_all_makers_when_no_pages_or_lists_exist(
    folder, tmp_path
):
    tables = write_tables(
        tmp_path / "tables", maker_suggestions=make_suggestions("a", "Café & Co", "a")
    )
    command = ["frontier", "--tables", tables.dir, "--root", (folder / "run").path]
    with stop_before_publishing("/frontier/"):
        cli.main(command)
    cli.main(command)
    versions = folder / "run" / "current" / "frontier"
    assert len(versions.names()) == 1
    for worker, maker in enumerate(["a", "Café & Co"]):
        worker_df = read_list(versions.latest_version() / "lists" / f"worker={worker}")
        assert_same_rows(
            worker_df.select("entry"), [{"entry": maker_search_url(maker)}]
        )


def test_completed_searches_are_skipped_only_when_resuming(spark, tmp_path):
    done_entries = [
        ("done_urls", maker_search_url("b") + "&page=2"),
        ("done_makers", "c"),
    ]
    tables = write_tables(
        tmp_path,
        maker_suggestions=make_suggestions("a", "b", "c"),
        result_pages=make_fetched_pages((maker_search_url("b"), None)),
        checkpoint_lines=[
            {"line_id": i, "process_no": 0, "list_kind": kind, "line": line}
            for i, (kind, line) in enumerate(done_entries)
        ],
    )
    reasons = {"a": "maker", "b": "refetch", "c": "maker"}
    expected = [
        {"url": maker_search_url(maker), "reason": reason}
        for maker, reason in reasons.items()
    ]
    for resume, rows in ((True, expected[:1]), (False, expected)):
        requests_df = planning.crawl_frontier(spark, tables.dir, resume=resume)
        assert_same_rows(requests_df.select("url", "reason"), rows)


def test_searches_are_traversed_recursively_and_saved_before_maker_is_marked_done(
    spark, folder, tmp_path
):
    def deep_maker_url(max_price: int, **extra_params) -> str:
        return search(
            maker_name="deep",
            base_price_over=0,
            base_price_under=max_price,
            **extra_params,
        )

    kana_params = {
        "part_number": "A",
        "keyword": "あ",
        "haiban": 1,
        "keyword_pattern": 2,
    }
    over_limit_urls = [
        maker_search_url("deep"),
        deep_maker_url(50),
        deep_maker_url(50, part_number="A"),
    ]
    over_limit_urls += [
        deep_maker_url(max_price, **kana_params) for max_price in (50, 25, 12, 6)
    ]
    within_limit_urls = [deep_maker_url(50, part_number="B"), maker_search_url("Café")]
    fetched_pages = make_fetched_pages(
        *((url, models.TOO_MANY_RESULTS_MESSAGE) for url in over_limit_urls),
        *(
            (url, PRODUCTS_HTML)
            for url in [*within_limit_urls, over_limit_urls[0], deep_maker_url(49)]
        ),
        (maker_search_url("gone"), models.NO_RESULTS_MESSAGE),
    )
    makers = make_suggestions("deep", "Café", "gone", "unasked")
    tables = write_tables(
        tmp_path / "tables", maker_suggestions=makers, result_pages=fetched_pages
    )
    run = RunFolder(folder / "run")
    with stop_before_publishing("/todo_urls/"):
        cli.main(["complete", "--tables", tables.dir, "--root", run.root.path])
    assert Progress.of_run(run).done_makers.count() == 0

    counts = collect_rows(
        planning.maker_completion(spark, tables.dir, output_dir=run.root.path)
    )
    assert {row.pop("maker"): tuple(row.values()) for row in counts} == {
        "deep": (6, 1, 1, 0, 8 + 34 + 47 + 3, False),
        "Café": (0, 0, 1, 0, 0, True),
        "gone": (0, 0, 0, 1, 0, True),
        "unasked": (0, 0, 0, 0, 1, False),
    }
    progress = Progress.of_run(run)
    assert_same_rows(progress.todo_urls, [{"entry": url} for url in within_limit_urls])
    assert_same_rows(progress.done_makers, [{"entry": "Café"}, {"entry": "gone"}])
