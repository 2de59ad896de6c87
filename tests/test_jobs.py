"""End-to-end job tests, including recovery from an interruption at each step."""

import csv
import io
import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlencode

import pyarrow.parquet as pq
import pytest

from shelfwright import cli
from shelfwright.plans import harvest
from shelfwright.plans.archive import ExportHistory
from shelfwright.plans.discovery import discover_searches
from shelfwright.plans.full_run import OpenSearchesError, run_crawl
from shelfwright.plans.harvest import harvest_pages
from shelfwright.plans.narrowing import narrow_searches
from shelfwright.plans.progress import Progress
from shelfwright.plans.refresh import (
    ExportRules,
    diff_exports,
    reclean_file,
    refresh_catalog,
)
from shelfwright.queries import catalog, pages, planning, snapshots, sql
from shelfwright.schema import EXPORT_HEADERS, RECORD_SCHEMA
from shelfwright.sources.export import read_export, write_export
from shelfwright.sources.lists import read_list
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.tables import VersionedTable, read_pages
from shelfwright.storage import Folder
from tests import models
from tests.odd_tables import SEARCH, START, card_html, page_html
from tests.support import (
    as_on_large_data,
    assert_same_rows,
    make_df,
    collect_rows,
    stop_before_publishing,
    write_tables,
)


def write_lines(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        b"".join(r["line"] + b"\n" for r in sorted(rows, key=lambda r: r["line_id"]))
    )


def make_run_with_output(folder: Folder, lines: list[dict]) -> RunFolder:
    run = RunFolder(folder)
    for worker, worker_rows in models.group_rows(lines, "process_no").items():
        write_lines(Path(run.output.path) / f"output_{worker}.txt", worker_rows)
    return run


def list_exports(folder: Folder) -> list[Folder]:
    return [
        Folder(folder.spark, str(p))
        for p in sorted(Path(folder.path).glob("csv/*/*.csv"))
    ]


def make_product_page(page_id: int, url: str, jan: str, **page_parts: str) -> dict:
    card = card_html(
        {
            "jan": jan,
            "name": "棚",
            "list_price": "9",
            "cost": "5",
            "image_url": "/1.jpg",
        }
    )
    metadata = {
        "page_id": page_id,
        "process_no": 0,
        "request_url": url,
        "landed_url": url,
    }
    return {**metadata, "fetched_at": START, "html": page_html(card, **page_parts)}


def test_refresh(tables, folder):
    run = make_run_with_output(folder, tables["worker_lines"])
    records = models.parse_valid_lines(tables["worker_lines"])
    export_df = refresh_catalog(run.output, run.snapshot, run.root)
    assert_same_rows(
        export_df,
        models.build_export_rows(records, "process_no", "line_id", margin_test=False),
    )
    assert_same_rows(VersionedTable(run.snapshot, RECORD_SCHEMA).read(), records)


def test_refresh_stays_marked_interrupted_until_export_is_published(odd, folder):
    run = make_run_with_output(folder, odd["worker_lines"])
    rules = ExportRules(margin_test=True, reject_zero_cost=True)
    for step in ("/snapshot/", "/csv/"):
        with stop_before_publishing(step):
            refresh_catalog(run.output, run.snapshot, run.root, rules)
        assert run.state.is_interrupted() and not list_exports(folder)
    export_df = refresh_catalog(run.output, run.snapshot, run.root, rules)
    assert not run.state.is_interrupted()
    records = models.parse_valid_lines(odd["worker_lines"])
    sellable_rows = models.build_export_rows(
        records, "process_no", "line_id", margin_test=True
    )
    assert_same_rows(
        export_df, [row for row in sellable_rows if float(row["cost"]) != 0]
    )


def test_next_run_is_compared_with_refreshed_snapshot(spark, odd, folder, tmp_path):
    tables = write_tables(
        tmp_path, raw_records=odd["raw_records"], prior_snapshot=odd["raw_records"]
    )
    run = make_run_with_output(folder, odd["worker_lines"])
    refresh_catalog(run.output, folder / "prior_snapshot.parquet", run.root)
    known_part_nos = {
        record["part_no"] for record in models.parse_valid_lines(odd["worker_lines"])
    }
    new_part_nos = {
        row["part_no"]
        for row in collect_rows(snapshots.new_product_urls(spark, tables.dir))
    }
    assert (
        new_part_nos
        == {record["part_no"] or "" for record in odd["raw_records"]} - known_part_nos
    )


def test_missing_input_folder_does_not_overwrite_snapshot(folder):
    with pytest.raises(FileNotFoundError):
        refresh_catalog(folder / "missing", folder / "snapshot", folder)
    assert folder.names() == []


def test_reclean(tables, folder, tmp_path):
    write_lines(tmp_path / "merged.txt", tables["worker_lines"])
    expected = models.build_export_rows(
        models.parse_valid_lines(tables["worker_lines"]), "line_id", margin_test=True
    )
    assert_same_rows(reclean_file(folder / "merged.txt", folder), expected)
    assert folder.names() == ["csv", "merged.txt"]


def test_record_and_page_exports_and_their_diff(spark, tables, folder):
    cards = models.cards(tables, models.is_on_sale)
    old_rows = models.build_export_rows(cards, "page_id", "card_no", margin_test=True)
    new_rows = models.build_export_rows(
        tables["raw_records"], "ingest_seq", margin_test=True
    )
    assert_same_rows(pages.pages_to_export(spark, tables.dir, folder.path), old_rows)
    assert_same_rows(catalog.export_csv(spark, tables.dir, folder.path), new_rows)
    old_export, new_export = list_exports(folder)
    known_part_nos = {row["part_no"] for row in old_rows}
    assert_same_rows(
        diff_exports(old_export, new_export, folder),
        [r for r in new_rows if r["part_no"] not in known_part_nos],
    )
    assert diff_exports(new_export, new_export, folder).count() == 0


def reference_discovery_rows(tables) -> list[dict]:
    worker_by_maker = {
        row["maker"]: row["worker"]
        for row in tables.sql(sql.build_statement("resume_makers"))
    }
    existing_urls = {models.normalize_url(row["url"]) for row in tables["search_urls"]}
    param_names = (
        "maker_name",
        "base_price_over",
        "base_price_under",
        "part_number",
        "keyword",
    )
    rows = []
    for segment in tables.sql(sql.build_statement("search_plan")):
        params = [
            pair for pair in zip(param_names, segment.values()) if pair[1] is not None
        ]
        params += [("haiban", 1), ("keyword_pattern", 2)] * bool(segment["kana"])
        url = SEARCH + urlencode(sorted(params))
        if (
            segment["maker"] in worker_by_maker
            and not segment["over_full"]
            and url not in existing_urls
        ):
            rows.append(
                {**segment, "url": url, "worker": worker_by_maker[segment["maker"]]}
            )
    return rows


def test_discovery(spark, crawl):
    assert_same_rows(
        planning.search_discovery(spark, crawl.dir), reference_discovery_rows(crawl)
    )


def test_discovery_writes_each_url_exactly_once_across_restarts(
    spark, odd, folder, caplog
):
    run = RunFolder(folder)
    for step in ("/discovery/", "/todo_urls/", "/done_makers/"):
        with stop_before_publishing(step):
            planning.search_discovery(spark, odd.dir, output_dir=folder.path)
        assert run.done_makers.names() == []
    expected = reference_discovery_rows(odd)
    assert_same_rows(
        planning.search_discovery(spark, odd.dir, output_dir=folder.path), expected
    )
    assert_same_rows(read_list(run.todo_urls).selectExpr("entry AS url"), expected)
    assert (run.todo_urls / "pass-000001").names() == ["worker=0", "worker=1"]
    assert all(
        p.read_bytes().startswith(b"URL\n")
        for p in Path(run.todo_urls.path).rglob("*.csv")
    )
    assert "cannot be narrowed" in caplog.text


def test_harvest(spark, tables):
    assert_same_rows(
        pages.page_harvest(spark, tables.dir), models.extract_resumed_cards(tables)
    )


def test_search_stays_open_until_failed_page_is_refetched(spark, folder, tmp_path):
    run = RunFolder(folder)
    url = SEARCH + "maker_name=a"
    Path(run.todo_urls.path).mkdir(parents=True)
    Path(run.todo_urls.path, "list.csv").write_text(f"URL\n{url}\n")
    fetches = [
        make_product_page(1, url, "1\n", counter="全2件 1/2"),
        make_product_page(2, url + "&page=2", "2", notice="ログアウトしました"),
    ]
    harvest_pages(run, make_df(spark, "result_pages", fetches))
    assert Progress.of_run(run).done_urls.count() == 0
    refetch = pq.read_table(tmp_path / "current/harvest/pass-000001/refetch")
    assert refetch["page_id"].to_pylist() == [2]

    fetches.append(make_product_page(3, url + "&page=2", "2", counter="全2件 2/2"))
    records_df = harvest_pages(run, make_df(spark, "result_pages", fetches))
    assert sorted(row["page_id"] for row in collect_rows(records_df)) == [1, 3]
    assert_same_rows(Progress.of_run(run).done_urls, [{"entry": url}])
    assert_same_rows(
        Progress.of_run(run).written_jans, [{"entry": "1"}, {"entry": "2"}]
    )


def test_resumed_run_gives_same_result_after_interruption_at_each_step(
    spark, odd, folder
):
    run = make_run_with_output(folder, odd["worker_lines"])
    run.state.mark_interrupted()

    def resume():
        return run_crawl(
            run,
            read_pages(spark, odd.dir),
            inherited=Progress.of_tables(spark, odd.dir),
        )

    for step in ("/harvest/", "/output/", "/done_urls/", "/snapshot/", "/csv/"):
        with stop_before_publishing(step):
            resume()
        assert run.state.is_interrupted()
    records = models.resumed_records(odd)
    assert_same_rows(
        resume(),
        models.build_export_rows(records, "process_no", "line_id", margin_test=False),
    )
    assert_same_rows(VersionedTable(run.snapshot, RECORD_SCHEMA).read(), records)
    assert not run.state.is_interrupted()


def test_fresh_run_ignores_previous_progress(spark, odd, folder):
    archived_progress = Progress.of_tables(spark, odd.dir)
    export_df = run_crawl(
        RunFolder(folder), read_pages(spark, odd.dir), inherited=archived_progress
    )
    input_tables = {name: odd[name] for name in ("search_urls", "result_pages")}
    fresh_tables = write_tables(
        Path(folder.path), checkpoint_lines=[], worker_lines=[], **input_tables
    )
    records = models.resumed_records(fresh_tables)
    assert_same_rows(
        export_df,
        models.build_export_rows(records, "process_no", "line_id", margin_test=False),
    )


@pytest.mark.parametrize("saved_list, jans", [(False, [1, 2]), (True, [2])])
def test_cli_fresh_run(odd, folder, tmp_path, saved_list, jans):
    tables = write_tables(
        tmp_path / "tables",
        maker_suggestions=[{"suggestion_id": n, "maker": f"m{n}"} for n in (1, 2)],
        site_listings=[{"listing_id": n, "maker": f"m{n}"} for n in (1, 2, 3)],
        result_pages=[
            make_product_page(n, f"{SEARCH}maker_name=m{n}", str(n)) for n in (1, 2, 3)
        ],
    )
    (tmp_path / "makers.csv").write_text("name\nm2\nm2\n")
    run = make_run_with_output(folder / "run", odd["worker_lines"])
    previous_output = run.output.names()
    backup = run.backup
    options = ["--maker-list", str(tmp_path / "makers.csv")] * saved_list
    cli.main(["run", "--tables", tables.dir, "--root", run.root.path, *options])
    [export] = list_exports(run.root)
    assert sorted(int(row["jan"]) for row in collect_rows(read_export(export))) == jans
    assert (backup / "output").names() == previous_output


@pytest.mark.parametrize("policy", ["strict", "legacy"])
def test_cli_refresh_with_non_default_dedup_policy(odd, folder, tmp_path, policy):
    run = make_run_with_output(folder / "run", odd["worker_lines"])
    path_options = {
        "worker-files": run.output,
        "snapshot": run.snapshot,
        "exports": run.root,
    }
    cli.main(
        [
            "refresh",
            f"--dedup={policy}",
            *(f"--{k}={v.path}" for k, v in path_options.items()),
        ]
    )
    parsed = sorted(
        models.parse_valid_lines(odd["worker_lines"]),
        key=lambda r: (r["process_no"], r["line_id"]),
    )
    records = [{**record, "ingest_seq": seq} for seq, record in enumerate(parsed)]
    tables = write_tables(tmp_path / "tables", raw_records=records, prior_snapshot=[])
    [export] = list_exports(run.root)
    assert_same_rows(
        read_export(export).select("jan", "stock"),
        tables.sql(sql.build_statement(f"dedup_{policy}")),
    )


def test_cli_query(spark, odd, tmp_path, capsys):
    cli.main(["query", "maker_triage", "--tables", odd.dir, "--output", str(tmp_path)])
    expected = odd.sql(sql.build_statement("maker_triage"))
    assert capsys.readouterr().out == f"{len(expected)} rows\n"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result/version-00000001"), expected
    )


def test_next_searches(spark, tables):
    assert_same_rows(
        pages.next_searches(spark, tables.dir), models.find_refined_searches(tables)
    )


def make_too_many_results_page(page_id: int, query: str) -> dict:
    return make_product_page(page_id, SEARCH + query, "") | {
        "html": f"<p>{models.TOO_MANY_RESULTS_MESSAGE}</p>"
    }


def make_progress(spark, *urls: str) -> Progress:
    urls_df = make_df(spark, "search_urls", [{"url": url} for url in urls]).selectExpr(
        "url AS entry"
    )
    return Progress(urls_df, urls_df, urls_df, urls_df).restarted()


def test_each_stage_is_narrowed_once_before_being_marked_done(spark, folder, tmp_path):
    run = RunFolder(folder)
    band_query = "maker_name=a&base_price_over=0&base_price_under=50"
    queries = [
        "maker_name=a",
        band_query,
        f"{band_query}&part_number=A",
        f"{band_query}&part_number=B&keyword=x",
    ]
    queries += [queries[-1].replace("=50", "=10"), "keyword=x"]
    pages_df = make_df(
        spark,
        "result_pages",
        [make_too_many_results_page(*page) for page in enumerate(queries)],
    )
    with stop_before_publishing("/todo_urls/"):
        narrow_searches(run, pages_df)
    assert Progress.of_run(run).done_urls.count() == 0
    refined_searches = collect_rows(narrow_searches(run, pages_df))
    level_counts = {
        level: len(rows)
        for level, rows in models.group_rows(refined_searches, "level").items()
    }
    assert level_counts == {"band": 9 - 1, "char": 36 - 1, "kana": 48, "price": 2}
    assert_same_rows(
        read_list(run.todo_urls).selectExpr("entry AS url"), refined_searches
    )
    assert Progress.of_run(run).done_urls.distinct().count() == len(queries)
    unrefinable_searches = pq.read_table(
        tmp_path / "current/narrowing/narrowing-000001/dead_ends"
    )
    assert sorted(unrefinable_searches["page_id"].to_pylist()) == [4, 5]


def test_run_waits_for_refined_searches_and_skips_processed_pages(spark, folder):
    run = RunFolder(folder)
    urls = [SEARCH + "maker_name=Café", SEARCH + "maker_name=large"]
    fetches = [
        make_product_page(1, urls[0], "1"),
        make_too_many_results_page(2, "maker_name=large"),
    ]
    options = {"inherited": make_progress(spark, *urls), "require_complete": True}
    with pytest.raises(OpenSearchesError, match="^9 searches"):
        run_crawl(run, make_df(spark, "result_pages", fetches), **options)
    assert run.state.is_interrupted() and not run.snapshot.exists()

    refined_urls = [row["entry"] for row in collect_rows(read_list(run.todo_urls))]
    fetches += [
        make_product_page(page_id, url, str(page_id))
        for page_id, url in enumerate(refined_urls, 3)
    ]
    with patch.object(
        harvest, "describe_fetches", wraps=harvest.describe_fetches
    ) as describe_spy:
        export_df = run_crawl(run, make_df(spark, "result_pages", fetches), **options)
    assert sorted(
        row["page_id"] for row in collect_rows(describe_spy.call_args[0][0])
    ) == list(range(3, 12))
    assert export_df.count() == 10 and not run.state.is_interrupted()


def test_maker_not_encodable_in_cp932_does_not_collide_with_another(spark, folder):
    run, names = RunFolder(folder), ["Café", "Caf"]
    listings_df = make_df(
        spark, "site_listings", [{"listing_id": n, "maker": names[n]} for n in (0, 1)]
    )
    makers_df = listings_df.selectExpr("maker", "listing_id AS position")
    discover_searches(run, makers_df.filter("position = 0"), listings_df)
    assert_same_rows(Progress.of_run(run).done_makers, [{"entry": "Café"}])
    discovered_df = discover_searches(run, makers_df, listings_df).select("maker")
    assert_same_rows(discovered_df, [{"maker": name} for name in names])


def test_cli_resumes_from_archived_lists(odd, folder, capsys):
    cli.main(["harvest", "--tables", odd.dir, "--root", folder.path, "--resume"])
    assert capsys.readouterr().out == f"{len(models.extract_resumed_cards(odd))} rows\n"
    assert RunFolder(folder).output.names() == ["archived", "pass-000001"]


def test_ordered_export_preserves_arrival_order(spark, odd, folder, tmp_path):
    with as_on_large_data(spark):
        records_df = make_df(spark, "raw_records", odd["raw_records"])
        ExportRules(in_order=True).deliver(records_df, folder, "ingest_seq")
    parts = [p.read_text("cp932") for p in sorted(tmp_path.glob("csv/*/*.csv/part-*"))]
    exported_jans = [
        row["JAN"] for part in parts for row in csv.DictReader(io.StringIO(part))
    ]
    deduplicated = models.deduplicate_by_jan(odd["raw_records"], "ingest_seq")
    assert len(parts) > 1
    assert exported_jans == [
        row["jan"] for row in sorted(deduplicated, key=lambda r: r["ingest_seq"])
    ]


def test_export_rows_are_numbered_in_arrival_order(spark, tables, folder):
    records = models.parse_valid_lines(tables["worker_lines"])
    deduplicated = models.deduplicate_by_jan(records, "process_no", "line_id")
    sort_key_by_jan = {
        row["jan"]: (row["process_no"], row["line_id"]) for row in deduplicated
    }
    rows = models.build_export_rows(records, "process_no", "line_id", margin_test=False)
    rows.sort(key=lambda row: sort_key_by_jan[row["jan"]])
    expected = [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)]
    assert_same_rows(
        catalog.export_arrival_order(spark, tables.dir, folder.path), expected
    )
    part = next(Path(folder.path).glob("csv/*/*.csv/part-*"))
    assert len(part.read_text("cp932").partition("\n")[0].split(",")) == 14


def test_failing_page_blocks_run_only_until_attempt_limit(spark, folder):
    run = RunFolder(folder)
    url = SEARCH + "maker_name=a"
    failed_fetches = [
        make_product_page(n, url + "&page=2", "") | {"html": None} for n in (2, 3)
    ]
    pages_df = make_df(
        spark,
        "result_pages",
        [make_product_page(1, url, "1", counter="全2件 1/2"), *failed_fetches],
    )
    options = {"inherited": make_progress(spark, url), "require_complete": True}
    with pytest.raises(OpenSearchesError):
        run_crawl(run, pages_df, attempt_limit=3, **options)
    assert run_crawl(run, pages_df, attempt_limit=2, **options).count() == 1
    report_df = spark.read.parquet((run.current / "given_up").latest_version().path)
    expected = {"search_key": url, "page_no": 2, "attempts": 2, "last_state": "no_html"}
    assert collect_rows(report_df) == [expected]


def test_export_history_is_independent_of_load_order(spark, odd, folder, tmp_path):
    records_by_day = {
        f"2024030{n + 1}": odd["raw_records"][100 * n : 100 * n + 300] for n in range(3)
    }
    for day, records in records_by_day.items():
        catalog_df = ExportRules().apply(
            make_df(spark, "raw_records", records), "ingest_seq"
        )
        write_export(catalog_df, folder / "all", datetime.strptime(day, "%Y%m%d"))
    exports = {
        day: models.build_export_rows(
            records_by_day[day], "ingest_seq", margin_test=False
        )
        for day in records_by_day
    }
    history = ExportHistory(folder / "history")
    assert history.load(folder / "archive").count() == 0
    for day in ("20240301", "20240303", "20240302"):
        shutil.copytree(
            tmp_path / "all" / "csv" / day, tmp_path / "archive" / "csv" / day
        )
        history.load(folder / "archive")
    assert_same_rows(history.load(folder / "archive"), models.export_history(exports))
    assert len(history.folder.names()) == 3

    # Add a second export for the first day, as a single file with a different column order.
    corrected_row = exports["20240301"][0] = exports["20240301"][0] | {
        "name": ' 訂正, "新" '
    }
    with open(
        tmp_path / "archive/csv/20240301/120000000000.csv", "w", encoding="sjis"
    ) as file:
        csv.DictWriter(file, sorted(EXPORT_HEADERS)).writerows(
            [EXPORT_HEADERS, corrected_row]
        )
    with stop_before_publishing("/load-"):
        history.load(folder / "archive")
    cli.main(
        [
            "history",
            f"--archive={tmp_path / 'archive'}",
            f"--history={history.folder.path}",
        ]
    )
    assert_same_rows(history.read(), models.export_history(exports))
