"""Queue the pages of products that are missing from the previous snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.delta import new_parts, product_pages
from shelfwright.operators.lines import parse_lines
from shelfwright.operators.worklists import skip_done
from shelfwright.plans.progress import Passes, Progress
from shelfwright.sources.lists import write_list
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.snapshot import Snapshot
from shelfwright.sources.worker_files import read_worker_files
from shelfwright.storage import Folder

_PAGE_QUEUE_SCHEMA = "item_url string, process_no bigint, part_no string, origin string, new_parts bigint"
_NO_VERSION = "none"


def _read_baseline_snapshot(run: RunFolder) -> Snapshot:
    """Return the snapshot pinned on first read, even if the run resumes after replacing it."""
    [latest_version] = run.snapshot.names("version-")[-1:] or [_NO_VERSION]
    spark = run.root.spark
    baseline = run.current.publish(
        "baseline", lambda path: (Folder(spark, path) / latest_version).create()
    )
    [version] = baseline.names()
    return Snapshot(run.snapshot if version == _NO_VERSION else run.snapshot / version)


def read_queued_product_pages(run: RunFolder) -> DataFrame:
    """Read the product pages queued by the current or just-finished run.

    Each ``item_url`` has a ``new_parts`` count, plus the worker, part number and ``origin`` of its
    first new part. The origin is 'harvested' (from a page, by this run) or 'written' (by a worker).
    """
    return Passes.of_delta(run).read("pages", _PAGE_QUEUE_SCHEMA)


def queue_product_pages(run: RunFolder, inherited: Progress | None = None) -> DataFrame:
    """Add pages for new part numbers in the output to their workers' lists for the next run.

    Skips pages that are on a done list or already queued by this run. Must be called before the
    snapshot is replaced. Returns the result of :func:`read_queued_product_pages`.
    """
    passes = Passes.of_delta(run)
    known_parts = _read_baseline_snapshot(run).parts()

    def stage_pass(path: str) -> None:
        is_harvested = F.col("line_id.file").rlike(
            r"/output/pass-\d+/process_no=[^/]+/[^/]+$"
        )
        origin = F.when(is_harvested, "harvested").otherwise("written").alias("origin")
        order_by = ("process_no", "line_id")
        records = parse_lines(read_worker_files(run.output))
        added_parts = new_parts(
            records.select(*order_by, "part_no", "item_url", origin),
            known_parts,
            *order_by,
        )
        done_urls = Progress.of_run(run, inherited).done_urls
        excluded_urls = done_urls.union(
            read_queued_product_pages(run).select("item_url")
        )
        pages = skip_done(
            product_pages(added_parts, *order_by), "item_url", excluded_urls
        )
        pages.drop("line_id").write.parquet(f"{path}/pages")

    def publish_pass(pass_name: str) -> None:
        pages = passes.read("pages", _PAGE_QUEUE_SCHEMA, pass_name).withColumnRenamed(
            "process_no", "worker"
        )
        run.next_todo_urls.publish(
            pass_name,
            lambda path: write_list(
                pages, path, "item_url", header="URL", per="worker"
            ),
        )

    passes.run(stage_pass, publish_pass)
    return read_queued_product_pages(run)
