"""Streaming jobs that each run until all available input has been processed.

When rerun with the same ``output_dir``, a job resumes and reads only new files. A backlog is
processed in batches of ``batch_files`` files or, when row order matters, in ranges of about
``batch_rows`` rows. At most one batch is reprocessed after a failure.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwright.queries.common import output_folder, prior_snapshot
from shelfwright.scaling.sizes import is_underpartitioned
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.tables import read_table
from shelfwright.streaming import deadlines, expiry, pages, records
from shelfwright.streaming.intake import BATCH_ROWS
from shelfwright.streaming.job import stream_table

BATCH_FILES = 1000


def _read_repartitioned_page_stream(
    spark: SparkSession, data_dir: str, batch_files: int | None = None
) -> DataFrame:
    """Stream pages, repartitioning if needed, for jobs that parse HTML before any shuffle."""
    stream_df = stream_table(spark, data_dir, "result_pages", batch_files)
    if is_underpartitioned(read_table(spark, data_dir, "result_pages")):
        return stream_df.repartition(spark.sparkContext.defaultParallelism, "page_id")
    return stream_df


def stream_record_writer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Append each record to its worker's CP932 output and return the text written for each."""
    job = records.RecordWriterJob(
        RunFolder(output_folder(spark, output_dir, "stream_record_writer"))
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_records", batch_files))


def stream_first_seen_jan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Deduplicate records by raw JAN, keeping the first occurrence."""
    folder = output_folder(spark, output_dir, "stream_first_seen_jan")
    job = records.FirstSeenJans(folder, batch_rows)
    return job.catch_up(stream_table(spark, data_dir, "raw_records"))


def stream_new_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Emit each product missing from the snapshot when its first sellable record arrives."""
    folder = output_folder(spark, output_dir, "stream_new_products")
    job = records.NewProductsJob(
        folder, prior_snapshot(spark, data_dir).parts(), batch_rows
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_records"))


def stream_latest_offer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Track the latest price, cost and stock for each product."""
    job = records.LatestOffersJob(
        output_folder(spark, output_dir, "stream_latest_offer")
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_records", batch_files))


def stream_page_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Extract records for products on sale as their pages arrive."""
    job = pages.ProductExtractionJob(
        output_folder(spark, output_dir, "stream_page_harvest")
    )
    return job.catch_up(_read_repartitioned_page_stream(spark, data_dir, batch_files))


def stream_search_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Track each search's progress and whether all its pages have arrived."""
    job = pages.SearchCompletionJob(
        output_folder(spark, output_dir, "stream_search_completion")
    )
    return job.catch_up(_read_repartitioned_page_stream(spark, data_dir, batch_files))


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Count each worker's fetches and failures per hour."""
    job = pages.CrawlProgressJob(
        output_folder(spark, output_dir, "stream_crawl_progress")
    )
    return job.catch_up(_read_repartitioned_page_stream(spark, data_dir, batch_files))


def stream_worker_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Group each worker's fetches into sessions of continuous crawling."""
    job = pages.WorkerSessionsJob(
        output_folder(spark, output_dir, "stream_worker_sessions")
    )
    return job.catch_up(stream_table(spark, data_dir, "result_pages", batch_files))


def stream_expiring_jans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: timedelta = expiry.ALLOWED_LATENESS,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Classify each card as late, or as first seen or duplicate for its worker, JAN and day."""
    folder = output_folder(spark, output_dir, "stream_expiring_jans")
    job = expiry.DailyJanDedupJob(folder, lateness, batch_rows=batch_rows)
    return job.catch_up(_read_repartitioned_page_stream(spark, data_dir))


def stream_overdue_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_limit: timedelta = deadlines.TIME_LIMIT,
    crawl_is_over: bool = True,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Return the expected pages that were not fetched within ``time_limit``.

    If ``crawl_is_over`` is false, pending deadlines stay open and the job can process more pages.
    """
    folder = output_folder(spark, output_dir, "stream_overdue_pages")
    job = deadlines.OverduePagesJob(folder, time_limit, batch_rows=batch_rows)
    job.start(
        _read_repartitioned_page_stream(spark, data_dir), availableNow=True
    ).awaitTermination()
    return job.close() if crawl_is_over else job.read()
