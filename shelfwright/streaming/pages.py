"""Streaming jobs over fetched result pages, which may arrive late and more than once."""

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.operators.cards import extract_cards, filter_on_sale
from shelfwright.operators.fetches import describe_fetches
from shelfwright.operators.pages import (
    FAILED_STATES,
    LOST_SESSION_STATES,
    lost_sessions,
    with_state,
)
from shelfwright.schema import RECORD_FIELDS
from shelfwright.storage import Folder
from shelfwright.streaming.first_arrivals import count_arrivals, get_first_arrivals
from shelfwright.streaming.job import BatchTable, StreamJob, SummaryTable, UpsertTable

# A worker that fetches nothing for longer than this has stalled.
SESSION_GAP_MINUTES = 30

_EXTRACTED_COLUMNS = ("page_id", "card_no", "process_no", "fetched_at", *RECORD_FIELDS)


class _NewPagesJob(StreamJob):
    """A job that deduplicates by ``page_id``, processing each page on its first delivery."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the columns that the job needs from each delivered page."""

    @abstractmethod
    def store_new(self, pages: DataFrame, batch_id: int) -> None:
        """Write the results for pages not seen in any earlier batch."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_arrivals(stream, "page_id", self.prepare)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.store_new(get_first_arrivals(changes, "page_id", "page_id"), batch_id)


class ProductExtractionJob(StreamJob):
    """Append the products on sale to ``records``, and pages with a lost session to ``rejects``.

    Cards are extracted before deduplication to avoid shuffling HTML.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.records = BatchTable(folder / "records")
        self.rejects = BatchTable(folder / "rejects")

    def transform(self, stream: DataFrame) -> DataFrame:
        def parse_pages(pages: DataFrame) -> DataFrame:
            extracted = extract_cards(with_state(pages), keep_empty=True)
            return extracted.select(
                *_EXTRACTED_COLUMNS, "request_url", "state", "status"
            )

        return count_arrivals(stream, "page_id", parse_pages)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        card = F.when(F.isnull("_total"), F.struct(*changes.drop("_total").columns))
        delivery_count = F.expr("count_if(_total IS NULL AND coalesce(card_no, 1) = 1)")
        pages = changes.groupBy("page_id").agg(
            F.collect_set(card).alias("cards"),
            (delivery_count == F.max("_total")).alias("new"),
        )
        new_cards = pages.filter("new").select(F.inline("cards")).persist()
        try:
            self.records.write(
                filter_on_sale(new_cards).select(*_EXTRACTED_COLUMNS), batch_id
            )
            self.rejects.write(lost_sessions(new_cards), batch_id)
        finally:
            new_cards.unpersist()

    def read(self) -> DataFrame:
        return self.records.read()


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    keys = ["process_no", "hour_start"]
    return counts.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in counts.columns if c not in keys)
    )


class CrawlProgressJob(_NewPagesJob):
    """Count each worker's fetches, successful pages, lost sessions and failures per UTC hour."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.hours = SummaryTable(folder / "hours", _sum_hourly_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_state(stream).select("page_id", "process_no", "fetched_at", "state")

    def store_new(self, pages: DataFrame, batch_id: int) -> None:
        metrics = {
            "ok_pages": ["ok"],
            "lost_sessions": LOST_SESSION_STATES,
            "failed": FAILED_STATES,
        }
        counts = pages.select(
            "process_no",
            F.window("fetched_at", "1 hour")["start"].alias("hour_start"),
            F.lit(1).alias("fetches"),
            *(
                F.col("state").isin(*states).cast("int").alias(name)
                for name, states in metrics.items()
            ),
        )
        self.hours.write(counts, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()


def _merge_intervals(stretches: DataFrame) -> DataFrame:
    """Merge each worker's time intervals that are at most the session gap apart."""
    window = Window.partitionBy("process_no").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("started_at") > previous_end + F.expr(
        f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    flagged = stretches.withColumn("stalled", exceeds_gap)
    sessions = flagged.withColumn("session", F.count_if("stalled").over(window))
    return (
        sessions.groupBy("process_no", "session")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(fetches) AS fetches"),
        )
        .drop("session")
    )


class WorkerSessionsJob(_NewPagesJob):
    """Sessionize each worker's fetches into periods of uninterrupted crawling.

    Pages in a tumbling window as long as the session gap always share a session, so they are
    pre-aggregated to one interval per window. A worker's partition in the merge step then grows
    with the crawl's duration rather than its page count.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.sessions = SummaryTable(folder / "sessions", _merge_intervals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("page_id", "process_no", "fetched_at")

    def store_new(self, pages: DataFrame, batch_id: int) -> None:
        time_window = F.window("fetched_at", f"{SESSION_GAP_MINUTES} minutes")
        intervals = pages.groupBy("process_no", time_window).agg(
            F.expr("min(fetched_at) AS started_at"),
            F.expr("max(fetched_at) AS ended_at"),
            F.expr("count(*) AS fetches"),
        )
        self.sessions.write(intervals.drop("window"), batch_id)

    def read(self) -> DataFrame:
        return self.sessions.read()


class SearchCompletionJob(StreamJob):
    """Track expected and completed pages per search, so a restart can skip finished work.

    A search's state is its set of answered page numbers, so a batch updates only its own searches.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.searches = UpsertTable(folder / "searches", ["search_key"])

    def transform(self, stream: DataFrame) -> DataFrame:
        searches = describe_fetches(stream).groupBy("search_key")
        page_counts = searches.agg(
            F.expr(
                "greatest(max(if(state = 'ok', page_count, NULL)), 1) AS pages_expected"
            ),
            F.expr("collect_set(if(answered, page_no, NULL)) AS answered"),
        ).selectExpr(
            "search_key",
            "pages_expected",
            "bigint(size(filter(answered, n -> n >= 1 AND n <= pages_expected))) AS pages_done",
        )
        return page_counts.selectExpr("*", "pages_done = pages_expected AS done")

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.searches.write(changes, batch_id)

    def read(self) -> DataFrame:
        return self.searches.read()
