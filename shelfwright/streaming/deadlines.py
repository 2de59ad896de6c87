"""Alerts for result pages that a search's first page announced but that were not fetched in time.

Announcements and fetches are matched in a time-bounded stream-stream outer join. The watermark
determines when a deadline has passed and lets Spark evict expired state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.fetches import materialize_fetches
from shelfwright.scaling.rows import explode_by_count, with_computed
from shelfwright.storage import Folder
from shelfwright.streaming.intake import BATCH_ROWS, OrderedJob
from shelfwright.streaming.job import BatchTable

TIME_LIMIT = timedelta(minutes=10)

# Watermarks have millisecond precision, and a row exactly at the watermark counts as late.
_MIN_WATERMARK_DELAY = timedelta(milliseconds=1)
_EVENT_COLUMNS = (
    "fetched_at",
    "page_id",
    "page_no",
    "search_key",
    "process_no",
    "answered",
)
_END = "end"


class OverduePagesJob(OrderedJob):
    """Append each overdue page to ``alerts`` once, when the watermark passes its deadline.

    A successful first page announces pages 2 through its page count. Each is overdue unless some
    worker gets an answer for it within ``time_limit`` of the announcement (bounds inclusive). An
    alert contains the announcing page's ``page_id`` and worker, and the number of
    ``failed_fetches`` in that interval.

    ``disorder`` is the watermark delay, so it postpones alerts by that amount. A page that arrives
    in a later backlog and trails the latest event time by more than this delay is ignored.
    """

    order = ("fetched_at", "page_id", "page_no")
    output_mode = "append"

    def __init__(
        self,
        folder: Folder,
        time_limit: timedelta = TIME_LIMIT,
        disorder: timedelta = timedelta(0),
        batch_rows: int = BATCH_ROWS,
    ):
        if min(time_limit, disorder) < timedelta(0):
            raise ValueError("neither the time limit nor the disorder can be negative")
        super().__init__(folder, batch_rows)
        self.time_limit = time_limit
        self.disorder = disorder + _MIN_WATERMARK_DELAY
        self.alerts = BatchTable(folder / "alerts")

    def admit(self, backlog: DataFrame, backlog_id: int) -> DataFrame:
        if (self.waiting / _END).exists():
            raise RuntimeError(f"{self.folder.path} was closed and takes no more pages")
        fetches = materialize_fetches(backlog)
        first_pages = fetches.filter("state = 'ok' AND page_no = 1 AND page_count > 1")
        announced = explode_by_count(
            first_pages.select(*_EVENT_COLUMNS, "page_count"), "page_count", "page_no"
        )
        events = announced.filter("page_no > 1").selectExpr(
            *_EVENT_COLUMNS, "true AS announces"
        )
        return events.union(fetches.selectExpr(*_EVENT_COLUMNS, "false"))

    def transform(self, stream: DataFrame) -> DataFrame:
        delay_ms = self.disorder // timedelta(milliseconds=1)
        watermarked = stream.withWatermark("fetched_at", f"{delay_ms} milliseconds")
        # Adding the time slot to the join key reduces skew from frequently fetched searches.
        slot = f"unix_micros(fetched_at) DIV {self.time_limit // timedelta(microseconds=1) + 1}"

        def filter_after_watermark(condition: str) -> DataFrame:
            # Spark would push a plain filter below the watermark, so an idle join side would stall
            # the watermark. A generator blocks this predicate pushdown.
            return with_computed(watermarked, wanted=F.expr(condition)).filter("wanted")

        announced = filter_after_watermark("announces").selectExpr(
            "page_id",
            "page_no",
            "search_key",
            "process_no",
            "fetched_at AS announced_at",
            f"{slot} AS slot",
        )
        fetched = filter_after_watermark("NOT announces AND page_no > 1").selectExpr(
            "page_id AS fetch_id",
            "page_no AS fetched_no",
            "search_key AS fetched_key",
            "fetched_at",
            "answered",
            f"explode(array({slot}, {slot} - 1)) AS fetched_slot",
        )
        due_at = F.col("announced_at") + F.lit(self.time_limit)
        same_page = F.expr(
            "search_key = fetched_key AND page_no = fetched_no AND slot = fetched_slot"
        )
        within_limit = (F.col("fetched_at") >= F.col("announced_at")) & (
            F.col("fetched_at") <= due_at
        )
        alert_columns = announced.drop("slot").columns
        # Count distinct fetches, since a redelivered page may still be within the watermark.
        failed_fetches = (
            "bigint(size(collect_set(if(answered, NULL, fetch_id)))) AS failed_fetches"
        )
        return (
            announced.join(fetched, same_page & within_limit, "left")
            .drop("fetched_at")
            .groupBy(*alert_columns)
            .agg(F.expr("count_if(answered) AS answers"), F.expr(failed_fetches))
            .filter("answers = 0")
            .select(*alert_columns, due_at.alias("due_at"), "failed_fetches")
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.alerts.write(changes.withMetadata("announced_at", {}), batch_id)

    def close(self) -> DataFrame:
        """End the crawl by advancing the watermark past every deadline, and return all alerts."""
        sentinel = self.folder.spark.range(0, 1, numPartitions=1).selectExpr(
            "TIMESTAMP '9000-01-01'", "0L", "0L", "''", "0L", "false", "false"
        )
        self.feed(sentinel.toDF(*_EVENT_COLUMNS, "announces"), _END)
        return self.read()

    def read(self) -> DataFrame:
        return self.alerts.read()
