"""JAN deduplication for a continuous crawl, with bounded state.

Spark's watermark is global to a query, so a fast worker would cause a lagging worker's JANs to be
evicted. Instead, each worker has its own watermark: the latest fetch time of its earlier pages,
minus the allowed lateness. Older pages are late, and the state for older days is evicted.
"""

import logging
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwright.functions.text import null_to_empty
from shelfwright.operators.cards import filter_on_sale, scan_pages
from shelfwright.operators.pages import with_state
from shelfwright.scaling.keyed import first_per_key
from shelfwright.scaling.ordering import with_preceding_max
from shelfwright.scaling.sizes import broadcast_if_small
from shelfwright.schema import RECORD_FIELDS
from shelfwright.storage import Folder, materialize
from shelfwright.streaming.intake import BATCH_ROWS, OrderedJob
from shelfwright.streaming.job import BatchTable, SummaryTable

logger = logging.getLogger(__name__)

ALLOWED_LATENESS = timedelta(hours=24)
NUM_SHARDS = 32

_MICROSECOND = timedelta(microseconds=1)
_PAGE_COLUMNS = ("page_id", "process_no", "fetched_at")
_CARD_COLUMNS = ("page_id", "card_no", "process_no", "fetched_at")
_COUNT_COLUMNS = ("late_cards", "remembered_jans", "forgotten_jans")


def _update_jan_state(
    shard: tuple[int, int], events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Accept claims with an unseen (day, JAN), then evict the days before the latest tick's day.

    Each output row holds a ``change`` in the number of JANs in state: 1 for an accepted card.
    """
    seen_keys = set(zip(*state.get)) if state.exists else set()
    tick_days = []
    for pdf in events:
        tick_days += pdf.day[pdf.kind == "tick"].tolist()
        claims = pdf[pdf.kind == "claim"]
        claim_keys = list(zip(claims.day.tolist(), claims.jan))
        accepted = claims.loc[[key not in seen_keys for key in claim_keys]]
        seen_keys.update(claim_keys)
        yield accepted[["process_no", "page_id", "card_no"]].assign(change=1)
    watermark_day = max(tick_days, default=float("-inf"))
    retained_keys = [(day, jan) for day, jan in seen_keys if day >= watermark_day]
    if retained_keys:
        state.update(tuple(map(list, zip(*retained_keys))))
    else:
        state.remove()
    change = [len(retained_keys) - len(seen_keys)]
    yield pd.DataFrame(
        {"process_no": shard[0], "page_id": 0, "card_no": 0, "change": change}
    )


def _get_latest_event_times(pages: DataFrame) -> DataFrame:
    max_exprs = (F.max(column).alias(column) for column in ("page_id", "fetched_at"))
    return pages.groupBy("process_no").agg(*max_exprs)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("process_no").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


class DailyJanDedupJob(OrderedJob):
    """Deduplicate JANs per worker and UTC day, evicting the state for expired days.

    Every card on sale is written to ``cards`` with a verdict: 'late' if its page was fetched more
    than ``lateness`` before an earlier page of the same worker, otherwise 'repeat' or 'passed'.
    Late cards do not affect deduplication. Passed cards are appended to ``records``, and ``counts``
    tracks each worker's late cards, retained JANs and evicted JANs.

    A worker's ``page_id`` values must increase across backlogs. An out-of-order page is treated as
    a redelivery and only recorded in ``skipped``, which avoids keeping page IDs in state. Each
    worker's JANs are hashed into ``shards`` state rows; this number must not change for a folder.
    """

    order = ("page_id",)

    def __init__(
        self,
        folder: Folder,
        lateness: timedelta = ALLOWED_LATENESS,
        shards: int = NUM_SHARDS,
        batch_rows: int = BATCH_ROWS,
    ):
        if lateness < timedelta(0) or shards < 1:
            raise ValueError("lateness must not be negative, and there must be a shard")
        super().__init__(folder, batch_rows)
        self.lateness = lateness
        self.shards = shards
        self.cards = BatchTable(folder / "cards")
        self.records = BatchTable(folder / "records")
        self.skipped = BatchTable(folder / "skipped")
        self.counts = SummaryTable(folder / "counts", _sum_counts)
        self._clocks = SummaryTable(folder / "clocks", _get_latest_event_times)

    def _with_clocks(self, pages: DataFrame, backlog_id: int) -> DataFrame:
        """Return a backlog's new pages with ``clock``, the worker's latest prior event time."""
        previous = self._clocks.before(backlog_id) or pages.limit(0)
        last_seen = previous.selectExpr(
            "process_no", "page_id AS last_id", "fetched_at AS carried"
        )
        self._clocks.write(pages, backlog_id)
        joined = pages.join(broadcast_if_small(last_seen), "process_no", "left")
        self.skipped.write(
            joined.where("page_id <= last_id").select(*_PAGE_COLUMNS), backlog_id
        )
        new_pages = joined.where("last_id IS NULL OR page_id > last_id")
        with_clock = with_preceding_max(
            new_pages, "clock", "fetched_at", order="page_id", by=["process_no"]
        )
        return materialize(
            with_clock.selectExpr(*_PAGE_COLUMNS, "greatest(clock, carried) AS clock")
        )

    def admit(self, backlog: DataFrame, backlog_id: int) -> DataFrame:
        """Return the backlog's cards, plus the 'claim' and 'tick' events that update the state.

        A claim is the first card per worker, day and JAN; a tick marks the watermark entering a new
        day. Only these reach the stateful operator, so even a JAN on a third of all cards causes no
        skew there.
        """

        def epoch_day_sql(column: str, delay: timedelta = timedelta(0)) -> str:
            micros = f"unix_micros({column}) - {delay // _MICROSECOND}"
            return f"floor(({micros}) / {timedelta(days=1) // _MICROSECOND})"

        scan = materialize(scan_pages(with_state(backlog), "fetched_at"))
        pages = self._with_clocks(
            scan.where("coalesce(card_no, 1) = 1").select(*_PAGE_COLUMNS), backlog_id
        )
        lag_micros = F.unix_micros("clock") - F.unix_micros("fetched_at")
        is_late = (lag_micros > self.lateness // _MICROSECOND).eqNullSafe(True)
        late_flags = pages.select("page_id", is_late.alias("late"))
        cards = (
            filter_on_sale(scan)
            .select(*_CARD_COLUMNS, *RECORD_FIELDS)
            .join(late_flags, "page_id")
        )
        cards = cards.withColumn("jan", null_to_empty("jan"))

        on_time = cards.where("NOT late").selectExpr(
            *_CARD_COLUMNS, "jan", f"{epoch_day_sql('fetched_at')} AS day"
        )
        first_cards = first_per_key(
            on_time, ["process_no", "day", "jan"], "page_id", "card_no"
        )
        claims = first_cards.selectExpr(
            "*", "'claim' AS kind", f"int(pmod(xxhash64(jan), {self.shards})) AS shard"
        )
        ticks = (
            pages.selectExpr(
                "*", f"{epoch_day_sql('fetched_at', self.lateness)} AS day"
            )
            .where(f"day > {epoch_day_sql('clock', self.lateness)}")
            .selectExpr(*_PAGE_COLUMNS, "day", "0 AS card_no", "'tick' AS kind")
            .withColumn("shard", F.expr(f"explode(sequence(0, {self.shards - 1}))"))
        )
        events = claims.unionByName(ticks, allowMissingColumns=True)
        return cards.withColumn("kind", F.lit("card")).unionByName(
            events, allowMissingColumns=True
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.where("kind != 'card'").select(
            "process_no", "shard", "kind", "page_id", "card_no", "day", "jan"
        )
        changes = events.groupBy("process_no", "shard").applyInPandasWithState(
            _update_jan_state,
            outputStructType="process_no bigint, page_id bigint, card_no int, change bigint",
            stateStructType="days array<bigint>, jans array<string>",
            outputMode=self.output_mode,
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        cards = stream.where("kind = 'card'").select(
            *_CARD_COLUMNS, *RECORD_FIELDS, "late"
        )
        return cards.unionByName(changes, allowMissingColumns=True)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        batch = materialize(changes)
        accepted = batch.where("change > 0").selectExpr(
            "page_id", "card_no", "true AS granted"
        )
        verdict = "CASE WHEN late THEN 'late' WHEN granted THEN 'passed' ELSE 'repeat' END verdict"
        cards = batch.where("change IS NULL").join(
            accepted, ["page_id", "card_no"], "left"
        )
        classified = self.cards.write(
            cards.selectExpr(*_CARD_COLUMNS, *RECORD_FIELDS, verdict), batch_id
        )
        self.records.write(
            classified.where("verdict = 'passed'").drop("verdict"), batch_id
        )
        counts = batch.selectExpr(
            "process_no",
            "int(late IS TRUE) AS late_cards",
            "coalesce(change, 0) AS remembered_jans",
            "greatest(-change, 0) AS forgotten_jans",
        )
        totals = (
            self.counts.write(counts, batch_id)
            .groupBy()
            .sum(*_COUNT_COLUMNS)
            .fillna(0)
            .first()
        )
        logger.info(
            "%d late cards so far; %d JANs are remembered and %d forgotten", *totals
        )

    def read(self) -> DataFrame:
        return self.cards.read().select(*_CARD_COLUMNS, "jan", "verdict")
