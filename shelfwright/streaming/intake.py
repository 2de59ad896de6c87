"""Ingestion in bounded batches ordered by a column, regardless of the input file layout.

A file stream reads files by modification time, which is unrelated to row order. An ordered job
therefore runs two queries. The intake query reads all new files as one backlog and range-partitions
it by the ordering column. It then releases one range at a time to the job's stateful query, which
processes one range per batch::

    intake/checkpoint/                  tracks the ingested files
    intake/waiting/backlog-N/range=K/   partitioned, but not yet released
    intake/released/backlog-N-K/        input of the stateful query

A backlog is published atomically and each release is a single rename, so an interruption never
loses, duplicates or reorders rows. A range is deleted once its batch is committed, unless it is
left over from an interrupted run.

The stateful query runs as long as the intake query. Its state therefore stays loaded on the
executors, and small backlogs are cheap regardless of the state size.
"""

from collections.abc import Callable
from contextlib import suppress
from math import ceil
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from shelfwright.scaling.ranges import partition_by_range
from shelfwright.storage import Folder, write_and_read
from shelfwright.streaming.job import StreamJob, start_query

BATCH_ROWS = 100_000_000

# With periodic backlogs the stateful query is mostly idle, so it need not poll more often.
_POLLING_TRIGGER = {"processingTime": "1 second"}


class _FinalizingQuery(StreamingQuery):
    """A query wrapper that calls ``finalizer`` on any termination and waits for it to return."""

    def __init__(self, query: StreamingQuery, finalizer: Callable[[], None]):
        def await_and_finalize() -> None:
            with suppress(StreamingQueryException):
                query.awaitTermination()
            finalizer()

        super().__init__(query._jsq)
        self._watcher = Thread(target=await_and_finalize, daemon=True)
        self._watcher.start()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return super().awaitTermination(timeout)
        finally:
            self._join_if_ended()

    def processAllAvailable(self) -> None:
        try:
            super().processAllAvailable()
        finally:
            self._join_if_ended()

    def stop(self) -> None:
        super().stop()
        self._watcher.join()

    def _join_if_ended(self) -> None:
        if not self.isActive or self.exception():
            self._watcher.join()


class OrderedJob(StreamJob):
    """A job whose batches are consecutive ranges of ``order``, of about ``batch_rows`` rows each.

    Ordering applies to all data available at each trigger, so the input stream must not limit the
    files per batch. Rows with equal ``order`` values go in the same batch.
    """

    order: tuple[str, ...]

    def __init__(self, folder: Folder, batch_rows: int = BATCH_ROWS):
        if batch_rows < 1:
            raise ValueError("a batch needs room for at least one row")
        super().__init__(folder)
        self.batch_rows = batch_rows
        self.waiting = folder / "intake" / "waiting"
        self.released = folder / "intake" / "released"
        #: Spark's progress reports for recent batches, including the state size after each.
        self.progress: list[StreamingQueryProgress] = []
        self._own_query: StreamingQuery | None = None
        self._own_trigger: dict[str, str] = {}

    def admit(self, backlog: DataFrame, backlog_id: int) -> DataFrame:
        """Preprocess a backlog for :meth:`transform`. May be called again after a restart.

        This runs as a batch step. Override it to drop rows and columns before they are sorted.
        """
        return backlog

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        self._own_trigger = _POLLING_TRIGGER if "processingTime" in trigger else {}
        intake_query = start_query(
            stream, self._take, self.folder / "intake", "append", **trigger
        )
        return _FinalizingQuery(intake_query, self._stop_own_query)

    def feed(self, df: DataFrame, name: str) -> None:
        """Run an idle job on preprocessed rows, unless backlog ``name`` was already processed."""
        try:
            self._work_off(df, name, are_stored=False)
        finally:
            self._stop_own_query()

    def _take(self, backlog: DataFrame, backlog_id: int) -> None:
        df = self.admit(backlog, backlog_id)
        self._work_off(df, f"backlog-{backlog_id:012d}", are_stored=df is backlog)

    def _running_query(self, schema: StructType) -> StreamingQuery:
        """Return the stateful query, after it has processed ranges released before a restart."""
        if self._own_query is None:
            # Spark tolerates a folder being deleted during file listing only if the glob matches it.
            ranges = self.folder.spark.readStream.schema(schema).parquet(
                (self.released / "*").path
            )
            self._own_query = super().start(ranges, **self._own_trigger)
            self._own_query.processAllAvailable()
        return self._own_query

    def _stop_own_query(self) -> None:
        query, self._own_query = self._own_query, None
        if query is not None:
            query.stop()

    def _work_off(self, df: DataFrame, name: str, *, are_stored: bool) -> None:
        is_resumed = (self.waiting / name).exists()
        ranges = self.waiting.publish(
            name, lambda path: self._cut(df, path, are_stored)
        )
        query = self._running_query(df.schema)
        for partition in ranges.names():
            batch = self.released / f"{name}-{partition.removeprefix('range=')}"
            (ranges / partition).move_to(batch)
            # The first call may return early because of a file listing that began before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
            if not query.isActive:
                raise InterruptedError(
                    f"the job was stopped before it had taken {batch.path}"
                )
            if not is_resumed:
                batch.discard()
        self.progress = query.recentProgress

    def _cut(self, df: DataFrame, path: str, are_stored: bool) -> None:
        """Write the rows to ``path``, partitioned by range.

        This takes up to three scans, so the rows are staged first unless ``are_stored`` is true.
        """
        single_range = Folder(self.folder.spark, path) / f"range={0:09d}"
        with self.waiting.staging() as staging_dir:
            stored = df if are_stored else write_and_read(df, staging_dir.path)
            n_rows = stored.count()
            if n_rows > self.batch_rows:
                ranges = partition_by_range(
                    stored, self.order, n_rows, ceil(n_rows / self.batch_rows)
                )
                padded = ranges.withColumn(
                    "range", F.expr("lpad(string(range), 9, '0')")
                )
                padded.write.partitionBy("range").parquet(path)
            elif are_stored:
                df.write.parquet(single_range.path)
            else:
                staging_dir.move_to(single_range)
