"""Shared streaming components: the file source, query lifecycle and exactly-once tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.scaling.keyed import first_per_key
from shelfwright.schema import TABLE_SCHEMAS
from shelfwright.storage import Folder, scratch_scope

# An upsert table is compacted once it has this many parts.
MAX_PARTS = 32


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a crawl table (one file or a growing folder) as a stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def start_query(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: Folder,
    output_mode: str,
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each batch and checkpoints in ``folder``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(checkpointLocation=(folder / "checkpoint").path)


class StreamJob(ABC):
    """A streaming query with its checkpoint and its tables in one folder."""

    output_mode = "update"

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the stream of changes that :meth:`store` receives."""

    @abstractmethod
    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result stored so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job or resume it from its checkpoint, passing ``trigger`` options to Spark."""
        changes = self.transform(stream)
        return start_query(
            changes, self.store, self.folder, self.output_mode, **trigger
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()


class BatchTable:
    """A Parquet table to which each batch idempotently appends one part."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's rows and return them as read back from storage."""
        return self._publish(df, f"batch-{batch_id:012d}")

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._read_parts(self.folder.names("batch-"))

    def _publish(self, df: DataFrame, name: str) -> DataFrame:
        if (self.folder / name).exists():
            # The state store only commits a replayed batch if its rows are consumed.
            df.write.format("noop").mode("append").save()
        part = self.folder.publish(name, df.write.parquet)
        return self.folder.spark.read.schema(df.schema).parquet(part.path)

    def _read_parts(self, names: Sequence[str]) -> DataFrame:
        if not names:
            raise FileNotFoundError(
                f"no batch has been stored in {self.folder.path} yet"
            )
        return self.folder.spark.read.parquet(
            *((self.folder / name).path for name in names)
        )

    def _parts_before(self, batch_id: int) -> list[str]:
        return [
            name
            for name in self.folder.names("batch-")
            if name < f"batch-{batch_id:012d}"
        ]


class SummaryTable(BatchTable):
    """A small table that each batch rewrites by applying ``merge`` to the existing and new rows."""

    def __init__(self, folder: Folder, merge: Callable[[DataFrame], DataFrame]):
        super().__init__(folder)
        self.merge = merge

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        if previous := self.before(batch_id):
            df = df.unionByName(previous)
        return super().write(self.merge(df), batch_id)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the latest snapshot before ``batch_id``, or ``None`` if there is none."""
        previous_parts = self._parts_before(batch_id)
        return self._read_parts(previous_parts[-1:]) if previous_parts else None

    def read(self) -> DataFrame:
        return self._read_parts(self.folder.names("batch-")[-1:])


class UpsertTable(BatchTable):
    """A large keyed table. Batches write only changed rows; reads return the latest row per key."""

    def __init__(self, folder: Folder, keys: Sequence[str], max_parts: int = MAX_PARTS):
        super().__init__(folder)
        self.keys = keys
        self.max_parts = max_parts

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        name = f"batch-{batch_id:012d}"
        changes = df.withColumn("_batch", F.expr(f"{batch_id}L"))
        active_parts = self._current(self._parts_before(batch_id))
        if len(active_parts) >= self.max_parts:
            name += "-full"
            compacted = self._latest(
                changes.unionByName(self._read_parts(active_parts))
            )
            changes = compacted.sortWithinPartitions(*self.keys)
        return (
            self._publish(changes, name).filter(f"_batch = {batch_id}").drop("_batch")
        )

    def read(self) -> DataFrame:
        names = self._current(self.folder.names("batch-"))
        df = self._read_parts(names)
        return (self._latest(df) if len(names) > 1 else df).drop("_batch")

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, -F.col("_batch"))

    @staticmethod
    def _current(names: list[str]) -> list[str]:
        """Return the names of the latest full snapshot and the deltas written since."""
        start = max(
            (i for i, name in enumerate(names) if name.endswith("-full")), default=0
        )
        return names[start:]
