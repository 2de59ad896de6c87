"""Streaming jobs over the queue of raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.functions.charsets import CP932, allow_japanese_charsets
from shelfwright.functions.text import null_to_empty
from shelfwright.operators.cleaning import (
    clean_records,
    has_nonzero_jan,
    filter_profitable,
)
from shelfwright.operators.dedup import keep_first
from shelfwright.operators.lines import format_lines
from shelfwright.scaling.key_sets import KeySet
from shelfwright.schema import CATALOG_FIELDS
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.worker_files import read_worker_files, write_worker_files
from shelfwright.storage import Folder
from shelfwright.streaming.first_arrivals import get_min_order_arrivals, track_min_order
from shelfwright.streaming.intake import BATCH_ROWS, OrderedJob
from shelfwright.streaming.job import BatchTable, StreamJob, UpsertTable


class RecordWriterJob(StreamJob):
    """Append queued records to their workers' CP932 output.

    A ledger stores each record's bytes by ``ingest_seq``, because a line break inside a field makes
    record boundaries ambiguous in the text. The job's state is stored alongside the output, so a
    fresh run backs up and resets both together.
    """

    def __init__(self, run: RunFolder):
        super().__init__(run.current / "record_writer")
        self.run = run
        self.ledger = BatchTable(self.folder / "ledger")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        self.run.begin()
        return super().start(stream, **trigger)

    def transform(self, stream: DataFrame) -> DataFrame:
        return format_lines(stream).select("ingest_seq", "process_no", "line")

    def store(self, changes: DataFrame, batch_id: int) -> None:
        lines = self.ledger.write(changes, batch_id)
        name = f"queue-{batch_id:012d}"
        self.run.output.publish(
            name, lambda path: write_worker_files(lines, path, "ingest_seq")
        )

    def read(self) -> DataFrame:
        allow_japanese_charsets(self.folder.spark)
        return self.ledger.read().selectExpr(
            "ingest_seq",
            "process_no",
            f"decode(line, '{CP932}') AS line_text",
            "bigint(length(line)) AS byte_count",
        )

    def inventory(self) -> DataFrame:
        """Count each worker's lines and bytes in this run's backup, and the records written since.

        Evaluating the result fails if the size of a worker's output files differs from the ledger.
        """
        backup = read_worker_files(self.run.backup / "output")
        output = read_worker_files(self.run.output)
        byte_counts = (
            backup.selectExpr(
                "process_no", "length(line) AS backed_up", "0 AS unwritten"
            )
            .union(
                self.ledger.read().selectExpr("process_no", "NULL", "length(line) + 1")
            )
            .union(output.selectExpr("process_no", "NULL", "-1 - length(line)"))
        )
        mismatch = "raise_error(concat('the ledger differs from the files of worker ', process_no))"
        return byte_counts.groupBy("process_no").agg(
            F.expr("count(backed_up) AS backup_lines"),
            F.expr("coalesce(sum(backed_up), 0) AS backup_bytes"),
            F.expr(
                f"if(sum(unwritten) = 0, count_if(unwritten > 0), {mismatch}) AS current_records"
            ),
        )


class FirstSeenJans(OrderedJob):
    """Append the record with the lowest ``ingest_seq`` for each raw JAN, treating null as ''.

    Seen JANs are kept in the state store. If a record arrives after a later one with the same JAN
    was emitted, it is also appended, flagged with ``supersedes``, and replaces that record on read.
    """

    order = ("ingest_seq",)
    table_name = "records"

    def __init__(self, folder: Folder, batch_rows: int = BATCH_ROWS):
        super().__init__(folder, batch_rows)
        self.passed = BatchTable(folder / self.table_name)

    def transform(self, stream: DataFrame) -> DataFrame:
        return track_min_order(
            stream.withColumn("jan", null_to_empty("jan")), "jan", "ingest_seq"
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.passed.write(
            get_min_order_arrivals(changes, "jan", "ingest_seq"), batch_id
        )

    def read(self) -> DataFrame:
        records = self.passed.read()
        if not records.filter("supersedes").isEmpty():
            records = keep_first(records, "ingest_seq")
        return records.drop("supersedes")


class NewProductsJob(FirstSeenJans):
    """Emit each cleaned JAN once, with its first sellable record whose part number is new.

    Batches never shuffle ``known_parts`` or the JANs already emitted. If ``known_parts`` is not
    already a snapshot's index, it is bucketed once and reused for the lifetime of the job.
    """

    table_name = "products"

    def __init__(
        self, folder: Folder, known_parts: KeySet, batch_rows: int = BATCH_ROWS
    ):
        super().__init__(folder, batch_rows)
        if not known_parts.buckets:
            known_parts = KeySet.load(
                folder.publish("known_parts", known_parts.save), "part_no"
            )
        self.known_parts = known_parts

    def admit(self, backlog: DataFrame, backlog_id: int) -> DataFrame:
        new_records = self.known_parts.all_unknown(
            backlog.filter("part_no != ''"), spread_by="ingest_seq"
        )
        return filter_profitable(clean_records(new_records)).select(
            "ingest_seq", *CATALOG_FIELDS
        )


class LatestOffersJob(StreamJob):
    """Upsert each product's most recently scraped price, cost and stock, and its record count."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.offers = UpsertTable(folder / "offers", ["jan"])

    def transform(self, stream: DataFrame) -> DataFrame:
        offer = "struct(ingest_seq, scraped_at, list_price, cost, stock, proper_stock)"
        return (
            clean_records(stream)
            .filter(has_nonzero_jan())
            .groupBy("jan")
            .agg(
                F.expr(f"max_by({offer}, struct(scraped_at, ingest_seq)) AS offer"),
                F.expr("count(*) AS sightings"),
            )
            .select("jan", "offer.*", "sightings")
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.offers.write(changes, batch_id)

    def read(self) -> DataFrame:
        return self.offers.read()
