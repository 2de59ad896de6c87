"""A streaming job over the lines that the workers are appending to their files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.lines import validate_and_parse_lines
from shelfwright.schema import RECORD_FIELDS
from shelfwright.sources.growing_files import get_backlog_bytes
from shelfwright.storage import Folder, materialize
from shelfwright.streaming.job import BatchTable, StreamJob

logger = logging.getLogger(__name__)

_POSITION_COLUMNS = ("process_no", "byte_offset", "byte_count")


class LineRoutingJob(StreamJob):
    """Append valid lines to ``records`` and invalid lines, with their bytes, to ``quarantine``."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.records = BatchTable(folder / "records")
        self.quarantine = BatchTable(folder / "quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed = validate_and_parse_lines(
            stream.withColumn("byte_count", F.expr("bigint(length(line))"))
        )
        return parsed.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))

    def store(self, changes: DataFrame, batch_id: int) -> None:
        lines = materialize(changes)
        accepted = lines.filter("reason IS NULL")
        rejected = lines.filter("reason IS NOT NULL")
        self.records.write(
            accepted.select("file", *_POSITION_COLUMNS, *RECORD_FIELDS), batch_id
        )
        self.quarantine.write(
            rejected.select("file", *_POSITION_COLUMNS, "reason", "line"), batch_id
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        # availableNow runs one batch for a Python source; replaying an uncommitted batch counts as it.
        checkpoint = self.folder / "checkpoint"
        if set((checkpoint / "offsets").names()) - set(
            (checkpoint / "commits").names()
        ):
            self._run_batch(stream)
        while backlog_bytes := self._run_batch(stream):
            logger.info(
                "%d bytes of the workers' files are still to be read", backlog_bytes
            )
        return self.read()

    def _run_batch(self, stream: DataFrame) -> int:
        """Process one batch and return the number of unread bytes."""
        query = self.start(stream, availableNow=True)
        query.awaitTermination()
        return get_backlog_bytes(query)

    def read(self) -> DataFrame:
        lines = self.records.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.select(*_POSITION_COLUMNS, "reason", *RECORD_FIELDS)
