"""Streaming data source that tails worker files while they are being appended to.

Spark's file source reads each file only once. This source instead tracks each file's size in its
offset, and executors read the byte range between two offsets in splits. Each size is stored with a
checksum of the bytes just before it. This detects a file that a new run has truncated and
rewritten, even if it has grown past its previous size by the next poll.

A line belongs to the split containing its line feed, and that split scans backwards for the start
of the line. Incomplete lines are therefore never emitted, and neither appends nor splits need to
align with line or character boundaries.

Micro-batches need no alignment either. Each reads a bounded number of bytes, allocated evenly among
files with new data, so one worker's backlog cannot starve the others. The offset records the
remaining backlog.
"""

import json
import os
import re
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from math import ceil
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from shelfwright.sources.worker_files import WORKER_PATH_PATTERN
from shelfwright.storage import Folder

SPLIT_BYTES = 32 << 20
BATCH_BYTES = 4096 * SPLIT_BYTES

_LOOKBACK_BYTES = 4096
_CHECKSUM_BYTES = 1024
_INITIAL_FILE_OFFSET = {"size": 0, "seal": 0}

# Per file: bytes consumed (``size``), checksum at that position (``seal``), bytes unread (``left``).
Offset = dict[str, dict[str, int]]


@dataclass
class _Split(InputPartition):
    file: str
    start: int
    end: int
    # Expected checksum at ``start``, if a previous batch ended there.
    seal: int | None


def _compute_checksum(file: pa.NativeFile, position: int) -> int:
    """Return the CRC32 of up to ``_CHECKSUM_BYTES`` bytes preceding ``position``."""
    start = max(position - _CHECKSUM_BYTES, 0)
    return zlib.crc32(file.read_at(position - start, start))


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the start offset of the line containing ``position``."""
    step = _LOOKBACK_BYTES
    while position > 0:
        start = max(position - step, 0)
        if (line_feed := file.read_at(position - start, start).rfind(b"\n")) >= 0:
            return start + line_feed + 1
        position, step = start, 2 * step
    return 0


def allocate_fair_shares(demands: dict[str, int], budget: int) -> dict[str, int]:
    """Allocate ``budget`` evenly, redistributing unused shares (max-min fairness)."""
    shares = {}
    for i, name in enumerate(sorted(demands, key=demands.get)):
        shares[name] = min(demands[name], ceil(budget / (len(demands) - i)))
        budget -= shares[name]
    return shares


class LineReader(DataSourceStreamReader):
    """Stream reader for complete lines of the worker files found recursively under ``path``."""

    def __init__(self, path: str, split_bytes: int, batch_bytes: int = BATCH_BYTES):
        self.uri = path if urlparse(path).scheme else os.path.abspath(path)
        self.split_bytes = split_bytes
        self.batch_bytes = batch_bytes
        self._seals: dict[tuple, int] = {}
        # End offset of the last batch. Restored on restart, as Spark calls partitions() first.
        self._taken: Offset = {}

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        fs, root = FileSystem.from_uri(self.uri)
        listing = fs.get_file_info(
            FileSelector(root, allow_not_found=True, recursive=True)
        )
        worker_files = (
            entry
            for entry in listing
            if entry.is_file and re.search(WORKER_PATH_PATTERN, entry.path)
        )
        entries = {entry.path.removeprefix(root): entry for entry in worker_files}
        unread_bytes = {
            name: max(
                entries[name].size
                - self._taken.get(name, _INITIAL_FILE_OFFSET)["size"],
                0,
            )
            for name in sorted(entries)
        }
        shares = allocate_fair_shares(unread_bytes, self.batch_bytes)
        backlog_bytes = {
            name: unread_bytes[name] - shares[name] for name in unread_bytes
        }
        states = {
            name: (
                entries[name].path,
                entries[name].size - backlog_bytes[name],
                entries[name].mtime_ns,
            )
            for name in unread_bytes
        }

        def compute_file_checksum(state: tuple) -> int:
            path, size, _ = state
            with fs.open_input_file(path) as file:
                return _compute_checksum(file, size)

        changed = [state for state in states.values() if state not in self._seals]
        with ThreadPoolExecutor() as pool:
            checksums = self._seals | dict(
                zip(changed, pool.map(compute_file_checksum, changed))
            )
        self._seals = {state: checksums[state] for state in states.values()}
        return {
            name: {
                "size": state[1],
                "seal": checksums[state],
                "left": backlog_bytes[name],
            }
            for name, state in states.items()
        }

    def partitions(self, start: Offset, end: Offset) -> list[_Split]:
        splits, self._taken = [], end
        for file in start | end:
            old = start.get(file, _INITIAL_FILE_OFFSET)
            new = end.get(file, _INITIAL_FILE_OFFSET)
            if new["size"] < old["size"]:
                raise OSError(
                    f"{self.uri}{file} was shortened or removed after it had been read"
                )
            if new["size"] == old["size"] and new["seal"] != old["seal"]:
                raise self._replaced(file)
            for split_start in range(old["size"], new["size"], self.split_bytes):
                checksum = old["seal"] if split_start == old["size"] else None
                splits.append(
                    _Split(
                        file,
                        split_start,
                        min(split_start + self.split_bytes, new["size"]),
                        checksum,
                    )
                )
        return splits

    def _replaced(self, file: str) -> OSError:
        return OSError(f"{self.uri}{file} was replaced after it had been read")

    def read(self, split: _Split) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(self.uri)
        with fs.open_input_file(root + split.file) as file:
            split_data = file.read_at(split.end - split.start, split.start)
            if len(split_data) < split.end - split.start:
                raise OSError(
                    f"{self.uri}{split.file} was shortened while it was being read"
                )
            if split.seal is not None and split.seal != _compute_checksum(
                file, split.start
            ):
                raise self._replaced(split.file)
            complete_lines, line_feed, _ = split_data.rpartition(b"\n")
            if not line_feed:
                return
            line_start = _find_line_start(file, split.start)
            text = file.read_at(split.start - line_start, line_start) + complete_lines
        lines = pc.split_pattern(pa.array([text]), b"\n").flatten()
        line_sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
        yield pa.record_batch(
            {
                "file": pa.repeat(root + split.file, len(lines)),
                "byte_offset": line_start + np.cumsum(line_sizes) - line_sizes,
                "line": lines,
            }
        )


class WorkerFilesDataSource(DataSource):
    """Spark streaming data source backed by :class:`LineReader`."""

    def schema(self) -> str:
        return "file string, byte_offset bigint, line binary"

    def streamReader(self, schema) -> LineReader:
        sizes = (int(self.options[name]) for name in ("split_bytes", "batch_bytes"))
        return LineReader(self.options["path"], *sizes)


def get_backlog_bytes(query: StreamingQuery) -> int:
    """Return the number of available bytes that the query's latest batch left unread."""
    if query.lastProgress is None:
        return 0
    [source] = json.loads(query.lastProgress.json)["sources"]
    return sum(offset.get("left", 0) for offset in (source["endOffset"] or {}).values())


def stream_worker_files(
    folder: Folder, split_bytes: int = SPLIT_BYTES, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream each complete ``line`` with its ``file``, ``process_no`` and ``byte_offset``.

    Files may appear at any time but must be append-only; truncating, deleting or replacing one
    fails the stream. They are opened with Arrow file systems: a shared mount, HDFS, S3, GCS or
    Azure. New data is limited to ``batch_bytes`` per batch and ``split_bytes`` per task.
    """
    if min(split_bytes, batch_bytes) < 1:
        raise ValueError("splits and batches need room for at least one byte")
    folder.spark.dataSource.register(WorkerFilesDataSource)
    reader = folder.spark.readStream.format(WorkerFilesDataSource.name())
    lines_df = reader.load(
        folder.path.rstrip("/"), split_bytes=split_bytes, batch_bytes=batch_bytes
    )
    process_no = F.regexp_extract("file", WORKER_PATH_PATTERN, 1)
    return lines_df.withColumn("process_no", process_no.cast("bigint"))
