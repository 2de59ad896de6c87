"""Tests that each line of a growing file is read exactly once across appends, splits and restarts."""

from random import Random

import pytest

from shelfwright import cli
from shelfwright.sources.growing_files import LineReader, stream_worker_files
from shelfwright.streaming.lines import LineRoutingJob
from tests import models
from tests.support import assert_same_rows, collect_rows, stop_before_publishing


def read_new_lines(
    reader: LineReader, start: dict, end: dict
) -> list[tuple[int, bytes]]:
    batches = (
        batch for split in reader.partitions(start, end) for batch in reader.read(split)
    )
    return [
        (row["byte_offset"], row["line"])
        for batch in batches
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 100_000])
def test_line_is_emitted_exactly_when_its_newline_is_written(tmp_path, split_bytes):
    rng = Random(1)
    file = tmp_path / "deep" / "output_3.txt"
    lines = [
        b"",
        b"",
        b"a\r",
        "表示".encode("cp932"),
        b"same",
        b"same",
        b"\r\r",
    ] * 3 + [b"x" * 9000]
    rng.shuffle(lines)
    content = b"".join(line + b"\n" for line in lines)
    reader = LineReader(str(tmp_path), split_bytes)
    file.parent.mkdir()
    (tmp_path / "notes.txt").write_bytes(b"not a worker's\n")
    offset, emitted = reader.initialOffset(), []
    tail_start = len(content) - 60
    for size in [
        *range(60),
        *range(60, tail_start, 2500),
        *range(tail_start, len(content) + 1),
    ]:
        file.write_bytes(content[:size])
        prev_offset = offset
        offset = reader.latestOffset()
        emitted += read_new_lines(reader, prev_offset, offset)
        assert [line for _, line in emitted] == lines[: content[:size].count(b"\n")]
    assert all(
        content[byte_offset:].startswith(line + b"\n") for byte_offset, line in emitted
    )
    assert len(dict(emitted)) == len(lines) and not reader.partitions(offset, offset)


def test_truncated_file_fails_the_stream(tmp_path):
    reader = LineReader(str(tmp_path), 100)
    file = tmp_path / "output_0.txt"
    file.write_bytes(b"one\ntwo\n")
    prev_offset = reader.latestOffset()
    file.write_bytes(b"new\n")
    with pytest.raises(OSError, match="shortened or removed"):
        reader.partitions(prev_offset, reader.latestOffset())


@pytest.mark.parametrize(
    "content", [b"uno\ndos\n", b"uno\ndos\ntres\n", b"uno\ndos\nunfinished"]
)
def test_replacement_file_of_equal_or_greater_size_fails_the_stream(tmp_path, content):
    (file := tmp_path / "output_0.txt").write_bytes(b"one\ntwo\n")
    prev_offset = LineReader(str(tmp_path), 3).latestOffset()
    file.write_bytes(content)
    restarted_reader = LineReader(str(tmp_path), 3)
    with pytest.raises(OSError, match="was replaced"):
        read_new_lines(restarted_reader, prev_offset, restarted_reader.latestOffset())


def test_restarted_job_rejects_file_overwritten_by_fresh_run(folder, tmp_path):
    (file := tmp_path / "output" / "output_0.txt").parent.mkdir()
    file.write_bytes(b"old run\n")
    job = LineRoutingJob(folder / "job")
    stream = stream_worker_files(folder / "output")
    assert job.catch_up(stream).count() == job.catch_up(stream).count() == 1
    file.write_bytes(b"a fresh run\nthat got further\n")
    with pytest.raises(Exception, match="was replaced"):
        job.catch_up(stream)
    assert job.read().count() == 1


def test_routes_valid_and_rejected_lines_across_appends_and_restart(
    odd, folder, tmp_path
):
    expected = models.parse_lines_with_positions(odd)
    job = LineRoutingJob(folder / "job")
    stream = stream_worker_files(folder / "output", split_bytes=1500)
    assert job.catch_up(stream).count() == 0

    def append_up_to(fraction: float, late_worker: int | None = None) -> None:
        (tmp_path / "output").mkdir(exist_ok=True)
        for worker, worker_rows in models.group_rows(expected, "process_no").items():
            content = b"".join(row["line"] + b"\n" for row in worker_rows)
            if worker != late_worker:
                with open(tmp_path / "output" / f"output_{worker}.txt", "ab") as file:
                    file.write(content[file.tell() : int(fraction * len(content))])

    append_up_to(0.3, late_worker=10)
    assert 0 < job.catch_up(stream).count() < len(expected)
    append_up_to(0.7)
    with stop_before_publishing("quarantine/batch"):
        job.catch_up(stream)
    append_up_to(1)
    cli.main(
        [
            "follow",
            "--worker-files",
            str(tmp_path / "output"),
            "--output",
            job.folder.path,
        ]
    )
    assert_same_rows(job.read(), expected)
    assert_same_rows(
        job.quarantine.read().drop("file"), [row for row in expected if row["reason"]]
    )


@pytest.mark.parametrize("batch_bytes", [1, 10, 64])
def test_batches_are_bounded_and_busy_worker_does_not_starve_others(
    tmp_path, batch_bytes
):
    contents = {
        0: b"a long line of worker 0\n" * 20,
        1: b"1\n",
        2: b"",
        3: b"three\n" * 4,
    }
    for worker, content in contents.items():
        (tmp_path / f"output_{worker}.txt").write_bytes(content)
    offset, emitted, remaining_bytes = {}, [], sum(map(len, contents.values()))
    while remaining_bytes:
        restarted_reader = LineReader(str(tmp_path), 7, batch_bytes)
        restarted_reader.partitions(offset, offset)
        prev_offset, offset = offset, restarted_reader.latestOffset()
        planned_bytes = sum(
            split.end - split.start
            for split in restarted_reader.partitions(prev_offset, offset)
        )
        assert planned_bytes == min(remaining_bytes, batch_bytes)
        remaining_bytes -= planned_bytes
        assert (
            sum(file_offset["left"] for file_offset in offset.values())
            == remaining_bytes
        )
        emitted += [
            line for _, line in read_new_lines(restarted_reader, prev_offset, offset)
        ]
    assert sorted(emitted) == sorted(b"".join(contents.values()).splitlines())
    assert set(emitted[7:]) == {b"a long line of worker 0"}


def test_backlog_is_processed_in_bounded_batches_across_restart(folder, tmp_path):
    (tmp_path / "output").mkdir()
    for worker, line_count in enumerate([25, 3]):
        content = "表示,".encode("cp932") * 2 + b"\n" * line_count
        (tmp_path / "output" / f"output_{worker}.txt").write_bytes(content)
    job = LineRoutingJob(folder / "job")
    stream = stream_worker_files(folder / "output", batch_bytes=17)
    with stop_before_publishing("quarantine/batch-000000000001"):
        job.catch_up(stream)
    rows = collect_rows(job.catch_up(stream))
    positions = sorted((row["process_no"], row["byte_offset"]) for row in rows)
    assert positions == [
        (0, 0),
        *((0, offset) for offset in range(11, 35)),
        (1, 0),
        (1, 11),
        (1, 12),
    ]
    assert len(job.quarantine.folder.names("batch-")) == 3
