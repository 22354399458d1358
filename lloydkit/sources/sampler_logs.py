"""Power-sampler log files as a Spark data source: one typed record per sample, in batch or as a stream.

    register(spark)
    spark.read.format("sampler_logs").load(folder)
    spark.readStream.format("sampler_logs").load(folder)

The format ``log_lines`` reads the same files line by line.

Each run's log is a text file in a folder ``run_id=<run>``. A file is read in pieces of
``piece_bytes`` (64 MB unless the option says otherwise), by as many tasks, and a task reads small
files up to that size together. A sample belongs to the piece that its header starts in, so where a
file is divided changes nothing.
"""

from __future__ import annotations

import datetime
import io
import re
import time
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from lloydkit.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN
from lloydkit.operators.telemetry import HEADER_PATTERN, HEADER_PREFIX, POWER_PATTERNS
from lloydkit.session import ship_package

SCHEMA = (
    "run_id STRING, byte_offset BIGINT, sampled_at TIMESTAMP, elapsed_ms DOUBLE, cpu_w DOUBLE, gpu_w DOUBLE, package_w DOUBLE, "
    "tasks ARRAY<STRUCT<name: STRING, pid: BIGINT, cpu_ms: DOUBLE, instructions: DOUBLE, cycles: DOUBLE>>"
)
LINE_SCHEMA = "run_id STRING, byte_offset BIGINT, line STRING"
PIECE_BYTES = 64 << 20
#: What opening a file counts for, in bytes, when small files are put together for one task.
OPEN_BYTES = 4096
BATCH_BYTES = 1 << 20
RUN = "run_id="
#: The folder name that stands for a missing value in partitioned tables.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_HEADER = re.compile(HEADER_PATTERN, re.ASCII)
_POWER = [re.compile(pattern, re.ASCII) for _, pattern in POWER_PATTERNS]
_DECIMAL, _INTEGER = re.compile(DECIMAL_PATTERN), re.compile(INTEGER_PATTERN)


@dataclass
class Piece:
    """The samples whose headers start in ``[start, end)`` of a run's log."""

    run: str | None
    path: str
    start: int
    end: int


@dataclass
class Share(InputPartition):
    """The pieces that one task reads."""

    pieces: list[Piece]


def _header(line: str) -> tuple[datetime.datetime | None, float | None]:
    found = _HEADER.match(line)
    if not found:
        return None, None
    _, month, day, clock, year, elapsed = found.groups()
    try:
        at = datetime.datetime(int(year), MONTHS.index(month) + 1, int(day), *map(int, clock.split(":")), tzinfo=datetime.timezone.utc)
    except ValueError:
        at = None
    return at, float(elapsed)


def _watts(line: str) -> Iterator[float | None]:
    """The line's CPU, GPU and package readings, each null if it has none."""
    for pattern in _POWER:
        found = pattern.search(line)
        value = float(found[1]) if found and _DECIMAL.match(found[1]) else None
        yield value / 1000.0 if value is not None and found[2].lower() == "mw" else value


def _task(line: str) -> tuple | None:
    """The first five fields of a row of the task table."""
    words = line.split()
    if len(words) != 7 or not _INTEGER.match(words[1]) or not all(map(_DECIMAL.match, words[2:])):
        return None
    numbers = [float(w) for w in words[2:]]
    pid = int(words[1])
    return None if float("inf") in map(abs, numbers) else (words[0], pid if abs(pid) < 1 << 63 else None, *numbers[:3])


def parse_sample(run: str | None, offset: int, lines: list[str]) -> tuple:
    """A record of ``SCHEMA`` from a sample's lines, header first."""
    at, elapsed = _header(lines[0])
    readings = zip(*(_watts(line) for line in lines if "power" in line.lower()))
    known = [[w for w in kind if w is not None] for kind in readings] or [[], [], []]
    tasks = [t for t in map(_task, lines[1:]) if t]
    return run, offset, at, elapsed, *(sum(k) / len(k) if k else None for k in known), tasks


def read_piece(piece: Piece) -> Iterator[tuple]:
    """The records of a piece; the last one is read to its end, wherever the piece ends."""
    store, path = fs.FileSystem.from_uri(piece.path)
    with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
        at = max(0, piece.start - 1)
        file.seek(at)
        if piece.start:
            at += len(file.readline())
        offset, lines = at, []
        for raw in file:
            is_header = raw.startswith(HEADER_PREFIX.encode())
            if is_header and lines:
                yield parse_sample(piece.run, offset, lines)
                lines = []
            if at >= piece.end and (is_header or not lines):
                return
            if is_header:
                offset = at
            if is_header or lines:
                lines.append(raw.decode("utf-8", "replace").rstrip("\n"))
            at += len(raw)
        if lines:
            yield parse_sample(piece.run, offset, lines)


def read_lines(pieces: list[Piece]) -> Iterator[pa.RecordBatch]:
    """The lines that start in the pieces, as rows of ``LINE_SCHEMA`` in batches of about a megabyte."""
    runs, offsets, lines, size = [], [], [], 0
    for piece in pieces:
        store, path = fs.FileSystem.from_uri(piece.path)
        with io.BufferedReader(store.open_input_file(path), 1 << 16) as file:
            at = max(0, piece.start - 1)
            file.seek(at)
            if piece.start:
                at += len(file.readline())
            while at < piece.end and (raw := file.readline()):
                runs.append(piece.run)
                offsets.append(at)
                lines.append(raw.removesuffix(b"\n").decode("utf-8", "replace"))
                at += len(raw)
                size += len(raw) + 16
                if size >= BATCH_BYTES:
                    yield _line_batch(runs, offsets, lines)
                    runs, offsets, lines, size = [], [], [], 0
    if lines:
        yield _line_batch(runs, offsets, lines)


def _line_batch(runs: list, offsets: list, lines: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(runs, pa.string()), pa.array(offsets, pa.int64()), pa.array(lines, pa.string())],
                                      names=["run_id", "byte_offset", "line"])


class Logs:
    """The log files of a folder."""

    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.piece_bytes = int(options.get("piece_bytes", PIECE_BYTES))

    def pieces(self, after: int = -1, until: int | None = None) -> list[Piece]:
        """All pieces of the files last changed in ``(after, until]``, in nanoseconds."""
        store, root = fs.FileSystem.from_uri(self.path)
        scheme = self.path[:len(self.path) - len(root)] if self.path.endswith(root) else ""
        found = []
        for info in store.get_file_info(fs.FileSelector(root, recursive=True)):
            folders = info.path.split("/")
            run = next((unquote(f[len(RUN):]) for f in folders if f.startswith(RUN)), None)
            if info.type != fs.FileType.File or folders[-1][0] in "._" or info.mtime_ns <= after or (until is not None and info.mtime_ns > until):
                continue
            for start in range(0, info.size, self.piece_bytes):
                found.append(Piece(None if run == NO_VALUE else run, scheme + info.path, start, min(start + self.piece_bytes, info.size)))
        return found

    def shares(self, after: int = -1, until: int | None = None) -> list[Share]:
        """The same pieces, put together up to ``piece_bytes`` for each task; one empty share if there are none."""
        shares, size = [Share([])], 0
        for piece in self.pieces(after, until):
            cost = piece.end - piece.start + OPEN_BYTES
            if shares[-1].pieces and size + cost > self.piece_bytes:
                shares.append(Share([]))
                size = 0
            shares[-1].pieces.append(piece)
            size += cost
        return shares


class LogReader(DataSourceReader):
    def __init__(self, logs: Logs) -> None:
        self.logs = logs

    def partitions(self) -> list[Share]:
        return self.logs.shares()

    def read(self, share: Share) -> Iterator[tuple]:
        return chain.from_iterable(map(read_piece, share.pieces))


class LineReader(LogReader):
    def read(self, share: Share) -> Iterator[pa.RecordBatch]:
        return read_lines(share.pieces)


class LogStreamReader(LogReader, DataSourceStreamReader):
    """Reads every file once, when it has appeared whole. The offset is the time up to which files were read.

    Files of the last moments may still be missing from a listing, so each batch takes those that
    were there ``settle_seconds`` before it looks.
    """

    def __init__(self, logs: Logs, settle_seconds: float) -> None:
        super().__init__(logs)
        self.settle_seconds = settle_seconds

    def initialOffset(self) -> dict:
        return {"until": -1}

    def latestOffset(self) -> dict:
        now = time.time_ns()
        time.sleep(self.settle_seconds)
        return {"until": now}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        return self.logs.shares(start["until"], end["until"])


class SamplerLogs(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sampler_logs"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> LogReader:
        return LogReader(Logs(self.options))

    def streamReader(self, schema) -> LogStreamReader:
        return LogStreamReader(Logs(self.options), float(self.options.get("settle_seconds", 1)))


class LogLines(DataSource):
    @classmethod
    def name(cls) -> str:
        return "log_lines"

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema) -> LineReader:
        return LineReader(Logs(self.options))


def register(spark: SparkSession) -> None:
    """Makes the formats ``sampler_logs`` and ``log_lines`` known to the session."""
    ship_package(spark)
    spark.dataSource.register(SamplerLogs)
    spark.dataSource.register(LogLines)
