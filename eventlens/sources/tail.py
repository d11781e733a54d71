"""A user-defined source that tails growing log files by byte offset.

Register it once per session with ``spark.dataSource.register(TailedLinesSource)``,
then read ``format("tailed_lines")`` with option ``path`` (a folder that every executor
sees: a mounted one, or the address of one in HDFS or an object store) and optional ``glob``.

* The stream offset is a map from file to the bytes consumed, cut after the last
  complete line, so a line being written is never read half-way, and a digest of its first line.  Offsets are kept
  in the query checkpoint: after a failure or restart the stream carries on from
  the last committed offsets and lines are neither lost nor repeated.
* Each micro-batch reads the grown byte ranges in parallel, cut and packed into partitions
  of about ``maxBytesPerPartition`` bytes (default 128 MiB): small files share a task and
  a large one is read by several.  A line belongs to the range that it starts in.
* A batch read takes the files as finished, so it also returns a last line without a newline.
* A file that shrank, or whose first line is another one, was rotated; it is read from its start.

Lines are decoded as UTF-8 with one U+FFFD per ill-formed byte sequence.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "file_name string, offset bigint, value string"
_TAIL_PROBE = 1 << 16


class FileRange:
    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


class FileRanges(InputPartition):
    """Byte ranges of several files read by one task."""

    def __init__(self, ranges: list[FileRange]):
        self.ranges = ranges


def pack(ranges: list[FileRange], max_bytes: int) -> list[FileRanges]:
    """Cut and group ranges into partitions of about ``max_bytes``."""
    parts, current, size = [], [], 0
    cut = [FileRange(r.path, at, min(at + max_bytes, r.end)) for r in ranges for at in range(r.start, r.end, max_bytes)]
    for r in cut:
        if current and size + (r.end - r.start) > max_bytes:
            parts.append(FileRanges(current))
            current, size = [], 0
        current.append(r)
        size += r.end - r.start
    if current:
        parts.append(FileRanges(current))
    return parts


def connect(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path within it."""
    return fs.FileSystem.from_uri(address)


def complete_length(f: io.BufferedReader, size: int) -> int:
    """Bytes of a file of ``size`` bytes up to and including its last newline."""
    pos = size
    while pos > 0:
        step = min(_TAIL_PROBE, pos)
        f.seek(pos - step)
        at = f.read(step).rfind(b"\n")
        if at >= 0:
            return pos - step + at + 1
        pos -= step
    return 0


def first_line(f: io.BufferedReader) -> str:
    """A digest of the first line (of its first 4 KB), which a file that replaces another one changes."""
    f.seek(0)
    return hashlib.md5(f.readline(4096)).hexdigest()


def read_lines(store: fs.FileSystem, part: FileRange) -> Iterator[tuple[str, int, str]]:
    """The lines that start within the range; the last may end behind it."""
    with io.BufferedReader(store.open_input_file(part.path), _TAIL_PROBE) as f:
        if part.start:
            # Past the line that the range before this one has begun, if any.
            f.seek(part.start - 1)
            f.readline()
        offset = f.tell()
        while offset < part.end:
            raw = f.readline()
            if not raw:
                break
            line = raw[:-1] if raw.endswith(b"\n") else raw
            yield part.path, offset, line.decode("utf-8", "replace")
            offset += len(raw)


def name_pattern(glob: str) -> re.Pattern:
    """``*`` and ``?`` stay within one folder; ``**/`` stands for any number of them."""
    signs = {"**/": "(?:.*/)?", "*": "[^/]*", "?": "[^/]"}
    return re.compile("".join(signs.get(x) or re.escape(x) for x in re.split(r"(\*\*/|\*|\?)", glob)))


class _Files:
    def __init__(self, options: dict[str, str]):
        self.address = options["path"]
        self.pattern = name_pattern(options.get("glob", "**/*"))
        self.max_bytes = int(options.get("maxBytesPerPartition", 128 << 20))

    def files(self) -> list[fs.FileInfo]:
        store, folder = connect(self.address)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        named = lambda f: self.pattern.fullmatch(f.path[len(folder.rstrip("/")) + 1 :]) and not f.base_name.startswith((".", "_"))
        return sorted((f for f in found if f.type == fs.FileType.File and named(f)), key=lambda f: f.path)


class TailStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.source = _Files(options)
        #: What the last listing found in each file; only files that changed are opened again.
        self.seen: dict[str, tuple] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, _ = connect(self.source.address)
        seen = {}
        for info in self.source.files():
            stamp = (info.size, info.mtime_ns)
            seen[info.path] = self.seen.get(info.path)
            if seen[info.path] is None or seen[info.path][0] != stamp:
                with io.BufferedReader(store.open_input_file(info.path), _TAIL_PROBE) as f:
                    seen[info.path] = (stamp, [complete_length(f, info.size), first_line(f)])
        self.seen = seen
        return {path: offset for path, (_, offset) in seen.items() if offset[0]}

    def partitions(self, start: dict, end: dict) -> list[FileRanges]:
        ranges = []
        for path, (stop, head) in end.items():
            begin, earlier = start.get(path, (0, head))
            if stop < begin or head != earlier:  # another file has taken the name
                begin = 0
            if stop > begin:
                ranges.append(FileRange(path, begin, stop))
        return pack(ranges, self.source.max_bytes)

    def read(self, partition: FileRanges) -> Iterator[tuple]:
        store, _ = connect(self.source.address)
        for r in partition.ranges:
            yield from read_lines(store, r)

    def commit(self, end: dict) -> None:
        return None


class TailBatchReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.source = _Files(options)

    def partitions(self) -> list[FileRanges]:
        return pack([FileRange(f.path, 0, f.size) for f in self.source.files()], self.source.max_bytes)

    def read(self, partition: FileRanges) -> Iterator[tuple]:
        store, _ = connect(self.source.address)
        for r in partition.ranges:
            yield from read_lines(store, r)


class TailedLinesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tailed_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return TailBatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TailStreamReader(self.options)
