"""Split export files into records on the executors, reading each file whole or in blocks.

Spark's CSV reader skips files with certain names, masks invalid UTF-8, fails the job on a corrupt
file, and cannot split files with multiline fields. Tasks therefore open the files directly and find
the record boundaries; all other parsing is done with Spark expressions.

A line starts either inside or outside a quoted field. In a multi-block file, each block is first probed
under both quote states, which determines the actual state and first row number of the next block. The
records therefore match a sequential read regardless of where the file is split.
"""

from __future__ import annotations

import codecs
import io
import math
import re
from collections.abc import Iterator
from itertools import chain, takewhile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from quietdesk.runtime.scratch import materialize
from quietdesk.runtime.session import bytes_per_task
from quietdesk.runtime.storage import arrow_uri
from quietdesk.schemas import BOOLEAN, LONG, STRING, schema

ABSENT, UNREADABLE = "absent", "unreadable"

# Each row holds a record, a read error, or the size of a file that still needs to be read in blocks.
_ROW_SCHEMA = schema(
    source_path=STRING,
    row_no=LONG,
    record=STRING,
    fault=STRING,
    error=STRING,
    size=LONG,
)
_BLOCK_SCHEMA = schema(
    source_path=STRING, start=LONG, inside=BOOLEAN, first_row=LONG, error=STRING
)
_PROBE_SCHEMA = schema(
    source_path=STRING,
    start=LONG,
    inside=BOOLEAN,
    ends_inside=BOOLEAN,
    records=LONG,
    error=STRING,
)

_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")
_BYTES_PER_BATCH = 8 << 20
_QUOTED_FIELD_PATTERN = rb'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = re.compile(
    rb'(?:(?:%s"|(?!"))[^,]*+,)*+%s' % (_QUOTED_FIELD_PATTERN, _QUOTED_FIELD_PATTERN)
)


def read_whole_files(paths_df: DataFrame) -> DataFrame:
    """Read the rows of each ``source_path``. Splittable files larger than one block return only their ``size``."""
    block_bytes = bytes_per_task(paths_df.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        opener = _FileOpener()
        for path in chain.from_iterable(
            batch["source_path"].to_pylist() for batch in batches
        ):
            size = 0 if path.endswith(_COMPRESSED_EXTENSIONS) else opener.size(path)
            yield from (
                [{"source_path": path, "size": size}]
                if size > block_bytes
                else _rows(opener, path)
            )

    return paths_df.mapInArrow(
        lambda batches: _iter_record_batches(read_partition(batches)), _ROW_SCHEMA
    )


def read_in_blocks(sizes: DataFrame) -> DataFrame:
    """Read the files listed in ``sizes`` (``source_path``, ``size``), splitting each across multiple tasks."""
    block_bytes = bytes_per_task(sizes.sparkSession)
    offsets = sequence(lit(0), col("size") - 1, lit(block_bytes))
    blocks_df = sizes.select("source_path", explode(offsets).alias("start"))
    num_blocks = blocks_df.count()
    num_partitions = min(
        num_blocks,
        max(
            num_blocks * block_bytes // _BYTES_PER_BATCH,
            sizes.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = _FileOpener()
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _probe_block(opener, length=block_bytes, **block)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        opener = _FileOpener()
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            if (error := block.pop("error")) is None:
                yield from _rows(opener, length=block_bytes, **block)
            else:
                yield {
                    "source_path": block["source_path"],
                    "fault": UNREADABLE,
                    "error": error,
                }

    probes_df = blocks_df.repartition(num_partitions).mapInArrow(
        probe_partition, _PROBE_SCHEMA
    )
    resolved_df = materialize(
        probes_df.groupBy("source_path").applyInArrow(
            _resolve_block_states, _BLOCK_SCHEMA
        ),
        "export-blocks",
    )
    return resolved_df.repartition(num_partitions).mapInArrow(
        lambda batches: _iter_record_batches(read_partition(batches)), _ROW_SCHEMA
    )


class _FileOpener:
    """Opens files by Hadoop URI, caching one file system connection per directory."""

    def __init__(self) -> None:
        self._folders: dict[str, tuple[FileSystem, str]] = {}

    def size(self, uri: str) -> int:
        """Return the file size in bytes, or 0 if unavailable. The error is reported when the file is read."""
        fs, path = self._find(uri)
        try:
            return fs.get_file_info(path).size or 0
        except OSError:
            return 0

    def lines(self, uri: str, start: int) -> Iterator[tuple[int, bytes]]:
        """Yield each line that begins at or after byte ``start``, with its offset relative to ``start``."""
        fs, path = self._find(uri)
        stream = fs.open_input_file(path) if start else fs.open_input_stream(path)
        with io.BufferedReader(stream, 1 << 18) as file:
            if start:
                file.seek(start - 1)
            offset = len(file.readline()) - 1 if start else 0
            for line in file:
                yield offset, (
                    line if start + offset else line.removeprefix(codecs.BOM_UTF8)
                )
                offset += len(line)

    def _find(self, uri: str) -> tuple[FileSystem, str]:
        parent_uri, _, name = uri.rpartition("/")
        if parent_uri not in self._folders:
            self._folders[parent_uri] = FileSystem.from_uri(arrow_uri(f"{parent_uri}/"))
        fs, root = self._folders[parent_uri]
        return fs, f"{root.rstrip('/')}/{name}"


def _ends_inside_quotes(line: bytes, inside: bool) -> bool:
    """Return whether the line ends inside a quoted field.

    Only a quote at the start of a field opens one, so the quote in ``a 5" disk`` is literal.
    """
    return (
        bool(_ENDS_INSIDE_QUOTES.fullmatch(b'"' + line if inside else line))
        if b'"' in line
        else inside
    )


def _starts_record(line: bytes, inside: bool) -> bool:
    return not inside and bool(line.lstrip(b"\r\n"))


def _rows(
    opener: _FileOpener,
    source_path: str,
    start: int = 0,
    length: float = math.inf,
    inside: bool = False,
    first_row: int = 0,
) -> Iterator[dict]:
    """Yield the records that start in a block, followed by an error row if reading fails."""
    try:
        for row_no, record in enumerate(
            _iter_records(opener.lines(source_path, start), length, inside), first_row
        ):
            yield {
                "source_path": source_path,
                "row_no": row_no,
                "record": record.decode(),
            }
    except (OSError, UnicodeDecodeError) as exc:
        error_type = ABSENT if isinstance(exc, FileNotFoundError) else UNREADABLE
        yield {"source_path": source_path, "fault": error_type, "error": str(exc)}


def _iter_records(
    lines: Iterator[tuple[int, bytes]], length: float, inside: bool
) -> Iterator[bytes]:
    record_lines: list[bytes] = []
    for offset, line in lines:
        if offset >= length and not record_lines:
            return
        if record_lines or _starts_record(line, inside):
            record_lines.append(line)
        inside = _ends_inside_quotes(line, inside)
        if record_lines and not inside:
            yield b"".join(record_lines).removesuffix(b"\r\n").removesuffix(b"\n")
            record_lines = []
    if record_lines:
        yield b"".join(record_lines)


def _probe_block(
    opener: _FileOpener, source_path: str, start: int, length: int
) -> pa.RecordBatch:
    """For each initial quote state, compute the block's final state and the number of records that start in it."""
    ends_inside = [False, True]
    record_counts = [0, 0]
    error = None
    try:
        for _, line in takewhile(
            lambda item: item[0] < length, opener.lines(source_path, start)
        ):
            for index, inside in enumerate(ends_inside):
                record_counts[index] += _starts_record(line, inside)
                ends_inside[index] = _ends_inside_quotes(line, inside)
    except OSError as exc:
        error = str(exc)
    columns = [
        [source_path] * 2,
        [start] * 2,
        [False, True],
        ends_inside,
        record_counts,
        [error] * 2,
    ]
    return pa.record_batch(columns, to_arrow_schema(_PROBE_SCHEMA))


def _resolve_block_states(probes: pa.Table) -> pa.Table:
    """Resolve the initial quote state and first row number of each block in one file, starting outside quotes."""
    probe_lookup = {
        (probe["start"], probe["inside"]): probe for probe in probes.to_pylist()
    }
    inside, first_row, blocks = False, 0, []
    for start in sorted({start for start, _ in probe_lookup}):
        probe = probe_lookup[start, inside]
        blocks.append(probe | {"first_row": first_row})
        inside = probe["ends_inside"]
        first_row = first_row + probe["records"]
    return pa.Table.from_pylist(blocks, to_arrow_schema(_BLOCK_SCHEMA))


def _iter_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(_ROW_SCHEMA)
    buffer = []
    buffered_bytes = 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row.get("record", ""))
        if buffered_bytes > _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
