"""Extract fetched files on the executors.

Spark has no ZIP reader, so this is the only file ingestion step that runs in Python. Members are
streamed in small chunks, which bounds memory use and lets later steps parallelize large files.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import islice
from typing import IO, Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.urls import is_archive_name
from quayside.sources.quoting import Quoting, anywhere

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 1 << 15
_CHUNKS_PER_BATCH = 1024
_HELD_PIECES = 2048

# Raised by the standard library for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Chunk = dict[str, Any]
Chunker = Callable[[IO[bytes]], Iterable[Chunk]]


def _drain(stream: IO[bytes]) -> int:
    """Read to EOF, which verifies a member's checksum, and return the number of bytes read."""
    return sum(map(len, iter(partial(stream.read, _CHUNK_BYTES), b"")))


def _iter_member_chunks(
    content: bytes | None, chunker: Chunker, wanted: str
) -> Iterator[Chunk]:
    """Yield chunks of members matching ``wanted``. Reads all members and raises if any is corrupt."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    entries = [entry for entry in archive.infolist() if not entry.is_dir()]
    path_counts = Counter(entry.filename for entry in entries)
    for entry in entries:
        path = entry.filename
        with archive.open(entry) as stream:
            if re.fullmatch(wanted, path) and entry is archive.getinfo(path):
                yield from (
                    {"path": path, "copies": path_counts[path], **chunk}
                    for chunk in chunker(stream)
                )
            _drain(stream)


def _member_sizes(content: bytes | None) -> list[int] | None:
    """Return the uncompressed size of each member, or None if any cannot be extracted."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            _drain(archive.open(entry))
            for entry in archive.infolist()
            if not entry.is_dir()
        ]
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def archive_summary(content: Column) -> Column:
    """Return an archive's ``member_count`` and ``unpacked_bytes``, both null if it is unreadable."""

    def summarise_sizes(sizes: list[int] | None) -> tuple[int | None, int | None]:
        return (None, None) if sizes is None else (len(sizes), sum(sizes))

    @pandas_udf("member_count int, unpacked_bytes bigint")
    def summarise_archives(contents: pd.Series) -> pd.DataFrame:
        summaries = [summarise_sizes(_member_sizes(archive)) for archive in contents]
        return pd.DataFrame(
            summaries, columns=["member_count", "unpacked_bytes"], dtype="Int64"
        )

    return summarise_archives(content)


def _iter_archive_chunks(
    content: bytes, chunker: Chunker, wanted: str
) -> Iterator[Chunk]:
    """Yield an archive's chunks, or a single empty chunk if it is unreadable.

    Chunks are buffered until every checksum passes, so the archive is decompressed only once.
    An archive that fills the buffer is validated in a separate pass.
    """
    chunks = _iter_member_chunks(content, chunker, wanted)
    try:
        buffer = list(islice(chunks, _HELD_PIECES))
    except _CORRUPT_ARCHIVE_ERRORS:
        buffer = None
    if buffer is None or len(buffer) == _HELD_PIECES and _member_sizes(content) is None:
        yield {}
    else:
        yield from buffer
        yield from chunks


def _iter_fetch_chunks(fetch: Chunk, chunker: Chunker, wanted: str) -> Iterator[Chunk]:
    content = fetch.pop("content") or b""
    name = fetch["file_name"]
    if fetch.pop("is_archive"):
        yield from (
            {**fetch, **chunk}
            for chunk in _iter_archive_chunks(content, chunker, wanted)
        )
    elif re.fullmatch(wanted, name):
        yield from (
            {**fetch, "path": name, "copies": 1, **chunk}
            for chunk in chunker(io.BytesIO(content))
        )


def _unpack(
    fetches: DataFrame, chunker: Chunker, chunk_schema: str, wanted: str
) -> DataFrame:
    """Return one row per chunk of each file in ``fetches`` whose path matches ``wanted``.

    Archives are expanded into their members; any other fetch is read as a single file. If members
    share a path, only the last is read and ``copies`` holds their count. An unreadable archive
    produces a single row with a null ``path``.
    """
    added_fields = StructType.fromDDL(f"path string, copies bigint, {chunk_schema}")
    schema = StructType([*fetches.drop("content").schema, *added_fields])
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for fetch in batch.to_pylist():
                for chunk in _iter_fetch_chunks(fetch, chunker, wanted):
                    buffer.append(chunk)
                    if len(buffer) == _CHUNKS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    flagged_df = fetches.withColumn("is_archive", is_archive_name(col("file_name")))
    candidates_df = flagged_df.where(col("is_archive") | col("file_name").rlike(wanted))
    return candidates_df.mapInArrow(unpack, schema)


def _iter_byte_chunks(stream: IO[bytes]) -> Iterator[Chunk]:
    digest, size, part_no = hashlib.sha256(), 0, 0
    part = stream.read(_CHUNK_BYTES)
    while True:
        digest.update(part)
        size += len(part)
        next_part = stream.read(_CHUNK_BYTES)
        if not next_part:
            break
        yield {"part_no": part_no, "content": part}
        part, part_no = next_part, part_no + 1
    yield {
        "part_no": part_no,
        "content": part,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
    }


def unpack_bytes(fetches: DataFrame) -> DataFrame:
    """Extract each file as numbered parts. The last part has the whole file's size and hash."""
    part_schema = "part_no int, content binary, size_bytes bigint, sha256 string"
    return _unpack(fetches, _iter_byte_chunks, part_schema, "(?s).*")


def unpack_sizes(fetches: DataFrame) -> DataFrame:
    """Return the ``size_bytes`` of each extracted file, without its content."""

    def read_size(stream: IO[bytes]) -> Iterator[Chunk]:
        yield {"size_bytes": _drain(stream)}

    return _unpack(fetches, read_size, "size_bytes bigint", "(?s).*")


def _iter_records(stream: IO[bytes], quoting: Quoting) -> Iterator[tuple[str, bool]]:
    """Yield each record and whether it reaches EOF with an unclosed quote."""
    text = io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline="\n"
    )
    lines, inside_quotes = [], False
    try:
        for line in text:
            lines.append(line)
            if '"' in line:
                inside_quotes = quoting(inside_quotes, line)
            if not inside_quotes:
                record = "".join(lines).removesuffix(
                    "\r\n" if line.endswith("\r\n") else "\n"
                )
                lines.clear()
                if record:
                    yield record, False
    finally:
        text.detach()
    if lines:
        yield "".join(lines), True


def _read_header(stream: IO[bytes]) -> Iterator[Chunk]:
    with closing(_iter_records(stream, anywhere)) as records:
        yield {"header": next((record for record, _ in records), None)}


def unpack_headers(fetches: DataFrame, wanted: str) -> DataFrame:
    """Extract only the ``header`` of each file whose path matches ``wanted``."""
    return _unpack(fetches, _read_header, "header string", wanted)


def _iter_record_blocks(stream: IO[bytes], quoting: Quoting) -> Iterator[Chunk]:
    header = None
    first_record_no = 0
    block = []
    size = 0
    unclosed = False
    for record, unclosed in _iter_records(stream, quoting):
        header = header or record
        if size >= _CHUNK_BYTES:
            yield {
                "header": header,
                "first_record_no": first_record_no,
                "records": block,
            }
            first_record_no = first_record_no + len(block)
            block = []
            size = 0
        block.append(record)
        size += len(record)
    yield {
        "header": header,
        "first_record_no": first_record_no,
        "records": block,
        "unclosed": unclosed,
    }


def unpack_records(
    fetches: DataFrame, wanted: str = "(?s).*", quoting: Quoting = anywhere
) -> DataFrame:
    """Extract the files whose path matches ``wanted`` as blocks of UTF-8 ``records``.

    Records are split on newlines outside double quotes, and empty lines are skipped. Every block
    includes its file's ``header``. Only the last block sets ``unclosed``, which is true if the file
    ends inside quotes. A file without records produces one empty block.
    """
    block_schema = (
        "header string, first_record_no bigint, records array<string>, unclosed boolean"
    )
    return _unpack(
        fetches, partial(_iter_record_blocks, quoting=quoting), block_schema, wanted
    )


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``record``, with a ``record_no`` that is 0 for the header."""
    records = blocks.select("*", posexplode("records").alias("_offset", "record"))
    numbered_df = records.withColumn(
        "record_no", col("first_record_no") + col("_offset")
    )
    return numbered_df.drop("records", "first_record_no", "_offset")
