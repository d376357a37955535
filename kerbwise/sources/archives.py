"""Reading landed ZIP archives on executors.

An archive of many small documents is read in blocks, like a text file whose lines end where the next
member starts, so no task holds or reads a whole month. An archive of one CSV file is one compressed
stream and is read by one task. `mapInArrow` unzips both in bounded Arrow batches on the executors.
JSON parsing and CSV parsing stay in the JVM (`sources.documents`, `from_csv`).
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_BATCH_ROWS = 2048

DOCUMENT_SCHEMA = "archive_path string, member_name string, body string"


def archive_relative_path(path: str) -> str:
    """`YYYY/MM.zip` from a full archive path (the last two path components)."""
    parts = path.rstrip("/").split("/")
    return "/".join(parts[-2:])


def _member_text(content: bytes) -> str:
    """A member's text. Bytes that are not UTF-8 cannot be a JSON document: they are kept readable
    behind a note that makes the body invalid, so the document is quarantined and not altered."""
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError as error:
        return f"not UTF-8 at byte {error.start}: " + content.decode("utf-8", errors="backslashreplace")


MEMBER_MARK = b"PK\x03\x04"  # stands before each member of a ZIP archive
_END_MARK = b"PK\x05\x06"  # starts the record that ends an archive
_END_RECORD_BYTES = 22 + 65_535  # with the longest comment
_MEMBER_HEADER, _HEADER_BYTES = "<5H3I2H", 26  # what follows the mark, up to the name
_DESCRIPTOR_BYTES = 24  # the longest record that may follow a member's data


def _read_member(piece: bytes) -> tuple[str, bytes, int] | None:
    """Name, content and end of the member that starts `piece` (the mark left out); None if its data
    goes on after the piece. Raises `BadZipFile` for what is no readable member."""
    if len(piece) < _HEADER_BYTES:
        return None
    _, flags, method, _, _, crc, size, _, name_bytes, extra_bytes = struct.unpack_from(_MEMBER_HEADER, piece)
    start = _HEADER_BYTES + name_bytes + extra_bytes
    name = piece[_HEADER_BYTES:_HEADER_BYTES + name_bytes].decode("utf-8" if flags & 0x800 else "cp437", "replace")
    size_follows = bool(flags & 8) or size == 0xFFFFFFFF  # known only from the data itself
    if not size_follows and len(piece) < start + size:
        return None
    data = memoryview(piece)[start:] if size_follows else memoryview(piece)[start:start + size]
    if method == zipfile.ZIP_DEFLATED:
        inflate = zlib.decompressobj(-zlib.MAX_WBITS)
        try:
            content = inflate.decompress(data)
        except zlib.error as error:
            raise zipfile.BadZipFile(f"member {name}: {error}") from error
        if not inflate.eof:
            return None
        end = start + len(data) - len(inflate.unused_data)
    elif method == zipfile.ZIP_STORED and not size_follows:
        content, end = bytes(data), start + size
    else:
        raise zipfile.BadZipFile(f"member {name}: compression method {method} cannot be read in blocks")
    found = zlib.crc32(content)
    if flags & 8:  # the checksum follows the data, with or without a mark of its own
        if len(piece) < end + 8:
            return None
        crc = found if found in struct.unpack_from("<2I", piece, end) else None
    if found != crc:
        raise zipfile.BadZipFile(f"member {name}: wrong checksum")
    return name, content, end


def _block_members(path: str, start: int, ends_file: bool, pieces: Iterable[bytes]) -> Iterator[tuple[str, bytes]]:
    """Names and contents of the members that start in one block of an archive.

    Compressed data may hold the bytes of a mark by chance, so a member can come in several pieces.
    The first pieces of a later block may belong to a member of the block before.
    """
    sure = start == 0  # whether the next piece is known to start a member
    kept, piece, in_directory = None, b"", False
    for n, piece in enumerate(pieces):
        if in_directory or (start == 0 and n == 0):  # nothing but members counts
            continue
        member = None
        for whole in ([piece] if kept is None else [kept + MEMBER_MARK + piece] if sure else [kept + MEMBER_MARK + piece, piece]):
            try:
                member = _read_member(whole)
            except zipfile.BadZipFile as error:
                if sure:
                    raise zipfile.BadZipFile(f"{path}: {error}") from error
            if member is not None:
                break
        if member is None:
            kept = whole
            continue
        kept, sure = None, True
        name, content, end = member
        in_directory = len(whole) - end > _DESCRIPTOR_BYTES
        if not name.endswith("/"):
            yield name, content
    if ends_file and _END_MARK not in piece[-_END_RECORD_BYTES:]:
        raise zipfile.BadZipFile(f"{path} is no whole ZIP archive")
    if kept is not None and (sure or _END_MARK not in kept):
        raise zipfile.BadZipFile(f"{path}: a member goes on after the block at {start}; another "
                                 "spark.sql.files.maxPartitionBytes cuts the archive elsewhere")


def _unzip_json_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    rows_p, rows_m, rows_b = [], [], []
    for (path, start, ends_file), block in groupby(rows, key=lambda row: row[:3]):
        archive = archive_relative_path(unquote(path))
        for name, content in _block_members(path, start, ends_file, (row[3] for row in block)):
            rows_p.append(archive)
            rows_m.append(name)
            rows_b.append(_member_text(content))
            if len(rows_b) >= MEMBER_BATCH_ROWS:
                yield pa.RecordBatch.from_pydict({"archive_path": rows_p, "member_name": rows_m, "body": rows_b})
                rows_p, rows_m, rows_b = [], [], []
    if rows_b:
        yield pa.RecordBatch.from_pydict({"archive_path": rows_p, "member_name": rows_m, "body": rows_b})


def read_zipped_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per member of each ZIP archive: `(archive_path, member_name, body)`.

    `archive_path` is `YYYY/MM.zip`, the last two components of the file path, which carry the
    file month. Archives are read in blocks of `spark.sql.files.maxPartitionBytes`, and the documents
    are rebalanced by size after unzipping.
    """
    pieces = (spark.read.option("lineSep", MEMBER_MARK.decode()).option("pathGlobFilter", "*.zip")
              .option("recursiveFileLookup", True).text(paths))
    block_end = F.col("_metadata.file_block_start") + F.col("_metadata.file_block_length")
    return pieces.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        (block_end >= F.col("_metadata.file_size")).alias("ends_file"), F.col("value").cast("binary").alias("piece"),
    ).mapInArrow(_unzip_json_members, DOCUMENT_SCHEMA).hint("rebalance")


RECORD_BYTES = 1 << 20
_CLOSED_CELLS = re.compile(r'(^|,)"(?:[^"]|"")*"')
_TO_CLOSING_QUOTE = re.compile(r'(?:[^"]|"")*"(?!")')


def _cell_stays_open(line: str, is_open: bool) -> bool:
    """Whether a quoted cell is still open at the end of a line, given whether one was before it."""
    if is_open:
        closing = _TO_CLOSING_QUOTE.match(line)
        if closing is None:
            return True
        line = line[closing.end():]
    return '"' in line and re.search(r'(?:^|,)"', _CLOSED_CELLS.sub(r"\1", line)) is not None


def csv_records(lines: Iterable[str]) -> Iterator[str]:
    """Records of a CSV text: lines, joined where a quoted cell holds the line break. A cell that does
    not close within `RECORD_BYTES` was no quoted cell: its lines are records of their own."""
    kept: list[str] = []
    size, is_open = 0, False
    for line in lines:
        is_open = _cell_stays_open(line, is_open)
        kept.append(line)
        size += len(line)
        if is_open and size <= RECORD_BYTES:
            continue
        if is_open:
            yield from (part.rstrip("\r\n") for part in kept)
        else:
            yield "".join(kept).rstrip("\r\n")
        kept, size, is_open = [], 0, False
    yield from (part.rstrip("\r\n") for part in kept)


def _extract_first_csv(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as zf:  # without a copy
                names = [n for n in zf.namelist() if n.lower().endswith(".csv")]
                if not names:
                    raise FileNotFoundError(f"no CSV file in archive {path}")
                with zf.open(names[0]) as fh:
                    records = csv_records(io.TextIOWrapper(fh, encoding="utf-8-sig", newline="\n"))
                    next(records, None)  # the header row
                    out = []
                    for record in records:
                        out.append(record)
                        if len(out) >= 65536:
                            yield pa.RecordBatch.from_pydict({"path": [path] * len(out), "line": out})
                            out = []
                    if out:
                        yield pa.RecordBatch.from_pydict({"path": [path] * len(out), "line": out})


def read_zipped_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records (header skipped) of the first `.csv` member of each ZIP archive, as their text. A
    line break inside a quoted cell does not end a record.

    An archive without a CSV member fails the load.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True).load(paths)
    return files.select("path", "content").mapInArrow(_extract_first_csv, "path string, line string")


def parse_csv_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """CSV lines parsed JVM-side by position into `schema`, plus `_error` for rows that do not fit.

    Every field is parsed as text and cast with `try_cast`; a row whose field count differs from
    the schema, or whose non-empty field fails its cast, gets an error message and NULL fields.
    """
    source = [F.col("path")] if "path" in lines.columns else []
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields) + ", _malformed string"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", "escape": '"'}
    parsed = lines.select(*source, "line", F.from_csv(F.col("line"), text_schema, options).alias("_t"))
    casts = [F.col(f"_t.{f.name}").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    bad_cast = F.array(*[
        F.when(F.col(f"_t.{f.name}").isNotNull() & F.col(f"_t.{f.name}").try_cast(f.dataType).isNull(), F.lit(f.name))
        for f in schema.fields
    ])
    failed = F.filter(bad_cast, lambda x: x.isNotNull())
    err = F.when(F.col("_t").isNull(), F.lit("unparseable line")).when(
        F.col("_t._malformed").isNotNull(), F.lit(f"not {len(schema.fields)} fields")
    ).when(
        F.size(failed) > 0, F.concat(F.lit("bad value in "), F.array_join(failed, ", "))
    )
    return parsed.select(*casts, *source, "line", err.alias("_error"))


def read_zipped_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Rows of the first CSV of each archive, header skipped, columns named by position.

    Output: the schema's columns, the archive's `path`, the raw `line` and `_error` (NULL for good rows), ready for a
    load report. Parsing runs after a repartition, so one large archive still parses in parallel.
    """
    lines = read_zipped_csv_lines(spark, paths).hint("rebalance")
    return parse_csv_lines(lines, schema)
