"""Read and write WARC web archives (ISO 28500) as DataFrames of records.

A record consists of ``headers`` (name-value pairs in their original order) and a binary ``block``.
File I/O uses Spark's built-in data sources, so any storage that Spark supports will work.
"""

import gzip
import io
import string
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from uuid import NAMESPACE_URL

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tablesync.functions.rows import let
from tablesync.llm.batches import BATCH_BYTES, batch_udf, configure_workers
from tablesync.llm.web_content import Headers, read_headers
from tablesync.sources.files import Folder

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"

_RECORD_SCHEMA = f"file string, headers {HEADERS_SCHEMA}, block binary, problem string"
_RECORD_END = "\r\n\r\n"
# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def header(headers: Column, name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is missing."""
    return get(
        F.filter(headers, lambda entry: lower(entry["name"]) == name.lower()), 0
    ).value


def build_headers(values: Mapping[str, Column]) -> Column:
    """Build a headers array in the given order, omitting headers with a null value."""
    entries = (
        struct(lit(name), value.cast("string")) for name, value in values.items()
    )
    entries = (entry.cast("struct<name: string, value: string>") for entry in entries)
    return F.filter(array(*entries), lambda entry: entry.value.isNotNull())


def sha1_digest(content: Column) -> Column:
    """Compute a digest in the usual WARC format: ``sha1:`` followed by 32 Base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return concat(*(lpad(group, 8, "0") for group in groups))

    digits = translate(let(sha1(content), hex_to_base32), _SPARK_DIGITS, _BASE32_DIGITS)
    return concat(lit("sha1:"), digits)


def record_id(name: Column) -> Column:
    """Build a deterministic UUIDv5 URN from ``name``, so that task retries produce the same ids."""

    def format_urn(hex_digest: Column) -> Column:
        variant = translate(
            substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        spans = (1, 8), (9, 4), (14, 3), (18, 3), (21, 12)
        parts = [substring(hex_digest, start, length) for start, length in spans]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(sha1(concat(lit(NAMESPACE_URL.bytes), name.cast("binary"))), format_urn)


def build_record(
    warc_type: str, warc_id: Column, headers: Mapping[str, Column], block: Column
) -> Column:
    """Build a struct of ``headers`` and ``block``, adding the block's digest and length headers."""
    all_headers = {
        "WARC-Type": lit(warc_type),
        "WARC-Record-ID": warc_id,
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": octet_length(block),
    }
    return struct(build_headers(all_headers).alias("headers"), block.alias("block"))


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write records to a new directory, one ``*.warc.gz`` or ``*.warc`` file per partition.

    ``Content-Length`` is always computed from the block; a null block is written as empty. Headers
    with a null name or value are omitted, and line breaks inside a header become spaces. Records are
    compressed individually, as the standard recommends, so that indexing tools can seek to any record.
    """
    block = coalesce("block", lit(b""))
    headers = F.filter(
        "headers", lambda entry: lower(entry["name"]) != "content-length"
    )
    lines = transform(
        headers, lambda entry: concat(entry["name"], lit(": "), entry.value)
    )
    header_text = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        transform(lines, lambda line: regexp_replace(line, "[\r\n]+", " ")),
        concat(lit("Content-Length: "), octet_length(block), lit("\r\n\r\n")),
    )
    spark = records.sparkSession
    serialised = concat(header_text.cast("binary"), block)
    if compress:
        serialised = batch_udf(spark, _gzip_members, "binary")(serialised)
    separator, suffix = ("\0", ".warc.gz") if compress else (_RECORD_END, ".warc")
    # The text sink writes a string's bytes unchanged, even if they are not valid UTF-8.
    writer = records.select(serialised.cast("string")).write
    writer.text(path, compression="none", lineSep=separator)
    folder = Folder(spark, path)
    folder.move_all(
        {name: name.removesuffix(".txt") + suffix for name in folder.data_files()}
    )


def _gzip_members(records: pa.Array) -> list[bytes]:
    """Terminate and gzip each record, omitting the final zero byte that the sink adds as a separator.

    A gzip member ends with the most significant byte of its uncompressed size. When that byte is
    non-zero (16 MiB and above), an empty member is appended so that the output still ends in zero.
    """
    compress = partial(gzip.compress, compresslevel=1, mtime=0)
    terminator = _RECORD_END.encode()
    members = (compress(record + terminator) for record in records.to_pylist())
    return [
        (member + compress(b"") if member[-1] else member)[:-1] for member in members
    ]


def read_warc(spark: SparkSession, path: str, compressed: bool = True) -> DataFrame:
    """Read every record under ``path`` as ``file``, ``headers``, ``block`` and ``problem``.

    Compressed archives must be named ``*.gz``, may have one gzip member or one per record, and are
    streamed. Uncompressed archives are loaded whole, subject to Spark's limit of 2 GiB per file.

    ``problem`` is null for a valid record. Corrupt data is reported, never skipped: ``truncated``,
    ``no length``, or ``no record`` for bytes outside a record. Parsing resumes at the next record.
    """
    if compressed:
        # Spark reads each gzip file in order in a single task. Restore the separators before parsing.
        files = spark.read.text(path, lineSep=_RECORD_END)
        content = concat(col("value").cast("binary"), lit(_RECORD_END.encode()))
    else:
        files = spark.read.format("binaryFile").load(path)
        content = col("content")
    configure_workers(spark)
    schema = to_arrow_schema(DataType.fromDDL(_RECORD_SCHEMA))

    def parse_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rows, size = [], 0
        for file, file_chunks in groupby(chunks, key=lambda row: row[0]):
            for headers, block, problem in _parse_records(
                _ChunkReader(chunk for _, chunk in file_chunks)
            ):
                rows.append(
                    {
                        "file": file,
                        "headers": headers,
                        "block": block,
                        "problem": problem,
                    }
                )
                size += len(block) + 100 * (len(headers) + 1)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    chunks = files.select("_metadata.file_path", content.alias("chunk"))
    return chunks.mapInArrow(parse_warc, _RECORD_SCHEMA)


class _ChunkReader(io.RawIOBase):
    """A readable stream over consecutive byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _parse_records(raw: io.RawIOBase) -> Iterator[tuple[Headers, bytes, str | None]]:
    stream = io.BufferedReader(raw)
    is_resyncing = False
    while line := stream.readline(BATCH_BYTES):
        if not line.startswith(b"WARC/"):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield [], line, "no record"
            continue
        headers = read_headers(stream)
        length = next(
            (value for name, value in headers if name.lower() == "content-length"), ""
        )
        if is_resyncing := not (
            length.isascii() and length.isdigit() and len(length) < 20
        ):
            yield headers, b"", "no length"
            continue
        # Read in chunks so that a corrupt length cannot allocate more memory than the file's size.
        block = bytearray()
        while chunk := stream.read(min(int(length) - len(block), BATCH_BYTES)):
            block += chunk
        if len(block) < int(length):
            yield headers, bytes(block.removesuffix(_RECORD_END.encode())), "truncated"
        else:
            yield headers, bytes(block), None
