"""Read WARC files into one row per record and parse their HTTP messages."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    decode,
    encode,
    inline,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_timestamp,
    when,
)

from hingeworks.storage.filesystem import to_arrow_uri

_BATCH_BYTES = 16 * 2**20
_BUFFER_BYTES = 4 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})", re.IGNORECASE | re.MULTILINE
)
# Maps every byte to one character, so character offsets equal byte offsets.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_HEADER_BLOCK_PATTERN = r"\A(?:[^\r\n][^\n]*+\n?)*+(?:\r?\n)?"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file`` path and raw ``record`` bytes.

    Spark lists and distributes the files, and tasks stream them through ``pyarrow.fs``, so memory
    use scales with the largest record rather than the file. A truncated file ends with a partial
    record, which ``parse_records`` marks as incomplete.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, uri in zip(
                batch["path"].to_pylist(), batch["file_path"].to_pylist()
            ):
                for records in _batch_records(_read_file_records(uri)):
                    yield pa.record_batch(
                        {"file": [file_path] * len(records), "record": records}
                    )

    files = (
        spark.read.format("binaryFile").load(path).select("path", "_metadata.file_path")
    )
    return files.mapInArrow(read_partition, "file string, record binary")


def parse_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse raw records, returning only the parsed fields. Missing or malformed fields are null.

    The WARC header provides ``record_id``, ``kind``, ``profile``, ``url`` and ``captured_at``. The
    HTTP message provides ``status``, ``headers`` (``name`` and ``value``, in order) and
    ``payload``. ``complete`` is true if the content block has its declared length and is neither
    truncated nor segmented.
    """
    raw = df.select(col(record_col).cast("binary").alias("record"))
    with_warc_header = raw.withColumn("warc_head", _extract_header_block(col("record")))

    def extract_field(name: str) -> Column:
        value = regexp_extract("warc_head", rf"\n(?i){name}:[ \t]*([^\r\n]*[^\s])", 1)
        return nullif(
            make_valid_utf8(encode(value, _BYTE_PRESERVING_CHARSET).cast("string")),
            lit(""),
        )

    content_length = extract_field("Content-Length").try_cast("int")
    block = substring("record", length("warc_head") + 1, content_length)
    messages = with_warc_header.withColumn("block", block).withColumn(
        "http_head", _extract_header_block(col("block"))
    )
    is_http = col("http_head").startswith("HTTP/")
    header_lines = regexp_extract_all(
        regexp_replace("http_head", r"\r?\n[ \t]+", " "), lit(r"\n([^\s:]+:[^\r\n]*)")
    )
    is_intact = isnull(extract_field("WARC-Truncated")) & isnull(
        extract_field("WARC-Segment-Number")
    )
    parsed_fields = struct(
        extract_field("WARC-Record-ID").alias("record_id"),
        lower(extract_field("WARC-Type")).alias("kind"),
        extract_field("WARC-Profile").alias("profile"),
        btrim(extract_field("WARC-Target-URI"), lit("<>")).alias("url"),
        try_to_timestamp(extract_field("WARC-Date")).alias("captured_at"),
        coalesce(is_intact & (length("block") == content_length), lit(False)).alias(
            "complete"
        ),
        regexp_extract("http_head", r"\AHTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        when(is_http, transform(header_lines, _parse_header)).alias("headers"),
        substr("block", when(is_http, length("http_head")).otherwise(0) + 1).alias(
            "payload"
        ),
    )
    # A generator blocks predicate pushdown. With a projection, each filter would reparse the record.
    return messages.select(inline(array(parsed_fields)))


def _extract_header_block(message: Column) -> Column:
    """Return the lines through the first blank line. Bytes past the first CRLF CRLF aren't decoded."""
    before_separator = substring_index(message.cast("string"), "\r\n\r\n", 1)
    prefix = substring(message, 1, octet_length(before_separator) + 4)
    return regexp_extract(
        decode(prefix, _BYTE_PRESERVING_CHARSET), _HEADER_BLOCK_PATTERN, 0
    )


def _parse_header(line: Column) -> Column:
    name = substring_index(line, ":", 1)
    value = btrim(substr(line, length(name) + 2), lit(" \t"))
    return struct(name.alias("name"), value.alias("value"))


def _read_file_records(uri: str) -> Iterator[bytes]:
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(uri))
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as file:
        is_gzipped = file.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        yield from _split_records(gzip.GzipFile(fileobj=file) if is_gzipped else file)


def _split_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    record = bytearray()
    try:
        for line in stream:
            if line.strip():
                record += line
            elif record:
                record += line
                length_match = _CONTENT_LENGTH.search(bytes(record))
                remaining = int(length_match[1]) if length_match else 0
                while remaining and (
                    chunk := stream.read1(min(remaining, _BATCH_BYTES))
                ):
                    record += chunk
                    remaining -= len(chunk)
                yield bytes(record)
                record.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(record)
    else:
        if record:
            yield bytes(record)


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
