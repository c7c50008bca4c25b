"""Read WARC records (ISO 28500) and the HTTP messages inside them."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import evaluate_once
from tillsight.llm.batches import BATCH_BYTES

# Query parameters that track the traffic source and do not affect the page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_BLANK_LINE = b"\r\n\r\n"
_URL_PATTERN = r"(?s)^\s*<?([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#>\s]*)([^?#>\s]*)\??([^#>\s]*)"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one ``path, record`` row per record.

    Each file is read by a single task; the standard recommends files of about 1 GB. A truncated or
    corrupt file ends with a null record.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        _split_warc_files, "path string, record binary"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns, using null for missing or malformed fields.

    ``headers`` holds the HTTP headers in order, as structs of lowercase ``name`` and ``value``.
    ``payload`` is the HTTP body. Each record must end at its content block, as the records from
    ``read_warc`` do.
    """

    def extract_warc_header(name: str) -> Column:
        value = F.regexp_extract("warc_head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    status = F.regexp_extract("http_head", r"^HTTP/[0-9.]+ +([0-9]{3})", 1).try_cast(
        "int"
    )
    header_lines = F.regexp_extract_all(
        "http_head", F.lit(r"\r\n([^\s:]+:[^\r\n]*)"), 1
    )
    headers = F.transform(
        header_lines,
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
        ),
    )
    record = F.col("record").cast("binary")
    return (
        records.select(*_split_header_and_body(record, "warc_head", "block"))
        .select(
            "warc_head", *_split_header_and_body(F.col("block"), "http_head", "payload")
        )
        .select(evaluate_once(F.struct("*")).alias("parts"))
        .select("parts.*")
        .select(
            extract_warc_header("WARC-Record-ID").alias("record_id"),
            F.lower(extract_warc_header("WARC-Type")).alias("type"),
            extract_warc_header("WARC-Target-URI").alias("url"),
            extract_warc_header("WARC-Date").try_cast("timestamp").alias("captured_at"),
            extract_warc_header("WARC-Profile").alias("profile"),
            extract_warc_header("WARC-Payload-Digest").alias("payload_digest"),
            extract_warc_header("WARC-Truncated").isNotNull().alias("truncated"),
            status.alias("http_status"),
            F.when(status.isNotNull(), headers).alias("headers"),
            F.when(status.isNotNull(), F.col("payload")).alias("payload"),
        )
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL, returning null if it is not absolute.

    Lowercases the scheme and host and sorts the query parameters. Removes user info, default
    ports, fragments and tracking parameters. An empty path becomes ``/``.
    """
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    base_url = F.concat(origin, F.ifnull(F.nullif(path, F.lit("")), F.lit("/")))
    return F.when(host != "", F.concat_ws("?", base_url, sorted_query))


def header_value(headers: Column, name: str) -> Column:
    """Return the first value of the HTTP header ``name``, which must be lowercase."""
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _split_header_and_body(
    message: Column, header_alias: str, body_alias: str
) -> tuple[Column, Column]:
    """Split a message at its first blank line into unfolded header text and a binary body.

    The casts copy bytes without decoding them, so the payload is preserved in any encoding.
    """
    header = F.substring_index(message.cast("string"), _BLANK_LINE.decode(), 1)
    unfolded = F.regexp_replace(F.make_valid_utf8(header), r"\r\n[ \t]+", " ")
    body = F.substr(message, F.octet_length(header) + len(_BLANK_LINE) + 1)
    return unfolded.alias(header_alias), body.alias(body_alias)


def _split_warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"path": pa.string(), "record": pa.binary()})
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            buffered_rows, buffered_bytes = [], 0
            for record in _iter_records(content.as_buffer()):
                buffered_rows.append({"path": path, "record": record})
                if (
                    buffered_bytes := buffered_bytes + len(record or b"")
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                    buffered_rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _iter_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while first_line := stream.readline():
            if not first_line.strip():
                continue
            header_lines = [first_line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length_match = _CONTENT_LENGTH.search(b"".join(header_lines))
            if not first_line.startswith(b"WARC/") or not length_match:
                raise EOFError
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise EOFError
            yield b"".join(header_lines) + block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
