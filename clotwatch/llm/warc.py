"""Web archives (WARC 1.1): written by Spark's text sink, read back by a reader that survives damage.

A record ends in two line breaks, which is what the text sink puts after each
row, so archives are written in parallel to any file system Spark knows. The
reader checks every record's length, end and payload digest. Where a check
fails it looks for the next gzip member or version line that starts a valid
record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clotwatch.llm.tables import id_rank, join_spread, written

_BREAK = "\r\n"
_END = b"\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
#: Payloads below this size are always stored whole: a pointer would save nothing.
MIN_REVISIT_BYTES = 100
RECORDS = (
    "archive string, at long, size long, problem string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    date: str = "1970-01-01T00:00:00Z", records_per_archive: int = 5000,
) -> None:
    """Write one record per page to archives under ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is stored as a response; the others are revisits that point to
    it. Pages that share that smallest id are all responses. Null payloads
    count as empty; a null id leaves the record's id empty and ranks last.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), id_rank(id_column).alias("rank"),
        F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"),
    )
    large = rows.filter(F.col("bytes") >= MIN_REVISIT_BYTES).select("digest", "rank", "id")
    firsts = large.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = written(join_spread(large, firsts, ["digest"], "rank").filter("rank > first").select("rank", "digest", "first").distinct(), "revisits")
    rows = rows.join(later, ["rank", "digest"], "left")
    revisit = F.col("first").isNotNull()
    block = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "payload"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.lit(date)),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("bytes").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws(_BREAK, *fields), F.lit(_BREAK * 2), block)
    rows.select(record.alias("value")).write.option("lineSep", _BREAK * 2).option(
        "maxRecordsPerFile", records_per_archive
    ).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record and every damaged stretch of the archives under ``path``, plain or gzipped by record.

    A row with a null ``problem`` is a record that passed its checks. Any other
    row is a gap: ``at`` and ``size`` say which bytes of the archive (its
    ``archive`` path) could not be read and ``problem`` which check failed
    first. Without ``payloads`` the payload column stays null. One archive is
    held in memory by one task at a time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")
    return files.mapInArrow(lambda it: _read(it, payloads), RECORDS)


def archived_pages(records: DataFrame, id_type: str = "long") -> DataFrame:
    """Per sound page record: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.*)>$", 1)
    return records.filter("problem is null").select(
        F.when(page("record_id") != "", page("record_id")).cast(id_type).alias("page_id"), "payload_bytes",
        "payload_digest", "record_type",
        F.when(page("refers_to") != "", page("refers_to")).cast(id_type).alias("refers_to"),
    )


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            rows, held = [], 0
            for row in salvage(content.as_buffer().to_pybytes()):
                rows.append((path.as_py(), *row[:-1], row[-1] if payloads else None))
                held += len(row[-1] or b"") if payloads else 0
                if len(rows) >= 5000 or held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def salvage(data: bytes) -> Iterator[tuple]:
    """The records of one archive and the gaps between them, in order, as tuples of the columns after ``archive``."""
    at, bad, problem = 0, None, ""
    while at < len(data):
        try:
            found, end = _member(data, at) if data[at : at + 3] == b"\x1f\x8b\x08" else _record(data, at)
        except ValueError as e:
            if bad is None:
                bad, problem = at, str(e)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad is not None:
            yield bad, at - bad, problem, *[None] * 7
            bad = None
        yield at, end - at, None, *found
        at = end
    if bad is not None:
        yield bad, len(data) - bad, problem, *[None] * 7


def _member(data: bytes, at: int) -> tuple[tuple, int]:
    """The one record of a gzip member."""
    unzip = zlib.decompressobj(31)
    parts, end = [], at
    try:
        while not unzip.eof and end < len(data):
            parts.append(unzip.decompress(data[end : end + (1 << 16)]))
            end += 1 << 16
    except zlib.error as e:
        raise ValueError("gzip member is damaged") from e
    if not unzip.eof:
        raise ValueError("gzip member is cut short")
    end = min(end, len(data)) - len(unzip.unused_data)
    found, used = _record(plain := b"".join(parts), 0)
    if used != len(plain):
        raise ValueError("gzip member holds more than a record")
    return found, end


def _record(data: bytes, at: int) -> tuple[tuple, int]:
    """The columns from record_type on, and where the record ends."""
    if data[at : at + 5] != b"WARC/":
        raise ValueError("no version line")
    head = data.find(_END, at)
    if head < 0:
        raise ValueError("header has no end")
    fields = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("header line without a colon")
        fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    if not fields.get(b"content-length", "").isdigit():
        raise ValueError("no content length")
    start = head + len(_END)
    end = start + int(fields[b"content-length"])
    if data[end : end + len(_END)] != _END:
        raise ValueError("record does not end where its length says")
    kind, block = fields.get(b"warc-type"), data[start:end]
    payload = block.partition(_END)[2] if fields.get(b"content-type", "").startswith("application/http") else block
    digest, size = fields.get(b"warc-payload-digest", ""), len(payload)
    if kind == "revisit":
        size, payload = int(fields.get(b"x-payload-length", "0")), None
    elif digest.startswith("sha256:") and hashlib.sha256(payload).hexdigest() != digest[7:]:
        raise ValueError("payload digest differs")
    return (
        kind, fields.get(b"warc-record-id"), fields.get(b"warc-target-uri"), fields.get(b"warc-refers-to"),
        digest.removeprefix("sha256:"), size, payload,
    ), end + len(_END)
