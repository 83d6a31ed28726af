"""Converter from legacy ARC archives to WARC, with a reader for the result.

An ARC file starts with a version block that names the fields of its header lines:
version 1 has five of them, version 2 has ten. Each record is one such line,
whose last field declares the length of the block that follows. WARC asks for more
than these lines hold, so the converter derives it: a record id from the
archive's name and the record's offset, an ISO timestamp from the 14-digit one, a
record type from the scheme and content type, and digests from the block itself.

Payloads of some length that were archived before become ``revisit`` records, which
name the first record of that payload and leave the payload out.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are always stored in full.
REVISIT_BYTES = 100
#: Records in one WARC file at most, which bounds what a reader holds.
FILE_RECORDS = 20_000
LINE = b"\r\n"
#: Two line ends close a WARC record.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = """
    record_id string, kind string, target_uri string, date string, ip string, content_type string,
    item long, http_header binary, payload binary, payload_bytes long, payload_digest string
"""


def open_archive(content: bytes) -> io.BufferedIOBase:
    """A stream over an archive's bytes, unpacked if they are gzip members."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def read_arc(content: bytes):
    """Yield (offset, fields, block) for each record of an ARC file of either version.

    Blank lines between records are skipped. A header line with too few fields or
    a length that isn't a number, and a block cut short, raise ``ValueError``.
    """
    stream, offset, names = open_archive(content), 0, None
    while line := stream.readline():
        if not line.strip():
            offset += len(line)
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        wanted = names or ["url", "ip-address", "archive-date", "content-type", "archive-length"]
        if len(values) < len(wanted) and names is not None or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line at offset {offset}: {line[:80]!r}")
        # a URL may hold blanks; the other fields never do
        extra = len(values) - len(wanted)
        if extra > 0 and names is not None:
            values = [" ".join(values[: extra + 1]), *values[extra + 1 :]]
        block = stream.read(int(values[-1]))
        if len(block) < int(values[-1]):
            raise ValueError(f"the record at offset {offset} declares {values[-1]} bytes and has {len(block)}")
        if names is None:
            # the version block: its second line names the fields that header lines have from here on
            names = block.decode("utf-8", "replace").split("\n")[1].strip().lower().split(" ")
        yield offset, dict(zip(wanted, values)), block
        offset += len(line) + len(block)


def warc_date(stamp: str) -> str:
    """ISO time of a 14-digit stamp; missing digits are those of the earliest time."""
    s = stamp + "00000101000000"[len(stamp) :]
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with its blank line) and payload of a response block; no header if it isn't one."""
    end = block.find(b"\r\n\r\n")
    return (block[: end + 4], block[end + 4 :]) if block.startswith(b"HTTP/") and end >= 0 else (b"", block)


def http_field(header: bytes, name: str) -> str | None:
    for line in header.split(LINE)[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def item_number(header: bytes, name: str) -> int | None:
    """The crawl's number of a page; null if the field is missing or holds no 64-bit integer."""
    value = http_field(header, name) or ""
    number = int(value) if re.fullmatch("-?[0-9]{1,19}", value) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def convert_records(archives: DataFrame, item_field: str) -> DataFrame:
    """The records of ARC archives with everything that WARC asks for.

    ``archives`` has ``path`` and ``content``, as Spark's binary file source gives
    them. ``item_field`` names the HTTP field that holds the crawl's own number of
    a page (``item``, null where it is missing).
    """

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for offset, fields, block in read_arc(content.as_py() or b""):
                    url, kind = fields["url"], fields["content-type"]
                    header, payload = split_http(block)
                    what = "warcinfo" if url.startswith("filedesc:") else "response" if header else "resource"
                    rows.append((
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}", what, url,
                        warc_date(fields["archive-date"]), fields["ip-address"], kind,
                        item_number(header, item_field), header, payload, len(payload),
                        hashlib.sha256(payload).hexdigest(),
                    ))
                    size += len(block)
                    if size > 8 << 20:
                        yield record_batch(rows)
                        rows, size = [], 0
                yield record_batch(rows)

    return archives.select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def record_batch(rows: list[tuple]) -> pa.RecordBatch:
    s, b, n = pa.string(), pa.binary(), pa.int64()
    kinds = [s, s, s, s, s, s, n, b, b, n, s]
    names = [part.split()[0] for part in RECORD_SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 11, kinds)], names)


def mark_revisits(records: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the record id of the first response (smallest item) with the same payload, if that is another.

    Digests are counted before the join, so only those that really repeat take part in it.
    """
    long = (F.col("kind") == "response") & (F.col("payload_bytes") >= least)
    first = (
        records.where(long)
        .groupBy("payload_digest")
        .agg(F.min(F.struct(F.coalesce("item", F.lit(2**62)).alias("item"), "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("payload_digest").alias("digest"), F.col("first.record_id").alias("first_id"))
    )
    joined = records.join(first, long & (F.col("payload_digest") == F.col("digest")), "left")
    again = F.col("first_id") != F.col("record_id")
    return joined.withColumn("refers_to", F.when(again, F.col("first_id"))).drop("digest", "first_id")


def warc_text(records: DataFrame) -> DataFrame:
    """Each record as it stands in a WARC file, without the closing line ends."""
    revisit = F.col("refers_to").isNotNull()
    kind = F.when(revisit, F.lit("revisit")).otherwise(F.col("kind"))
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    media = F.when(F.octet_length("http_header") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))), field("WARC-Profile", F.lit(REVISIT_PROFILE))
        )).otherwise(F.lit("")),
        field("Content-Type", media),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return records.select(F.concat(F.encode(header, "UTF-8"), block).cast("string").alias("value"))


def write_warc(records: DataFrame, path: str, file_records: int = FILE_RECORDS) -> None:
    """Write records as gzipped WARC files. Spark's text writer ends each value with the record's closing line ends."""
    (
        warc_text(records)
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", file_records)
        .text(path)
    )


def read_warc_records(content: bytes):
    """Yield (header fields by lower-case name, block) for each record of a WARC file."""
    stream = open_archive(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str, item_field: str) -> DataFrame:
    """Responses and revisits of a folder of WARC files, with payload size and digest.

    A response's size and digest are taken from its stored payload; a revisit's are
    those that its header declares.
    """

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_warc_records(content.as_py()):
                    if (kind := fields["warc-type"]) not in ("response", "revisit"):
                        continue
                    header, payload = split_http(block)
                    if kind == "revisit":
                        size, digest = int(http_field(header, "Content-Length") or 0), fields["warc-payload-digest"].partition(":")[2]
                    else:
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((
                        fields["warc-record-id"].strip("<>"), item_number(header, item_field), size, digest, kind,
                        fields.get("warc-refers-to", "").strip("<>") or None,
                    ))
                columns, kinds = list(zip(*rows)) or [()] * 6, [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["record_id", "item", "payload_bytes", "payload_digest", "record_type", "refers_to_id"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        run, "record_id string, item long, payload_bytes long, payload_digest string, record_type string, refers_to_id string"
    )


def convert_archives(archives: DataFrame, path: str, item_field: str, least: int = REVISIT_BYTES) -> DataFrame:
    """Convert ARC archives to WARC files under ``path`` and return what reading those files back gives.

    One row per response or revisit: ``item``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` (the item that a revisit repeats).
    """
    write_warc(mark_revisits(convert_records(archives, item_field), least), path)
    back = read_warc(archives.sparkSession, path, item_field)
    repeated = back.where("record_type = 'revisit'").select("refers_to_id").distinct()
    responses = back.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("item").alias("refers_to"))
    firsts = responses.join(repeated, "refers_to_id")
    return back.join(firsts, "refers_to_id", "left").select(
        "item", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
