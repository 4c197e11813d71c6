"""Write pages as compressed WARC archives and read archives in splits."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgewatch.session import scratch_dir

#: The first bytes of a gzip member that holds deflated data.
MAGIC = b"\x1f\x8b\x08"
#: Bytes of a split, those fetched from storage at once, and those looked at in one step.
SPLIT_BYTES, FETCH_BYTES, STEP_BYTES = 64 << 20, 4 << 20, 16 << 10
#: Record ids carry the page id, so that a revisit names the page it repeats.
PAGE_URN = "urn:page:"

READ_SCHEMA = """record_type string, page_id long, url string, refers_to long, payload_bytes long,
                 payload_digest string, payload binary, archive string, offset long"""


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(page_id, url, payload: bytes, original, date: str) -> bytes:
    """One record as a gzip member of its own; a revisit holds the response's headers without its payload."""
    revisit = original is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": None if page_id is None else f"<{PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + _digest(payload),
        "WARC-Refers-To": f"<{PAGE_URN}{original}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    data = _gzip(head.encode() + block + b"\r\n\r\n")
    # The file writer ends each row with a zero byte. A member ends with its length, whose
    # last byte is zero below 16 MB; an empty member after a longer record supplies it.
    return (data if data[-1] == 0 else data + _gzip(b""))[:-1]


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files, a gzip member per record.

    The payload is the html in UTF-8, empty if null. Of pages with equal payloads of at
    least ``min_revisit_bytes``, that with the largest page_id is stored as response and
    the others as revisits of it. Rows that repeat the largest page_id are responses too,
    and so are copies of which none has an id. Other columns are left out. Spark's own
    file writer commits the archives, so a task that is run again leaves no second copy.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    # Only payloads that occur twice go into the join; a payload of any frequency is one row of it.
    repeated = keyed.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1 and original is not null").drop("n")
    rows = keyed.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
        .alias("original"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array(
                    [_member(r["page_id"], r["url"], r["payload"], r["original"], date) for r in part], pa.binary())],
                    ["member"])

    rows.mapInArrow(members, "member binary").select(F.col("member").cast("string").alias("value")) \
        .write.option("lineSep", "\0").text(path)


def _members(file, size: int, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each WARC record whose gzip member starts in [start, end)."""
    at = start
    while at < end:
        file.seek(at)
        window = file.read(min(STEP_BYTES, size - at))
        found = window.find(MAGIC)
        if found < 0:
            at += max(1, len(window) - len(MAGIC) + 1)
            continue
        at += found
        if at >= end:
            return
        record, length = _inflate(file, size, at)
        if record is None:
            at += 1  # these bytes only look like a member
            continue
        if record:
            yield at, record
        at += length


def _inflate(file, size: int, at: int) -> tuple[bytes | None, int]:
    """A member's content and length; None unless it starts like a WARC record or is empty."""
    unpacker, parts, position = zlib.decompressobj(31), [], at
    file.seek(at)
    while not unpacker.eof:
        data = file.read(min(STEP_BYTES, size - position))
        if not data:
            return None, 0
        position += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None, 0
        if parts[0] and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
            return None, 0
    return b"".join(parts), position - len(unpacker.unused_data) - at


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(rf"<{PAGE_URN}(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _parse(record: bytes, with_payload: bool) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length") or 0)]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    return {"record_type": fields.get("warc-type"), "page_id": _page(fields.get("warc-record-id")),
            "url": fields.get("warc-target-uri"), "refers_to": _page(fields.get("warc-refers-to")),
            "payload_bytes": int(length[1]) if revisit and length else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else _digest(payload),
            "payload": payload if with_payload and not revisit else None}


def read_warc(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``, as :data:`READ_SCHEMA`.

    Every archive is cut into splits of ``split_bytes``. A task looks for gzip members in
    its split, takes those that start with a WARC header, and reads the last of them to
    its end, also beyond the split. So each record is read once, wherever the cuts fall.
    Digest and length of a response are those of the payload read; a revisit's are those
    that it states. Tasks open archives through Arrow's file systems (local mounts, HDFS,
    S3, GCS).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    splits = files.filter("length > 0").select("path", "length", F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    splits = splits.repartition(max(1, splits.count()))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary()), ("archive", pa.string()), ("offset", pa.int64())])
        for split in (row for batch in batches for row in batch.to_pylist()):
            store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", split["path"]))
            rows, held = [], 0
            with BufferedReader(store.open_input_file(name), FETCH_BYTES) as file:
                for offset, record in _members(file, split["length"], split["start"],
                                               min(split["start"] + split_bytes, split["length"])):
                    rows.append(_parse(record, with_payload) | {"archive": split["path"], "offset": offset})
                    held += len(record) if with_payload else 200
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.mapInArrow(records, READ_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round through WARC archives: payload length and digest, and what it repeats."""
    path = scratch_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_warc(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
