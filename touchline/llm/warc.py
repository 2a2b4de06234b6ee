"""Web pages written to WARC archives, and archives read back in parallel.

Records are gzip members of their own, so an archive can be read from anywhere:
a task looks through its byte range for the gzip magic, takes a candidate for
real if it decodes to a WARC header, and owns the records that start in its
range, reading past its end for the last one. Equal payloads are stored once;
later pages refer to the first ("revisit" records).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import slices

SPLIT_BYTES = 32 << 20
MOST_TASKS = 100_000
BLOCK_BYTES = 1 << 20
MAGIC = b"\x1f\x8b\x08"
SUFFIX = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
RECORD_COLUMNS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if re.match(r"file:/(?!/)", path):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


# --- writing ---


def record_uri(page_id: int | None) -> str:
    """A record id that holds the page's id in its lower half."""
    number = 1 << 64 if page_id is None else page_id & (1 << 64) - 1
    return f"<{uuid.UUID(int=number).urn}>"


def page_id_of(record_id: Column) -> Column:
    """The page id in a record id of ``record_uri``, null where it had none."""
    digits = F.regexp_replace(F.regexp_replace(record_id, "^<urn:uuid:|>$", ""), "-", "")
    return F.when(F.substring(digits, 1, 16) == "0" * 16, F.conv(F.substring(digits, 17, 16), 16, -10).cast("long"))


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit of ``first_id``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if first_id is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if first_id is None else record_uri(first_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def with_first_pages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, its SHA-1 (hex), and first_id: the smallest
    page_id with the same payload where that is another page's."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = (
        hashed.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1").agg(F.min("page_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    )
    return hashed.join(repeated.select("sha1", "least"), "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(~F.col("page_id").eqNullSafe(F.col("least")), F.col("least")).alias("first_id")
    )


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) to archives in ``folder``; path and length of
    each archive.

    A null html is an empty payload. Of pages with equal payloads of at least
    ``min_revisit_bytes`` the one with the smallest page_id is stored, and the
    others revisit it. Rows without page_id or url are written without them,
    and repeated rows each. A task that fails leaves an archive that the
    returned list, kept beside the archives, doesn't name. Needs a folder that
    all executors reach.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/archives/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{SUFFIX}"
        store, local = open_store(path)
        store.create_dir(local.rpartition("/")[0], recursive=True)
        with store.open_output_stream(local, compression=None) as out:
            for batch in slices(batches):
                for page_id, url, payload, sha1, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    out.write(encode_record(page_id, url, payload, digest, first_id, date))
            length = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})

    written = with_first_pages(pages, min_revisit_bytes).mapInArrow(write, "path string, length long")
    written.write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


# --- reading ---


class Blocks:
    """A file read in large blocks, of which the current one is kept."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.block = file, 0, b""

    def at(self, position: int, least: int = 1) -> memoryview:
        """What follows ``position``: ``least`` bytes or more, fewer at the end."""
        if not self.start <= position <= self.start + len(self.block) - least:
            self.start, self.block = position, self.file.read_at(max(BLOCK_BYTES, least), position)
        return memoryview(self.block)[position - self.start:]


def next_magic(blocks: Blocks, position: int, end: int) -> int | None:
    """Where the next gzip magic begins, before ``end``."""
    while position < end:
        found = blocks.at(position, len(MAGIC))
        at = blocks.block.find(MAGIC, position - blocks.start)
        if at >= 0:
            return blocks.start + at if blocks.start + at < end else None
        position += max(1, len(found) - len(MAGIC) + 1)
    return None


def read_member(blocks: Blocks, position: int) -> tuple[bytes, int] | None:
    """The record at ``position`` and where it ends, or None if what is there
    doesn't decode to a WARC header."""
    unpacker, parts, size = zlib.decompressobj(wbits=31), [], 0
    try:
        while not unpacker.eof:
            packed = blocks.at(position)[:BLOCK_BYTES if size else 4096]
            if not packed:
                return None
            parts.append(unpacker.decompress(packed))
            position += len(packed) - len(unpacker.unused_data)
            if not size and parts[-1][:5] != b"WARC/"[:len(parts[-1])]:
                return None
            size += len(parts[-1])
    except zlib.error:
        return None
    record = b"".join(parts)
    return (record, position) if record.startswith(b"WARC/") and b"\r\n\r\n" in record else None


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORDS`` for one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    payload = rest[:int(fields.get("content-length", len(rest)))]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = header_fields(http).get("content-length")
    if fields.get("warc-type") == "revisit":
        payload = None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), size and int(size), digest, payload


def records_in(path: str, start: int, end: int) -> Iterator[tuple]:
    """Records of an archive that start in [start, end)."""
    store, local = open_store(path)
    with store.open_input_file(local) as file:
        blocks, position = Blocks(file), start
        while (position := next_magic(blocks, position, end)) is not None:
            member = read_member(blocks, position)
            if member is None:
                position += 1
            else:
                yield parse_record(member[0])
                position = member[1]


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """path and length of the archives in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").option("recursiveFileLookup", "true").load(folder).select("path", "length")


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives (path, length), read in ranges of
    ``split_bytes``.

    Columns: record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest (base32 SHA-1) and payload. A revisit has no payload; its
    size and digest are those its headers give for the full one. For others
    both are computed from the payload read. Damaged members are passed over.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for record in records_in(path, start, end):
                    rows.append(record)
                    size += len(record[-1] or b"")
                    if size > BLOCK_BYTES * 8 or len(rows) == 1000:
                        yield as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    starts = archives.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + split_bytes, F.col("length")).alias("end"))
    # Ranges are tiny rows, which Spark would gather in few tasks if it chose their number.
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS))).mapInArrow(read, RECORD_COLUMNS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=RECORDS)
