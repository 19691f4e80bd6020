"""Web archives (WARC) packaged in ZIP files, read by byte range.

Records are gzip-compressed one by one and gathered in WARC members, which the
ZIP file stores as they are, beside an index of their records. A reader fetches
the end of an archive, follows its central directory (ZIP64 included) to the
members, plans byte ranges from the index, and reads each range in a task of its own.
Nothing is unpacked to disk, and any part can be read again after a failure.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.context import new_work_dir
from indexflow.llm.tables import saved

MEMBER_BYTES = 16 << 20
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
ID_PREFIX = "urn:x-page:"
INDEX = "index.jsonl"
DATE = "2000-01-01T00:00:00Z"  # records carry no capture time of their own


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, url: str | None, payload: bytes) -> str:
    """The id of a page's record. Without a page id, it is a UUID made from the address and the payload."""
    if page_id is not None:
        return f"{ID_PREFIX}{page_id}"
    return uuid.UUID(bytes=hashlib.sha1(json.dumps(url).encode() + payload).digest()[:16], version=5).urn


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response, or a revisit that points at the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = record_id(page_id, url, payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>", "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or name, safe=":/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{ID_PREFIX}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return gzip.compress(text.encode() + http + payload + b"\r\n\r\n", 1, mtime=0)


def read_records(stream: BinaryIO, packed: bool = True) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a stream of whole records, compressed with gzip or not.

    Only one record is held at a time, so a member of any length can be read.
    """
    with gzip.GzipFile(fileobj=stream) if packed else io.BufferedReader(stream) as records:
        while line := records.readline():
            if not line.strip():  # records end with blank lines
                continue
            headers = {}
            while (line := records.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip()] = value.strip()
            yield headers, records.read(int(headers["Content-Length"]))


class Member(NamedTuple):
    """A member of a ZIP file: its name, where its local header is, its stored size and method."""

    name: str
    header: int
    size: int
    method: int


def read_directory(file, size: int) -> list[Member]:
    """The members of a ZIP file, from its central directory; reads nothing else of it."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)  # the end record with the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<10xHII", tail[end : end + 20])
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        record = read(struct.unpack("<8xQ", locator[:16])[0], 56)
        count, length, start = struct.unpack("<32xQQQ", record)
    directory, at, members = read(start, length), 0, []
    for _ in range(count):
        method, packed, plain, name_n, extra_n, note_n, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra, at = directory[at + 46 + name_n : at + 46 + name_n + extra_n], at + 46 + name_n + extra_n + note_n
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, in this order, for those fields that are full
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        members.append(Member(name, header, packed, method))
    return members


def member_start(file, member: Member) -> int:
    """Where the content of a stored member begins."""
    if member.method:
        raise ValueError(f"{member.name} is compressed in the archive; only stored members can be read by range")
    file.seek(member.header)
    name_n, extra_n = struct.unpack("<26xHH", file.read(30))
    return member.header + 30 + name_n + extra_n


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write one task's records to archives of its own and report them.

    Names are unique to the attempt: what a failed attempt left is never listed.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = (r for batch in batches for r in batch.to_pylist())
    record = next(rows, None)
    while record is not None:
        name, written, index = f"{uuid.uuid4().hex}.zip", 0, io.StringIO()
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            while record is not None and written < ARCHIVE_BYTES:
                member, buffer = f"data-{len(archive.namelist()):05d}.warc.gz", io.BytesIO()
                while record is not None and buffer.tell() < MEMBER_BYTES:
                    data = warc_record(record["id"], record["url"], (record["payload"] or "").encode(), record["refers_to"])
                    index.write(json.dumps({"id": record["id"], "member": member, "offset": buffer.tell(), "length": len(data)}) + "\n")
                    buffer.write(data)
                    record = next(rows, None)
                archive.writestr(member, buffer.getvalue())
                written += buffer.tell()
            archive.writestr(INDEX, index.getvalue())
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "bytes": [written]})


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   smallest_revisit: int = 0) -> DataFrame:
    """Write a record per page and list the archives: ``archive``, ``bytes``.

    Null payloads count as empty. Of pages whose payloads are equal and have at
    least ``smallest_revisit`` bytes, the one with the largest id is a response
    and the others revisit it. Pages with a null id revisit one that has an id;
    where none has, each is a response. Repeated rows are written once each and
    only revisit another id.
    """
    named = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"),
        F.sha1(F.coalesce(payload_col, F.lit("")).cast("binary")).alias("sha"))
    newest = saved(named.groupBy("sha").agg(F.max("id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-responses")
    old = (F.col("id").isNull() | (F.col("newest") > F.col("id"))) & (F.coalesce(F.octet_length("payload"), F.lit(0)) >= smallest_revisit)
    records = named.join(newest, "sha", "left").select("id", "url", "payload", F.when(old, F.col("newest")).alias("refers_to"))
    return saved(records.mapInArrow(lambda b: _write(b, folder), "archive string, bytes long"), "warc-archives")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of whole records, from the directory and the index of each archive."""
    for path in (p for batch in batches for p in batch["archive"].to_pylist()):
        store, at = fs.FileSystem.from_uri(path)
        with store.open_input_file(at) as file:
            members = {m.name: m for m in read_directory(file, file.size())}
            starts = {name: member_start(file, m) for name, m in members.items() if name.endswith((".warc.gz", ".warc"))}
            ranges, indexed = [], set()
            if INDEX in members:
                file.seek(member_start(file, members[INDEX]))
                for entry in map(json.loads, file.read(members[INDEX].size).splitlines()):
                    start = starts[entry["member"]] + entry["offset"]
                    if ranges and ranges[-1][0] + ranges[-1][1] == start and ranges[-1][1] < RANGE_BYTES:
                        ranges[-1][1] += entry["length"]
                    else:
                        ranges.append([start, entry["length"], entry["member"].endswith(".gz")])
                    indexed.add(entry["member"])
            ranges += [[start, members[name].size, name.endswith(".gz")] for name, start in starts.items() if name not in indexed]
        yield pa.RecordBatch.from_pydict({
            "archive": pa.array([path] * len(ranges), pa.string()), "start": pa.array([r[0] for r in ranges], pa.int64()),
            "length": pa.array([r[1] for r in ranges], pa.int64()), "packed": pa.array([r[2] for r in ranges], pa.bool_())})


FIELDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each byte range, in batches of bounded size."""
    for part in (r for batch in batches for r in batch.to_pylist()):
        store, at = fs.FileSystem.from_uri(part["archive"])
        with store.open_input_file(at) as file:
            rows, held = [], 0
            for head, block in read_records(file.get_stream(part["start"], part["length"]), part["packed"]):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = next((x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
                revisit = head["WARC-Type"] == "revisit"
                rows.append({
                    "record_id": head["WARC-Record-ID"].strip("<>"), "record_type": head["WARC-Type"],
                    "url": unquote(head.get("WARC-Target-URI", "")), "refers_to": head.get("WARC-Refers-To", "").strip("<>") or None,
                    "payload_digest": head.get("WARC-Payload-Digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
                    "payload_bytes": int(length) if revisit else len(payload), "payload": None if revisit else payload})
                held += len(payload)
                if held > RANGE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, FIELDS)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, FIELDS)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ZIP archives, listed in the column ``archive``.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to`` (a record id),
    ``payload_digest``, ``payload_bytes``, ``payload`` (null for revisits, whose digest
    and length are those of the response they point at). Archives without an
    index are read member by member, ``.warc.gz`` and ``.warc``. The digest of a response is computed from what was read.
    """
    ranges = saved(archives.select("archive").mapInArrow(_plan, "archive string, start long, length long, packed boolean"), "warc-ranges")
    tasks = max(1, min(ranges.count(), 10 * ranges.sparkSession.sparkContext.defaultParallelism))
    return ranges.repartition(tasks).mapInArrow(
        _read, "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per page, as its record says. Null page ids stay null."""
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_work_dir(spark, "warc"))
    page = lambda c: F.when(F.startswith(F.col(c), F.lit(ID_PREFIX)), F.substring_index(c, ":", -1).cast("long"))
    return read_archives(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
