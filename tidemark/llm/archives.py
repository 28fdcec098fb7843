"""WARC archives: writing crawled pages, and making compressed archives seekable."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workspace import stored

GZIP = 16 + zlib.MAX_WBITS
PART = 1 << 20
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def page_records(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """page_id, url, payload, its sha1 and refers_to for every row of `pages`.

    Among pages with equal payloads of at least `min_payload` bytes, the one
    with the smallest page_id keeps it; the others refer to that page. Only
    digests are grouped; payloads stay where they were read unless the pages
    that refer to others are too many to broadcast.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"), F.length(payload).alias("bytes"))
    first = (digests.where(F.col("bytes") >= min_payload).groupBy("sha1")
             .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last"))
    repeats = stored(digests.join(first, "sha1").where("page_id > first").select("page_id", "sha1", "first").distinct())
    return (pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
            .join(repeats, ["page_id", "sha1"], "left").withColumnRenamed("first", "refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header of its page but not the payload."""
    block = HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: {RECORD_ID.format('' if page_id is None else page_id)}", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        header.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        header += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join([*header, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def write_streams(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write records as .warc.gz files in `folder`, each a single gzip stream.

    Returns the column archive, one row per file. Every attempt of a task
    writes a file with a name of its own, and only those of finished tasks
    are in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        name = f"{uuid4().hex}.warc.gz"
        out, packer = None, zlib.compressobj(6, wbits=GZIP)
        for batch in filter(len, batches):
            if out is None:
                files.create_dir(root)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "sha1", "refers_to"))):
                out.write(packer.compress(record_bytes(*(x.as_py() for x in row), date)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stored(records.mapInArrow(write, "archive string"))


class _Inflated:
    """The content of a gzip file as a stream of bytes, whatever its number of members."""

    def __init__(self, source):
        self.source, self.member, self.ready = source, zlib.decompressobj(GZIP), bytearray()

    def _more(self) -> bool:
        data = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        data = data or self.source.read(PART)
        if self.member.eof:
            if not data:
                return False
            self.member = zlib.decompressobj(GZIP)
        part = self.member.decompress(data, PART)
        self.ready += part
        return bool(data or part)

    def read(self, size: int) -> bytes:
        """Up to `size` bytes; none at the end."""
        while not self.ready and self._more():
            pass
        part = bytes(self.ready[:size])
        del self.ready[:size]
        return part

    def until(self, mark: bytes) -> bytes:
        """Everything up to and including `mark`, or the rest of the file."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark))
            if not self._more():
                at = len(self.ready)
                break
        return self.read(at + len(mark))


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines if x)}


def _record_members(source, out) -> Iterator[tuple[int, int, str, str]]:
    """Copy every record into a gzip member of its own: (offset, length, record id, type)."""
    records = _Inflated(source)
    while header := records.until(b"\r\n\r\n"):
        fields = _fields(header)
        packer, start = zlib.compressobj(6, wbits=GZIP), out.tell()
        out.write(packer.compress(header))
        left = int(fields["content-length"]) + 4  # two line ends close a record
        while left:
            part = records.read(min(left, PART))
            if not part:
                raise ValueError(f"record {fields.get('warc-record-id')} ends {left} bytes early")
            out.write(packer.compress(part))
            left -= len(part)
        out.write(packer.flush())
        yield start, out.tell() - start, fields.get("warc-record-id", ""), fields.get("warc-type", "")


def seekable(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives so that every record can be read on its own.

    `archives` has the column archive with paths of .warc.gz files that may be
    one gzip stream each. Every file is inflated once, from start to end, and
    its records go to a new file in `folder`, each as a gzip member. Beside it
    lies the same name with .index: offset, length, record id and type per
    record, separated by tabs. Memory does not grow with files or records.
    Returns archive and index, the paths of both, one row per file.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                old, place = fs.FileSystem.from_uri(path)
                name = f"{uuid4().hex}.warc.gz"
                with (old.open_input_stream(place, compression=None) as source,
                      files.open_output_stream(f"{root}/{name}", compression=None) as out,
                      files.open_output_stream(f"{root}/{name}.index", compression=None) as index):
                    for entry in _record_members(source, out):
                        index.write(("\t".join(map(str, entry)) + "\n").encode())
                yield pa.RecordBatch.from_pydict(
                    {"archive": [f"{folder}/{name}"], "index": [f"{folder}/{name}.index"]})

    count = archives.count()
    spread = archives.repartitionByRange(count, "archive") if count else archives
    return stored(spread.select("archive").mapInArrow(rewrite, "archive string, index string"))


def read_pages(archives: DataFrame) -> DataFrame:
    """The page records of seekable archives, read by their index.

    Returns page_id, payload_bytes and payload_digest (base-32 SHA-1) of the
    full payload, record_type, and refers_to, the page whose record holds the
    payload of a revisit. A response's payload is checked against its digest.
    """
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64()}

    def page(record_id: str | None) -> int | None:
        number = (record_id or "").rpartition(":")[2].rstrip(">")
        return int(number) if number else None

    def parsed(record: bytes) -> tuple:
        from hashlib import sha1

        header, _, block = record.partition(b"\r\n\r\n")
        fields = _fields(header)
        http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and base64.b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} does not fit its digest")
        return (page(fields["warc-record-id"]), int(_fields(http)["content-length"]), digest, fields["warc-type"],
                page(fields.get("warc-refers-to")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist()):
                files, place = fs.FileSystem.from_uri(archive)
                with files.open_input_file(place) as source, files.open_input_stream(
                        fs.FileSystem.from_uri(index)[1], compression=None) as lines:
                    rows = []
                    for line in lines.read().decode().splitlines():
                        offset, length = map(int, line.split("\t")[:2])
                        rows.append(parsed(zlib.decompress(source.read_at(length, offset), GZIP)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    spread = archives.repartitionByRange(max(1, archives.count()), "archive")
    return spread.mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, "
                                   "record_type string, refers_to bigint")
