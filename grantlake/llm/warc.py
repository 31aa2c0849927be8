"""Turn WARC archives that are one gzip stream into archives with random access.

An archive compressed as a whole can only be read from its start. The
normaliser inflates each such file once, as a stream, writes every record as a
gzip member of its own and puts an index of their offsets beside the new file.
``write_archives`` makes archives from a table of pages.
"""

from __future__ import annotations

import gzip
import json
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import ExitStack
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from grantlake.llm.staging import new_folder, saved

_CHUNK = 1 << 20
_ARCHIVE_BYTES = 32_000_000  # of records in one new archive, before compression
_GAP = b"\r\n\r\n"
INDEX_COLUMNS = "archive string, offset long, length long, record_id string, record_type string"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return b32encode(sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id``, ``payload``) with ``refers_to``: the smallest ``page_id`` with an equal payload.

    Null for that page itself, for payloads under ``min_bytes`` and for null
    payloads. Takes the place of a column of that name; ``_digest``, ``_first``
    and ``_last`` are reserved names.
    """
    pages = pages.drop("refers_to")
    keyed = pages.withColumn("_digest", F.sha2("payload", 256))
    shared = (keyed.filter(F.length("payload") >= min_bytes).groupBy("_digest")
              .agg(F.min("page_id").alias("_first"), F.max("page_id").alias("_last")).filter("_first < _last"))
    joined = keyed.join(saved(shared.drop("_last"), "shared-payloads"), "_digest", "left")
    first = F.when(F.col("_first") != F.col("page_id"), F.col("_first"))
    return joined.withColumn("refers_to", first).select(*pages.columns, "refers_to")


def record(record_id: str, url: str | None, payload: bytes | None, refers_to: str | None = None) -> bytes:
    """A WARC/1.1 response record, or a revisit record without payload where it refers to another.

    A null payload is written as an empty one, a null or empty address as ``urn:unknown``.
    """
    payload = payload or b""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": quote(url or "urn:unknown", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = head if refers_to else head + payload
    fields["Content-Length"] = str(len(block))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + _GAP


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives below ``folder``, each compressed as a whole; returns their URIs (``archive``).

    ``pages`` has ``page_id``, ``url``, ``payload`` and ``refers_to``, the page
    that a revisit record stands for (else null). Records are named
    ``urn:page:<page_id>``. ``folder`` is a URI that all executors reach; names
    of files hold the task's attempt, and only those of finished tasks are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        names, size = [], _ARCHIVE_BYTES
        with ExitStack() as archive:
            for row in (x for batch in batches for x in batch.to_pylist()):
                if size >= _ARCHIVE_BYTES:
                    archive.close()
                    names.append(f"stream-{TaskContext.get().taskAttemptId():06d}-{len(names):05d}.warc.gz")
                    file = archive.enter_context(files.open_output_stream(f"{root}/{names[-1]}", compression=None))
                    stream, size = archive.enter_context(gzip.GzipFile(fileobj=file, mode="wb", compresslevel=6)), 0
                refers_to = None if row["refers_to"] is None else f"urn:page:{row['refers_to']}"
                size += stream.write(record(f"urn:page:{row['page_id']}", row["url"], row["payload"], refers_to))
        yield pa.record_batch([pa.array([f"{folder}/{x}" for x in names], pa.string())], ["archive"])

    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    return saved(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "archive string"), "streams")


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The raw header of the next record and its fields, names in lower case; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("no WARC record where one should begin")
    raw, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the archive ends inside a record's header")
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(raw) + line, fields


def _copy_members(source: BinaryIO, target: BinaryIO, archive: str, level: int) -> Iterator[tuple]:
    """Write each record of a gzip stream as its own member; yields the index rows."""
    with gzip.GzipFile(fileobj=source) as stream:
        offset = 0
        while (head := read_head(stream)) is not None:
            member = zlib.compressobj(level, wbits=31)
            size = target.write(member.compress(head[0]))
            left = int(head[1]["content-length"])
            while left:
                if not (chunk := stream.read(min(left, _CHUNK))):
                    raise ValueError("the archive ends inside a record")
                size += target.write(member.compress(chunk))
                left -= len(chunk)
            size += target.write(member.compress(_GAP) + member.flush())
            yield archive, offset, size, head[1]["warc-record-id"].strip("<>"), head[1]["warc-type"]
            offset += size


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite gzip-compressed ``archives`` (column ``archive``, URIs) below ``folder`` and return their index.

    ``folder`` is a URI that all executors reach. Each new archive has a
    sidecar, ``.index.jsonl``, with one line per record; the same rows are
    returned: ``archive``, ``offset``, ``length``, ``record_id``, ``record_type``.
    File names hold the task's attempt, and the index only lists files of
    finished tasks, so a repeated task does no harm. One archive is one unit of
    work; memory does not grow with archives or records. A broken archive is
    an error. Null names are skipped; repeated names are read once.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in INDEX_COLUMNS.split(", ")]
        files, root = FileSystem.from_uri(folder)
        attempt = TaskContext.get().taskAttemptId()
        for number, uri in enumerate(x for batch in batches for x in batch["archive"].to_pylist()):
            name = f"records-{attempt:06d}-{number:05d}.warc.gz"
            source, path = FileSystem.from_uri(uri)
            with source.open_input_stream(path, compression=None) as old, \
                    files.open_output_stream(f"{root}/{name}", compression=None) as new, \
                    files.open_output_stream(f"{root}/{name}.index.jsonl", compression=None) as sidecar:
                rows = []
                for row in _copy_members(old, new, f"{folder}/{name}", level):
                    sidecar.write(json.dumps(dict(zip(names, row))).encode() + b"\n")
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
                        rows = []
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    listed = archives.filter("archive is not null").select("archive").distinct()
    count = max(1, listed.count())
    return saved(listed.repartition(count, "archive").mapInArrow(rewrite, INDEX_COLUMNS), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each read by its offset.

    Returns ``record_id``, ``record_type``, ``url``, ``payload`` (null for a
    revisit), ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``refers_to`` (a record id, for revisits). A payload that does not match
    its digest is an error.
    """
    columns = ("record_id string, record_type string, url string, payload binary, payload_bytes long, "
               "payload_digest string, refers_to string")
    kinds = [pa.string()] * 3 + [pa.binary(), pa.int64()] + [pa.string()] * 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, rows, size = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    files, path = FileSystem.from_uri(archive)
                    name, file = archive, files.open_input_file(path)
                rows.append(_parse(zlib.decompress(file.read_at(length, offset), wbits=31)))
                size += len(rows[-1][3] or b"")
                if size > 8 * _CHUNK or len(rows) == 5000:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                               [x.split()[0] for x in columns.split(", ")])

    return index.select("archive", "offset", "length").mapInArrow(read, columns)


def _parse(data: bytes) -> tuple:
    raw, fields = read_head(BytesIO(data))
    block = data[len(raw) : len(raw) + int(fields["content-length"])]
    head, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.partition(b":")[2]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"],
            None if revisit else payload, length, digest, fields["warc-refers-to"].strip("<>") if revisit else None)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in ``folder`` with random access; returns what the archives say of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    target = new_folder(spark, "archives")
    target = target if ":" in target.split("/")[0] else f"file://{target}"
    records = read_records(normalise(write_archives(mark_revisits(pages), f"{target}/streams"), f"{target}/records"))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return records.select(number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number(F.col("refers_to")).alias("refers_to"))
