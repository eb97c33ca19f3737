"""Web archives (WARC 1.1) written and read through an index.

Each task writes one archive, every record a gzip member of its own, and returns where
the records lie.  Readers choose records in that index first.  Their byte ranges, sorted
by file and offset, are joined where they lie close together, so that a selection costs few
reads and a whole archive is read in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "id string, file string, offset long, length long, url string, digest string, record_type string"
RECORD = "id string, record_type string, refers_to string, url string, digest string, payload_bytes long, payload binary"
ID_FIELD, REFERS_FIELD = "Page-ID", "Refers-To-Page-ID"
NEAR_BYTES = 64 << 10
READ_BYTES = 4 << 20
BATCH_BYTES = 16 << 20
TASK_BYTES = 32 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (``file:``, ``hdfs:``, ``s3:`` or a plain path) and the path in it."""
    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


def one_line(value: str) -> str:
    """``value`` as a header field: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)


def encode_record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, is_revisit: bool) -> bytes:
    """One gzip member.  A revisit holds the HTTP header alone, with the length of the payload."""
    target = one_line(url) if url else f"urn:page:{one_line(page or '')}"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page is not None:
        fields[ID_FIELD] = one_line(page)
    if is_revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields[REFERS_FIELD] = one_line(refers_to)
    else:
        block += payload
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def decode_record(member: bytes) -> tuple:
    """The fields of :data:`RECORD`.  A payload that doesn't match its digest is an error."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record of {fields['WARC-Target-URI']}")
    return fields.get(ID_FIELD), kind, fields.get(REFERS_FIELD), fields["WARC-Target-URI"], digest, size, payload if kind == "response" else None


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    min_revisit_bytes: int = 0,
    broadcast_payloads: int = 500_000,
) -> DataFrame:
    """Write a record per row of ``pages`` into new files in ``folder`` and return their index.

    The index (:data:`INDEX`) is stored in ``folder/index``.  Of rows with equal payloads of
    at least ``min_revisit_bytes``, that with the largest id (repeated rows alike) is a
    ``response`` and the others ``revisit`` it; smaller payloads are all responses.  A NULL
    body is an empty payload, a NULL id is below all others, and a NULL URL becomes a URN.

    A task that runs again writes another file; the index names only files that are whole.
    """
    body = F.coalesce(F.col(body_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("body"), F.sha1(body.cast("binary")).alias("sum"))
    sized = rows.where(F.octet_length("body") >= min_revisit_bytes)
    repeated = sized.groupBy("sum").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1 AND response IS NOT NULL").drop("n").checkpoint()
    # Payloads that occur once need no partner, so the pages themselves rarely move.
    few = repeated.count() <= broadcast_payloads
    joined = rows.join(F.broadcast(repeated) if few else repeated, "sum", "left")
    ready = joined.select(F.col("id").cast("string"), "url", "body", F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            offset = 0
            while first is not None:
                index = []
                for page, url, text, refers_to in zip(first["id"], first["url"], first["body"], first["refers_to"], strict=True):
                    payload = text.encode()
                    digest = payload_digest(payload)
                    record = encode_record(page, url, payload, digest, refers_to, refers_to is not None)
                    out.write(record)
                    index.append((page, name, offset, len(record), url, digest, "response" if refers_to is None else "revisit"))
                    offset += len(record)
                yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
                first = next(batches, None)

    ready.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def joined_ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Groups of sorted ``file, offset, length`` that one read each can fetch."""
    name, held = "", []
    for file, offset, length in rows:
        if held and (file != name or offset - sum(held[-1]) > NEAR_BYTES or offset + length - held[0][0] > READ_BYTES):
            yield name, held
            held = []
        name = file
        held.append((offset, length))
    if held:
        yield name, held


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records (:data:`RECORD`) that ``selected`` rows of the index of ``folder`` name.

    ``refers_to`` is the id of the response that a revisit repeats; its own payload is NULL,
    while ``digest`` and ``payload_bytes`` are those of the full payload.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        places = (row for b in batches for row in zip(b["file"], b["offset"], b["length"], strict=True))
        columns = [c.split()[0] for c in RECORD.split(", ")]
        found, size = [], 0
        for name, ranges in joined_ranges(places):
            start = ranges[0][0]
            with store.open_input_file(f"{root}/{name}") as archive:
                data = archive.read_at(sum(ranges[-1]) - start, start)
            for offset, length in ranges:
                found.append(decode_record(data[offset - start : offset - start + length]))
                size += len(found[-1][-1] or b"")
                if size > BATCH_BYTES:
                    yield pd.DataFrame(found, columns=columns)
                    found, size = [], 0
        if found:
            yield pd.DataFrame(found, columns=columns)

    # Tasks by the bytes to fetch: the index rows themselves would fit in one.
    tasks = 1 + (selected.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    places = selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInPandas(read, RECORD)
