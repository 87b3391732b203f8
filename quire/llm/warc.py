"""WARC archives of web pages: write whole-file gzip streams, normalise them, and read them back.

Archives are rows that hold a file's bytes, so they can be written to and read
from any storage that Spark reaches.  A whole-file stream can only be read from
its start; the normaliser inflates it once and writes every record as a gzip
member of its own, with an index of where each member lies.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import slices
from quire.session import stored

#: Bytes of records after which a new archive begins, and bytes inflated at once.
ARCHIVE_BYTES, PIECE = 16 << 20, 1 << 20
#: Up to so many shared payloads, their digests are broadcast (about 50 MB) and no page is moved.
BROADCAST_DIGESTS = 500_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INDEX = "array<struct<record_id:string,offset:long,length:long>>"
_INDEX_TYPE = pa.list_(pa.struct([("record_id", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))


def with_originals(pages: DataFrame, key: str = "page_id", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest id among pages of the same payload, where that is another page.

    Payloads of fewer than ``least_bytes`` bytes refer to none.  Only digests
    are grouped.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    hashed = pages.withColumn("_digest", F.sha1(body.cast("binary")))
    shared = (hashed.filter(F.octet_length(body) >= least_bytes).groupBy("_digest")
              .agg(F.min(key).alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"))
    shared = stored(shared, "shared-payloads")
    if shared.count() <= BROADCAST_DIGESTS:
        shared = F.broadcast(shared)
    other = F.when(F.col("_first") != F.col(key), F.col("_first"))
    return hashed.join(shared, "_digest", "left").withColumn("refers_to", other).drop("_digest", "_first")


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit names the record that holds its payload and has none itself."""
    payload = (html or "").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
              "WARC-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = _HTTP + (payload if refers_to is None else b"")
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", key: str = "page_id", url: str = "url",
                   payload: str = "html", level: int = 1) -> DataFrame:
    """``(archive, content)``: a record per page, in archives that are one gzip stream each.

    Null payloads are empty.  Pages without a URL have no target field.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, parts, stream = 0, 0, [], zlib.compressobj(level, wbits=31)
        for batch in slices(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                written = record(*row, date)
                size += len(written)
                parts.append(stream.compress(written))
                if size >= ARCHIVE_BYTES:
                    yield archive(number, [*parts, stream.flush()])
                    number, size, parts, stream = number + 1, 0, [], zlib.compressobj(level, wbits=31)
        if size:
            yield archive(number, [*parts, stream.flush()])

    def archive(number: int, parts: list[bytes]) -> pa.RecordBatch:
        name = f"pages-{TaskContext.get().partitionId():05d}-{number:05d}.warc.gz"
        return pa.RecordBatch.from_pydict({"archive": [name], "content": [b"".join(parts)]})

    return pages.select(key, url, payload, "refers_to").mapInArrow(run, "archive string, content binary")


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(fields, whole record)`` of every record of a gzip file, inflated piece by piece.

    Any number of gzip members will do, so both kinds of archive can be read.
    """
    held, stream, rest = bytearray(), zlib.decompressobj(wbits=31), memoryview(content)
    while rest or held:
        while (end := held.find(b"\r\n\r\n")) < 0 or len(held) < (size := end + 8 + _length(held[:end])):
            if stream.eof:
                rest, stream = memoryview(stream.unused_data + bytes(rest)), zlib.decompressobj(wbits=31)
            if not rest:
                if held:
                    raise ValueError("the archive ends inside a record")
                return
            held += stream.decompress(rest[:PIECE])
            rest = rest[PIECE:]
        lines = bytes(held[:end]).decode().split("\r\n")[1:]
        yield dict(line.split(": ", 1) for line in lines), bytes(held[:size])
        del held[:size]


def _length(head: bytes) -> int:
    return int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])


def normalise(archives: DataFrame, level: int = 6) -> DataFrame:
    """``(archive, content, index)``: every record as its own gzip member, and where each member lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("archive").to_pylist(), batch.column("content").to_pylist(), strict=True):
                out, index = bytearray(), []
                for fields, whole in records(content):
                    member = gzip.compress(whole, level, mtime=0)
                    index.append({"record_id": fields["WARC-Record-ID"], "offset": len(out), "length": len(member)})
                    out += member
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([bytes(out)]), pa.array([index], _INDEX_TYPE)],
                                                 names=["archive", "content", "index"])

    return archives.mapInArrow(run, f"archive string, content binary, index {_INDEX}")


def offset_index(archives: DataFrame) -> DataFrame:
    """The sidecar index ``(archive, record_id, offset, length)`` of normalised archives."""
    return archives.select("archive", F.inline("index"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each read at its place in the index.

    Size and digest are those of the full payload, also for revisits.  A
    response whose payload does not fit them raises ``ValueError``.
    """
    def page(name: str | None) -> int | None:
        found = name and re.fullmatch(r"<urn:page:(-?\d+)>", name)
        return int(found[1]) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, index in zip(batch.column("content").to_pylist(), batch.column("index").to_pylist(), strict=True):
                rows = []
                for entry in index:
                    whole = gzip.decompress(content[entry["offset"]:entry["offset"] + entry["length"]])
                    head, _, block = whole.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"])
                    payload = block[len(_HTTP):-4]
                    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
                    rows.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To"))))
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.select("content", "index").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
