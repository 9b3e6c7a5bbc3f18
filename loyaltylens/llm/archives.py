"""Web archives (WARC) in which repeated payloads are stored once.

Repeats are found among headers, which are shuffled by payload digest. A page that repeats
another becomes a revisit record, made from its header alone. Payloads move at most once, by
page id, and not at all where the revisits are few enough to be sent to every executor.
Archives are written by Spark's own text writer, one gzip file per partition, and read back by
content length, so any payload round-trips.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.text import read
from loyaltylens.session import new_folder, store

MIN_PAYLOAD = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2024-01-01T00:00:00Z"
_END = "\r\n"
READ_BYTES = 1 << 20


def _payloads(pages: DataFrame) -> DataFrame:
    """Pages with their payload and its digest. A missing page is an empty payload."""
    payload = F.coalesce("html", F.lit(""))
    return pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))


def find_revisits(pages: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """``page_id``, ``url`` and ``payload_digest`` of pages that repeat the page ``original``.

    That is the smallest page id with the same payload, for payloads of at least ``min_payload``
    bytes. Rows that repeat its id are no revisits. A row without an id revisits the smallest id,
    if there is one.
    """
    long = _payloads(pages).where(F.octet_length("payload") >= min_payload)
    headers = store(long.select("page_id", "url", "payload_digest"))
    shared = headers.groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    # Stored, since a join can split a common payload's rows only if neither side is aggregated in it.
    shared = store(shared.where("copies > 1 and original is not null").drop("copies"))
    return store(headers.join(shared, "payload_digest").where("not page_id <=> original"))


def _record_id(page_id: Column, digest: Column) -> Column:
    """A record id that is the same whenever the same page is written."""
    h = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(_END))


def _record(kind: str, block: Column, date: str, *more: Column) -> Column:
    """One record as text, without its last line end, with ``more`` header lines.

    Line ends and zero characters in an address are percent-encoded, so they can't forge headers.
    """
    address = F.coalesce("url", F.lit("about:blank"))
    for char, code in (("\r", "%0D"), ("\n", "%0A"), ("\0", "%00")):
        address = F.replace(address, F.lit(char), F.lit(code))
    header = F.concat(
        F.lit("WARC/1.1" + _END),
        _line("WARC-Type", F.lit(kind)),
        _line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("payload_digest"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", address),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _line("X-Page-ID", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        *more,
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(block).cast("string")),
    )
    return F.concat(header, F.lit(_END), block, F.lit(_END)).alias("value")


def records(pages: DataFrame, revisits: DataFrame, date: str = DATE) -> DataFrame:
    """One WARC record per page as text: a response, or a revisit with an empty block.

    A response's block is an HTTP response with fresh headers, and the payload after them.
    """
    again = revisits.select(F.col("page_id").alias("again_id"), F.col("payload_digest").alias("again_digest"))
    same = F.col("page_id").eqNullSafe(F.col("again_id")) & (F.col("payload_digest") == F.col("again_digest"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + _END),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.octet_length("payload").cast("string")),
        F.lit(_END),
        "payload",
    )
    responses = _payloads(pages).join(again, same, "left_anti").select(_record("response", http, date))
    refers_to = (
        _line("WARC-Profile", F.lit(REVISIT_PROFILE)),
        _line("WARC-Refers-To", _record_id(F.col("original"), F.col("payload_digest"))),
        _line("X-Refers-To-Page-ID", F.col("original").cast("string")),
    )
    return responses.union(revisits.select(_record("revisit", F.lit(""), date, *refers_to)))


def write_archives(pages: DataFrame, path: str, min_payload: int = MIN_PAYLOAD) -> None:
    """Writes ``page_id``, ``url`` and ``html`` as gzip archives into the new folder ``path``."""
    found = records(pages, find_revisits(pages, min_payload))
    found.write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one gzip archive, unpacked piece by piece."""
    unpack = zlib.decompressobj(wbits=31)
    held, at = bytearray(), 0

    def fill(size: int) -> bool:
        nonlocal at
        while len(held) < size and at < len(content):
            held.extend(unpack.decompress(content[at : at + READ_BYTES]))
            at += READ_BYTES
        return len(held) >= size

    while fill(1):
        seen = 0
        while (end := held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                raise ValueError("an archive ends within a record's header")
        lines = held[:end].decode().split(_END)[1:]
        headers = dict(x.split(": ", 1) for x in lines)
        start, size = end + 4, int(headers["Content-Length"])
        if not fill(start + size + 4):
            raise ValueError("an archive ends within a record")
        yield headers, bytes(held[start : start + size])
        del held[: start + size + 4]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records in a folder of archives: ids, type, digests, and the payload as binary.

    ``payload_digest`` is the digest that the record states, and ``read_digest`` that of the
    payload as it was read. A revisit's payload is empty.
    """
    names = ["page_id", "record_type", "refers_to", "payload_digest", "read_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    number = lambda x: int(x) if x else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for h, block in _parse(content.as_py()):
                    payload = block.partition(b"\r\n\r\n")[2]  # after the HTTP headers
                    digest = h["WARC-Payload-Digest"].removeprefix("sha256:")
                    refers_to = number(h.get("X-Refers-To-Page-ID"))
                    rows.append((number(h["X-Page-ID"]), h["WARC-Type"], refers_to, digest, hashlib.sha256(payload).hexdigest(), payload))
                    held += len(payload)
                    if held > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    schema = "page_id bigint, record_type string, refers_to bigint, payload_digest string, read_digest string, payload binary"
    return files.mapInArrow(parse, schema)


def resolve_revisits(found: DataFrame) -> DataFrame:
    """``payload_bytes`` and ``payload_digest`` of every record, a revisit's from its original.

    Original and revisit meet by payload digest, without their payloads.
    """
    own = store(found.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = own.where("record_type = 'response'").withColumn("payload_digest", F.col("read_digest"))
    revisits = own.where("record_type = 'revisit'").drop("payload_bytes")
    # Stored, so that the revisits of a common payload can be split.
    originals = store(responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes")))
    return responses.select(columns).union(revisits.join(originals, "payload_digest", "left").select(columns))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all ``pages`` to archives among the session's intermediates, and reads them back.

    One row per row of ``pages``. Of pages with the same payload, the one with the smallest
    id keeps it (as do rows that repeat that id), and the others refer to it.
    """
    path = new_folder(spark)
    write_archives(read(spark, data_dir, "pages"), path)
    return resolve_revisits(read_archives(spark, path))
