"""Web archives (WARC 1.1) in which each payload is stored once.

Headers are grouped by the digest of their payload. The first record of a group
becomes a ``response`` with the payload, and all others a ``revisit`` that refers to
it. Payloads themselves are shuffled once for each distinct digest. A reader resolves
revisits by a join with the responses they refer to.

An archive is a gzip file of records, written as text whose "lines" end as records do.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.session import ScratchSpace

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload binary"
BATCH_BYTES = 16_000_000


def base32(digits: Column) -> Column:
    """A SHA-1 of 40 hex digits in base 32, 20 bits (5 digits, 4 letters) at a time.

    ``digits`` stands in the result once for each letter. It has to be a column that
    was already computed, or every letter would hash the payload anew.
    """
    letters = []
    for at in range(0, 40, 5):
        value = F.conv(F.substring(digits, at + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    Of records with equal payloads of at least ``least_bytes``, that with the smallest
    ``page_id`` (NULL is the largest) is the response; of rows that also share it, that with
    the smallest ``url``, or else any one. Smaller payloads are all written. NULL html is an
    empty payload. Other columns are left out.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha1(payload.cast("binary")).alias("sha1")
    heads = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), digest, F.octet_length(payload).alias("bytes"))
    heads = heads.groupBy("sha1", "bytes", "page_id", "url").agg(F.count("*").alias("n"))
    order = F.struct(F.col("page_id").isNull().alias("a"), F.col("page_id").alias("b"), F.col("url").isNull().alias("c"), F.col("url").alias("d"))
    firsts = heads.where(F.col("bytes") >= least_bytes).groupBy("sha1").agg(F.min(order).alias("first"))
    first = F.col("first").isNull() | (order.eqNullSafe(F.col("first")) & (F.col("copy") == 1))
    records = heads.join(firsts, "sha1", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).withColumn("is_first", first).withColumn("digest", base32(F.col("sha1")))
    scratch = ScratchSpace(pages.sparkSession)
    records = scratch.materialize(records, "heads")

    def identity(page_id: Column) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")))

    def lines(*fields: tuple[str, Column | str]) -> Column:
        parts = [F.concat(F.lit(f"\r\n{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields]
        return F.concat(F.lit("WARC/1.1"), *parts, F.lit(END))

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Control characters and spaces would end the field.
    address = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"), identity(F.col("page_id")))
    own_id = F.concat(F.lit("<"), identity(F.col("page_id")), F.lit(":"), F.substring("digest", 1, 8), F.lit(":"), F.col("copy").cast("string"), F.lit(">"))
    common = (("WARC-Record-ID", own_id), ("WARC-Date", date), ("WARC-Target-URI", address), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    size = (F.octet_length(http) + F.col("bytes")).cast("string")
    response = F.concat(lines(("WARC-Type", "response"), *common, ("Content-Type", "application/http; msgtype=response"), ("Content-Length", size)), http, F.col("payload"))
    original = F.concat(F.lit("<"), identity(F.col("first.b")), F.lit(":"), F.substring("digest", 1, 8), F.lit(":1>"))
    revisit = lines(("WARC-Type", "revisit"), *common, ("WARC-Profile", PROFILE), ("WARC-Refers-To", original), ("Content-Length", "0"))

    payloads = pages.select(digest, payload.alias("payload")).dropDuplicates(["sha1"])
    texts = records.where("is_first").join(payloads, "sha1").select(response.alias("value")).unionByName(records.where("not is_first").select(revisit.alias("value")))
    texts.write.option("lineSep", END).option("compression", "gzip").text(path)
    scratch.release()


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive as in ``RECORD``; a revisit's payload is None."""
    while archive.readline().startswith(b"WARC/"):
        fields = {}
        while line := archive.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        archive.read(len(END))
        payload = block.partition(END.encode())[2] if fields["warc-type"] == "response" else None
        yield fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), fields["warc-target-uri"], fields["warc-payload-digest"].removeprefix("sha1:"), payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, one task or more for each file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.binary()]
        names = [x.split()[0] for x in RECORD.split(", ")]
        made = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    rows.append(record)
                    size += 500 + len(record[-1] or b"")
                    if size > BATCH_BYTES:
                        yield made(rows)
                        rows, size = [], 0
                if rows:
                    yield made(rows)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(read, RECORD)


def resolved_heads(records: DataFrame) -> DataFrame:
    """Each record's ``page_id``, ``record_type``, ``payload_digest``, ``refers_to`` (the response's
    ``page_id``) and ``payload_bytes``, which revisits take from the response they refer to."""
    heads = records.select("record_id", "record_type", F.col("refers_to").alias("original"), "payload_digest", F.octet_length("payload").alias("own_bytes"))
    heads = ScratchSpace(records.sparkSession).materialize(heads, "records")
    known = heads.where("record_type = 'response'").select(F.col("record_id").alias("original"), F.col("own_bytes").alias("bytes"))
    page = lambda column: F.nullif(F.regexp_extract(column, r"^<urn:page:([^:]+):", 1), F.lit("none")).cast("long")
    return heads.join(known, "original", "left").select(
        page("record_id").alias("page_id"),
        "record_type",
        "payload_digest",
        F.when(F.col("original").isNotNull(), page("original")).alias("refers_to"),
        F.coalesce("own_bytes", "bytes").cast("long").alias("payload_bytes"),
    )
