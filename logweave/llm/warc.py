"""Web archives (WARC 1.1) in which a repeated payload is stored once.

The first page with a payload becomes a ``response`` record; later ones become ``revisit`` records,
which hold headers only and name the payload by its digest.  Archives are text files whose line
separator is the two empty lines' worth of CRLF that close a WARC record, so Spark itself writes them, to any
store and with its usual commit; they are plain gzip files to other tools.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.config import run_dir
from logweave.llm.tables import keep, read_corpus

# Shorter payloads are cheaper to repeat than to refer to.
LEAST_SHARED_BYTES = 100

# Payload that one archive file holds on average.
FILE_BYTES = 32_000_000

_CLOSE = "\r\n\r\n"
_PAGE = "urn:page:"


def repeated_payloads(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(page_id, digest, original): pages whose payload an earlier page has, with the smallest id.

    ``pages`` has page_id, digest and bytes.  Only these headers are shuffled, and each
    digest's smallest id is found before the shuffle, so a payload that very many pages share is
    no heavier than others.
    """
    large = pages.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull())
    first = (large.groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
             .where("original < last").drop("last"))
    return large.join(first, "digest").where("page_id > original").select("page_id", "digest", "original").distinct()


def write_archive(pages: DataFrame, path: str, least_bytes: int = LEAST_SHARED_BYTES,
                  file_bytes: int = FILE_BYTES) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to the new folder ``path``.

    Of equal payloads of at least ``least_bytes``, that of the smallest page_id is written and the
    others refer to it.  A NULL html is an empty payload; a NULL url gives no target header; a row
    without page_id is always written whole.  Rows that repeat a page_id and its payload are
    records of the same kind each.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"),
                       F.octet_length(html).cast("long").alias("bytes"))
    heads = keep(own.select("page_id", "digest", "bytes"), "payload-digests")
    mean = heads.agg(F.coalesce(F.avg("bytes"), F.lit(0))).first()[0]
    marked = own.join(repeated_payloads(heads, least_bytes), ["page_id", "digest"], "left")
    again = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_CLOSE))
    payload = F.when(again, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"),
        F.coalesce(F.concat(F.lit(_PAGE), F.col("page_id").cast("string")), F.concat(F.lit("urn:uuid:"), F.uuid())),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"\r\nWARC-Refers-To: <{_PAGE}"), F.col("original").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(payload)).cast("string"), F.lit(_CLOSE), http, payload)
    (marked.select(record.alias("value")).write
     .option("lineSep", _CLOSE).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", max(1, int(file_bytes / (mean + 600)))).text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, HTTP head, payload) of every record of an archive file, by their stated lengths."""
    at = 0
    while at < len(content):
        stop = content.index(b"\r\n\r\n", at)
        lines = content[at:stop].decode(errors="replace").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        block = content[stop + 4:stop + 4 + int(headers["Content-Length"])]
        at = stop + 4 + len(block) + 4
        head, _, payload = block.partition(b"\r\n\r\n")
        yield headers, head, payload


_RECORD = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("record_type", T.StringType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload", T.BinaryType())])


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records under ``path``: page_id, url, record_type, payload_digest, payload_bytes, payload.

    A response's digest and length are those of the payload read; a revisit has them from
    its headers, and no payload.  With ``payloads=False`` payloads are read but not returned.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in map(fields, parse_records(gzip.decompress(content.as_py()))):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size > 16_000_000:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    def fields(record: tuple[dict[str, str], bytes, bytes]) -> dict:
        headers, head, payload = record
        name = headers["WARC-Record-ID"].strip("<>")
        row = {"page_id": int(name.removeprefix(_PAGE)) if name.startswith(_PAGE) else None,
               "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"], "payload": None}
        if row["record_type"] == "revisit":
            length = next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length: "))
            return row | {"payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                          "payload_bytes": int(length.split()[1])}
        return row | {"payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload),
                      "payload": payload if payloads else None}

    def table(rows: list[dict]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[f] for r in rows], kind) for f, kind in zip(_RECORD.names, kinds)], names=_RECORD.names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to``: for a revisit, the page_id of the response with its payload."""
    originals = (records.where("record_type = 'response'").groupBy("payload_digest")
                 .agg(F.min("page_id").alias("original")))
    revisits = records.where("record_type = 'revisit'").join(originals, "payload_digest", "left")
    responses = records.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    return responses.unionByName(revisits.withColumnRenamed("original", "refers_to"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back and tell for each page how it is stored."""
    path = run_dir(spark, "web-archive")
    write_archive(read_corpus(spark, root, "pages"), path)
    records = keep(read_archive(spark, path, payloads=False).drop("payload", "url"), "archive-records")
    return resolve_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
