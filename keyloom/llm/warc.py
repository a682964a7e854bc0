"""WARC archives that store every payload once.

Records whose payloads are equal are written as one ``response`` and
``revisit`` records that refer to it.  Only the headers (key, digest, length)
are grouped to find the originals; archives are plain WARC/1.1 files, one
gzip member each, written and read through Spark, so any storage works.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyloom.llm.common import staged

#: Payload bytes aimed at per archive file: a reader holds one file at a time.
ARCHIVE_BYTES = 32 << 20

RECORD_SCHEMA = (
    "record_id string, record_type string, key long, url string, payload_digest string, payload_bytes long, "
    "refers_to_id string, payload binary"
)


def record_id(key: Column, url: Column, digest: Column, copy: Column) -> Column:
    """A record's URI: the same for the same record in every run."""
    name = F.md5(F.to_json(F.struct(key.alias("k"), url.alias("u"), digest.alias("d"), copy.alias("c"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def resolve_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``records(key, url, html)`` with what each becomes in an archive.

    Of the records with equal payloads of at least ``min_bytes``, the one with
    the largest ``key`` (then url, nulls lowest) is the ``response``; the
    others are ``revisit`` records.  Smaller payloads are always written out.
    A null ``html`` is an empty payload.  Rows that repeat the response's key
    and url are revisits of it as well, all but one.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = records.select("key", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    originals = staged(
        rows.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest", "key", "url")
        .agg(F.count("*").alias("copies"))
        .groupBy("payload_digest")
        .agg(F.max(F.struct("key", "url", "copies")).alias("original"), F.sum("copies").alias("total"))
        .where("total > 1")
        .drop("total"),
        "warc-originals",
    )
    here = F.struct(F.col("key"), F.col("url"))
    is_original = F.col("original").isNull() | (here == F.struct("original.key", "original.url"))
    joined = rows.join(originals, "payload_digest", "left")
    found = joined.where(F.coalesce(F.col("original.copies"), F.lit(1)) == 1).withColumn("copy", F.when(is_original, 1).otherwise(2))
    if not originals.where("original.copies > 1").isEmpty():
        # The table repeats whole rows: number the copies of each.
        repeated = rows.join(originals.where("original.copies > 1"), "payload_digest")
        number = F.row_number().over(Window.partitionBy("payload_digest", "key", "url").orderBy("payload_bytes"))
        found = found.union(repeated.withColumn("copy", number + F.when(is_original, 0).otherwise(1)))
    return found.withColumn("record_type", F.when(F.col("copy") == 1, "response").otherwise("revisit"))


def header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def clean_url(url: Column) -> Column:
    """``url`` without line ends, which would end its header."""
    return F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")


def write_archives(records: DataFrame, folder: str, min_bytes: int = 1000, written_at: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``records(key, url, html)`` to new WARC files in ``folder``, each
    payload of at least ``min_bytes`` once."""
    resolved = resolve_revisits(records, min_bytes)
    mean = records.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)))).first()[0] or 0
    revisit, length = F.col("record_type") == "revisit", F.col("payload_bytes")
    body = F.when(revisit, F.lit("")).otherwise(F.decode("payload", "UTF-8"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length.cast("string"), F.lit("\r\n\r\n"))
    original = record_id(F.col("original.key"), F.col("original.url"), F.col("payload_digest"), F.lit(1))
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", record_id(F.col("key"), F.col("url"), F.col("payload_digest"), F.col("copy"))),
        header("WARC-Date", F.lit(written_at)),
        header("WARC-Target-URI", clean_url(F.col("url"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("WARC-Refers-To", F.when(revisit, original)),
        header("WARC-Refers-To-Target-URI", F.when(revisit, clean_url(F.col("original.url")))),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header("Record-Key", F.col("key").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"),
        F.lit("\r\n\r\n"),
        http,
        body,
    )
    per_file = max(1, int(ARCHIVE_BYTES / max(mean, 1000)))
    # A record ends with two line ends, which is what separates the lines of Spark's text files here.
    resolved.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", per_file
    ).text(folder)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file, by their stated lengths."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
        kept = headers.get("warc-type") != "revisit"
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "key": headers.get("record-key"),
            "url": headers.get("warc-target-uri"),
            "payload_digest": hashlib.sha1(payload).hexdigest() if kept else headers.get("warc-payload-digest", "").rpartition(":")[2],
            "payload_bytes": len(payload) if kept else None,
            "refers_to_id": headers.get("warc-refers-to"),
            "payload": payload,
        }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all ``*.gz`` archives in ``folder``.  Digest and length
    of a ``response`` are taken from the payload itself.  ``payloads=False``
    leaves the ``payload`` column null."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                    held += len(row["payload"])
                    rows.append(row if payloads else row | {"payload": None})
                    if held > ARCHIVE_BYTES // 4 or len(rows) >= 10_000:
                        yield frame(rows)
                        rows, held = [], 0
                if rows:
                    yield frame(rows)

    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows)
        return out.assign(key=pd.to_numeric(out["key"]).astype("Int64"), payload_bytes=out["payload_bytes"].astype("Int64"))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(parse, RECORD_SCHEMA)


def with_originals(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to``, the key of the response a revisit
    stands for, and that response's payload length."""
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("key").alias("refers_to"), F.col("payload_bytes").alias("_bytes")
    )
    return (
        records.join(originals, (F.col("refers_to_id") == F.col("_id")), "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes"))
        .drop("_id", "_bytes")
    )
