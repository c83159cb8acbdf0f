"""Web archives (WARC) that hold each payload once.

Crawls fetch the same page again and again. Writing shuffles the records'
headers by payload digest: of records with equal payloads one is kept whole as
the response, and the others become revisits that name it. Reading joins
revisits to their responses again, which gives every record its payload back.

Spark's own text writer and binary reader do all file access, so archives can
lie in any store that Spark reaches. A record ends with two line breaks, just
what the writer puts between lines. Each task writes one archive, compressed as
a whole, about as large as the partition that it reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.batches import map_batches
from feedhouse.session import run_folder

BREAK = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The payload goes to Spark in groups of about this many bytes.
BATCH_BYTES = 8 << 20

RECORDS = """record_id string, record_type string, key string, target_uri string, date string,
    payload_digest string, payload_bytes long, refers_to string, payload binary"""


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks in a value would
    end the line, so they are written as in URLs."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(BREAK)), F.lit(""))


def _record_id(*parts: Column) -> Column:
    digest = F.md5(F.to_json(F.struct(*parts)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 1000, date: datetime | None = None
) -> None:
    """Write one record for each row of ``pages`` to gzipped archives in the
    new folder ``folder``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, that with the
    greatest key is written as response, the others as revisits of it; smaller
    payloads are all written whole. Rows that share the greatest key are all
    responses, as are equal payloads without any key. A null payload counts as
    empty, a null URL or key gets no header line. An empty table gives an archive
    without records. ``date`` (default: now) is written as time of every record.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").cast("string").alias("url"), body.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    rows = rows.withColumn("record_id", _record_id(F.col("key").alias("key"), F.col("url").alias("url"), F.col("digest").alias("digest")))
    headers = rows.where((F.col("bytes") >= least_bytes) & F.col("key").isNotNull())
    kept = run_folder(spark, "archive-originals")
    (
        headers.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("key", "record_id", "url")).alias("original"))
        .where(F.col("copies") > 1)
        .select("digest", "original")
        # Written, so that Spark knows the size when it plans the join.
        .write.parquet(kept)
    )
    found = rows.join(spark.read.parquet(kept), "digest", "left")
    first = F.col("original.key")
    again = F.coalesce((F.col("bytes") >= least_bytes) & first.isNotNull() & ~F.col("key").eqNullSafe(first), F.lit(False))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Length: "), F.col("bytes").cast("string"), F.lit(BREAK * 2))
    block = F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))
    now = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.lit(now)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Profile", F.when(again, F.lit(SAME_PAYLOAD))),
        _line("WARC-Refers-To", F.when(again, F.col("original.record_id"))),
        _line("WARC-Refers-To-Target-URI", F.when(again, F.col("original.url"))),
        _line("Source-Key", F.col("key").cast("string")),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", block.cast("string")),
        F.lit(BREAK),
    )
    text = F.concat(header.cast("binary"), http.cast("binary"), F.when(again, F.lit("").cast("binary")).otherwise(F.col("payload")))
    found.select(text.cast("string").alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(folder)


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-cased name, and the block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"the archive ends inside record {fields.get('warc-record-id')}")
        yield fields, block


def _digest(field: str | None) -> str | None:
    """A labelled SHA-1 digest, usually in base 32, as lower-case hex."""
    value = (field or "").rpartition(":")[2]
    return (base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()) or None


def _row(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    http = fields.get("content-type", "").startswith("application/http")
    body = block.partition(b"\r\n\r\n")[2] if http else block
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "key": fields.get("source-key"),
        "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "payload_digest": _digest(fields.get("warc-payload-digest")) if revisit else hashlib.sha1(body).hexdigest(),
        "payload_bytes": None if revisit else len(body), "refers_to": fields.get("warc-refers-to"), "payload": body if payloads and not revisit else None,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, gzipped or not, whoever wrote
    them: one row each with the columns of ``RECORDS``.

    ``payload_digest`` is the payload's SHA-1 in hex, computed anew but for
    revisits, which state it. These have neither payload nor size before
    ``resolve_revisits`` finds them; without ``payloads``, no payload is returned.
    A task holds one archive of up to 2 GB, compressed, and one record; one that
    ends early or isn't a WARC file raises an error.
    """
    schema = pa.schema(
        [(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
         for n in (c.split()[0] for c in RECORDS.split(","))]
    )

    def run(batches):
        rows, held = [], 0
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer()
                stream = io.BufferedReader(pa.BufferReader(data))
                if data.size > 1 and data.slice(0, 2).to_pybytes() == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                for fields, block in parse(stream):
                    rows.append(_row(fields, block, payloads))
                    held += 1000 + (len(block) if payloads else 0)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return map_batches(files.select("content"), run, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``original_key``, and with the size and payload of the
    response for each revisit. One whose response isn't among the records keeps
    nulls there. Read ``records`` from a table if they are costly to make."""
    own = ["record_id", "payload_bytes", "payload", "key"]
    responses = records.where(F.col("record_type") == "response").dropDuplicates(["record_id"]).select(*(F.col(c).alias(f"original_{c}") for c in own))
    revisits = records.where(F.col("record_type") == "revisit").join(responses, F.col("refers_to") == F.col("original_record_id"), "left")
    filled = {c: F.col(f"original_{c}") for c in ("payload_bytes", "payload")}
    revisits = revisits.withColumns(filled).select(*records.columns, "original_key")
    others = records.where(F.col("record_type") != "revisit").withColumn("original_key", F.lit(None).cast("string"))
    return others.unionByName(revisits)
