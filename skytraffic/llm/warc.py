"""Web archives (WARC) as tables of chunks.

A payload travels as rows of record id and chunk number, so neither writing
nor reading ever holds a whole record outside its row: the writer compresses
chunk after chunk, and the reader returns chunks with the digest of the payload
up to there. Payloads that occur several times are stored once; the other
records are revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytraffic.llm.files import new_file, one_task_per_file, open_file

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
# Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("chunk", pa.int64()), ("data", pa.binary()),
                    ("bytes_so_far", pa.int64()), ("sha1_so_far", pa.string()), ("last", pa.bool_()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def with_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Pages with payload digests and the decision between response and revisit.

    Of pages with equal payloads of at least LEAST_REVISIT_BYTES, the one with
    the largest page_id is the response and the others refer to it; all other
    pages are responses. Rows that repeat a page_id with the same payload are
    treated alike, and pages without a page_id refer to one that has it. NULL
    counts as the empty payload.
    """
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), data.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.length("payload").cast("bigint"), "digest": F.sha2("payload", 256)})
    long = rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    # Only ids and digests move by digest; payloads move once, by page.
    revisits = long.distinct().join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("response_id"))) \
        .where(F.col("response_id").isNotNull()) \
        .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), F.col("response_id").alias("refers_to"))
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    return rows.join(revisits, same, "left").select(
        "page_id", "url", "payload", "payload_bytes", F.sha1("payload").alias("payload_digest"), "refers_to")


def _record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _header(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "X-Payload-Bytes": row["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP_HEADER) + (0 if revisit else row["payload_bytes"]),
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_name(row["refers_to"])}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + HTTP_HEADER


def write_archives(records: DataFrame, folder: str, date: str, chunk_bytes: int = CHUNK_BYTES) -> list[str]:
    """Write the rows of `with_revisits` as compressed archives, one per
    partition, and return their paths. `date` is the records' WARC-Date."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with new_file(folder, name) as file:
            member = None
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk"] == 0:
                        member = zlib.compressobj(3, wbits=31)  # each record can be read alone
                        file.write(member.compress(_header(row, date)))
                    file.write(member.compress(row["data"]))
                    if row["chunk"] == row["last_chunk"]:
                        file.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk_bytes) - 1, F.lit(0))
    chunks = records.withColumn("last_chunk", last).withColumn("chunk", F.explode(F.sequence(F.lit(0), "last_chunk")))
    data = F.when(F.col("refers_to").isNull(),
                  F.col("payload").substr((F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)))
    rows = chunks.select("page_id", "url", "refers_to", "payload_bytes", "payload_digest", "chunk", "last_chunk",
                         F.coalesce(data, F.lit(b"")).alias("data"))
    return sorted(row.path for row in rows.mapInArrow(write, "path string").collect())


def archive_chunks(file: pa.NativeFile, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The records of one archive as chunks, in order. A payload whose length or
    digest differs from its header raises an error."""
    with gzip.GzipFile(fileobj=file) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            left = int(fields["Content-Length"])
            while left > 0 and (line := stream.readline()):  # the HTTP header
                left -= len(line)
                if line == b"\r\n":
                    break
            ids = [re.search("-?[0-9]+", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")]
            page_id, refers_to = (int(found[0]) if found else None for found in ids)
            row = {"page_id": page_id, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": refers_to,
                   "payload_bytes": int(fields["X-Payload-Bytes"]),
                   "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
            digest, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(left, chunk_bytes))
                left, done = left - len(data), done + len(data)
                digest.update(data)
                last = not left or not data
                if last and row["record_type"] == "response" and \
                        (left or digest.hexdigest() != row["payload_digest"]):
                    raise ValueError(f"the payload of page {row['page_id']} is damaged")
                yield row | {"chunk": chunk, "data": data, "bytes_so_far": done,
                             "sha1_so_far": digest.hexdigest(), "last": last}
                chunk += 1
                if last:
                    break


def read_archives(spark: SparkSession, paths: list[str], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of all archives, one task per archive.

    payload_bytes and payload_digest describe the full payload, which a revisit
    doesn't carry: its only chunk is empty.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for path in listed.column("path").to_pylist():
                with open_file(path) as file:
                    rows, size = [], 0
                    for row in archive_chunks(file, chunk_bytes):
                        rows.append(row)
                        size += len(row["data"]) + 500
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    schema = ("page_id bigint, url string, record_type string, refers_to bigint, chunk bigint, data binary, "
              "bytes_so_far bigint, sha1_so_far string, last boolean, payload_bytes bigint, payload_digest string")
    return one_task_per_file(spark, [(path,) for path in paths], "path string").mapInArrow(read, schema)
