"""Web pages in WARC archives in which every record can be read on its own.

Spark's text writer gives an archive as one gzip stream, so a reader has to inflate
all that comes before a record. The normaliser inflates each such file once, from
start to end, and writes every record as a gzip member of its own, with a sidecar
index of offsets beside the archive. All files are written by Spark, to any storage
that it reaches, and a lost task writes its files anew.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import job_dir
from blotter.sources.tables import table_path

LEAST_REVISIT_BYTES = 100
_CHUNK = 1 << 16
_RECORD_END = "\r\n\r\n"
# The writer puts a separator after every row. An empty gzip member is one that
# readers of gzip files pass over.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def warc_records(pages: DataFrame, captured: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """One column, value: the WARC record of each row (page_id, url, html).

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with
    the smallest page_id is a response and the others revisit it. A null html is
    an empty payload. ``captured`` is the date of all records. Rows with a null
    page_id are left out.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", " ").alias("url"), payload.alias("html"))
    digests = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size"))
    digests = digests.where(F.col("size") >= LEAST_REVISIT_BYTES)
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
              .where("refers_to <> last").select("digest", "refers_to"))
    revisits = digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    again = F.col("refers_to").isNotNull()
    body = F.concat(F.lit(http), F.when(again, F.lit("")).otherwise(F.col("html")))
    fields = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"), F.lit(f"WARC-Date: {captured}"),
        F.when(F.col("url") != "", F.concat(F.lit("WARC-Target-URI: "), "url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2("html", 256)),
        F.when(again, F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("html"))),
        F.when(again, F.format_string("WARC-Refers-To: <urn:page:%d>", "refers_to")),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body"))]
    return (pages.join(revisits, "page_id", "left").withColumn("body", body)
            .select(F.concat(F.concat_ws("\r\n", *fields), F.lit(_RECORD_END), "body").alias("value")))


def write_monolithic(records: DataFrame, path: str) -> None:
    """Write :func:`warc_records` as archives that are one gzip stream each."""
    records.write.text(path, compression="gzip", lineSep=_RECORD_END)


def inflate(content: bytes) -> Iterator[tuple[int, bytes]]:
    """The inflated data of a gzip file bit by bit, each with the offset of its member."""
    start = at = 0
    stream = zlib.decompressobj(31)
    while at < len(content):
        data = stream.decompress(content[at:at + _CHUNK])
        at = min(at + _CHUNK, len(content))
        if data:
            yield start, data
        if stream.eof:
            start = at = at - len(stream.unused_data)
            stream = zlib.decompressobj(31)
    if at > start:
        raise ValueError("the gzip stream is cut off")


def records_in(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record's member offset, header fields and whole bytes, read in one pass."""
    held, offset, need, fields = bytearray(), 0, None, {}
    for start, data in inflate(content):
        if not held:
            offset = start
        held += data
        while True:
            if need is None:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                lines = held[:head].decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines[1:])
                need = head + 4 + int(fields["Content-Length"]) + len(_RECORD_END)
            if len(held) < need:
                break
            yield offset, fields, bytes(held[:need])
            del held[:need]
            need, offset = None, start
    if held:
        raise ValueError("the last record is cut off")


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", True)
            .load(path).select("path", "content"))


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite all archives below ``source`` with a gzip member for each record.

    For each archive, ``target`` gets a folder with the archive (``kind=warc``) and
    its index (``kind=index``), a gzip file of lines with the offset, length, id
    and type of each record.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name = posixpath.basename(path.as_py()).split(".")[0]
                offset, index, members, held = 0, [], [], 0
                for number, (_, fields, record) in enumerate(records_in(content.as_py())):
                    member = gzip.compress(record, 5, mtime=0)
                    line = f"{offset} {len(member)} {fields['WARC-Record-ID']} {fields['WARC-Type']}\n"
                    index.append((name, "index", number, gzip.compress(line.encode(), 1, mtime=0)))
                    members.append((name, "warc", number, member))
                    offset += len(member) + len(_EMPTY_MEMBER)
                    held += len(member)
                    if held > 1 << 22:
                        yield rows(members)
                        members, held = [], 0
                yield rows(members + index)

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.string(), pa.int64(), pa.binary()))], ["archive", "kind", "number", "member"])

    parts = _archives(spark, source).mapInArrow(run, "archive string, kind string, number long, member binary")
    (parts.sortWithinPartitions("archive", "kind", "number")
     .select("archive", "kind", F.col("member").cast("string").alias("value"))
     .write.partitionBy("archive", "kind").option("encoding", "ISO-8859-1")
     .text(target, lineSep=_EMPTY_MEMBER.decode("latin-1")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all normalised archives below ``path``.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to,
    archive and offset. Bytes and digest of a response come from the payload as
    it was read; those of a revisit are in its header.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda value: int(value.rpartition(":")[2].rstrip(">")) if value else None
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                found = []
                archive = path.as_py().rpartition("archive=")[2].split("/")[0]
                for offset, fields, record in records_in(content.as_py()):
                    payload = record[:-len(_RECORD_END)].split(b"\r\n\r\n", 2)[2]
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if fields["WARC-Type"] == "revisit":
                        size, digest = int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].rpartition(":")[2]
                    found.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                  page(fields.get("WARC-Refers-To")), archive, offset))
                columns = list(zip(*found)) or [[]] * 7
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset"])

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .where("path LIKE '%/kind=warc/%'").select("path", "content"))
    return files.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                 "refers_to long, archive string, offset long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, normalise these, and return what they hold."""
    folder = job_dir(spark, "warc", uuid.uuid4().hex)
    raw, final = (posixpath.join(folder, name) for name in ("raw", "final"))
    write_monolithic(warc_records(spark.read.parquet(table_path(tables_dir, "pages"))), raw)
    normalise_archives(spark, raw, final)
    return read_archives(spark, final)
