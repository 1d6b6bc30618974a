"""Web pages as WARC archives: written as whole gzip streams, then made seekable.

Spark's text writer puts a file into one gzip stream, from which nothing can be read without
inflating all before it. The normaliser inflates each such file once, from front to back, rewrites
every record as a gzip member of its own, and writes an index of where each one lies. Files are
read and written by Spark, so any storage that it knows will do, and a task holds one record at a
time.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import fresh_path
from tallyline.sources.tables import read_table

BREAK = "\r\n\r\n"
# A gzip member without content. Spark's text writer needs something between rows, and any gzip reader skips this.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
LEAST_REVISIT_BYTES = 1000
_FIELDS = "record_id string, record_type string, url string, payload_digest string, refers_to string, payload_bytes long"


def page_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One WARC record for each page, as a string column.

    Of pages with equal content of at least LEAST_REVISIT_BYTES, the one with the largest id is
    stored and the others only refer to it. A NULL page is empty, a NULL id or url is left blank.
    """
    page = pages.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url"),
                        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html")) \
        .withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    stored = page.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("stored")).where("stored is not null")
    revisit = F.coalesce(F.col("stored") != F.col("id"), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def urn(key: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))

    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), line("Content-Length", F.col("bytes").cast("string")),
                      F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, line("WARC-Refers-To", urn(F.col("stored")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length("answer").cast("string")), F.lit("\r\n"))
    return page.join(stored, "digest", "left").withColumn("answer", answer).select(F.concat(head, "answer").alias("record"))


def write_streams(records: DataFrame, path: str) -> None:
    """Write records as archives that are one gzip stream each."""
    records.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The inflated archives of a folder in order, cut at each blank line."""
    return spark.read.option("lineSep", BREAK).option("pathGlobFilter", "*.gz").text(path) \
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))


def records_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """Pieces of archives to the head and the body of each record."""
    gap = BREAK.encode()
    file, held, head, need = None, bytearray(), None, 0
    for batch in batches:
        for name, piece in zip(batch.column(0), batch.column(1), strict=True):
            if name != file:
                file, held, head = name, bytearray(), None
            held += piece.as_py() + gap
            while True:
                if head is None:
                    begin = len(held) - len(held.lstrip(b"\r\n"))
                    end = held.find(gap, begin)
                    if end < 0:
                        break
                    head = bytes(held[begin:end])
                    need = int(re.search(rb"(?im)^Content-Length: *([0-9]+)", head)[1])
                    del held[: end + len(gap)]
                if len(held) < need:
                    break
                yield head, bytes(held[:need])
                del held[:need]
                head = None


def described(head: bytes, body: bytes) -> tuple:
    """The fields of _FIELDS for a record."""
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    sent = re.search(rb"(?i)\r\nContent-Length: *([0-9]+)", body)

    def key(urn: str | None) -> str | None:
        return urn[len("<urn:page:") : -1] or None if urn else None

    return (key(fields.get("WARC-Record-ID")), fields.get("WARC-Type"), fields.get("WARC-Target-URI"),
            fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), key(fields.get("WARC-Refers-To")), int(sent[1]) if sent else len(body))


def _batched(rows: Iterator[tuple], names: list[str], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows to batches of a few hundred, or fewer if their binary values are large."""
    kinds = {"payload_bytes": pa.int64(), "offset": pa.int64(), "length": pa.int64(), "archive": pa.int32(), "member": pa.binary(), "payload": pa.binary()}
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, type=kinds.get(n, pa.string())) for v, n in zip(zip(*held, strict=True), names, strict=True)], names=names)

    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if len(held) == 500 or size > most_bytes:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


_NAMES = [f.split()[0] for f in _FIELDS.split(", ")]


def member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of archives to each record as a gzip member, and where it will lie in the new archive."""
    def rows() -> Iterator[tuple]:
        archive, offset = TaskContext.get().partitionId(), 0
        for head, body in records_of(batches):
            member = gzip.compress(head + BREAK.encode() + body + BREAK.encode(), 6, mtime=0)
            yield archive, offset, len(member), member, *described(head, body)
            offset += len(member) + len(EMPTY_MEMBER)
    return _batched(rows(), ["archive", "offset", "length", "member", *_NAMES])


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives of a folder with a gzip member for each record: archives in target/archives, the
    index (archive, offset, length and what the record is) in target/index. target must not exist."""
    members = _pieces(spark, source).mapInArrow(
        member_batches, f"archive int, offset long, length long, member binary, {_FIELDS}").persist(StorageLevel.DISK_ONLY)
    members.select(F.col("member").cast("string")).write.option("encoding", "ISO-8859-1") \
        .option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(f"{target}/archives")
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/archives")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        if part := re.match(r"part-([0-9]+)", status.getPath().getName()):
            files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, f"part-{int(part[1]):05d}.warc.gz"))
    members.drop("member").withColumn("archive", F.format_string("part-%05d.warc.gz", "archive")).write.parquet(f"{target}/index")
    members.unpersist()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of a folder of gzipped archives, with the payload of those that have one."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((*described(head, body), body.partition(BREAK.encode())[2]) for head, body in records_of(batches))
        return _batched(found, [*_NAMES, "payload"])
    return _pieces(spark, path).mapInArrow(rows, f"{_FIELDS}, payload binary")


def fetch_records(spark: SparkSession, target: str, wanted: Column) -> DataFrame:
    """(record_id, record) of the records in a normalised folder for which a condition on the index holds;
    inflates nothing else."""
    places = spark.read.parquet(f"{target}/index").where(wanted).groupBy("archive").agg(F.collect_list(F.struct("record_id", "offset", "length")).alias("at"))
    archives = spark.read.format("binaryFile").load(f"{target}/archives/*.warc.gz").select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, at in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                data = memoryview(content.as_buffer())
                found = [zlib.decompress(data[p["offset"] : p["offset"] + p["length"]], wbits=31) for p in at]
                yield pa.RecordBatch.from_arrays([pa.array([p["record_id"] for p in at]), pa.array(found)], names=["record_id", "record"])
    return archives.join(places, "archive").select("content", "at").mapInArrow(cut, "record_id string, record binary")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report what is read back from them."""
    streams, archives = fresh_path(spark, "streams"), fresh_path(spark, "archives")
    write_streams(page_records(read_table(spark, base_dir, "pages")), streams)
    normalise_archives(spark, streams, archives)
    stored = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return read_archives(spark, f"{archives}/archives").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", stored.alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
