"""Web archives (WARC) compressed record by record with a shared Zstandard dictionary.

Each task writes its pages to archives of its own. It trains a dictionary on the
first records, stores it in a leading skippable frame, and compresses every
record as a separate frame with it, so any record can be read alone. Pages with
an earlier page's payload become revisit records that hold no payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.workspace import stored
from murmuration.session import scratch_dir

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that a .warc.zst file begins with
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 21
ARCHIVE_BYTES = 1 << 30
REVISIT_LEAST = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, such as ``file:/..`` or ``hdfs://..``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``refers_to`` with the HTTP head only."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    name = uuid.uuid4().urn if page_id is None else f"{_PAGE}{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{_PAGE}{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from sample records; with too few to train on, their plain text serves as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _archives(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write records to new archives in ``folder``; yields each archive's name and record count."""
    system, path = open_folder(folder)
    records = iter(records)
    more = True
    while more:
        sample: list[bytes] = []
        size = 0
        for item in records:
            sample.append(item)
            size += len(item)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        dictionary = train_dictionary(sample)
        content = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=6, dict_data=dictionary)
        # A task that runs again writes under a new name; only names that are returned are read.
        name = f"{uuid.uuid4().hex}.warc.zst"
        more, n = False, 0
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
            for item in sample:
                out.write(compressor.compress(item))
                n += 1
            sample.clear()
            for item in records:
                out.write(compressor.compress(item))
                n += 1
                if out.tell() >= ARCHIVE_BYTES:
                    more = True
                    break
        yield name, n


def read_archive(folder: str, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive, in order."""
    system, path = open_folder(folder)
    with system.open_input_stream(f"{path}/{name}") as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{name} does not begin with a dictionary frame")
        content = source.read(size)
        kind = zstandard.DICT_TYPE_AUTO if content[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
        plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=kind))
        with plain.stream_reader(source, read_across_frames=True) as frames:
            left = b""
            while True:
                while b"\r\n\r\n" not in left and (chunk := frames.read(1 << 16)):
                    left += chunk
                if not left:
                    return
                head, left = left.split(b"\r\n\r\n", 1)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                fields = {k.lower(): v for k, v in fields.items()}
                parts, need = [left], int(fields["content-length"]) + 4 - len(left)
                while need > 0:
                    parts.append(frames.read(need))
                    need -= len(parts[-1])
                    if not parts[-1]:
                        raise ValueError(f"{name} ends inside a record")
                whole = b"".join(parts)
                end = int(fields["content-length"])
                left = whole[end + 4 :]
                yield fields, whole[:end]


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every page and return (archive, records), the archives written.

    Among pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a response and the others revisit it; of rows that repeat this
    id and payload, one is the response. Null ids come last. A null page has an
    empty payload; smaller payloads are always responses. ``folder`` must be one
    that all executors share.
    """
    text = F.coalesce(F.col(html), F.lit(""))
    last = (1 << 63) - 1
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), text.alias("html"), F.sha2(text.cast("binary"), 256).alias("digest"))
    full = rows.where(F.octet_length("html") >= REVISIT_LEAST).groupBy("digest", F.coalesce("page_id", F.lit(last)).alias("id")).agg(F.count("*").alias("n"))
    firsts = full.groupBy("digest").agg(F.min(F.struct("id", "n")).alias("first"), F.sum("n").alias("all")).where("all > 1")
    firsts = stored(firsts.select("digest", F.col("first.id").alias("first_id"), F.col("first.n").alias("ties")), "repeated-pages")
    joined = rows.join(firsts, "digest", "left").withColumn("is_first", F.coalesce("page_id", F.lit(last)) == F.col("first_id"))
    if not firsts.where("ties > 1").isEmpty():
        tied = F.coalesce(F.col("is_first") & (F.col("ties") > 1), F.lit(False))
        order = Window.partitionBy("digest").orderBy("url")
        ranked = joined.where(tied).withColumn("is_first", F.row_number().over(order) == 1)
        joined = joined.where(~tied).unionByName(ranked)
    refers_to = F.when(~F.col("is_first"), F.col("first_id"))
    planned = joined.select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, address, content, digest, first in zip(*batch.columns, strict=True):
                    yield record(page.as_py(), address.as_py(), content.as_py().encode(), digest.as_py(), first.as_py(), date)

        for name, n in _archives(records(), folder):
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], names=["archive", "records"])

    return stored(planned.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) for every record in ``archives``.

    The payload of a response is measured and hashed anew; a revisit names both of the page it refers to.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def number(name: str | None) -> int | None:
        return int(name.strip("<>").removeprefix(_PAGE)) if name and _PAGE in name else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                for fields, block in read_archive(folder, name):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    kind = fields["warc-type"]
                    if kind == "revisit":
                        size, digest = int(http.rsplit(b"Content-Length: ", 1)[1]), fields["warc-payload-digest"].removeprefix("sha256:")
                    else:
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((number(fields["warc-record-id"]), size, digest, kind, number(fields.get("warc-refers-to"))))
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(read, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read all records back."""
    folder = scratch_dir(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder), folder)
