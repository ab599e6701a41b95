"""WARC archives of pages: a deterministic sharded writer and a reader.

Records are sorted by page, each is a gzip member of its own, and a file ends
once its compressed size reaches a limit.  Tasks write files under temporary
names and report them in a manifest; only files in the manifest get their
final names, so what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from math import isqrt
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from loadledger.llm.common import written
from loadledger.session import job_dir

CAPTURED = "2000-01-01T00:00:00Z"
ROLL_BYTES = 64 << 20
#: The most payload that one task writes.
SHARD_BYTES = 1 << 30
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; object stores and HDFS work like shared disks."""
    return fs.FileSystem.from_uri("file://" + folder[5:] if folder.startswith("file:/") and folder[6:7] != "/" else folder)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One WARC record: the HTTP response with its payload, or a revisit with the HTTP headers alone."""
    digest = hashlib.sha1(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload

    def sha1(value) -> str:
        return f"sha1:{base64.b32encode(value.digest()).decode()}"

    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id, digest.hexdigest())),
        ("WARC-Date", captured),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Profile", None if refers_to is None else PROFILE),
        ("WARC-Refers-To", None if refers_to is None else _record_id(refers_to, digest.hexdigest())),
        ("WARC-Payload-Digest", sha1(digest)),
        ("WARC-Block-Digest", sha1(hashlib.sha1(block))),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields if v is not None), "\r\n"]).encode() + block + b"\r\n\r\n"


def _writer(folder: str, roll_bytes: int, captured: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        system.create_dir(path, recursive=True)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        file, number, size, records = None, 0, 0, 0

        def closed() -> pa.RecordBatch:
            file.close()
            final = f"pages-{shard:05d}-{number:05d}.warc.gz"
            return pa.RecordBatch.from_pylist([{"file": final, "written_as": f".{final}.{attempt}", "records": records, "bytes": size}])

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                if file is None:
                    file = system.open_output_stream(f"{path}/.pages-{shard:05d}-{number:05d}.warc.gz.{attempt}", compression=None)
                member = gzip.compress(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), captured), 6, mtime=0)
                file.write(member)
                size, records = size + len(member), records + 1
                if size >= roll_bytes:
                    yield closed()
                    file, number, size, records = None, number + 1, 0, 0
        if file is not None:
            yield closed()

    return run


def _committer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated task finds the file under its final name already.
                if system.get_file_info(f"{path}/{row['written_as']}").type != fs.FileType.NotFound:
                    system.move(f"{path}/{row['written_as']}", f"{path}/{row['file']}")
            yield batch.select(["file", "records", "bytes"])

    return run


def in_shards(rows: DataFrame) -> DataFrame:
    """``rows`` (page_id, payload) dealt to one partition per shard, each a range of page ids.

    The borders come from exact sums of payload bytes, so they depend on the
    rows alone, not on a sample or on how the rows lie in files.  Shards grow
    with the root of the whole up to 1 GB.  Rows without an id go to the first
    shard; rows with equal ids stay together.
    """
    sizes = written(rows.groupBy("page_id").agg(F.sum(F.length("payload") + 1).alias("bytes")), "warc-sizes")
    total, n, low, high = sizes.agg(F.sum("bytes"), F.count("page_id"), F.min("page_id"), F.max("page_id")).first()
    if not n:
        return rows.coalesce(1)
    shard_bytes = min(SHARD_BYTES, isqrt(total << 20) + 1)
    # A running sum in two steps, over about as many stretches of ids as the root of their number.
    bits = ((high - low) // (isqrt(n) + 1)).bit_length()
    stretch = F.shiftright("page_id", min(bits, 63)).alias("stretch")
    ids = sizes.where("page_id is not null").select("page_id", "bytes", stretch)
    ahead = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = ids.groupBy("stretch").agg(F.sum("bytes").alias("all")).select("stretch", F.coalesce(F.sum("all").over(ahead), F.lit(0)).alias("base"))
    inside = Window.partitionBy("stretch").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("base") + F.coalesce(F.sum("bytes").over(inside), F.lit(0))
    starts = ids.join(bases, "stretch").withColumn("shard", F.floor(before / shard_bytes).cast("int")).groupBy("stretch", "shard").agg(
        F.min("page_id").alias("first"))
    starts = written(starts.groupBy("stretch").agg(F.collect_list(F.struct("first", "shard")).alias("starts")), "warc-shards")
    shards = starts.agg(F.max(F.array_max("starts.shard"))).first()[0] + 1
    own = F.array_max(F.filter("starts", lambda start: start["first"] <= F.col("page_id")))["shard"]
    placed = rows.withColumn("stretch", stretch).join(starts, "stretch", "left").withColumn("shard", F.coalesce(own, F.lit(0)))
    return placed.select(*rows.columns, "shard").repartitionById(shards, "shard").drop("shard")


def write_archives(
    pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    roll_bytes: int = ROLL_BYTES, captured: str = CAPTURED,
) -> tuple[str, DataFrame]:
    """Write a record per row; returns the folder and its manifest: file, records, bytes.

    Of records with equal payloads of at least 1000 bytes, the one with the
    largest page id is a response and the others are revisits of it.  Smaller
    payloads are all responses, and so are rows that share the largest id.  A
    null payload is empty; a null id or URL leaves its field out.  ``folder``
    must be new and reachable from every executor; by default it lies in the
    session's shared folder.  The manifest is kept there as ``manifest``.
    The same rows give the same files, byte by byte, in any order or partitioning.
    """
    folder = folder or job_dir(pages.sparkSession, "warc", fresh=True)
    payload = F.encode(F.coalesce(F.col(payload_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    copies = written(rows.where("digest is not null").groupBy("digest").agg(
        F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-copies")
    rows = rows.join(copies, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest")).alias("refers_to"))
    ordered = in_shards(rows).sortWithinPartitions("page_id", "url", F.sha1("payload"))
    files = written(ordered.mapInArrow(_writer(folder, roll_bytes, captured), "file string, written_as string, records long, bytes long"), "warc-files")
    files.mapInArrow(_committer(folder), "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return folder, pages.sparkSession.read.parquet(f"{folder}/manifest")


def records(stream, with_payload: bool) -> Iterator[dict]:
    """The records of an open archive, one at a time; fails if a payload doesn't fit its digest."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while line := lines.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not the start of a record: {line[:40]!r}")
            fields = {}
            while (line := lines.readline()) != b"\r\n":
                key, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[key] = value
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            head, _, payload = block.partition(b"\r\n\r\n")
            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            size = int(head.rpartition(b"Content-Length: ")[2])
            revisit = fields["WARC-Type"] == "revisit"
            if not revisit and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
            page, other = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
            yield {"page_id": page and int(page), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                   "payload_digest": digest, "payload_bytes": size, "refers_to": other and int(other),
                   "payload": payload if with_payload and not revisit else None}


def _reader(folder: str, with_payload: bool):
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                held = []
                for row in records(stream, with_payload):
                    held.append(row)
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return run


def read_archives(folder: str, manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the files that the manifest lists, a file to a task.

    Columns: page_id, url, record_type, payload_digest (hex SHA-1),
    payload_bytes, refers_to, payload (null for revisits).
    """
    files = manifest.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(_reader(folder, with_payload), RECORD)
