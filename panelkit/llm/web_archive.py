"""Write web pages as WARC files whose bytes depend on the pages alone, and read them back.

Pages are sorted by key and cut into shards at exact ranks of the keys, so the
shards do not depend on how the input was stored.  One task writes a shard and
starts a new file whenever the last one has reached a size.  Each file is written
under a temporary name.  Only files of successful tasks reach the manifest; they
get their final names, and readers open what the manifest lists.  A lost executor
thus leaves at most a temporary file behind.

A page whose text another page also has is written as a ``revisit`` record that
names the one full copy.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.ranks import values_at_ranks
from panelkit.session import materialize, path_exists, scratch_path
from panelkit.sources.tables import read_table

#: Bytes of payload that one task writes, and compressed bytes after which it starts a new file.
SHARD_BYTES, FILE_BYTES = 64 << 20, 16 << 20
#: Shorter payloads are written in full wherever they occur.
LEAST_REVISIT = 1000

ROWS = "shard int, key long, is_page boolean, url string, payload binary, digest string, refers_to long"
FILES = "name string, written_as string, records long, first_key long, last_key long, bytes long, sha1 string"
RECORDS = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, given as a path or as a URI that Arrow can open."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record, compressed by itself."""
    named = {"WARC-Type": kind, **fields, "WARC-Block-Digest": sha1_label(hashlib.sha1(block).digest()), "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)  # gzip without a time stamp
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def sha1_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record_id(digest: str, key: int | None, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{digest}/{key}/{copy}')}>"


class ArchiveFile:
    """A file being written under a temporary name; ``close`` returns its row of the manifest."""

    def __init__(self, system: fs.FileSystem, temporary: str, name: str, date: str):
        self.name, self.written_as = name, f"{temporary}/{name}.{uuid.uuid4().hex}"
        self.out, self.sha1 = system.open_output_stream(self.written_as, compression=None), hashlib.sha1()
        self.size, self.keys = 0, []
        self.add(record("warcinfo", {"WARC-Record-ID": record_id("", None, zlib.crc32(name.encode())), "WARC-Date": date,
                                     "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self.records = 0

    def add(self, packed: bytes) -> None:
        self.out.write(packed)
        self.sha1.update(packed)
        self.size += len(packed)

    def add_page(self, key: int | None, packed: bytes) -> None:
        self.add(packed)
        self.records += 1
        self.keys = [*self.keys[:1], key]

    def close(self) -> tuple:
        self.out.close()
        return self.name, self.written_as, self.records, self.keys[0], self.keys[-1], self.size, self.sha1.hexdigest()


def write_shards(rows: Iterator[pa.RecordBatch], folder: str, temporary: str, date: str, file_bytes: int, least: int) -> Iterator[tuple]:
    """Write sorted rows; of each key come first the payloads it shares with a later page, then its pages."""
    system, path = open_folder(f"{folder}/{temporary}")
    file, shard, number, last_key = None, None, 0, None
    elsewhere: dict[str, int] = {}
    written: dict[str, int] = {}
    for batch in rows:
        for i in range(len(batch)):
            at, key, is_page, url, payload, digest, refers_to = (c[i].as_py() for c in batch.columns)
            if key != last_key or key is None:
                elsewhere, written, last_key = {}, {}, key
            if not is_page:
                elsewhere[digest] = refers_to
                continue
            if file and (at != shard or file.size >= file_bytes):
                yield file.close()
                file = None
            if file is None:
                number, shard = number + 1 if at == shard else 0, at
                file = ArchiveFile(system, path, f"pages-{at:06d}-{number:05d}.warc.gz", date)
            sha1 = hashlib.sha1(payload)
            digest = sha1.hexdigest()
            copy = written[digest] = written.get(digest, -1) + 1
            response = elsewhere.get(digest, key if copy and len(payload) >= least else None)
            fields = {
                "WARC-Record-ID": record_id(digest, key, copy),
                "WARC-Date": date,
                "WARC-Target-URI": quote(url or f"urn:key:{key}", safe="%/:?#[]@!$&'()*+,;=~"),
                "WARC-Payload-Digest": sha1_label(sha1.digest()),
                "WARC-Profile": None if response is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": None if response is None else record_id(digest, response, 0),
                "X-Key": key,
                "X-Refers-To-Key": response,
                "Content-Type": "application/http;msgtype=response",
            }
            head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            kind, block = ("response", head + payload) if response is None else ("revisit", head)
            file.add_page(key, record(kind, fields, block))
    if file:
        yield file.close()


def earlier_copies(facts: DataFrame, least: int) -> DataFrame:
    """``(key, digest, refers_to)`` of pages whose payload a page with a larger key also has."""
    long = facts.where(F.col("size") >= least)
    last = long.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return long.join(last, "digest").where(F.col("key") < F.col("refers_to")).select("key", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
    shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, least_revisit: int = LEAST_REVISIT, date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page into a new ``folder`` that all executors can reach, and return the manifest.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with
    the largest key (a whole number) is written in full.  ``date`` stands in every
    record, as pages carry no time of their own.

    A null payload is empty.  A null url gives way to one made of the key.
    Pages without a key come first and are always written in full.  Of repeated
    rows the first is written in full, the others revisit it.  Other columns are
    not written.  An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    if path_exists(spark, f"{folder}/manifest"):
        raise ValueError(f"{folder} already holds archives")
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    named = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), content.alias("payload"))
    facts = materialize(named.select("key", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")), "page-digests")

    shards = max(-(-(facts.agg(F.sum("size")).first()[0] or 0) // shard_bytes), 1)
    cuts = F.transform(F.sequence(F.lit(1), F.lit(shards - 1)), lambda i: F.floor(i * F.col("total") / shards)) if shards > 1 else F.array().cast("array<bigint>")
    starts = np.sort(np.array([r["key"] for r in values_at_ranks(facts, [], "key", cuts).collect()], np.int64))  # 8 bytes a shard

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, np.asarray(keys.fill_null(-(1 << 63))), "right"), pa.int32())

    nothing = lambda **kinds: {name: F.lit(None).cast(kind) for name, kind in kinds.items()}
    copies = earlier_copies(facts, least_revisit).withColumns({"is_page": F.lit(False), **nothing(url="string", payload="binary")})
    rows = named.withColumns({"is_page": F.lit(True), **nothing(digest="string", refers_to="long")}).unionByName(copies)
    dealt = rows.withColumn("shard", shard_of("key")).repartitionById(shards, "shard")
    in_order = dealt.sortWithinPartitions("shard", "key", "is_page", "url", "payload")

    temporary = f"unfinished-{uuid.uuid4().hex}"
    system, path = open_folder(f"{folder}/{temporary}")
    system.create_dir(path)
    names = [f.split()[0] for f in FILES.split(", ")]
    kinds = pa.schema([(n, pa.int64() if f.endswith("long") else pa.string()) for n, f in zip(names, FILES.split(", "))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in write_shards(batches, folder, temporary, date, file_bytes, least_revisit):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], kinds)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, target = open_folder(folder)
        for batch in batches:
            for file in batch.to_pylist():
                # a task that runs again finds its files already moved
                if system.get_file_info(file["written_as"]).type != fs.FileType.NotFound:
                    system.move(file["written_as"], f"{target}/{file['name']}")
            yield batch

    written = materialize(in_order.select([c.split()[0] for c in ROWS.split(", ")]).mapInArrow(write, FILES), "archive-files")
    written.mapInArrow(finish, FILES).drop("written_as").write.parquet(f"{folder}/manifest")
    system.delete_dir(path)  # made above; holds what lost tasks left
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record of an archive."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while lines.readline():
            fields = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            yield fields, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each page in the archives that the manifest of ``folder`` lists.

    ``payload_digest`` is the SHA-1 in lower-case hex.  Of revisits it and
    ``payload_bytes`` describe the payload that they refer to, and ``payload`` is
    null, as it is everywhere without ``payloads``.  Raises if a payload does not
    have the digest that its record states.
    """
    names = spark.read.parquet(f"{folder}/manifest").select("name")
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        number = lambda text: None if text is None else int(text)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for fields, block in read_records(stream):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    full = fields["WARC-Type"] == "response"
                    if full and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{name}: {fields['WARC-Record-ID']} is damaged")
                    rows.append((number(fields.get("X-Key")), fields["WARC-Target-URI"], fields["WARC-Type"], number(fields.get("X-Refers-To-Key")),
                                 int(head.rpartition(b"Content-Length: ")[2]), digest.hex(), payload if full and payloads else None))
                    size += len(payload) if payloads else 100
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    tasks = min(max(names.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return names.repartition(tasks).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what they hold."""
    folder = scratch_path(spark, "web-archive")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
