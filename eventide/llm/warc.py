"""Write web pages to WARC archives and read them back.

Records are sorted by page and cut into shards of similar size, however ids are
spread; a shard's files roll over at a compressed size. Shards depend on the pages alone, and headers,
digests and record ids are made anew from the payload, so that the same pages
always give the same bytes. Tasks write under temporary names. Files get their
final names only once the manifest lists them.

Of pages with equal payloads, the one with the largest ``page_id`` is stored
and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import open_folder, publish, stage
from eventide.session import new_run_dir

SHARD_BYTES = 64 << 20
FILE_BYTES = 8 << 20
# Pages are counted in about this many ranges at most to cut the shards.
RANGES = 1 << 16
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "temporary string, file string, shard long, records long, bytes long"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member; a revisit has the response's headers but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Length": len(block),
        "Page-Id": page_id,
    }
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-Id": refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def decode_record(record: bytes) -> tuple:
    """The ``RECORDS`` columns of one record; raises ``ValueError`` if its payload was changed."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _headers(head)
    block = rest[: int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page_id, refers_to = (int(fields[n]) if n in fields else None for n in ("Page-Id", "Refers-To-Page-Id"))
    size = int(_headers(http)["Content-Length"])
    return page_id, fields["WARC-Target-URI"], None if revisit else payload, size, digest, fields["WARC-Type"], refers_to


def _order_key(page_id: Column, sha: Column) -> Column:
    """A text that sorts like ``(page_id, sha)``, null ids first."""
    unsigned = F.lpad(F.hex(page_id.bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    return F.concat(F.coalesce(F.concat(F.lit("1"), unsigned), F.lit("0")), sha)


def _count_up_to(cuts: list[str], rows: DataFrame, key: Column) -> Column:
    """How many of the sorted ``cuts`` are not above ``key``."""
    shared = rows.sparkSession.sparkContext.broadcast(cuts)

    @F.arrow_udf("long")
    def count(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(shared.value, k) for k in keys.to_pylist()], pa.int64())

    return count(key)


def _shard_starts(rows: DataFrame, shard_bytes: int) -> list[str]:
    """Keys at which a new shard begins, from the bytes between quantiles of all keys.

    The quantiles come from keys chosen by their hash, so they do not depend on
    how the rows are spread over tasks.
    """
    key = _order_key(F.col("page_id"), F.col("sha"))
    every = max(2 * rows.count() // RANGES, 1)
    cuts = sorted(r.key for r in rows.select(key.alias("key")).where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).distinct().collect())
    starts, before, shard = [], 0, 0
    for number, size in sorted(rows.groupBy(_count_up_to(cuts, rows, key)).agg(F.sum("bytes")).collect()):
        if before // shard_bytes > shard:
            starts.append(cuts[number - 1])
            shard = before // shard_bytes
        before += size
    return starts


def write_archive(pages: DataFrame, folder: str, date: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives in ``folder``; returns the manifest.

    A null page is an empty payload and a null address ``about:blank``. Of a
    row repeated with one ``page_id``, the first is stored and the rest refer to
    it. An empty table gives an empty manifest.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = stage(known.select("page_id", F.sha1("payload").alias("sha"), F.octet_length("payload").alias("bytes")), "page-digests")
    starts = _shard_starts(rows, shard_bytes)

    stored = rows.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Null ids cannot be referred to, so they count as smaller than any id.
    revisits = rows.join(stored.drop("n"), "sha").where("page_id < refers_to OR page_id IS NULL AND refers_to IS NOT NULL")
    # A row that names the response goes just before the pages that refer to it,
    # so that payloads are shuffled once, to their shard, and never for a join.
    named = known.withColumn("sha", F.sha1("payload")).unionByName(
        revisits.select("page_id", "sha", "refers_to").distinct(), allowMissingColumns=True
    )
    placed = named.withColumn("shard", _count_up_to(starts, rows, _order_key(F.col("page_id"), F.col("sha"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        shard, number, out, name, row, last = None, 0, None, "", None, None
        referring, response = None, None

        def close() -> Iterator[pa.RecordBatch]:
            if out is not None:
                row["bytes"] = out.tell()
                out.close()
                yield pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for page in batch.to_pylist():
                own = (page["page_id"], page["sha"])
                if page["refers_to"] is not None:
                    referring, response = own, page["refers_to"]
                    continue
                if page["shard"] != shard or out.tell() >= file_bytes:
                    yield from close()
                    number = number + 1 if page["shard"] == shard else 0
                    shard = page["shard"]
                    name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    row = {"temporary": f"{name}.{uuid.uuid4().hex}.tmp", "file": name, "shard": shard, "records": 0, "bytes": 0}
                    out = store.open_output_stream(f"{root}/{row['temporary']}", compression=None)
                again = own == last
                refers_to = response if own == referring else page["page_id"] if again else None
                out.write(encode_record(page["page_id"], page["url"], page["payload"], refers_to, again or refers_to is not None, date))
                row["records"] += 1
                last = own
        yield from close()

    ordered = placed.repartitionById(len(starts) + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "page_id", "sha", F.asc_nulls_last("refers_to"), "url")
    return publish(ordered.mapInArrow(write, FILES), folder)


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the manifest's files, one file at a time per task and one record in memory."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        names = [x.split()[0] for x in RECORDS.split(", ")]
        kinds = {"url": pa.string(), "payload": pa.binary(), "payload_digest": pa.string(), "record_type": pa.string()}
        schema = pa.schema([(n, kinds.get(n, pa.int64())) for n in names])
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{file}", compression=None) as source:
                    for record in _members(source):
                        rows.append(dict(zip(names, decode_record(record))))
                        held += len(record)
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest.select("file")
    return files.repartition(max(files.count(), 1), "file").mapInArrow(read, RECORDS)


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, each unpacked."""
    unpack, parts, data = zlib.decompressobj(31), [], source.read(READ_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or source.read(READ_BYTES)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives on the storage that all executors share."""
    return new_run_dir(pages.sparkSession, "archive")
