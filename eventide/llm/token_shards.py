"""Write tokenized documents in training order as fixed-stride binary shards.

Documents, each closed by an end token, run on in sequences of equal length. A
keyed Feistel network permutes the sequence numbers ``0 .. n - 1``; numbers that
leave this range go through it again until they are inside (cycle-walking). The
result is the sequence's slot in training order. A shard file holds a range of
slots one after the other, so slot ``s`` stands at ``(s mod per_file) * stride``
and a reader can go on from any slot.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import open_folder, publish, stage
from eventide.llm.tokens import Tokenizer, id_type

ROUNDS = 6
SEQUENCES = "part long, position long, doc_ids array<long>, tokens int, ids binary"
WRITTEN = "temporary string, file string, slot long, byte_offset long, sequence long, tokens int, doc_ids array<long>, crc32 long"
READ_SLOTS = 1024
# Sequences are stored and shuffled compressed, which takes less disk than it costs time.
LEVEL = 9


def _scramble(x: np.ndarray, key: int) -> np.ndarray:
    x = (x ^ np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. size - 1`` applied to some of these numbers."""
    half = np.uint64(max((size - 1).bit_length() + 1, 2) // 2)
    mask = np.uint64((1 << int(half)) - 1)
    out, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for number in range(ROUNDS):
            left, right = right, left ^ (_scramble(right, (key * ROUNDS + number) & 0xFFFFFFFFFFFFFFFF) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: Tokenizer, length: int, end_id: int) -> DataFrame:
    """Cut the documents of each task into sequences; only its last one is padded, with ``end_id``."""
    kind = id_type(tokenizer.vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position = TaskContext.get().partitionId(), 0
        held, doc_ids, have = [], [], 0

        def full(ids: np.ndarray) -> dict:
            padded = np.full(length, end_id, kind)
            padded[: len(ids)] = ids
            return {"part": part, "position": position, "doc_ids": doc_ids, "tokens": len(ids), "ids": padded.tobytes()}

        schema = pa.schema([("part", pa.int64()), ("position", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.int32()), ("ids", pa.binary())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(tokenizer.encode(text), np.uint32(end_id))
                while len(ids):
                    doc_ids.append(doc_id)
                    held.append(ids[: length - have])
                    ids, have = ids[length - have :], have + len(held[-1])
                    if have == length:
                        rows.append(full(np.concatenate(held)))
                        held, doc_ids, have, position = [], [], 0, position + 1
            yield pa.RecordBatch.from_pylist(rows, schema)
        if have:
            yield pa.RecordBatch.from_pylist([full(np.concatenate(held))], schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, SEQUENCES)


def write_shards(
    docs: DataFrame, tokenizer: Tokenizer, folder: str, length: int = 1024, per_file: int = 16_384, key: int = 1, end_id: int = 0
) -> DataFrame:
    """Write all of ``docs`` (``doc_id, text``) to shard files in ``folder``.

    Returns one row per sequence: ``file, slot, byte_offset, sequence, tokens``
    (without padding), ``doc_ids`` and the ``crc32`` of its bytes. Null and
    empty texts hold just the end token; repeated rows are written as often as
    they come; an empty table gives no files.
    """
    cut = stage(sequences(docs, tokenizer, length, end_id), "sequences", LEVEL)
    parts = cut.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row per task
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    numbered = cut.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    size = cut.count()
    stride = length * np.dtype(id_type(tokenizer.vocabulary)).itemsize

    @F.arrow_udf("long")
    def slot_of(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(), size, key))

    @F.arrow_udf("binary")
    def pressed(ids: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor(LEVEL).compress
        return pa.array([press(i) for i in ids.to_pylist()], pa.binary())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        shard, out, temporary, unpress = None, None, "", zstandard.ZstdDecompressor().decompress
        for batch in batches:
            slots, rows = batch["slot"].to_pylist(), []
            for slot, ids in zip(slots, map(unpress, batch["ids"].to_pylist())):
                if slot // per_file != shard:
                    if out is not None:
                        out.close()
                    shard = slot // per_file
                    temporary = f"tokens-{shard:08d}.bin.{uuid.uuid4().hex}.tmp"
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                out.write(ids)
                rows.append((temporary, f"tokens-{shard:08d}.bin", slot % per_file * stride, zlib.crc32(ids)))
            names, files, offsets, sums = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(files, pa.string()), batch["slot"], pa.array(offsets, pa.int64()),
                 batch["sequence"], batch["tokens"], batch["doc_ids"], pa.array(sums, pa.int64())],
                names=[x.split()[0] for x in WRITTEN.split(", ")],
            )
        if out is not None:
            out.close()

    slots = numbered.withColumn("sequence", F.col("before") + F.col("position")).withColumn("slot", slot_of("sequence"))
    placed = slots.select("slot", "sequence", "tokens", "doc_ids", pressed("ids").alias("ids")).withColumn("shard", F.floor(F.col("slot") / per_file))
    ordered = placed.repartition(size // per_file + 1, "shard").sortWithinPartitions("slot").drop("shard")
    written = stage(ordered.mapInArrow(write, WRITTEN), "slots")
    publish(written.select("temporary", "file").distinct(), folder)
    return written.drop("temporary")


def read_from(written: DataFrame, folder: str, first_slot: int, length: int = 1024, width: int = 2) -> DataFrame:
    """``(slot, ids)`` of all sequences from ``first_slot`` on; each file is read in one go from there."""
    stride = length * width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for file, slot, offset in zip(*(batch[n].to_pylist() for n in ("file", "slot", "byte_offset"))):
                with store.open_input_file(f"{root}/{file}") as source:
                    source.seek(offset)
                    while data := source.read(stride * READ_SLOTS):
                        ids = [np.frombuffer(data[i : i + stride], f"<u{width}").astype(np.int32) for i in range(0, len(data), stride)]
                        yield pa.RecordBatch.from_pydict({"slot": list(range(slot, slot + len(ids))), "ids": pa.array(ids, pa.list_(pa.int32()))})
                        slot += len(ids)

    starts = written.where(F.col("slot") >= first_slot).groupBy("file").agg(F.min("slot").alias("slot"), F.min("byte_offset").alias("byte_offset"))
    return starts.mapInArrow(read, "slot long, ids array<int>")
