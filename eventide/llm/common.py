"""Helpers that several corpus operations share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import new_run_dir

# Words are runs of characters other than the ASCII white space below.
WORD = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, name: str, level: int = 3) -> DataFrame:
    """Write ``df`` to the shared folder, compressed at ``level``, and read it back.

    Cuts the lineage: later steps read the files, so neither a second use nor
    a lost executor computes ``df`` again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", str(level)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def row_key(doc_id: Column, digest: Column) -> Column:
    """One key for a document row, also where ``doc_id`` is null or used twice."""
    return F.md5(F.concat_ws("|", F.coalesce(doc_id.cast("string"), F.lit("null")), digest))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``kept.row_key``, each once."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), text_digest(F.col("text"))))
    chosen = kept.select(F.col("row_key").alias(key))
    return keyed.join(chosen, key, "left_semi").dropDuplicates([key]).drop(key)


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a shared folder, for tasks that write files themselves."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    return pafs.FileSystem.from_uri(uri)


def publish(files: DataFrame, folder: str) -> DataFrame:
    """Give the files listed in ``files`` their final names and return the list, written once.

    ``files`` has a ``temporary`` and a ``file`` name per row and comes from the
    attempts that succeeded; what other attempts left is never named in it. A
    repeated attempt finds the file moved already.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for temporary, final in zip(batch["temporary"].to_pylist(), batch["file"].to_pylist()):
                if store.get_file_info(f"{root}/{temporary}").type != pafs.FileType.NotFound:
                    store.move(f"{root}/{temporary}", f"{root}/{final}")
            yield batch

    written = stage(files, "written-files")
    return stage(written.mapInArrow(move, written.schema), "manifest").drop("temporary")
