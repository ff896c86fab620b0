"""Turn raw documents into packed training windows, one corpus operation after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns all that it keeps;
``run`` writes that to the shared folder and hands it to the next stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import free_name, keep_rows, stage
from eventide.llm.exact_dedup import exact_dedup
from eventide.llm.jobs import KEEP_SCORE, default_vocabulary
from eventide.llm.mixing import mix, take
from eventide.llm.packing import pack
from eventide.llm.quality import fit_quality, quality_score
from eventide.llm.simhash_dedup import near_duplicates
from eventide.llm.tokens import Tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted to ``labels``, rejects.

    Null texts count as empty. Repeated rows all stay or all go.
    """
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = free_name(docs, "score")
    scored = docs.withColumn(score, quality_score(F.col("text"), model, docs))
    return scored.where(F.col(score) >= KEEP_SCORE).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text, that with the largest ``doc_id``; null counts as empty."""
    return keep_rows(docs, exact_dedup(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Texts without words are near duplicates of each other.
    """
    return keep_rows(docs, near_duplicates(docs, shingle_words=4, radius=4).where("stays"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, keep, cut or drop documents so that sources have their target weights.

    A null source is one of its own; documents without words are left out.
    """
    return take(docs, mix(docs, weights=(5, 2, 1)))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into windows of 1,024 tokens; a null or empty text is one end token."""
    return pack(docs, Tokenizer(spark, default_vocabulary()), window=1024)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
