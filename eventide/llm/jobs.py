"""Each corpus operation applied to the tables of one folder.

Every function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
as a whole and returns one DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.divergence import divergence
from eventide.llm.exact_dedup import exact_dedup
from eventide.llm.main_text import extract
from eventide.llm.manifest import fold, leaf_digest, proof_digest, prove
from eventide.llm.mixing import mix
from eventide.llm.packing import pack
from eventide.llm.passages import without_repeats
from eventide.llm.quality import QualityModel, fit_quality, quality_score
from eventide.llm.simhash_dedup import near_duplicates
from eventide.llm.surrogates import replace_personal_data
from eventide.llm.token_shards import write_shards
from eventide.llm.tokens import Tokenizer
from eventide.llm.vector_search import build_index as build_vector_index
from eventide.llm.vector_search import top_k, whole_components
from eventide.llm.warc import archive_folder, read_archive, write_archive
from eventide.session import new_run_dir

# Documents that score less are dropped.
KEEP_SCORE = 0.3


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each distinct text, with one row per document."""
    decisions = exact_dedup(_table(spark, tables_dir, "documents"))
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link at four or fewer bits."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all documents packed into windows of 1,024 tokens beside similar documents."""
    tokenizer = Tokenizer(spark, vocabulary or default_vocabulary())
    pieces = pack(_table(spark, tables_dir, "documents"), tokenizer, window=1024, end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from each document."""
    mixed = mix(_table(spark, tables_dir, "documents"), weights=(5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_quality(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The quality model of a folder's ``documents`` and ``labels``, without the held-out rows."""
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_quality(_table(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = _table(spark, tables_dir, "documents")
    score = quality_score(F.col("text"), learned_quality(spark, tables_dir), docs)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    embeddings = _table(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", whole_components(F.col("embedding"), scale=1024).alias("vector"))
    return top_k(build_vector_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = _table(spark, tables_dir, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as read back from the WARC archives it was written to."""
    pages = _table(spark, tables_dir, "pages")
    folder = archive_folder(pages)
    records = read_archive(write_archive(pages, folder, date="2026-01-01T00:00:00Z"), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def training_order(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Slot, file and check sum of every 1,024-token sequence of the documents in training order."""
    folder = new_run_dir(spark, "token-shards")
    tokenizer = Tokenizer(spark, vocabulary or default_vocabulary())
    return write_shards(_table(spark, tables_dir, "documents"), tokenizer, folder, length=1024)


def private_texts(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates for personal data.

    With the same secret ``key``, surrogates are the same in every run. Without
    one they depend on a random key that is not kept.
    """
    return replace_personal_data(_table(spark, tables_dir, "documents"), key or secrets.token_hex(32))


def manifest_check(docs: DataFrame, current: Column) -> DataFrame:
    """Proofs of all documents, and whether what a document holds now still leads to the root.

    ``current`` gives its number of characters now.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang")]
    leaves = docs.select(
        "doc_id", "lang", leaf_digest(*fields, F.col("n_chars"), F.col("text")).alias("leaf"),
        leaf_digest(*fields, current, F.col("text")).alias("found"),
    )
    proven = prove(leaves, group="lang", order="doc_id")
    folded = proven.withColumn("folded_root", fold(F.col("found"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 50 words or more that an earlier one holds."""
    kept = without_repeats(_table(spark, tables_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source."""
    return divergence(_table(spark, tables_dir, "documents"), min_docs=10, top_terms=10)
