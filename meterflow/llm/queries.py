"""Named corpus queries: (spark, table_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (byte_pairs, embedding_links, exact_copies, near_copies, quality_model, repeated_lines,
                           repeated_passages, shards, source_mix, token_alignment, token_counts, token_files)
from meterflow.sources.tables import table_path


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def _tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_files_index(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store all documents as packed token ids and report where each one lies in the files."""
    return token_files.store_tokens(_table(spark, table_dir, "documents"), _tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def exact_copy_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents have the same text, white space aside, and which row of each group stays."""
    return exact_copies.find_exact_copies(_table(spark, table_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents by merge ranks, decode them again and report digests of both."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return byte_pairs.token_digests(_table(spark, table_dir, "documents"), ranks)


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Place all documents into 24 training shards that survive the addition of a 25th."""
    return shards.assign_shards(_table(spark, table_dir, "documents"), 24)


def source_mixture(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often a training mix of 150% of the corpus takes each document, sources weighing 5, 2, 1 in turn."""
    return source_mix.mix_sources(_table(spark, table_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def common_line_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """What stays of each document without the lines that ten or more documents share."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    kept = repeated_lines.apply_bitmaps(docs, repeated_lines.keep_bitmaps(docs, min_docs=10, min_chars=1))
    return kept.select("doc.doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2(F.coalesce("doc.text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the quality of all documents with a model learned from the labelled ones that are not held out."""
    docs = _table(spark, table_dir, "documents")
    model = quality_model.fit_quality(docs, _table(spark, table_dir, "labels"))
    return quality_model.score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def embedding_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which embeddings are near-duplicates (cosine of 0.95 or more), and which one of each group stays."""
    return embedding_links.link_embeddings(_table(spark, table_dir, "embeddings"), 0.95)


def repeated_passage_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """What stays of each document without passages of 200 bytes or more that occur elsewhere."""
    return repeated_passages.remove_repeated_passages(_table(spark, table_dir, "documents"), 200).drop("kept", "spans")


def near_copy_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents are near copies (five-word shingles, similarity of 0.8 or more), and which one of each group stays."""
    return near_copies.find_near_copies(_table(spark, table_dir, "documents"), 0.8)


def token_counts_per_document(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None,
                              cache_path: str | None = None) -> DataFrame:
    """How many tokens each document has, and which ones exceed a context of 1,024; counts come from the cache where it has them."""
    return token_counts.count_tokens(_table(spark, table_dir, "documents"), _tokenizer_file("byte_bpe_50k.json", tokenizer_dir), cache_path)


def tokenizer_alignment(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond on all documents."""
    return token_alignment.align_tokenizers(_table(spark, table_dir, "documents"), _tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                                            _tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
