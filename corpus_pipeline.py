"""From raw documents to training tokens: quality, shared lines, near copies, source mix, token ids.

Each stage takes (spark, docs, table_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import byte_pairs, near_copies, quality_model, repeated_lines, source_mix
from meterflow.session import new_run_dir
from meterflow.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the documents that a classifier learned from ``labels`` rejects."""
    labels = spark.read.parquet(table_path(table_dir, "labels"))
    return quality_model.keep_good(docs, quality_model.fit_quality(docs, labels))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share, but for their first occurrence: of equal documents, one keeps its text."""
    return repeated_lines.drop_common_lines(docs, min_docs=10, keep_first=True)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are alike at 0.8 or more."""
    return near_copies.drop_near_copies(docs, least=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources' word totals meet their target weights."""
    return source_mix.take_copies(docs, source_mix.mix_sources(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token ids of each document, with the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.encode_documents(docs, ranks)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored in the shared work folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
