"""Token counts of a corpus through a cache that outlives the run.

Counting tokens means encoding every text, and most texts of a growing corpus
were counted before. The cache holds one count for each pair of a tokenizer
version and a content, both as digests. A run digests all texts, encodes only
the distinct contents that the cache lacks, and appends their counts.

The cache is a Parquet folder that is only ever appended to. A count depends on
nothing but its key, so an append that was repeated or cut short, or two runs at
once, leave at most equal rows behind, and readers merge those.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.joins import spread_join
from meterflow.llm.common import doc_texts, text_key, text_slices
from meterflow.llm.pieces import OPENING, PieceNumbers, per_text
from meterflow.llm.word_codes import send_package
from meterflow.session import materialize, new_run_dir

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


class TokenCounter:
    """Counts tokens as the library of a tokenizer file does: sentencepiece for .model files, tokenizers for all others.

    No begin, end or other special tokens are added. Special strings inside a
    text are handled as the library does by default.
    """

    def __init__(self, path: str):
        self.specials: list[str] = []
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.normalise, self.version = model.normalize, f"sentencepiece {sentencepiece.__version__}"
            self.space = "" if model.encode("x", out_type=str)[0].startswith("▁") else " "
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            import tokenizers
            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.normalise, self.version = model.normalizer and model.normalizer.normalize_str, f"tokenizers {tokenizers.__version__}"
            added = model.get_added_tokens_decoder().values()
            if any(token.rstrip or " " in token.content for token in added):
                raise ValueError(f"{path} has a special token that takes the space after it, so texts can't be counted by pieces")
            self.specials = [token.content for token in added]
            self.space = " "
            self.encode = lambda texts: model.encode_batch_fast(texts, add_special_tokens=False)
        with open(path, "rb") as file:
            self.version += " " + hashlib.file_digest(file, "sha256").hexdigest()
        self.pieces = PieceNumbers(self._learn, self._forget, mark_opening=True)
        self._forget()

    def _forget(self) -> None:
        self.lengths = np.zeros(0, dtype=np.int64)

    def _learn(self, pieces: list[str]) -> None:
        plain = [piece[:-1] if piece[-1:] == OPENING else self.space + piece for piece in pieces]
        self.lengths = np.concatenate([self.lengths, np.array([len(ids) for ids in self.encode(plain)], dtype=np.int64)])

    def count(self, texts: list[str]) -> np.ndarray:
        numbers, counts = self.pieces.of(texts)
        return per_text(self.lengths[numbers], counts)

    def digest(self, text: str) -> bytes:
        """Texts that the tokenizer's own normalisation makes equal share a digest, unless special strings are involved."""
        plain = self.normalise(text) if self.normalise else text
        if plain != text and any(special in text or special in plain for special in self.specials):
            return hashlib.sha256(b"as written " + text.encode()).digest()
        return hashlib.sha256(b"normalised " + plain.encode()).digest()


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """One per process."""
    return TokenCounter(path)


def _digested(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from meterflow.llm.token_counts import token_counter
        digest = token_counter(path).digest
        for part in text_slices(batches):
            digests = pa.array([digest(text) for text in part["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([part["row"], part["n_bytes"], digests], ["row", "n_bytes", "digest"])

    return run


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from meterflow.llm.token_counts import token_counter
        counter = token_counter(path)
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part["digest"], pa.array(counter.count(part["text"].to_pylist()))], ["digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``cache_path`` is a folder that all executors share; it is created when
    missing, and without one the run starts from an empty cache. NULL and
    empty texts have no tokens. One row comes back for each input row, those
    without a doc_id and repeated ones included. An empty table gives none.
    """
    spark = docs.sparkSession
    send_package(spark)
    version = hashlib.sha256(token_counter(tokenizer_path).version.encode()).hexdigest()
    cache_path = cache_path or new_run_dir(spark, "token-counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    counts = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)

    texts = doc_texts(docs).withColumn("row", F.struct("doc_id", text_key(F.col("text")).alias("text_key")))
    rows = materialize(texts.select("row", F.octet_length("text").cast("long").alias("n_bytes"), "text").mapInArrow(
        _digested(tokenizer_path), "row struct<doc_id:long,text_key:long>, n_bytes long, digest binary"))
    # One document stands for each missing content. Written as a table, a short list of them has a known size and is
    # broadcast, so that texts counted before aren't shuffled.
    missing = f"{new_run_dir(spark, 'uncounted-texts')}/rows"
    rows.groupBy("digest").agg(F.min("row").alias("row")).join(counts().select("digest"), "digest", "left_anti").write.parquet(missing)
    fresh = texts.join(spark.read.parquet(missing), "row").select("digest", "text").mapInArrow(
        _counted(tokenizer_path), "digest binary, n_tokens long")
    fresh.withColumn("tokenizer", F.lit(version)).repartition("digest").write.mode("append").parquet(cache_path)

    known = counts().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return spread_join(rows, known, "digest").select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
