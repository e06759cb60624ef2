"""A text quality classifier on hashed word and character n-gram vectors.

A document is the average of learned vectors, one for each of its words and
byte n-grams, hashed into a fixed number of buckets. A softmax over two
classes reads the average. Vectors and output weights are learned together by
stochastic gradient descent in numpy on a bounded sample of labelled
documents; scoring then runs over all documents in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import SPACES, doc_texts, joined_bytes, text_key, text_slices, word_hashes

BUCKETS = 1 << 16
NGRAMS = (3, 5)
#: Each byte of a slice takes about a hundred bytes of working memory.
SLICE_BYTES = 1 << 19


def _mixed(values: np.ndarray) -> np.ndarray:
    """Multiply, then take the highest bits as the bucket."""
    return ((values * np.uint32(2654435769)) >> np.uint32(16)).astype(np.int64)


def _ngrams(data: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that stay inside a row, and their rows."""
    if len(data) < n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    wide = data.astype(np.uint32)
    value = np.full(len(data) - n + 1, n, dtype=np.uint32)
    for k in range(n):
        value = value * np.uint32(257) + wide[k:len(data) - n + 1 + k]
    inside = rows[:len(value)] == rows[n - 1:]
    return _mixed(value[inside]), rows[:len(value)][inside]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, of = word_hashes(data, offsets)
    return (words >> np.uint64(48)).astype(np.int64), of


def features(data: np.ndarray, offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams and words with the row that each belongs to, in parts of bounded size.

    One very long text is cut at white space after every ``most`` bytes. Its
    n-grams reach over the cuts, so the parts add up to the whole text's features.
    """
    if len(data) <= 2 * most or len(offsets) > 2:
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for part in (*(_ngrams(data, rows, n) for n in NGRAMS), _words(data, offsets)):
            yield part
        return
    start = 0
    while start < len(data):
        stop = start + most
        while stop < len(data) and data[stop] not in SPACES:
            stop += 1
        for n in NGRAMS:
            reach = data[start:stop + n - 1]
            yield _ngrams(reach, np.zeros(len(reach), dtype=np.int64), n)
        yield _words(data[start:stop], np.array([0, len(data[start:stop])]))
        start = stop


def _counts(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and how often they occur, in the smallest types that hold them."""
    out = []
    for text in texts:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        n = sum((np.bincount(buckets, minlength=BUCKETS) for buckets, _ in features(data, np.array([0, len(data)]))), np.zeros(BUCKETS, dtype=np.int64))
        buckets = np.flatnonzero(n)
        out.append((buckets.astype(np.uint16), n[buckets].astype(np.uint32)))
    return out


class QualityModel:
    """Bucket vectors (buckets x dimensions) and softmax weights (dimensions x 2) with a bias."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.vectors, self.weights, self.bias = vectors, weights, bias

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], dims: int = 16, epochs: int = 6, rate: float = 2.0,
            batch: int = 32, seed: int = 7) -> QualityModel:
        """Learn by stochastic gradient descent; both classes weigh alike. Without any label all scores are 0.5."""
        rng = np.random.default_rng(seed)
        model = cls(rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)), np.zeros((dims, 2)), np.zeros(2))
        counted = [(c, label) for c, label in zip(_counts(texts), labels) if len(c[0])]
        docs, truth = [c for c, _ in counted], np.array([label for _, label in counted], dtype=np.int64)
        if not len(docs):
            return model
        share = np.bincount(truth, minlength=2) / len(truth)
        importance = 0.5 / np.maximum(share, 0.02)
        steps, step = epochs * -(-len(docs) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(docs))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                length = np.array([len(docs[i][0]) for i in some])
                buckets = np.concatenate([docs[i][0] for i in some])
                weight = np.concatenate([docs[i][1] / docs[i][1].sum() for i in some])
                row = np.repeat(np.arange(len(some)), length)
                mean = np.add.reduceat(model.vectors[buckets] * weight[:, None], np.cumsum(length) - length)
                logits = mean @ model.weights + model.bias
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                error = chance.copy()
                error[np.arange(len(some)), truth[some]] -= 1
                error *= importance[truth[some]][:, None] / len(some)
                now = rate * (1 - step / steps)
                back = error @ model.weights.T
                model.weights -= now * mean.T @ error
                model.bias -= now * error.sum(axis=0)
                for d in range(dims):
                    model.vectors[:, d] -= np.bincount(buckets, now * len(some) * back[row, d] * weight, BUCKETS)
                step += 1
        return model

    def bucket_scores(self) -> tuple[np.ndarray, float]:
        """What one occurrence of each bucket adds to the log-odds of class 1, before averaging, and the bias."""
        per_bucket = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        return per_bucket.astype(np.float32), float(self.bias[1] - self.bias[0])


def log_odds(texts: pa.Array, per_bucket: np.ndarray, bias: float) -> np.ndarray:
    """Log-odds of class 1 for each text: the mean over its features, plus the bias."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
    for buckets, row in features(*joined_bytes(texts)):
        total += np.bincount(row, weights=per_bucket[buckets], minlength=len(texts))
        count += np.bincount(row, minlength=len(texts))
    return total / np.maximum(1, count) + bias


def held_out(doc_id: Column) -> Column:
    """Documents kept apart for evaluation: the CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_training_docs: int = 4000) -> QualityModel:
    """Learn ``labels.quality`` from documents that are not held out.

    At most ``max_training_docs`` labelled documents are used, chosen by a
    hash of their id; this bounds what reaches the driver. Labels other than
    0 and 1, repeated labels of one document and documents without text don't
    train.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
              .filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_docs))
    rows = (doc_texts(docs).join(F.broadcast(chosen), "doc_id").filter("text <> ''")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality")).collect())
    rows.sort(key=lambda r: r.doc_id)
    return QualityModel.fit([r.text for r in rows], [r.quality for r in rows])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id, text_key, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    Only the text counts. A text without any feature, NULL or empty, gets the
    score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.bucket_scores())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            score = 1 / (1 + np.exp(-log_odds(part["text"], *shared.value)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], part["held_out"], pa.array(score),
                                              pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "text_key", "held_out", "score", "predicted"])

    return (doc_texts(docs, text_key(F.col("text")).alias("text_key"), held_out(F.col("doc_id")).alias("held_out"))
            .mapInArrow(run, "doc_id long, text_key long, held_out boolean, score double, predicted int"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model doesn't reject, with all their columns. Texts are scored in place, without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model.bucket_scores())
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, at, SLICE_BYTES):
            yield part.filter(pa.array(log_odds(part[at].fill_null(""), *shared.value) >= 0))

    return docs.mapInArrow(run, docs.schema)
