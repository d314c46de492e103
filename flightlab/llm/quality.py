"""Quality classifier on supervised subword embeddings.

Every word and every character n-gram of a text is hashed to a learned vector; a
document is the mean of its vectors, and a softmax layer turns it into class
probabilities.  Training is plain stochastic gradient descent in numpy.  The model
is linear in the mean, so for scoring each hash bucket is reduced to one number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm import text as tx

NGRAMS = (2, 3, 4)

#: Feature of a word that repeats the one before it, as heavy as the n-grams at one byte.
REPEATED = np.uint64(12_345)


def features(text: bytes | None, buckets: int) -> np.ndarray:
    """Hash buckets of all words and character n-grams (byte n-grams inside and around words)."""
    data = tx.as_array(text)
    h = tx.prefix_hash(data)
    start, end = tx.runs(~tx.IS_SPACE[data])
    words = tx.span_hash(h, start, end)
    found = [words + np.uint64(1), np.full(int((words[1:] == words[:-1]).sum()) * len(NGRAMS), REPEATED)]
    found += [tx.window_hash(h, n) + np.uint64(n) for n in NGRAMS]
    shift = np.uint64(64 - buckets.bit_length() + 1)
    return ((np.concatenate(found) * np.uint64(tx.BASE)) >> shift).astype(np.int64)


@dataclass
class SubwordClassifier:
    weight: np.ndarray  # log odds each feature adds, before the mean
    bias: float

    def probability(self, text: bytes | None) -> float:
        """Probability of label 1; a text without features gets that of the bias alone."""
        f = features(text, len(self.weight))
        odds = self.bias + (float(self.weight[f].mean(dtype=np.float64)) if len(f) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))


def fit(samples: Sequence[tuple[int, bytes]], buckets: int = 1 << 18, size: int = 8, epochs: int = 5, rate: float = 0.2, seed: int = 7) -> SubwordClassifier:
    """Learn vectors and output layer from (label, text) pairs; without pairs every score is 0.5."""
    if not samples:
        return SubwordClassifier(np.zeros(buckets, np.float32), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (buckets, size)).astype(np.float32)
    output, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    rows = []
    for label, text in samples:
        index, count = np.unique(features(text, buckets), return_counts=True)
        if len(index):
            rows.append((int(label), index, (count / count.sum()).astype(np.float32)))
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            label, index, share = rows[k]
            step_size = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[index]
            raw = output @ mean + bias
            error = np.exp(raw - raw.max())
            error /= error.sum()
            error[label] -= 1
            back = error @ output
            output -= step_size * np.outer(error, mean)
            bias -= step_size * error
            # Scaled up by the number of features, or single vectors of a long text would hardly move.
            vectors[index] -= (step_size * np.sqrt(len(index))) * share[:, None] * back
    return SubwordClassifier(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def score_documents(documents: DataFrame, model: SubwordClassifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of good quality for every whole text, beside the document's key."""

    def score(batch):
        return {key: batch.column(key), "score": [model.probability(t) for t in tx.byte_column(batch, text)]}

    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, score double"
    return tx.map_batches(documents.select(key, text), score, schema)


def quality_predictions(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out_fold: int = 2, rows_per_label: int = 1000, threshold: float = 0.7) -> DataFrame:
    """Fit on a bounded labelled sample outside the held-out fold and score every document."""
    fold = tx.bucket_of_id("doc_id", folds)
    known = labels.where(fold != held_out_fold).select("doc_id", "quality")
    sample = tx.bounded_sample(documents.select("doc_id", "text").join(known, "doc_id"), "doc_id", "quality", "text", rows_per_label)
    scored = score_documents(documents, fit(sample))
    return scored.select("doc_id", (fold == held_out_fold).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
