"""Toxic spans and document scores from a linear-chain conditional random field.

Each token of a text is tagged toxic or clean.  A tag's score adds learned weights of
the token's features (the word, its leading bytes, and those of them that soon recur,
lower-cased and hashed) and a weight for each pair of neighbouring tags.  Forward-backward gives the exact
probability that a token is toxic; a document's score grows with the sum of these,
and the tokens above one half are its offending spans.

Training labels mark documents, not tokens.  A token counts as toxic if it stands in a
toxic document and carries a feature that is a sign of them: among texts of the same
language, toxic ones hold it far more often than clean ones, by more than chance.  Many
languages build insults from everyday stems, which give themselves away by recurring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm import text as tx

LEADING = (4, 5, 6)  # bytes of a word's beginning that are features of their own
NEARBY = 200  # tokens within which a beginning has to stand again to count as recurring
_WORD = np.uint64(1)
RATIO, ERROR = 10, 0.15  # how much commoner a sign is in toxic texts, and the share of signs that may be chance


def tokens(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the runs of letters and digits."""
    return tx.runs(tx.IS_WORD[tx.as_array(text)])


def token_features(text: bytes | None, buckets: int) -> np.ndarray:
    """One row per token: hash buckets of the word, of its beginnings and of those that recur (bucket 0: none)."""
    start, end = tokens(text)
    h = tx.prefix_hash(tx.LOWER[tx.as_array(text)])
    out = np.zeros((len(start), 1 + 2 * len(LEADING)), np.int64)
    fold = np.uint64(buckets - 1)
    word = tx.mix(tx.span_hash(h, start, end) + _WORD)
    out[:, 0] = word % fold + _WORD
    pair = word.copy()
    pair[1:] += word[:-1] * np.uint64(tx.BASE)
    for k, n in enumerate(LEADING, 1):
        long = np.flatnonzero(end - start >= n)
        stem = tx.mix(tx.span_hash(h, start[long], start[long] + n) + np.uint64(n * 7919))
        out[long, k] = stem % fold + _WORD
        again = recurring(stem, long, pair[long])
        out[long[again], k + len(LEADING)] = tx.mix(stem[again] + _WORD) % fold + _WORD
    return out


def recurring(stem: np.ndarray, place: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Which stems stand again nearby, in another word or after another one (so that copied lines do not count)."""
    order = np.argsort(stem, kind="stable")
    stem, place, pair = stem[order], place[order], pair[order]
    next_ = np.flatnonzero((stem[1:] == stem[:-1]) & (place[1:] - place[:-1] <= NEARBY) & (pair[1:] != pair[:-1]))
    out = np.zeros(len(stem), bool)
    out[order[next_]] = out[order[next_ + 1]] = True
    return out


@dataclass
class TagModel:
    """Weights of the random field and of the document score above it."""

    weight: np.ndarray  # added to the log odds of a toxic tag by each feature
    bias: float = -4.0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))  # (tag before, tag)
    document: tuple[float, float] = (1.0, -1.0)  # slope and offset on log(1 + sum of toxic probabilities)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return self.weight[features].sum(axis=1, dtype=np.float64) + self.bias

    def score(self, toxic_sum: np.ndarray | float) -> np.ndarray | float:
        slope, offset = self.document
        return 1 / (1 + np.exp(-np.clip(slope * np.log1p(toxic_sum) + offset, -40, 40)))


def messages(emission: np.ndarray, length: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of every token of several texts laid end to end.

    All texts advance together, one token per step, longest texts first.
    """
    first = np.cumsum(length) - length
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), side="left")  # texts with more than t tokens
    forward, backward = emission.copy(), np.zeros_like(emission)
    (a, b), (c, d) = pairs

    def step(x, from_clean, to_toxic, clean, toxic):
        return np.logaddexp(from_clean, toxic + x) - np.logaddexp(clean, to_toxic + x)

    for t in range(1, longest):
        at = first[: active[t]] + t
        forward[at] += step(forward[at - 1], b, c, a, d)
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        backward[at] = step(emission[at + 1] + backward[at + 1], c, b, a, d)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def evidence(toxic: np.ndarray) -> np.ndarray:
    """Toxic probabilities that count for the document; thousands of near-zero ones must not add up."""
    return np.where(toxic > 0.1, toxic, 0)


def distinct_texts(samples: Sequence[tuple]) -> list[tuple]:
    """Leave out near copies, whose shared rare words would look like signs of their label."""
    seen, kept = set(), []
    for sample in samples:
        shingles = tx.shingle_set(sample[1])
        marks = {int(tx.mix(shingles + np.uint64(k)).min()) for k in range(4)} if len(shingles) else set()
        if not marks & seen:
            kept.append(sample)
        seen |= marks
    return kept


def chance(toxic: np.ndarray, holders: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Probability that ``toxic`` or more of a feature's ``holders`` are toxic if it has nothing to do with the labels."""
    n, t = len(labels), int(labels.sum())
    log = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, n + 1)))))  # of the factorials

    def choose(a, b):
        return log[a] - log[b] - log[a - b]

    cases, number = np.unique(np.stack([toxic, holders]), axis=1, return_inverse=True)
    tail = []
    for k, h in cases.T:
        j = np.arange(max(k, h - (n - t)), min(h, t) + 1)
        tail.append(np.exp(choose(t, j) + choose(n - t, h - j) - choose(n, h)).sum())
    return np.array(tail)[number.ravel()]


def signs(features: Sequence[np.ndarray], labels: np.ndarray, buckets: int, ratio: float = RATIO, error: float = ERROR) -> np.ndarray:
    """Features that toxic texts hold ``ratio`` times as often as clean ones, a share of ``error`` of them by chance.

    The share is kept by the rule of Benjamini and Hochberg over all features of two texts or more.
    """
    holders = np.zeros((2, buckets), np.int64)  # texts of each label that hold a feature
    for label, f in zip(labels, features):
        holders[label, np.unique(f)] += 1
    holders[:, 0] = 0
    tested = np.flatnonzero(holders.sum(axis=0) > 1)
    clean, toxic = holders[:, tested]
    if not len(tested) or len(np.unique(labels)) < 2:
        return tested[:0]
    p = chance(toxic, clean + toxic, labels)
    passed = np.flatnonzero(np.sort(p) <= error * np.arange(1, len(p) + 1) / len(p))
    limit = np.sort(p)[passed[-1]] if len(passed) else -1.0
    return tested[(p <= limit) & (toxic / labels.sum() > ratio * (clean + 0.5) / (labels == 0).sum())]


def fit(samples: Sequence[tuple], buckets: int = 1 << 20, rounds: int = 20, rate: float = 0.5) -> TagModel:
    """Learn the field by gradient ascent on the tags' likelihood from (label, text) or (label, text, language)."""
    model = TagModel(np.zeros(buckets, np.float32))
    samples = distinct_texts(samples)
    rows = [(int(label), token_features(text, buckets), *language) for label, text, *language in samples]
    rows = [row for row in rows if len(row[1])]
    if len({row[0] for row in rows}) < 2:
        return model
    labels = np.array([row[0] for row in rows])
    length = np.array([len(row[1]) for row in rows])
    features = np.concatenate([row[1] for row in rows])
    tag = np.zeros(len(features))
    languages = [row[2:] for row in rows]
    for language in set(languages):
        own = np.array([other == language for other in languages])
        sign = np.zeros(buckets, bool)
        # Recurring beginnings are few and telling; tested apart, they do not drown among all other features.
        for columns in (slice(0, 1 + len(LEADING)), slice(1 + len(LEADING), None)):
            sign[signs([row[1][:, columns] for row, o in zip(rows, own) if o], labels[own], buckets)] = True
        tag[np.repeat(own & (labels == 1), length) & sign[features].any(axis=1)] = 1
    # Only features of some toxic token get weights; all others share number 0, which stays without.
    useful = np.unique(features[tag == 1])
    useful = useful[useful > 0]
    number = np.zeros(buckets, np.int64)
    number[useful] = np.arange(1, len(useful) + 1)
    features = number[features]
    inner = np.ones(len(tag), bool)
    inner[np.cumsum(length) - length] = False
    inner = np.flatnonzero(inner)
    true_pairs = np.bincount((2 * tag[inner - 1] + tag[inner]).astype(int), minlength=4).reshape(2, 2)
    model.weight = np.zeros(len(useful) + 1)
    speed_w, speed_b, speed_p = np.full(len(model.weight), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(rounds):
        emission = model.emissions(features)
        forward, backward = messages(emission, length, model.pairs)
        slope = tag - _sigmoid(forward + backward)
        joint = np.zeros((len(inner), 2, 2)) + model.pairs
        joint[:, 1, :] += forward[inner - 1][:, None]
        joint[:, :, 1] += (emission[inner] + backward[inner])[:, None]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        gradient = sum(np.bincount(features[:, k], slope, minlength=len(model.weight)) for k in range(features.shape[1]))
        gradient = gradient - 0.01 * model.weight
        gradient[0] = 0
        speed_w += gradient**2
        model.weight += rate * gradient / np.sqrt(speed_w)
        speed_b += slope.sum() ** 2
        model.bias += rate * slope.sum() / np.sqrt(speed_b)
        change = true_pairs - expected - 0.01 * model.pairs
        speed_p += change**2
        model.pairs = model.pairs + rate * change / np.sqrt(speed_p)

    forward, backward = messages(model.emissions(features), length, model.pairs)
    toxic_sum = np.add.reduceat(evidence(_sigmoid(forward + backward)), np.cumsum(length) - length)
    x = np.stack([np.log1p(toxic_sum), np.ones(len(labels))])
    w, weight = np.array(model.document), np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    for _ in range(100):  # bounded Newton steps of a small ridge logistic regression
        p = _sigmoid(w @ x)
        w = w + np.clip(np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + np.eye(2), x @ (weight * (labels - p)) - w), -0.3, 0.3)
    model.document = (float(w[0]), float(w[1]))
    weight = np.zeros(buckets, np.float32)
    weight[useful] = model.weight[1:]
    model.weight = weight
    return model


def tag_texts(texts: Sequence[bytes | None], model: TagModel) -> list[tuple[float, list[list[int]]]]:
    """Document score and offending [start, end) byte spans of each text."""
    found = [model.emissions(token_features(t, len(model.weight))) for t in texts]
    length = np.array([len(f) for f in found], np.int64)
    emission = np.concatenate(found) if found else np.zeros(0)
    forward, backward = messages(emission, length, model.pairs)
    toxic = _sigmoid(forward + backward)
    out, at = [], 0
    for text, n in zip(texts, length):
        p = toxic[at : at + n]
        at += n
        hit = np.flatnonzero(p > 0.5)
        start, end = tokens(text) if len(hit) else (hit, hit)
        out.append((float(model.score(evidence(p).sum())), np.stack([start[hit], end[hit]], axis=1).tolist()))
    return out


def score_toxicity(documents: DataFrame, model: TagModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` and ``spans`` (byte offsets of toxic tokens) of every whole text, beside its key.

    A null or empty text has no toxic token and gets the lowest score.
    """

    def score(batch):
        found = tag_texts(tx.byte_column(batch, text), model)
        return {key: batch.column(key), "score": [f[0] for f in found], "spans": [f[1] for f in found]}

    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, score double, spans array<array<int>>"
    return tx.map_batches(documents.select(key, text), score, schema)


def fit_on_labels(documents: DataFrame, labels: DataFrame, rows_per_label: int = 800) -> TagModel:
    """Fit on a bounded sample of the labelled documents."""
    known = documents.select("doc_id", "text", "lang").join(labels.select("doc_id", "toxic"), "doc_id")
    return fit(tx.bounded_sample(known, "doc_id", "toxic", "text", rows_per_label, max_bytes=16_384, more=("lang",)))


def toxicity_predictions(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Fit outside the held-out fold and score every document."""
    fold = tx.bucket_of_id("doc_id", folds)
    scored = score_toxicity(documents, fit_on_labels(documents, labels.where(fold != held_out_fold)))
    return scored.select(
        "doc_id", (fold == held_out_fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def keep_clean(documents: DataFrame, model: TagModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return tx.filter_texts(documents, text, lambda texts: [score < threshold for score, _ in tag_texts(texts, model)])
