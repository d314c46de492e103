"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts of order 0 to 3 is counted once and
then frozen.  The code length of a byte is that of the longest known context: a
seen byte costs ``-log2(count / (total + distinct))``, an unseen one the escape
``-log2(distinct / (total + distinct))`` plus its cost in the next shorter
context, down to a uniform code over 256 bytes.  The statistics are frozen, so
the cost of every (context, byte) pair is tabulated exactly, and a text is scored
by table look-ups.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm import text as tx

ORDER = 3
PAD = 32  # a text is scored as if blanks stood before it
UNKNOWN = "und"
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


@dataclass
class ContextTrees:
    """Frozen code lengths of all languages.

    The list entry of order k holds every run of k + 1 bytes that any language has seen, as sorted
    numbers, with the bits that each language needs for its last byte after the others; and every
    context of k bytes, with the bits of its escape.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]  # (gram, language)
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]  # (context, language); 0 where the language never saw the context

    def code_lengths(self, data: np.ndarray, part: int = 1 << 20) -> np.ndarray:
        """Bits each language needs for the whole text."""
        padded = np.concatenate((np.full(ORDER, PAD, np.uint8), data))
        return sum(
            (self._bits_of(gram_codes(padded[k : k + part + ORDER])) for k in range(0, len(data), part)),
            np.zeros(len(self.languages)),
        )

    def _bits_of(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for order in range(ORDER, -1, -1):
            codes = suffix(codes, order + 1)
            at, seen = find(self.grams[order], codes)
            total += self.bits[order].take(at[seen], axis=0).sum(axis=0, dtype=np.float64)
            codes = codes[~seen]  # new after this context: escape to the next shorter one
            at, seen = find(self.contexts[order], codes >> 8)
            total += self.escapes[order].take(at[seen], axis=0).sum(axis=0, dtype=np.float64)
        return total + 8.0 * len(codes)

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The most probable language and its posterior under equal priors."""
        data = tx.as_array(text)
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        bits = self.code_lengths(data)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.minimum(0, bits[best] - bits)).sum())


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return bool(_ASCII_LETTER[tx.as_array(text)].any()) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def gram_codes(data: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; the first three bytes are only context."""
    d = data.astype(np.uint32)
    return d[:-3] << 24 | d[1:-2] << 16 | d[2:-1] << 8 | d[3:]


def suffix(codes: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each code."""
    return codes & np.uint32((1 << 8 * length) - 1)


def find(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each code among the sorted ``known`` ones, and whether it is one of them."""
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return at, known[at] == codes


def fit(samples: Iterable[tuple[str, bytes]]) -> ContextTrees:
    """Count the context trees of every language in ``samples`` and tabulate their code lengths.

    Every context and byte of the samples is kept, so the tables grow with the samples alone.
    """
    by_language: dict[str, list[np.ndarray]] = {}
    for language, text in samples:
        if text:
            by_language.setdefault(language, []).append(gram_codes(tx.as_array(b" " * ORDER + text)))
    languages = sorted(by_language)
    trees = ContextTrees(languages, [], [], [], [])
    codes = [np.concatenate(by_language[k]) for k in languages]
    for order in range(ORDER + 1 if languages else 0):
        counted = [np.unique(suffix(c, order + 1), return_counts=True) for c in codes]
        grams = np.unique(np.concatenate([seen for seen, _ in counted]))
        contexts, context = np.unique(grams >> 8, return_inverse=True)
        bits = np.full((len(grams), len(languages)), 8.0, np.float32)  # below order 0 all bytes are alike
        if order:
            bits = trees.bits[-1][find(trees.grams[-1], suffix(grams, order))[0]]
        escapes = np.zeros((len(contexts), len(languages)), np.float32)
        for k, (seen, count) in enumerate(counted):
            at = find(grams, seen)[0]
            total = np.bincount(context[at], count, len(contexts))
            distinct = np.bincount(context[at], minlength=len(contexts))
            met = total > 0
            escapes[met, k] = -np.log2(distinct[met] / (total + distinct)[met])
            bits[:, k] += escapes[context, k]
            bits[at, k] = -np.log2(count / (total + distinct)[context[at]])
        trees.grams.append(grams)
        trees.bits.append(bits)
        trees.contexts.append(contexts)
        trees.escapes.append(escapes)
    return trees


def identify(documents: DataFrame, trees: ContextTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language and score of every whole text, beside the document's key.

    A text that is null or has no letter gets ``und`` and score 0.
    """

    def score(batch):
        found = [trees.predict(t) for t in tx.byte_column(batch, text)]
        return {key: batch.column(key), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, lang_pred string, score double"
    return tx.map_batches(documents.select(key, text), score, schema)


def language_predictions(documents: DataFrame, folds: int = 3, held_out_fold: int = 1, rows_per_language: int = 500) -> DataFrame:
    """Fit on a bounded sample outside the held-out fold and identify every document."""
    fold = tx.bucket_of_id("doc_id", folds)
    sample = tx.bounded_sample(documents.where(fold != held_out_fold), "doc_id", "lang", "text", rows_per_language)
    found = identify(documents, fit(sample))
    return found.select("doc_id", (fold == held_out_fold).alias("held_out"), "lang_pred", "score")
