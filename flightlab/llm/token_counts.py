"""Token counts under a unigram vocabulary, with forward scores shared in a trie.

The best segmentation of a word (highest sum of piece scores) is found by dynamic
programming from left to right.  The score of a prefix does not depend on what
follows, so distinct words are inserted in a trie and each node is solved once for
all words that share it.  The number of pieces at a word's last node is kept, and a
document's count is the sum over its words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flightlab.llm import text as tx

WORD_START = "▁"
_NO_SPACE = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@dataclass
class Vocabulary:
    """Log probability of each piece; a word is segmented with the word-start mark before it.

    A single character that is no piece scores ``unknown_penalty`` less than the lowest piece.
    It counts as its UTF-8 bytes, or with ``byte_fallback`` off as one token.
    """

    scores: dict[str, float]
    unknown_penalty: float = 10.0
    byte_fallback: bool = True

    def __post_init__(self):
        self.unknown = min(self.scores.values(), default=0.0) - self.unknown_penalty
        # Every ending of a piece, so that a search backwards stops once no piece can match.
        self.endings = {p[k:]: -math.inf for p in self.scores for k in range(1, len(p))} | self.scores


def ranked_vocabulary(model_file: str) -> Vocabulary:
    """Pieces of a sentencepiece model with Zipf log probabilities by rank.

    The public model file orders its pieces by how early they were merged and holds no
    probabilities, so piece number ``r`` gets ``-log(r)``.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return Vocabulary({p: -math.log(r) for r, p in enumerate(pieces, 2)})


def scored_vocabulary(pieces: DataFrame, unknown_penalty: int = 10_000_000) -> Vocabulary:
    """The vocabulary of a (piece, score) table whose scores are whole numbers, so that equal totals are told exactly."""
    return Vocabulary({r["piece"]: r["score"] for r in pieces.select("piece", "score").collect()}, unknown_penalty, byte_fallback=False)


def split_words(text: str) -> list[str]:
    """The longest runs of characters that are not white space.

    ``str.split`` also cuts at four control characters that Unicode does not count as white space.
    """
    return _NO_SPACE.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


class WordCounts(dict):
    """Pieces of each word met so far.

    New words are inserted in sorted order, which is a depth-first walk of their trie: the
    prefix a word shares with the one before it is solved already, and only one path of the
    trie is held.  Of equally good cuts the one with fewer pieces counts.  At ``max_words`` the counts start afresh, which costs time but changes none.
    """

    def __init__(self, vocabulary: Vocabulary, max_words: int = 1_000_000):
        super().__init__()
        self.vocabulary, self.max_words = vocabulary, max_words

    def insert(self, words: set[str]) -> None:
        if len(self) > self.max_words:
            self.clear()
        endings, unknown, as_bytes = self.vocabulary.endings.get, self.vocabulary.unknown, self.vocabulary.byte_fallback
        before, best, pieces = WORD_START, [0], [0]  # by length of the prefix
        for word in sorted(words - self.keys()):
            marked = WORD_START + word
            end = min(len(before), len(marked), len(best) - 1)
            if before[:end] != marked[:end]:
                end = next(k for k in range(end) if before[k] != marked[k])
            del best[end + 1 :], pieces[end + 1 :]
            for end in range(end + 1, len(marked) + 1):
                last = marked[end - 1]  # at worst an unknown character
                top, count = best[-1] + unknown, pieces[-1] + (len(last.encode("utf-8", "replace")) if as_bytes and last > "\x7f" else 1)
                for start in range(end - 1, -1, -1):
                    gain = endings(marked[start:end])
                    if gain is None:
                        break
                    total = best[start] + gain
                    if total > top or (total == top and pieces[start] + 1 < count):
                        top, count = total, pieces[start] + 1
                best.append(top)
                pieces.append(count)
            self[word], before = pieces[-1], marked


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", missing: int | None = 0) -> DataFrame:
    """``n_words`` and ``n_tokens`` of every whole text; both are 0 for a blank text and ``missing`` for a null one."""
    held: list[WordCounts] = []  # one for each task, filled as its batches go by

    def count(batch):
        if not held:
            held.append(WordCounts(vocabulary))
        words, tokens, texts_of_batch = [], [], tx.byte_column(batch, text)
        for texts in tx.portions(texts_of_batch):
            found = [split_words(t) for t in texts]
            held[0].insert(set().union(*found))
            words += map(len, found)
            tokens += (sum(map(held[0].__getitem__, f)) for f in found)
        for row, t in enumerate(texts_of_batch):
            if t is None:
                words[row] = tokens[row] = missing
        return {key: batch.column(key), "n_words": words, "n_tokens": tokens}

    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, n_words long, n_tokens long"
    return tx.map_batches(documents.select(key, text), count, schema)
