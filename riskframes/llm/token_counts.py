"""Token counts of texts under a unigram tokenizer, shared over a trie of words.

The best score of a word's beginning does not depend on how the word goes on.
So the distinct words of a batch go into a trie, the best segmentation is
extended once per trie node, and each word's count is read off its last node.
The trie is held in arrays, a node per distinct beginning, and scored one depth
at a time.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframes.llm.bpe import slices

WORD_START = "▁"
KEPT_WORDS = 300_000
BASE = 0xD1342543DE82EF95  # odd, so that powers have inverses


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and each word's length."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4"), np.array([len(w) for w in words], np.int64)


def _depths(length: np.ndarray) -> np.ndarray:
    """Place of every letter in its word, from 0."""
    return np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2 ** 64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def _mix(letters: np.ndarray) -> np.ndarray:
    """A 64-bit value for each code point, for hashes of strings that can be subtracted."""
    mixed = (letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


class UnigramCounter:
    """Counts tokens of words by their likeliest segmentation; of equally likely ones, the shortest.

    A vocabulary file ranks its pieces by frequency, so the piece of rank r gets
    the probability 1 / ((r + 1) H) with H = 1 + 1/2 + ... (Zipf's law). A
    character that no piece covers is spelled out in bytes, each as unlikely as
    the rarest piece.
    """

    def __init__(self, scores: dict[str, float], byte_score: float):
        self.byte_score = byte_score
        self.longest = max(map(len, scores), default=0)
        letters, length = _letters(list(scores))
        ends = np.cumsum(length)
        keys = np.append(np.uint64(0), np.cumsum(_mix(letters) * _powers(BASE, self.longest)[_depths(length)]))
        keys = keys[ends] - keys[ends - length]
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.array(list(scores.values()))[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True
        self.known: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ranked = sorted(plain, key=lambda i: -model.get_score(i))
        norm = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
        scores = {model.id_to_piece(i): -math.log(r + 1) - norm for r, i in enumerate(ranked)}
        return cls(scores, min(scores.values()))

    def _pieces(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed strings are pieces, and their scores."""
        at = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        found = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        hit = self.keys[found] == keys[at]
        return at[hit], self.scores[found[hit]]

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each word, over one trie of all of them."""
        if not words:
            return []
        letters, length = _letters([WORD_START + w for w in words])
        depth = _depths(length)
        power, inverse = _powers(BASE, length.max()), _powers(pow(BASE, -1, 1 << 64), length.max())
        running = np.cumsum(_mix(letters) * power[depth])
        starts = np.cumsum(length) - length
        # The hash of a word's beginning up to each letter; equal beginnings are one node.
        upto = running - np.repeat(np.append(np.uint64(0), running)[starts], length)
        _, at, node = np.unique(upto, return_index=True, return_inverse=True)
        by_depth = np.argsort(depth[at], kind="stable")
        at = at[by_depth]
        number = np.empty(len(at), np.int64)
        number[by_depth] = np.arange(len(at))
        node, level, root = number[node], depth[at], len(at)

        # Ways to reach each node: its last letter spelled out in bytes, or a piece that ends there.
        code = letters[at]
        spelled = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
        ways = [(np.arange(root), np.where(level > 0, node[at - 1], root), spelled * self.byte_score, spelled)]
        for size in range(1, self.longest + 1):
            deep = np.flatnonzero(level >= size - 1)
            end, begins = at[deep], level[deep] == size - 1
            before = np.where(begins, np.uint64(0), upto[end - size])
            hit, score = self._pieces((upto[end] - before) * inverse[level[deep] + 1 - size])
            ways.append((deep[hit], np.where(begins[hit], root, node[end[hit] - size]), score, np.ones(len(hit), np.int64)))
        to, source, score, used = (np.concatenate(x) for x in zip(*ways, strict=True))
        order = np.argsort(to, kind="stable")
        to, source, score, used = to[order], source[order], score[order], used[order]

        best, tokens = np.zeros(root + 1), np.zeros(root + 1, np.int64)
        levels = np.searchsorted(level, np.arange(level[-1] + 2))
        bounds = np.searchsorted(to, levels)
        for first, last, lo, hi in zip(levels, levels[1:], bounds, bounds[1:], strict=False):
            groups = np.searchsorted(to[lo:hi], np.arange(first, last))
            total = best[source[lo:hi]] + score[lo:hi]
            best[first:last] = np.maximum.reduceat(total, groups)
            count = np.where(total == best[to[lo:hi]], tokens[source[lo:hi]] + used[lo:hi], np.iinfo(np.int64).max)
            tokens[first:last] = np.minimum.reduceat(count, groups)
        return tokens[node[starts + length - 1]].tolist()

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """``(words, tokens)`` of each text."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        split = [text.split() for text in texts]
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.count_words(new), strict=True))
        return [(len(words), sum(map(self.known.__getitem__, words))) for words in split]


@lru_cache(maxsize=2)
def load(path: str) -> UnigramCounter:
    """The counter of a vocabulary file, one per worker."""
    return UnigramCounter.from_file(path)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every whole text, for budgets and data mixes.

    Words are separated by white space. A null or empty text has no words and no
    tokens; repeated rows are counted each. The vocabulary file must be readable
    on every executor.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(path)
        for batch in batches:
            for keys, texts in slices(batch):
                words, tokens = zip(*counter.count(texts), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
