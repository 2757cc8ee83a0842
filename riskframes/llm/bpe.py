"""Byte-pair encoding and decoding of whole texts, batched in numpy.

Reads the JSON file of a byte-level BPE tokenizer that lower-cases, drops white
space and marks word ends. Texts fall apart at white space, so ids are worked
out once per distinct piece and worker; all new pieces of a batch are merged
together, their symbols side by side in one flat array.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_MERGE = np.iinfo(np.int64).max
KEPT_PIECES = 100_000  # the ones before them are kept until as many more are known
BATCH_CHARS = 2_000_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer file; remembers the pieces it has met."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError(f"{path}: expected a BPE model over words picked by a pattern")
        end = model["end_of_word_suffix"] or ""
        self.words = regex.compile(r"\n|" + split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens: list[str] = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = _byte_letters()
        self.first = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        self.size = len(self.tokens)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol pair, by binary search over the sorted pair keys."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words end to end, and the number of ids of each; all words are merged side by side.

        Every round merges, in each unfinished word, all occurrences of its
        lowest-ranked pair from left to right.
        """
        length = np.array([len(w) for w in words], np.int64)
        total = length.copy()
        if not words:
            return np.empty(0, np.int64), total
        done: list[tuple[np.ndarray, np.ndarray]] = []
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(length) - 1
        ids = self.first[raw]
        ids[ends] = self.last[raw[ends]]
        rank = np.full(len(ids), NO_MERGE)
        rank[:-1] = self._rank(ids[:-1], ids[1:])
        rank[ends] = NO_MERGE
        word = np.arange(len(words))
        while len(word):
            starts = np.cumsum(length) - length
            best = np.minimum.reduceat(rank, starts)
            over = best == NO_MERGE
            if over.any():
                ready = np.repeat(over, length)
                done.append((np.repeat(word[over], length[over]), ids[ready]))
                total[word[over]] = length[over]
                ids, rank = ids[~ready], rank[~ready]
                word, length, best = word[~over], length[~over], best[~over]
                if not len(word):
                    break
            owner = np.repeat(np.arange(len(word)), length)
            at = np.flatnonzero(rank == best[owner])
            # In a run such as "aaaa" pairs overlap: every second one merges.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            length = length - np.bincount(owner[at], minlength=len(word))
            at = at - np.arange(len(at))
            ids, rank = ids[stays], rank[stays]
            last = np.zeros(len(ids), bool)
            last[np.cumsum(length) - 1] = True
            changed = np.zeros(len(ids), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            changed = np.flatnonzero(changed & ~last)
            rank[last] = NO_MERGE
            rank[changed] = self._rank(ids[changed], ids[changed + 1])
        order = np.argsort(np.concatenate([w for w, _ in done]), kind="stable")
        return np.concatenate([x for _, x in done])[order], total

    def _split(self, text: str) -> list[str]:
        """Words of lower-cased text, with the line ends that stand between pieces."""
        # Letters are lower-cased one by one, so a capital sigma never takes its final form.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _unknown(self, pieces: Iterable[str]) -> list[str]:
        """Those of ``pieces`` whose ids aren't remembered. Pieces met since the last clearing stay longest."""
        missing = [p for p in pieces if p not in self.known]
        if not self.older:
            return missing
        self.known.update((p, self.older[p]) for p in missing if p in self.older)
        return [p for p in missing if p not in self.older]

    def _learn(self, pieces: list[str]) -> None:
        """Work out the ids of pieces without white space that are not known yet."""
        joined, special, plain = "\n".join(pieces), [], pieces
        if self.special_split and self.special_split.search(joined):
            special = [p for p in pieces if self.special_split.search(p)]
            plain = list(set(pieces).difference(special))
            joined = "\n".join(plain)
        found = self._split(joined)
        self.known["\n"] = b"\n"
        new = self._unknown(dict.fromkeys(found))
        ids, length = self.merge([w.encode() for w in new])
        packed, ends = ids.astype("<u4").tobytes(), (np.cumsum(length) * 4).tolist()
        self.known.update(zip(new, map(packed.__getitem__, map(slice, [0, *ends], ends)), strict=False))
        at = 0
        stops = [i for i, word in enumerate(found) if word == "\n"] + [len(found)]
        packs = list(map(self.known.__getitem__, found))
        for piece, stop in zip(plain, stops, strict=False):
            self.known[piece] = packs[at] if stop == at + 1 else b"".join(packs[at:stop])
            at = stop + 1
        for piece in special:
            parts = [p for p in self.special_split.split(piece) if p]
            self._learn(self._unknown(p for p in parts if p not in self.special))
            self.known[piece] = b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self.known[p] for p in parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # White space beyond ASCII stays in the pieces; the word pattern drops it there.
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KEPT_PIECES:
            self.known, self.older = {}, self.known
        new = self._unknown(pieces)
        if new:
            self._learn(new)
        packs = list(map(self.known.__getitem__, pieces))
        ids, sizes = np.frombuffer(b"".join(packs), "<u4"), np.fromiter(map(len, packs), np.int64, len(packs)) // 4
        piece = coded.indices.to_numpy()
        length, start = sizes[piece], (np.cumsum(sizes) - sizes)[piece]
        ends = np.concatenate([[0], np.cumsum(length)])
        all_ids = ids[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy()].tolist()
        return [all_ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens of ``ids`` joined by spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The encoder of a tokenizer file, one per worker."""
    return WordBpe(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def slices(batch: pa.RecordBatch, chars: int = BATCH_CHARS) -> Iterator[tuple[list, list[str]]]:
    """``(ids, texts)`` of a two-column batch in runs of about ``chars`` characters; null texts are empty."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        text = text.as_py() or ""
        keys.append(key)
        texts.append(text)
        size += len(text)
        if size >= chars:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` of every text: ids as packed 32-bit integers, and the text they decode to.

    A null or empty text has no ids and decodes to the empty string. The
    tokenizer file must be readable on every executor.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for keys, texts in slices(batch):
                ids = bpe.encode(texts)
                decoded = [bpe.decode(np.frombuffer(x, "<u4")) for x in ids]
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def encoding_digests(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count and SHA-256 of ids and decoded text per document, without moving either out of the worker."""
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for keys, texts in slices(batch):
                ids = bpe.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, batch.schema.field(0).type),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(bpe.decode(np.frombuffer(x, "<u4")).encode()).hexdigest() for x in ids]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
