"""Packing of tokenized documents into training sequences by reciprocal classes.

Documents are cut at the sizes ``capacity // k`` (k = 1, 2, 3 ...): the largest
that fits comes off first, and what remains is cut again until a short end is
left. Every piece then has one of a fixed set of sizes, and ``capacity // size``
pieces of one size fill a sequence almost exactly. So a piece's sequence and
offset follow from its number within its size: sequences of all sizes are
filled at the same time, on any number of workers, without looking at each
other's free space.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframes.llm.bpe import default_tokenizer, load, slices
from riskframes.llm.numbering import number_rows
from riskframes.llm.work import store

CAPACITY = 4096
END_OF_DOCUMENT = 2
CLASSES = 32
PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def cut(length: int, capacity: int = CAPACITY, classes: int = CLASSES) -> list[int]:
    """Piece sizes of a document of ``length`` tokens, in order; they add up to ``length``."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest > capacity // classes:
        pieces.append(capacity // -(-capacity // rest))
        rest -= pieces[-1]
    return pieces + [rest] * (rest > 0)


def document_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with the end-of-document id and cut them to class sizes."""
    path = tokenizer or default_tokenizer()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for keys, texts in slices(batch):
                out: list[tuple] = []
                for key, ids in zip(keys, bpe.encode(texts), strict=True):
                    ids = memoryview(ids + end)
                    start, total = 0, len(ids) // 4
                    for size in cut(total, capacity):
                        out.append((key, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]), total))
                        start += size
                columns = zip(*out, strict=True)
                types = [batch.schema.field(0).type, *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def _fill(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Place pieces, largest first, each in the first sequence with room."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
    used: list[int] = []
    sequence, offset, first, last = [], [], 0, None
    for size in pieces["length"].tolist():
        first = first if size == last else 0  # for equal sizes, full sequences stay full
        while first < len(used) and used[first] + size > capacity:
            first += 1
        if first == len(used):
            used.append(0)
        sequence.append(first)
        offset.append(used[first])
        used[first] += size
        last = size
    return pieces.assign(sequence_id=sequence, offset=offset)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a ``sequence_id`` and a gapless ``offset`` in it.

    Full sequences hold ``capacity // length`` pieces of one length. At most one
    started sequence per length is left over, whatever the size of the corpus;
    the pieces of those (about 25,000 at most for 4096 tokens) are packed
    together, largest first. ``pieces`` is read more than once: pass a stored
    table. An empty table gives an empty result.
    """
    numbered = number_rows(pieces, "_n", ["doc_id", "start", "ids_crc32"], within=["length"])
    whole = pieces.groupBy("length").agg(F.count("*").alias("_count"))  # one row per piece length: capacity at most
    each = F.floor(F.lit(capacity) / F.col("length"))
    placed = numbered.join(F.broadcast(whole), "length").withColumn("_bin", F.floor(F.col("_n") / each))
    full = F.col("_bin") < F.floor(F.col("_count") / each)
    columns = [*pieces.columns, "sequence_id", "offset"]
    filled = (
        placed.where(full)
        .withColumn("sequence_id", F.shiftleft(F.col("length"), 40) + F.col("_bin"))
        .withColumn("offset", (F.col("_n") % each) * F.col("length"))
        .select(columns)
    )
    schema = filled.schema
    rest = placed.where(~full).select(*pieces.columns, F.lit(0).alias("_together")).groupBy("_together").applyInPandas(lambda rows: _fill(rows, capacity)[columns], schema)
    return filled.union(rest)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens, one row per piece.

    A null or empty text is a document of just its end id. Repeated rows are
    packed separately, each with all its tokens.
    """
    return pack(store(document_pieces(docs, capacity, tokenizer, doc_id, text), "pieces"), capacity)
