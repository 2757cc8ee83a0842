import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer, models

from riskframes.llm.bpe import default_tokenizer, encode_and_decode, encoding_digests
from riskframes.llm.packing import CAPACITY, cut, pack, pack_documents
from riskframes.llm.sharding import permute, shuffle_into_shards
from riskframes.llm.token_counts import UnigramCounter, count_tokens

DOCS = "doc_id long, text string, length string, start string"
# Made-up texts with odd characters, for exact comparison with the tokenizers library.
ODD = [None, "", " ", "aaaa aaaaaaa AAAAA", "x" * 5000, "a<|endoftext|>b <|startoftext|>", "é ́ a", "ΟΔΟΣ ΣΑΣ", "don'T'LL 's 123", "\x1c a\x85b　c", "日本語 😀😀", "!!!???...%%%", "can't\nstop"]


def texts(n):
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("abcdehilnorst'é.,!%3 \n") for _ in range(rng.randint(1, 400))) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(rows)], DOCS)


def test_ids_and_decoded_text_equal_the_tokenizers_library(spark):
    library, rows = Tokenizer.from_file(default_tokenizer()), texts(400)
    got = {r.doc_id: r for r in encode_and_decode(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert {r.doc_id: r.n_tokens for r in encoding_digests(frame(spark, rows)).collect()} == {i: len(r.ids) // 4 for i, r in got.items()}


def test_packing_holds_every_token_once_and_wastes_little(spark):
    library = Tokenizer.from_file(default_tokenizer())
    rows = [*texts(300), "word 7 " * 9000]
    pieces = pack_documents(frame(spark, rows)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for inside in by_sequence.values():
        at = 0
        for p in sorted(inside, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= CAPACITY
    tokens = sum(p.length for p in pieces)
    assert len(by_sequence) * CAPACITY - tokens < 2 * CAPACITY + 0.02 * tokens


def test_full_sequences_hold_a_fixed_number_of_pieces(spark):
    rows = [(d, s, n, d, 9000) for d in range(3000) for s, n in enumerate(cut(2049 + d % 5))]
    packed = pack(spark.createDataFrame(rows, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")).collect()
    assert len(packed) == len(rows)
    used = defaultdict(int)
    for p in packed:
        used[p.sequence_id] += p.length
    assert max(used.values()) <= CAPACITY and len(used) <= sum(used.values()) / CAPACITY * 1.01 + 2
    assert pack(spark.createDataFrame([], "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")).count() == 0


def test_cuts_add_up():
    assert all(sum(cut(n)) == n and max(cut(n)) <= CAPACITY for n in range(1, 9000))


def test_token_counts_equal_a_unigram_tokenizer_with_the_same_scores(spark):
    rng = random.Random(2)
    scores = {p: -rng.random() * 9 for p in {"".join(rng.choice("▁abc") for _ in range(rng.randint(1, 5))) for _ in range(150)} | {"▁", "a", "b", "c"}}
    counter = UnigramCounter(scores, -50.0)
    library = Tokenizer(models.Unigram([("<unk>", -1000.0), *scores.items()], 0, False))
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 30))) for _ in range(500)] + ["a", "abc" * 400]
    assert counter.count_words(words) == [len(library.encode("▁" + w, add_special_tokens=False).ids) for w in words]
    assert counter.count_words(["é"]) == [1 + 2]  # the letter is unknown: two bytes
    got = {r.doc_id: r for r in count_tokens(frame(spark, ["the the cat", None, "", "the", "cat"])).collect()}
    assert got[0].n_words == 3 and got[0].n_tokens == 2 * got[3].n_tokens + got[4].n_tokens
    assert got[1].n_tokens == got[2].n_tokens == 0
    assert os.path.exists(os.environ["TOKENIZER_DIR"])


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [*texts(500), "same", "same"]
    docs = frame(spark, rows)
    got = shuffle_into_shards(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in got:
        body = (rows[r.doc_id] or "").encode()
        assert r["size"] == len(body) + 16 and r.text_crc32 == zlib.crc32(body)
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shuffle_into_shards(docs.repartition(5), shards=7).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in got} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_the_permutation_hits_every_place_once():
    for n in (1, 2, 3, 5, 64, 1000, 4097):
        assert sorted(permute(np.arange(n), n, 9).tolist()) == list(range(n))
    assert (permute(np.arange(1000), 1000, 9) != permute(np.arange(1000), 1000, 10)).any()
