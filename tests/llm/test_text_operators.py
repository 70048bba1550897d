"""Text operators against brute-force versions on made-up documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldline.llm.blocks import packed_blocks, restored, squeezed, unpacked
from foldline.llm.bpe import encode
from foldline.llm.interpolation import lm_scores
from foldline.llm.minhash import near_duplicates
from foldline.llm.packing import _ChunkIds, pack, tokenized_pieces
from foldline.llm.pretokens import read_ranks
from foldline.llm.repeats import cut_repeats
from foldline.llm.sharding import shard_by_size
from foldline.llm.toxicity import fit_toxicity, toxicity
from foldline.llm.unigram import count_tokens, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
WORD_BPE = os.path.join(TOKENIZERS, "word_bpe_49k.json")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_encoding_equals_the_tokenizer_library_and_decodes_to_the_text(docs, texts):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    found = {r.doc_id: r for r in encode(docs, RANKS).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        ids = library.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_long_unbroken_words_are_encoded_in_time_near_their_length(spark):
    # Made-up words; one of each length beside the bound up to which words are merged together.
    draw = random.Random(4)
    texts = ["".join(draw.choices("abdeinorst\u00e9", k=k)) for k in (2, 40, 63, 64, 65, 66, 900, 200_000)]
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    for r in encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), RANKS).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_unigram_counts_equal_the_best_of_all_splits():
    scores = {b"a": -1.0, b"b": -1.5, b"ab": -2.2, b"ba": -2.0, b"aba": -3.6, b"c": -4.0}
    draw = random.Random(3)
    some = {bytes(draw.choices(b"abc", k=draw.randint(1, 8))) for _ in range(200)}
    for word, n in token_counts(list(some), scores).items():
        splits = []
        for cuts in product((False, True), repeat=len(word) - 1):
            ends = [k + 1 for k, cut in enumerate(cuts) if cut] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in scores for p in parts):
                splits.append((round(sum(scores[p] for p in parts), 9), -len(parts)))
        assert n == -max(splits)[1]


def test_language_model_counts_and_beats_unigrams_on_held_out_text(docs, texts):
    learn = F.col("doc_id") % 4 != 2
    found = {r.doc_id: r for r in lm_scores(docs.withColumn("learn", learn)).collect()}
    tokens = {i: [*(w.lower() for w in words(t)), None] for i, t in texts}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 2 for w in ws)
    total, types = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in ws))
        assert -math.inf < r.score < 0
    held_out = [r for i, r in found.items() if i % 4 == 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_blocks_keep_every_row_in_fewer_bytes(docs, texts):
    blocks = packed_blocks(docs.select("doc_id", "text")).collect()
    assert len({b.block for b in blocks}) == len(blocks)
    assert sorted((r["doc_id"], r["text"]) for b in blocks for r in unpacked(b["rows"]).to_pylist() if r["text"]) == [t for t in texts if t[1]]
    assert sum(unpacked(b["rows"]).num_rows for b in blocks) == len(texts)
    assert sum(len(b["rows"]) for b in blocks) < sum(len(t or "") for _, t in texts)
    counts = np.arange(100_000) % 7
    assert (restored(squeezed(counts), np.int64) == counts).all() and len(squeezed(counts)) < len(counts)
    assert len(restored(squeezed(counts[:0]), np.int64)) == 0


def test_shards_are_near_equal_and_keep_equal_texts_together(docs, texts):
    rows = shard_by_size(docs.where("doc_id != 98"), shards=4).collect()
    text = dict(texts)
    assert sorted(r.doc_id for r in rows) == [i for i, _ in texts if i != 98]
    sizes, largest = Counter(), max(r["size"] for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes[shard] = sum(r["size"] for r in own)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    for r in rows:
        data = (text[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_packing_places_every_token_once_in_few_sequences(docs, texts):
    capacity = 256
    rows = pack(tokenized_pieces(docs, WORD_BPE, capacity, end_id=1), capacity).collect()
    tokenizer = Tokenizer.from_file(WORD_BPE)
    for i, text in texts:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert own == [(k, at, min(capacity, n - at)) for k, at in enumerate(range(0, n, capacity))]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 1


def test_words_in_use_are_tokenized_once_while_rare_ones_are_forgotten():
    ids, encoded = _ChunkIds(WORD_BPE), Counter()
    ids.chunks.most = ids.parts.most = 6
    encode_new = ids._encode
    ids._encode = lambda parts: (encoded.update(parts), encode_new(parts))
    for k in range(20):
        chunks = [w.encode() for w in ("The", "the,", "Na\u00efve", f"{k}th", f"rare{'x' * k}...")]
        library = [e.ids for e in ids.tokenizer.encode_batch([c.decode() for c in chunks], add_special_tokens=False)]
        assert [np.frombuffer(found, "<u4").tolist() for found in ids.of(chunks)] == library
        assert len(ids.chunks.now) + len(ids.chunks.before) <= 2 * (6 + len(chunks))
    assert set(encoded.values()) == {1}


def test_repeats_are_those_of_earlier_windows(docs, texts):
    found = {r.doc_id: r for r in cut_repeats(docs, window=20).collect()}
    seen = set()
    for i, text in texts:
        own = words(text)
        gone = [False] * len(own)
        for at in range(len(own) - 19):
            window = tuple(own[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        assert (found[i].n_words, found[i].n_removed) == (len(own), sum(gone))
        assert words(found[i].text) == [w for w, g in zip(own, gone) if not g]
        assert any(gone) or found[i].text == text
        assert found[i].component == "c"


def test_near_duplicate_groups_equal_those_of_all_pairs(docs, texts):
    sets = {}
    for i, text in texts:
        own = [w.lower() for w in words(text)]
        sets[i] = {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= 80 * max(len(sets[a] | sets[b]), 1):
                    group[b], changed = group[a], True
    rows = near_duplicates(docs, words=4, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_toxicity_is_learned_from_document_labels_and_located(spark):
    # Made-up text: "gro" stands for an offence, in a few inflected forms.
    draw = random.Random(1)
    prose = lambda: " ".join("".join(draw.choices("aeiklmnst", k=4)) for _ in range(6))
    rows = []
    for i in range(400):
        sentences = [prose() for _ in range(5)]
        if i % 4 == 0:
            sentences[2] += " grobb" + draw.choice(["", "en", "ist"])
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, label int")
    model = fit_toxicity(table.where("doc_id % 5 > 0"))
    for r in table.withColumn("found", toxicity(F.col("text"), model)).where("doc_id % 5 = 0").collect():
        assert (r.found.score >= 0.5) == bool(r.label)
        assert all("grobb" in r.text[s.start:s.end] for s in r.found.offending)
        assert bool(r.found.offending) == bool(r.label)
    long = spark.createDataFrame([(". ".join(prose() for _ in range(20_000)),)], "text string")
    assert long.select(toxicity(F.col("text"), model)["score"]).first()[0] < 0.5


def test_operators_return_no_rows_for_an_empty_table(no_docs):
    assert fit_toxicity(no_docs.withColumn("label", F.lit(1))).weights == {}
    for result in (encode(no_docs, RANKS), count_tokens(no_docs, RANKS), lm_scores(no_docs.withColumn("learn", F.lit(True))),
                   shard_by_size(no_docs, 4), pack(tokenized_pieces(no_docs, WORD_BPE, 64, 1), 64), cut_repeats(no_docs),
                   near_duplicates(no_docs)):
        assert result.count() == 0


def test_rows_without_an_id_and_repeated_rows_are_kept(spark, texts):
    rows = [(None, t) for _, t in texts[:5]] + [(1, texts[0][1])] * 3 + [(None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for result in (encode(table, RANKS), count_tokens(table, RANKS), lm_scores(table.withColumn("learn", F.lit(True))),
                   shard_by_size(table, 4), pack(tokenized_pieces(table, WORD_BPE, 4096, 1), 4096), cut_repeats(table),
                   near_duplicates(table)):
        assert result.count() == len(rows)
