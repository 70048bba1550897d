"""Benchmark passages in documents against a brute-force search; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from foldline.llm.decontaminate import decontaminate, find_passages, words_found

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    draw = random.Random(9)
    rows = []
    for i in range(30):
        source = WORDS.findall(lower(draw.choice(texts)[1])) or ["nothing"]
        at = draw.randrange(len(source))
        rows.append((i, ", ".join(source[at:at + draw.choice((3, 10, 17, 40))]).upper() + "!"))
    rows += [(7, rows[3][1]), (90, rows[3][1]), (None, rows[4][1]), (91, None), (92, " .. "), (93, "one"), (94, "One-Two"), *rows[:2]]
    return spark.createDataFrame(rows, "item_id long, text string"), rows


def brute_force(text, items, window):
    words = WORDS.findall(lower(text))
    hit, found, joined = set(), set(), f" {' '.join(words)} "
    for item, passage in items:
        own = WORDS.findall(lower(passage))
        n = min(window, len(own))
        for a in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1) if f" {' '.join(own[a:a + n])} " in joined else ():
                if words[at:at + n] == own[a:a + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item)) if item is not None else None
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("most_bytes", [1 << 20, 1000])
def test_passages_equal_a_search_of_every_window(docs, texts, benchmark, most_bytes):
    found = find_passages(docs.withColumnRenamed("component", "passages"), benchmark[0], window=10, most_bytes=most_bytes)
    rows = {r.doc_id: r for r in found.withColumn("n_hit", words_found(found["passages"])).collect()}
    assert len(rows) == len(texts)
    for i, text in texts:
        n_words, hit, items = brute_force(text if len(text or "") < 20_000 else None, benchmark[1], 10)
        if text is None or len(text) < 20_000:
            p = rows[i].passages
            assert (p.n_words, rows[i].n_hit, p["items"]) == (n_words, len(hit), items)
            assert {k for r in p.runs for k in range(r["first"], r["last"] + 1)} == hit


def test_cut_texts_keep_all_other_words(docs, texts, benchmark):
    cut = {r.doc_id: r.text for r in decontaminate(docs, benchmark[0]).collect()}
    clean = {r.doc_id for r in decontaminate(docs, benchmark[0], whole=True).collect()}
    assert len(cut) == len(texts) and 0 < len(clean) < len(texts)
    for i, text in texts:
        if len(text or "") < 20_000:
            _, hit, _ = brute_force(text, benchmark[1], 10)
            assert (i in clean) == (not hit)
            assert cut[i] == text if not hit else WORDS.findall(cut[i]) == [
                w for k, w in enumerate(WORDS.findall(text)) if k not in hit]


def test_empty_tables(spark, docs, no_docs, benchmark):
    assert find_passages(no_docs, benchmark[0]).collect() == []
    assert {len(r.passages["items"]) for r in find_passages(docs, benchmark[0].limit(0)).collect()} == {0}
