"""Token counts under a unigram model, worked out once per shared prefix.

The distinct pre-tokens of a block of texts are walked in byte order, which visits the trie
of their prefixes depth first. A trie node keeps the best log-probability of its prefix and
the number of tokens of that split; a word starts from the node where it leaves the word
before it, and its last node gives its count.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from foldline.llm.pretokens import PATTERN, chunks, read_ranks, text_blocks


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by Zipf's law: a token's probability falls as one over its place in the ranks."""
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


def token_counts(words: list[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """How many tokens the likeliest split of each word has; of equal ones, that whose last token is longest.

    Every single byte must have a score.
    """
    longest = max(map(len, scores))
    found, before = {}, b""
    best, count = [0.0], [0]  # by length of the current prefix
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, tokens = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, tokens = best[start] + score, count[start] + 1
            best.append(top)
            count.append(tokens)
        found[word] = count[-1]
        before = word
    return found


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Each row's (doc_id, n_pretokens, n_tokens); both are 0 for a null or empty text."""
    scores = zipf_scores(read_ranks(ranks_path))

    def counted(batches):
        for batch in batches:
            for doc_ids, texts in text_blocks(batch):
                split = {c: [w.encode() for w in PATTERN.findall(c)] for c in set().union(*map(chunks, texts))}
                tokens = token_counts(list({w for words in split.values() for w in words}), scores)
                of_chunk = {c: sum(map(tokens.__getitem__, words)) for c, words in split.items()}
                size = {c: len(words) for c, words in split.items()}
                parts = [chunks(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([sum(map(size.__getitem__, p)) for p in parts], pa.int64()),
                     pa.array([sum(map(of_chunk.__getitem__, p)) for p in parts], pa.int64())],
                    names=["doc_id", "n_pretokens", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_pretokens long, n_tokens long")
