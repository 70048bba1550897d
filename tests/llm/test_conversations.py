"""Conversation repair against a search through all edits; the turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from foldline.llm.conversations import apply_repairs, find_repairs, repair, text_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
LEGAL = re.compile("(s?(ua)+)?")


def cheapest(turns: str) -> tuple[int, str]:
    """The least (cost, edits) over all edits with at most three insertions in a row."""

    @lru_cache(None)
    def best(i: int, written: str, inserted: int):
        # Only the last role and whether anything is written matter for what may follow.
        found = [(0, "")] if i == len(turns) and LEGAL.fullmatch(written) else []
        steps = []
        if inserted < 3:
            steps += [(5, "I", i, r, inserted + 1) for r in "ua"]
        if i < len(turns):
            t = turns[i]
            steps.append((2, "D", i + 1, "", 0))
            if t != "x":
                late = 5 * t.isupper()
                steps += [(late, "K", i + 1, t.lower(), 0)] + [(1 + late, "R", i + 1, r, 0) for r in "ua"]
        for cost, edit, to, role, n in steps:
            after = {"su": "u", "uau": "u"}.get(written + role, written + role)
            if after in ("", "s", "u", "ua") and (rest := best(to, after, n)):
                found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=None)

    return best(0, "", 0)


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(2)
    for n in [*range(8)] * 60:
        turns = "".join(draw.choices("suaoxSUAO", k=n))
        assert repair(turns) == cheapest(turns), turns


def test_long_conversations_are_searched_in_parts():
    draw = random.Random(3)
    for n in (17, 33, 150):
        turns = "".join(draw.choices("suaoxSUAO", [1, 9, 9, 1, 1, 1, 1, 1, 1], k=n))
        assert repair(turns) == cheapest(turns)
    cost, audit = repair("ua" * 50_000)
    assert (cost, set(audit), len(audit)) == (0, {"K"}, 100_000)


def conversations():
    draw = random.Random(4)
    text = lambda: draw.choice(["Yes.", "No?", "  ", "", None, "cut off", "Well! \n", "Right. ", "é"]) if draw.random() < 0.5 else f"No. {draw.random()}."
    rows = [(c, t * (1 + c % 2), draw.choice(["user", "assistant", "system", "tool", None]) if draw.random() < 0.2 else ("user", "assistant")[t % 2], text())
            for c in range(60) for t in range(draw.randint(1, 9))]
    rows += [(100, None, "user", "Hi."), (100, None, "user", "Hi."), (101, 4, "user", "Same."), (101, 4, "user", "Same."), (102, 1, None, None)]
    rows += [(None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody.")]
    rows += [(103, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)]
    return rows


def test_faults_edits_and_repaired_texts(spark):
    rows = conversations()
    table = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    repairs = find_repairs(table)
    found = {r.conv_id: r for r in repairs.collect()}
    left = apply_repairs(table, repairs)
    turns: dict = {}
    for r in left.collect():
        turns.setdefault(r.conv_id, []).append(r)
    digests = {r.conv_id: r.sha256 for r in text_digests(left).collect()}
    assert set(found) == {r[0] for r in rows}
    for c, r in found.items():
        own = sorted(((t, role or "", text or "") for i, t, role, text in rows if i == c), key=lambda x: (x[0] is not None, x[0] or 0))
        seen, letters = set(), ""
        counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in own:
            body = text.strip(" \t\n\r\x0b\x0c")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            seen.add((role, text))
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            letters += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            if fault:
                counts[fault] += 1
        numbers = {t for t, _, _ in own if t is not None}
        assert {k: r[k] for k in counts} == counts
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert (r.cost, r.audit) == (cheapest(letters) if len(own) < 20 else (0, "K" * len(own)))
        kept = turns.get(c, [])
        assert LEGAL.fullmatch("".join(t.role[0] for t in kept))
        assert "".join(t.edit for t in kept) == r.audit.replace("D", "")
        source = iter(own)
        texts = [("", "") if e == "I" else next(source)[1:] for e in r.audit]
        assert [t.text for t in kept] == [text for (_, text), e in zip(texts, r.audit) if e != "D"]
        if kept:
            assert digests[c] == hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in kept).encode()).hexdigest()


def test_no_conversations(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert apply_repairs(table, find_repairs(table)).collect() == []
