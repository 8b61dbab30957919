"""Repeated strings against a brute-force search over every pair of places."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadpulse.llm import repeated_text
from leadpulse.llm.repeated_text import remove_repeats

LENGTH = 12


def brute_force(texts: list[str | None], length: int = LENGTH) -> list[tuple[int, int, int, str]]:
    """n_bytes, n_removed, n_spans and the digest of what is left, for each text."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        left = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random texts from few letters that share passages, repeat themselves and run into each other."""
    rng = random.Random(seed)
    shared = ["".join(rng.choices("abcé", k=rng.randint(8, 40))) for _ in range(6)]
    texts: list[str | None] = [None, "", "short", "ab" * 30, "abab" * 9, "é" * 25]
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh", k=rng.randint(1, 30)))
                 for _ in range(rng.randint(1, 6))]
        texts.append("".join(parts))
    return texts + texts[-3:]


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_removes_exactly_the_repeated_strings(spark, block_bytes):
    texts = made_up_texts(block_bytes)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in remove_repeats(docs, LENGTH, block_bytes, share_keys=40).collect()}
    got = [tuple(rows[i].repeats) for i in range(len(texts))]
    assert got == brute_force(texts)
    assert rows[0].text is None and rows[2].text == "short"


def keys_by_share(spark, monkeypatch, texts: list[str], length: int, name: str) -> list[int]:
    """How many keys each share of a count gets, for texts that are cleaned rightly."""
    asked, answer = {}, repeated_text.answer
    monkeypatch.setattr(repeated_text, "answer", lambda frame, name: asked.setdefault(name, answer(frame, name)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in remove_repeats(docs, length, 1000, share_keys=400).collect()}
    assert [tuple(rows[i].repeats) for i in range(len(texts))] == brute_force(texts, length)
    keys = asked[name].groupBy("part", "share").agg(F.sum(F.length("totals") / F.col("width")).alias("n"))
    return [row.n for row in keys.collect()]


def test_first_digits_spread_over_all_shares(spark, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh", k=1000)) for _ in range(20)]
    sizes = keys_by_share(spark, monkeypatch, texts, LENGTH, "repeat_digits")
    assert sum(sizes) > 5000 and max(sizes) < 600


def test_shares_follow_the_number_of_open_strings(spark, monkeypatch):
    """Passages a bit shorter than a string, each time between other letters: all strings around them stay open."""
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdefgh", k=38)) for _ in range(10)]
    texts = ["".join(letter + passage + letter for passage in passages) for letter in "ijklmnopqrstuvwxyz"]
    sizes = keys_by_share(spark, monkeypatch, texts, 40, "repeat_strings")
    assert sum(sizes) > 2000 and max(sizes) < 600


def test_keeps_other_columns_and_whole_characters(spark):
    docs = spark.createDataFrame(
        [(1, "x", "été " * 2 + "0123456789abcé", "a"), (None, None, "0123456789abcè", None), (3, "z", "", "b")],
        "doc_id long, repeats string, text string, row string").drop("repeats")
    rows = remove_repeats(docs, LENGTH).collect()
    assert {(r.doc_id, r.text, r.row) for r in rows} == {(1, "été été é", "a"), (None, "è", None), (3, "", "b")}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), LENGTH).count() == 0
