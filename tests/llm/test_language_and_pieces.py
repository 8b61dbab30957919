"""The backoff automaton against plain formulas; sampled pieces against exact probabilities."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadpulse.llm.language_model import score_texts
from leadpulse.llm.sampled_pieces import Sampler, Vocabulary, decode, decode_texts, encode_texts
from leadpulse.llm.tally import QUESTIONS, answer, questions, totals_of


def test_totals_pass_32_bits(spark):
    # Three blocks that each saw the first key three billion times, as made up here.
    keys, counts = np.array([5, 9], np.uint64), np.array([3_000_000_000, 1])
    rows = [row for block in "abc" for row in questions(block, 1, keys, counts, 1)]
    answers = answer(spark.createDataFrame(rows, QUESTIONS), "large_totals").collect()
    for block in "abc":
        totals, _ = totals_of([row.asDict() for row in answers if row.block == block], 1)
        assert totals.tolist() == [9_000_000_000, 3]


def plain_scores(rows, order: int, strength: float, added: float) -> dict:
    """Scores from dictionaries of counts, by the formula in words."""
    tokens = {i: (text or "").lower().split() + ["</s>"] for i, text, _ in rows}
    counts = Counter(tuple(t[a:a + n]) for i, _, held in rows if not held for t in [tokens[i]]
                     for n in range(1, order + 1) for a in range(len(t) - n + 1))
    total, types = sum(len(tokens[i]) for i, _, held in rows if not held), sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + added) / (total + added * (types + 1))
        return (counts[gram] + strength * chance(gram[1:])) / (counts[gram[:-1]] + strength)

    return {i: (len(t), sum(counts[(w,)] > 0 for w in t), total, sum(log10((counts[(w,)] + 1) / (total + types + 1)) for w in t),
                sum(log10(chance(tuple(t[max(0, a - order + 1):a + 1]))) for a in range(len(t)))) for i, t in tokens.items()}


@pytest.mark.parametrize("order, block_bytes", [(2, 200), (3, 1 << 20)])
def test_scores_equal_the_formula(spark, order, block_bytes):
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choices("The the a b c É cat".split(), k=rng.randint(0, 30))), i % 4 == 0) for i in range(80)]
    rows += [(100, None, False), (101, "unseen words", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(3)
    got = score_texts(docs, F.col("held"), order, 5.0, 0.5, block_bytes, share_tokens=100).collect()
    want = plain_scores(rows, order, 5.0, 0.5)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert (r.base_score, r.score) == pytest.approx(want[r.doc_id][3:])


def test_scores_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabulary.load(os.path.join(folder, "piece_bpe_32k.model"))


ODD_TEXTS = ["", "▁ a  b\t\n\r\n   x", "日本語 텍스트 🙂", "a" * 500, " " * 70, "\x00é", "the idiot the"]


def test_decoding_is_lossless_and_sampling_reproducible(spark, vocabulary):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (None, None)], "doc_id long, text string")
    encoded = encode_texts(docs, vocabulary, seed=4)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.lossless for r in rows.values()) and rows[None].pieces == []
    again = {r.doc_id: r.pieces for r in encode_texts(docs.repartition(5), vocabulary, seed=4).collect()}
    assert again == {key: r.pieces for key, r in rows.items()}
    assert {r.doc_id: r.text for r in decode_texts(encoded, vocabulary).collect()} == {**dict(enumerate(ODD_TEXTS)), None: ""}
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_segmentations_come_with_their_probability(vocabulary):
    word, weights = " thing", {}
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        pieces = [word[a:b] for a, b in zip(edges, edges[1:])]
        if all(piece in vocabulary.pieces for piece in pieces):
            weight = 1.0
            for piece in pieces:
                weight *= vocabulary.pieces[piece][1]
            weights[tuple(pieces)] = weight
    n = 20_000
    numbers, sizes = Sampler(vocabulary, 1).encode(list(range(n)), [word] * n)
    drawn, at = Counter(), 0
    for size in sizes:
        drawn[tuple(decode([p], vocabulary) for p in numbers[at:at + size].tolist())] += 1
        at += size
    assert set(drawn) <= set(weights)
    for pieces, weight in weights.items():
        assert drawn[pieces] / n == pytest.approx(weight / sum(weights.values()), abs=0.015)
