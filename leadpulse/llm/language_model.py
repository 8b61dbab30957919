"""Scores texts with a smoothed n-gram model run as a weighted backoff automaton.

A state is the longest counted n-gram that ends the text read so far. It has an arc
for every word counted after it and a failure arc, with a weight, to the next
shorter state. Scoring reads a text once from left to right, follows arcs and adds
their log probabilities.

The counts grow with the corpus, so no machine ever holds the whole model. Texts
are encoded in blocks of a few megabytes; each block learns the corpus-wide counts of
just the n-grams it holds and builds the part of the automaton that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import id_remainder, lower_ascii, mix, read_table, salted_hash, slices, stored
from leadpulse.llm.tally import QUESTIONS, answer, question_batch, questions, share_count, totals_of

END = b" "  # No word is a space, so this stands for the end of a text.


def encode_texts(docs: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    """Blocks of texts as numbers into the block's own word list, stored for the later steps."""
    source = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for whole in batches:
            for batch in slices(whole, "text", block_bytes):
                known: dict[bytes, int] = {}
                numbers, sizes = [], []
                for text in batch.column("text").to_pylist():
                    found = lower_ascii(text).split()
                    found.append(END)
                    numbers += [known.setdefault(word, len(known)) for word in found]
                    sizes.append(len(found))
                held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                hashes = np.array([salted_hash(word) for word in known], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{TaskContext.get().partitionId()}-{made}"]),
                    pa.ListArray.from_arrays([0, batch.num_rows], batch.column("doc_id")),
                    pa.array([held.astype(np.uint8).tobytes()], pa.binary()),
                    pa.array([np.array(sizes, np.int32).tobytes()], pa.binary()),
                    pa.array([np.array(numbers, np.int32).tobytes()], pa.binary()),
                    pa.array([hashes.tobytes()], pa.binary()),
                    pa.array([int(np.array(sizes)[~held].sum())], pa.int64()),
                    pa.array([len(numbers)], pa.int64()),
                ], names=["block", "doc_ids", "held_out", "sizes", "numbers", "hashes", "n_trained", "n_tokens"])
                made += 1

    return stored(source.mapInArrow(
        encode, f"block string, doc_ids array<{kind}>, held_out binary, sizes binary, numbers binary, "
                "hashes binary, n_trained long, n_tokens long"), "encoded_texts")


class Block:
    """The n-grams of one encoded block, up to ``order`` words, none across two texts."""

    def __init__(self, row: dict, order: int):
        self.sizes = np.frombuffer(row["sizes"], np.int32)
        self.held = np.frombuffer(row["held_out"], np.uint8).astype(bool)
        words = np.frombuffer(row["hashes"], np.uint64)[np.frombuffer(row["numbers"], np.int32)]
        self.starts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(len(words)) - np.repeat(self.starts, self.sizes)
        trained = np.repeat(~self.held, self.sizes)
        self.at, self.keys, self.which, self.counts = [], [], [], []
        rolled = mix(words)
        for length in range(1, order + 1):
            if length > 1:
                rolled = mix(np.concatenate([[np.uint64(0)], rolled[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + words)
            at = np.flatnonzero(place >= length - 1)
            keys, which = np.unique(rolled[at], return_inverse=True)
            self.at.append(at)
            self.keys.append(keys)
            self.which.append(which)
            self.counts.append(np.bincount(which, trained[at], len(keys)).astype(np.uint32))


def count_ngrams(blocks: DataFrame, order: int, shares: int) -> DataFrame:
    """Answers with the training counts of every n-gram that a block holds, by length."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, order)
                for length, (keys, counts) in enumerate(zip(block.keys, block.counts), 1):
                    yield question_batch(questions(row["block"], length, keys, counts, shares))

    texts = blocks.select("block", "held_out", "sizes", "numbers", "hashes")
    return answer(texts.mapInArrow(ask, QUESTIONS), "ngram_counts")


def traverse(known: list[list[bool]], arcs: list[list[float]], failures: list[list[float]], start: int, end: int) -> float:
    """Log probability of the tokens from ``start`` to ``end``, read once from left to right.

    The state is the length of the counted n-gram that ends at the last token. The
    lists hold, for each length, whether the state has an arc for the token, the
    arc's weight, and the weight of failing from a state that long.
    """
    order, state, total = len(arcs), 0, 0.0
    for token in range(start, end):
        while state and not known[state][token]:
            total += failures[state][token]
            state -= 1
        total += arcs[state][token]
        state = min(state + 1, order - 1)
    return total


def score_texts(docs: DataFrame, held_out: Column, order: int = 2, strength: float = 400.0, added: float = 1.0,
                block_bytes: int = 4 << 20, share_tokens: int = 3_000_000) -> DataFrame:
    """Score every whole text with a model learned from the texts that are not held out.

    Words are lower-cased A-Z and end at white space; each text closes with an end
    token. An n-gram's probability is (count + strength * shorter) / (history count +
    strength), where ``shorter`` is the probability without the first word; single
    words have ``added`` on their count. ``base_score`` uses single words with one
    added. Null and empty texts consist of the end token, texts with a null id or
    null ``held_out`` are not learned from, and repeated rows are scored alike.
    """
    blocks = encode_texts(docs, held_out, block_bytes)
    trained = blocks.agg(F.sum("n_trained")).first()[0] or 0
    answers = count_ngrams(blocks, order, share_count(blocks, "n_tokens", share_tokens))
    types = answers.where("part = 1").agg(F.sum("n_types")).first()[0] or 0
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        block = Block(row, order)
        found = totals.to_pylist()
        n = int(block.sizes.sum())
        known, arcs, failures = [], [], []
        history, lower = None, None
        for length in range(1, order + 1):
            counts, _ = totals_of(found, length)
            count = np.zeros(n)
            count[block.at[length - 1]] = counts[block.which[length - 1]]
            if length == 1:
                single = count
                lower = (count + added) / (trained + added * (types + 1))
                failure = np.ones(n)
            else:
                before = np.concatenate([[0.0], history[:-1]])
                before[block.starts] = 0
                failure = strength / (before + strength)
                lower = count / (before + strength) + failure * lower
            known.append((count > 0).tolist())
            arcs.append(np.log10(lower).tolist())
            failures.append(np.log10(failure).tolist())
            history = count
        ends = block.starts + block.sizes
        base = np.log10((single + 1) / (trained + types + 1))
        return pa.table({
            "doc_id": texts["doc_ids"].combine_chunks().flatten(), "held_out": block.held,
            "n_tokens": block.sizes.astype(np.int64),
            "n_known": np.add.reduceat((single > 0).astype(np.int64), block.starts),
            "train_tokens": np.full(len(ends), trained, np.int64),
            "base_score": np.add.reduceat(base, block.starts),
            "score": [traverse(known, arcs, failures, a, b) for a, b in zip(block.starts.tolist(), ends.tolist())]})

    texts = blocks.select("block", "doc_ids", "held_out", "sizes", "numbers", "hashes")
    return (texts.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                 "train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents; a seventh is held out from the model."""
    return score_texts(read_table(spark, tables_dir, "documents"), id_remainder("doc_id", 7) == 2)
