"""Counts 64-bit keys over a whole corpus and tells every block of texts its keys' totals.

The keys of a corpus grow with it and fit on no machine, and a frequent key would
burden one task if each occurrence were a row. So each block of texts asks about
its distinct keys once, in sorted arrays cut by shares of the hash range; a share
adds up the blocks' counts and answers each block. A key occurring everywhere is
one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadpulse.llm.common import stored

QUESTIONS = "block string, part long, share long, keys binary, counts binary"
# Totals take ``width`` bytes each: four, or eight in answers that hold a larger one.
ANSWERS = "block string, part long, share long, width long, totals binary, elected binary, n_types long"
Rows = list[tuple[str, int, int, bytes, bytes]]


def share_slices(keys: np.ndarray, shares: int) -> list[tuple[int, int, int]]:
    """Number, start and end of every share of the hash range that has some of the sorted keys."""
    width = (1 << 64) // shares + 1
    ends = np.searchsorted(keys, np.array([width * n for n in range(shares)], np.uint64)).tolist() + [len(keys)]
    return [(n, a, b) for n, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]


def questions(block: str, part: int, keys: np.ndarray, counts: np.ndarray, shares: int) -> Rows:
    """Rows that ask for the totals of ``keys``, which are sorted and distinct."""
    counts = counts.astype(np.uint32)
    return [(block, part, share, keys[a:b].tobytes(), counts[a:b].tobytes())
            for share, a, b in share_slices(keys, shares)]


def question_batch(rows: Rows) -> pa.RecordBatch:
    kinds = {"block": pa.string(), "part": pa.int64(), "share": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))


def dealt_evenly(asked: DataFrame, share_keys: int) -> DataFrame:
    """The questions of ``asked``, a stored frame, cut anew into shares of about ``share_keys`` keys.

    For keys whose number is only known once they are there.
    """
    shares = share_count(asked, F.length("keys"), 8 * share_keys)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                keys, counts = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.uint32)
                yield question_batch(questions(row["block"], row["part"], keys, counts, shares))

    return asked.mapInArrow(cut, QUESTIONS)


def _answer(asked: pa.Table) -> pa.Table:
    parts = [np.frombuffer(keys.as_py(), np.uint64) for keys in asked["keys"]]
    keys, first, which = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
    added = np.concatenate([np.frombuffer(counts.as_py(), np.uint32) for counts in asked["counts"]])
    totals = np.bincount(which, added, len(keys))
    width = 4 if totals.max(initial=0) < 1 << 32 else 8
    totals = totals.astype(f"u{width}")
    elected = np.zeros(len(which), bool)
    elected[first] = True
    ends = np.cumsum([len(part) for part in parts])
    types = np.zeros(len(parts), np.int64)
    types[0] = np.count_nonzero(totals)
    return pa.table({
        "block": asked["block"], "part": asked["part"], "share": asked["share"],
        "width": np.full(len(parts), width),
        "totals": pa.array([totals[which[e - len(p):e]].tobytes() for p, e in zip(parts, ends)], pa.binary()),
        "elected": pa.array([np.packbits(elected[e - len(p):e]).tobytes() for p, e in zip(parts, ends)], pa.binary()),
        "n_types": types})


def answer(asked: DataFrame, name: str) -> DataFrame:
    """Stored answers: ``totals`` of the asked keys in their order, one row for each question.

    ``elected`` marks, for each key, one of the blocks that asked for it. The
    ``n_types`` of all rows of a part sum to its number of distinct counted keys.
    """
    return stored(asked.groupBy("part", "share").applyInArrow(_answer, ANSWERS), name)


def totals_of(answers: Iterable[dict], part: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals and elections of one block's sorted keys, put together from its answers."""
    rows = sorted((row for row in answers if row["part"] == part), key=lambda row: row["share"])
    totals = [np.frombuffer(row["totals"], f"u{row['width']}").astype(np.int64) for row in rows]
    elected = [np.unpackbits(np.frombuffer(row["elected"], np.uint8), count=len(t)) for row, t in zip(rows, totals)]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    return np.concatenate(totals), np.concatenate(elected).astype(bool)


def share_count(rows: DataFrame, size: Column | str, per_share: int) -> int:
    """Number of shares so that each gets about ``per_share`` of the summed ``size``."""
    return int((rows.agg(F.sum(size)).first()[0] or 0) // per_share) + 1
