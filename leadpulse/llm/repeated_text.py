"""Removes long strings that occur more than once anywhere in a corpus.

The suffixes of all texts are ordered only by their first ``length`` bytes, most
significant digit first; suffixes that stay together after the last digit start
with the same string. A suffix that is alone after some digit is done and takes no
part in later passes. Digits are compared by 64-bit fingerprints, since only
equality matters:

1. The first digit is the half-length piece with the smallest fingerprint among
   those inside the string. Neighbouring suffixes mostly share it, so a whole run
   of them is one entry.
2. The second digit is all the text a run covers. Runs that agree on it are equal
   suffix by suffix, and if every run with the same first digit agrees, they are done.
3. The last digit is the string itself, for each suffix of the runs still open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import mix, read_table, slices, stored
from leadpulse.llm.tally import QUESTIONS, answer, dealt_evenly, question_batch, questions, share_count, totals_of

BASE = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64(26)


class Fingerprints:
    """Fingerprints of any stretch of a text, from running sums over its bytes."""

    letters = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)

    def __init__(self, most: int):
        def powers(base: int) -> np.ndarray:
            steps = np.full(most + 1, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        self.up, self.down = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def read(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    rows = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


class Runs:
    """All suffixes of a block of texts that are long enough, as runs with their digits.

    Texts are read in segments of at most ``segment`` suffixes, so memory does not
    follow the longest text. A run cut by a segment's end is merely settled later.
    """

    def __init__(self, data: bytes, sizes: np.ndarray, length: int, segment: int = 1 << 19):
        self.data, self.length = np.frombuffer(data, np.uint8), length
        self.fingerprints = Fingerprints(segment + length)
        piece = length // 2
        ends = np.cumsum(sizes)
        # For each place the text's end tells whether a whole string still fits.
        firsts, lasts, digits, wholes = [], [], [], []
        for begin in range(0, max(0, len(self.data) - length + 1), segment):
            part = self.data[begin:begin + segment + length - 1]
            marks = self.fingerprints
            marks.read(part)
            starts = np.arange(len(part) - piece + 1)
            prints = marks.of(starts, starts + piece)
            ranked = (prints >> PLACE_BITS << PLACE_BITS) | starts.astype(np.uint64)
            anchors = (sliding_least(ranked, length - piece + 1) & np.uint64((1 << 26) - 1)).astype(np.int64)
            places = np.arange(len(anchors)) + begin
            text = np.searchsorted(ends, places, side="right")
            fits = places + length <= ends[text]
            changes = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(text) != 0) | (np.diff(fits) != 0)) + 1
            first = np.concatenate([[0], changes])
            last = np.concatenate([changes, [len(anchors)]]) - 1
            first, last = first[fits[first]], last[fits[first]]
            firsts.append(first + begin)
            lasts.append(last + begin)
            # The smallest fingerprints are all low; mixed again, they spread over all shares.
            digits.append(mix(prints[anchors[first]]))
            wholes.append(marks.of(first, last + length))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.first, self.last = join(firsts, np.int64), join(lasts, np.int64)
        self.digits = [join(digits, np.uint64), join(wholes, np.uint64)]

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and last digits of every suffix in the chosen runs."""
        first, sizes = self.first[chosen], (self.last - self.first)[chosen] + 1
        places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        prints = np.zeros(len(places), np.uint64)
        room = len(self.fingerprints.up) - self.length
        at = 0
        while at < len(places):
            begin = places[at]
            to = np.searchsorted(places, begin + room)
            self.fingerprints.read(self.data[begin:begin + room + self.length - 1])
            own = places[at:to] - begin
            prints[at:to] = self.fingerprints.of(own, own + self.length)
            at = to
        return places, prints

    def settle(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """After two digits: which runs are repeated, which are open, and which vouch for open ones elsewhere."""
        counts, elected = [], None
        for part, digits in enumerate(self.digits, 1):
            keys, which = np.unique(digits, return_inverse=True)
            totals, elected = totals_of(answers, part)
            counts.append(totals[which])
            first = np.zeros(len(digits), bool)
            first[np.unique(digits, return_index=True)[1]] = True
        repeated = counts[1] > 1
        mixed = counts[0] > counts[1]
        return repeated, mixed & ~repeated, mixed & repeated & first & elected[which]


def store_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Blocks of whole rows: the texts as one compressed string beside the other columns."""
    others = [name for name in docs.columns if name != "text"]
    kept = F.struct(*others) if others else F.lit(0)
    source = docs.select(kept.alias("row"), "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        made = 0
        for whole in batches:
            for batch in slices(whole, "text", block_bytes):
                texts = [(text or "").encode("utf-8", "replace") for text in batch.column("text").to_pylist()]
                sizes = np.array([len(text) for text in texts], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{TaskContext.get().partitionId()}-{made}"]),
                    pa.ListArray.from_arrays([0, batch.num_rows], batch.column("row")),
                    pa.array([np.array(batch.column("text").is_valid()).astype(np.uint8).tobytes()], pa.binary()),
                    pa.array([sizes.tobytes()], pa.binary()), pa.array([int(sizes.sum())], pa.int64()),
                    pa.array([zstandard.compress(b"".join(texts), 3)], pa.binary()),
                ], names=["block", "rows", "valid", "sizes", "n_bytes", "data"])
                made += 1

    kind = source.schema["row"].dataType.simpleString()
    return stored(source.mapInArrow(gather, f"block string, rows array<{kind}>, valid binary, sizes binary, "
                                            "n_bytes long, data binary"), "text_blocks")


def runs_of(row: dict, length: int) -> tuple[Runs, bytes, np.ndarray]:
    import zstandard

    sizes = np.frombuffer(row["sizes"], np.int64)
    data = zstandard.decompress(row["data"]) if sizes.sum() else b""
    return Runs(data, sizes, length), data, sizes


def removed_spans(runs: Runs, answers: list[dict], sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Maximal repeated stretches as (text, start, end), in places of the block."""
    repeated, open_runs, vouching = runs.settle(answers)
    starts = [np.column_stack([runs.first[repeated], runs.last[repeated]])]
    asked = open_runs | vouching
    if asked.any():
        places, prints = runs.strings(asked)
        _, which = np.unique(prints, return_inverse=True)
        again = places[totals_of(answers, 3)[0][which] > 1]
        starts.append(np.column_stack([again, again]))
    found = np.concatenate(starts)
    found = found[np.argsort(found[:, 0], kind="stable")]
    texts = np.searchsorted(np.cumsum(sizes), found[:, 0], side="right")
    spans: list[tuple[int, int, int]] = []
    for text, start, end in zip(texts.tolist(), found[:, 0].tolist(), (found[:, 1] + runs.length).tolist()):
        if spans and spans[-1][0] == text and start <= spans[-1][2]:
            spans[-1] = (text, spans[-1][1], max(end, spans[-1][2]))
        else:
            spans.append((text, start, end))
    return spans


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the parts of characters that it cuts at its ends."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(docs: DataFrame, length: int = 400, block_bytes: int = 4 << 20,
                   share_keys: int = 1_000_000, facts: bool = True) -> DataFrame:
    """Cut every byte that a ``length``-byte string covers which also starts anywhere else.

    Texts count as UTF-8 and matches never cross them; overlapping occurrences count
    and all copies go. Returns the columns of ``docs`` with ``text`` cleaned (a
    character that is cut in part stays whole; null stays null) and, with ``facts``, ``repeats``:
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of exactly the bytes
    left. Texts shorter than ``length`` stay as they are, and repeated rows lose
    their shared text.
    """
    blocks = store_blocks(docs, block_bytes)
    shares = share_count(blocks, "n_bytes", share_keys * length // 4)
    texts = blocks.select("block", "sizes", "data")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs, _, _ = runs_of(row, length)
                for part, digits in enumerate(runs.digits, 1):
                    yield question_batch(questions(row["block"], part, *np.unique(digits, return_counts=True), shares))

    first = answer(texts.mapInArrow(ask, QUESTIONS), "repeat_digits")

    def ask_again(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        runs, _, _ = runs_of(row, length)
        _, open_runs, vouching = runs.settle(answers.to_pylist())
        _, prints = runs.strings(open_runs | vouching)
        rows = questions(row["block"], 3, *np.unique(prints, return_counts=True), 1)
        return pa.Table.from_batches([question_batch(rows)])

    # How many strings are still open depends on the texts, not on their size.
    still_open = stored(texts.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(ask_again, QUESTIONS),
                        "open_strings")
    second = answer(dealt_evenly(still_open, share_keys), "repeat_strings")
    repeats = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>"
    item = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_sha256", pa.string())])

    def clean(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.select(["sizes", "valid", "data"]).to_pylist()[0]
        runs, data, sizes = runs_of(row, length)
        spans: dict[int, list[tuple[int, int]]] = {}
        for text, start, end in removed_spans(runs, answers.to_pylist(), sizes):
            spans.setdefault(text, []).append((start, end))
        cleaned, facts, start = [], [], 0
        for text, (size, valid) in enumerate(zip(sizes.tolist(), row["valid"])):
            own, end = spans.get(text, []), start + size
            edges = [start, *(edge for span in own for edge in span), end]
            left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            facts.append({"n_bytes": size, "n_removed": size - len(left), "n_spans": len(own),
                          "kept_sha256": hashlib.sha256(left).hexdigest()})
            edges = [start, *(edge for span in own for edge in whole_characters(data, *span)), end]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            cleaned.append(kept.decode("utf-8") if valid else None)
            start = end
        return pa.table({"row": block["rows"].combine_chunks().flatten(), "text": pa.array(cleaned, pa.string()),
                         "repeats": pa.array(facts, item)})

    kind = blocks.schema["rows"].dataType.elementType.simpleString()
    done = (blocks.groupBy("block").cogroup(first.unionByName(second).groupBy("block"))
            .applyInArrow(clean, f"row {kind}, text string, repeats {repeats}"))
    columns = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return done.select(*columns, *(["repeats"] if facts else []))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 400-byte repeats take from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "repeats.*")
