"""Sampled subword segmentation over a SentencePiece vocabulary, and lossless decoding.

All ways to cut a word into pieces form a lattice. Filtering forwards gives the
total probability of reaching each place; sampling backwards then draws a whole
segmentation with exactly its probability. The draws are seeded by the row's key,
so a text gets the same pieces wherever and whenever it is encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import mix, read_table, salted_hash, slices

# No piece has a space after a letter, so spaces open a unit; other white space stands alone.
# Units hold at most LONGEST characters, which also bounds texts without spaces.
LONGEST = 32
UNITS = re.compile(r"\x20{0,8}[^\s]{1,24}|\x20{1,32}|\s")
SPACE = "▁"
FALLBACK = 1e-9


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by their text with a weight each, bytes for all else, and each number's bytes."""

    pieces: dict[str, tuple[int, float]]
    bytes_at: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    longest: int

    @classmethod
    def load(cls, path: str, sharpness: float = 1.0) -> Vocabulary:
        """Read a SentencePiece model with byte fallback.

        Merge-based models rank their pieces instead of rating them; a piece of rank r
        then weighs 1 / (r + 1). ``sharpness`` is an exponent on all weights: the
        higher, the closer the samples are to the likeliest segmentation.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, bytes_at, surfaces = {}, [0] * 256, []
        scores = [model.get_score(n) for n in range(model.vocab_size())]
        ranked = all(score == int(score) for score in scores)
        for number, score in enumerate(scores):
            text = model.id_to_piece(number).replace(SPACE, " ")
            if model.is_byte(number):
                value = int(text[3:5], 16)
                bytes_at[value] = number
                surfaces.append(bytes([value]))
            elif model.is_control(number) or model.is_unknown(number):
                surfaces.append(b"")
            else:
                weight = 1 / (1 - max(score, -float(len(scores)))) if ranked else float(np.exp(score))
                pieces[text] = number, weight ** sharpness
                surfaces.append(text.encode())
        return cls(pieces, tuple(bytes_at), tuple(surfaces), max(map(len, pieces)))


def characters(texts: list[str]) -> np.ndarray:
    """Code points of texts, one after another."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)


def longer(prints: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Fingerprints of strings that grow by one letter each."""
    return mix(prints * np.uint64(0x9E3779B97F4A7C15) + letters + np.uint64(1))


class PieceIndex:
    """Finds the pieces among many strings at once by fingerprint."""

    def __init__(self, vocabulary: Vocabulary):
        numbers, weights, prints = [], [], []
        for size in range(1, vocabulary.longest + 1):
            own = [text for text in vocabulary.pieces if len(text) == size]
            letters = characters(own).reshape(-1, size)
            found = np.zeros(len(own), np.uint64)
            for column in letters.T:
                found = longer(found, column)
            prints.append(found)
            numbers += [vocabulary.pieces[text][0] for text in own]
            weights += [vocabulary.pieces[text][1] for text in own]
        order = np.argsort(prints := np.concatenate(prints))
        self.prints, self.numbers, self.weights = prints[order], np.array(numbers)[order], np.array(weights)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[prints >> np.uint64(44)] = True

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the strings are pieces, their numbers and their weights."""
        likely = np.flatnonzero(self.maybe[prints >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.prints, prints[likely]), len(self.prints) - 1)
        right = self.prints[at] == prints[likely]
        return likely[right], self.numbers[at[right]], self.weights[at[right]]


class Lattices:
    """Lattices of many units, filtered forwards.

    Row ``p`` describes the steps that end after character ``p`` of the joined
    units, by their length: ``shares`` adds up their parts of the probability of
    getting there, and ``numbers`` has their pieces, -1 for single characters
    without a piece.
    """

    def __init__(self, units: list[str], index: PieceIndex, longest: int):
        self.sizes = np.array([len(unit) for unit in units], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = characters(units)
        total = len(self.letters)
        place = np.arange(total) - np.repeat(self.starts, self.sizes)
        weights = np.zeros((total, longest), np.float32)
        self.numbers = np.full((total, longest), -1, np.int32)
        prints = np.zeros(total, np.uint64)
        for size in range(1, longest + 1):
            # prints[s] is the string of this size that starts at s.
            prints = longer(prints[:total - size + 1], self.letters[size - 1:])
            found, numbers, weight = index.find(prints)
            inside = place[found + size - 1] >= size - 1
            ends = found[inside] + size - 1
            # The same factor for every character leaves all shares alone and keeps products in range.
            weights[ends, size - 1] = weight[inside] * 100.0 ** size
            self.numbers[ends, size - 1] = numbers[inside]
        weights[self.numbers[:, 0] < 0, 0] = FALLBACK * 100
        reach = np.ones((len(units), LONGEST + 1))
        for end in range(1, int(self.sizes.max(initial=0)) + 1):
            own = np.flatnonzero(self.sizes >= end)
            rows, back = self.starts[own] + end - 1, min(end, longest)
            parts = weights[rows, :back].astype(float) * reach[own, end - back:end][:, ::-1]
            added = np.cumsum(parts, axis=1)
            reach[own, end] = added[:, -1]
            weights[rows, :back] = added / added[:, -1:]
            weights[rows, back:] = 1.0
        self.shares = weights

    def sample(self, units: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw backwards one segmentation for each listed unit.

        Gives the pieces of all units in order, the letter of each piece without
        number, and the number of pieces of each unit.
        """
        at, drawn, active, step = self.sizes[units].copy(), [], np.arange(len(units)), 0
        counts = np.zeros(len(units), np.int64)
        while len(active):
            rows = self.starts[units[active]] + at[active] - 1
            chance = (mix(seeds[active] + np.uint64(step)) >> np.uint64(11)) * 2.0 ** -53
            size = (self.shares[rows] <= chance[:, None]).sum(1)
            drawn.append((active, self.numbers[rows, size], self.letters[rows]))
            counts[active] += 1
            at[active] -= size + 1
            active, step = active[at[active] > 0], step + 1
        ends = np.cumsum(counts)
        numbers, letters = np.zeros(counts.sum(), np.int64), np.zeros(counts.sum(), np.uint64)
        for back, (own, number, letter) in enumerate(drawn, 1):
            numbers[ends[own] - back], letters[ends[own] - back] = number, letter
        return numbers, letters, counts


class Sampler:
    """Encodes batches of texts with sampled segmentations."""

    def __init__(self, vocabulary: Vocabulary, seed: int):
        self.vocabulary, self.seed, self.index = vocabulary, seed, PieceIndex(vocabulary)

    def encode(self, keys: list, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts and how many each has; the same for a key, text and seed in any batch."""
        known: dict[str, int] = {}
        units, sizes = [], []
        for text in texts:
            found = UNITS.findall(text or "")
            units += [known.setdefault(unit, len(known)) for unit in found]
            sizes.append(len(found))
        sizes = np.array(sizes, np.int64)
        if not len(units):
            return np.zeros(0, np.int32), sizes
        rows = np.array([salted_hash(str(key).encode(), self.seed) for key in keys], np.uint64)
        order = np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = mix(np.repeat(rows, sizes) + order.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        lattices = Lattices(list(known), self.index, self.vocabulary.longest)
        numbers, letters, counts = lattices.sample(np.array(units), seeds)
        spelled = np.flatnonzero(numbers < 0)
        if len(spelled):
            # Characters without a piece become the pieces of their bytes.
            kinds, which = np.unique(letters[spelled], return_inverse=True)
            encoded = [chr(letter).encode() for letter in kinds.tolist()]
            lengths = np.ones(len(numbers), np.int64)
            lengths[spelled] = np.array([len(b) for b in encoded])[which]
            counts = np.add.reduceat(lengths, np.cumsum(counts) - counts)
            first = (np.cumsum(lengths) - lengths)[spelled]
            numbers = np.repeat(numbers, lengths)
            table = np.zeros((len(encoded), 4), np.int64)
            for row, data in zip(table, encoded):
                row[:len(data)] = [self.vocabulary.bytes_at[b] for b in data]
            for place in range(4):
                own = lengths[spelled] > place
                numbers[first[own] + place] = table[which[own], place]
        ends = np.append(0, np.cumsum(counts))
        bounds = np.append(0, np.cumsum(sizes))
        return numbers.astype(np.int32), ends[bounds[1:]] - ends[bounds[:-1]]


def decode(numbers: list[int], vocabulary: Vocabulary) -> str:
    """The text of a piece sequence."""
    return b"".join([vocabulary.surfaces[n] for n in numbers]).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``key``, the sampled ``pieces`` of the whole text and ``lossless``, whether they decode to it.

    Null and empty texts have no pieces. Rows with the same key and text get the
    same pieces; so do rows with a null key and the same text.
    """
    source = docs.select(key, "text")
    shared = source.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(shared.value, seed)
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                texts = batch.column("text").to_pylist()
                numbers, sizes = sampler.encode(batch.column(key).to_pylist(), texts)
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                listed = numbers.tolist()
                same = [decode(listed[a:b], shared.value) == (text or "") for a, b, text in zip(ends, ends[1:], texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key), pa.ListArray.from_arrays(ends, numbers), pa.array(same, pa.bool_())],
                    names=[key, "pieces", "lossless"])

    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(encode, f"`{key}` {kind}, pieces array<int>, lossless boolean")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, key: str = "doc_id") -> DataFrame:
    """``key`` and ``text`` of rows of ``pieces``; null pieces give null."""
    source = encoded.select(key, "pieces")
    shared = source.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if row is None else decode(row, shared.value) for row in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(texts, pa.string())], names=[key, "text"])

    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(read, f"`{key}` {kind}, text string")


def sampled_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Sampled pieces of all documents; the model defaults to the one in TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), Vocabulary.load(path))
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")
