"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

A text becomes a sparse vector: one hashed slot per distinct word, one per binned
structure statistic and one per binned metadata column. The machine adds a weight
for each slot and, for each pair of slots, the product of their low-rank vectors.
The sum over all pairs costs linear time: half of (sum squared - sum of squares).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import id_remainder, labelled_texts, lower_ascii, read_table, salted_hash, slices

UPPER, SYMBOLS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>@^~=", b"0123456789"
BINS = 16


class Features:
    """Turns texts into hashed slots and values; remembers the slots of words it has seen."""

    def __init__(self, slots: int, metadata: tuple[str, ...] = (), remember: int = 400_000):
        self.slots, self.metadata, self.remember = slots, metadata, remember
        self.known: dict[bytes, int] = {}

    def slot(self, name: bytes) -> int:
        at = self.known.get(name)
        if at is None:
            if len(self.known) >= self.remember:
                self.known.clear()
            at = self.known[name] = salted_hash(name) % self.slots
        return at

    def structure(self, text: str | None, n_words: int, n_distinct: int) -> list[bytes]:
        """Names of the binned shape of a text, in the form the hashed slots take."""
        data = (text or "").encode("utf-8", "replace")
        size = max(1, len(data))
        shares = {
            b"upper": (size - len(data.translate(None, UPPER))) / size if data else 0.0,
            b"symbols": (size - len(data.translate(None, SYMBOLS))) / size if data else 0.0,
            b"digits": (size - len(data.translate(None, DIGITS))) / size if data else 0.0,
            b"exclaims": data.count(b"!") / size,
            b"distinct": n_distinct / max(1, n_words),
            b"lines": data.count(b"\n") / max(1, n_words),
        }
        named = [b"\0%s:%d" % (k, int(BINS * min(1.0, v) ** 0.5)) for k, v in shares.items()]
        return named + [b"\0length:%d" % min(BINS, n_words.bit_length()),
                        b"\0word:%d" % min(BINS, size // max(1, n_words))]

    def of(self, text: str | None, metadata: Sequence = ()) -> tuple[list[int], np.ndarray]:
        """Slots and values of one whole text; words together weigh as much as structure."""
        counts = Counter(lower_ascii(text).split())
        slots = [self.slot(word) for word in counts]
        values = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
        values /= max(1e-6, float(np.sqrt((values * values).sum())))
        shape = self.structure(text, sum(counts.values()), len(counts))
        for name, value in zip(self.metadata, metadata):
            known = b"none" if value is None else b"%d" % int(abs(float(value))).bit_length()
            shape.append(b"\0%s:%s" % (name.encode(), known))
        slots += [self.slot(name) for name in shape]
        return slots, np.concatenate([values, np.full(len(shape), len(shape) ** -0.5, np.float32)])


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, weights per slot and low-rank vectors per slot."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of rows whose slots lie one after another, each row from its start on."""
        scaled = self.vectors[slots] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(1), starts)
        linear = np.add.reduceat(self.weights[slots] * values, starts)
        return self.bias + linear + 0.5 * ((sums * sums).sum(1) - squares)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margins.astype(float), -30, 30)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, slots: int, rank: int = 8,
          epochs: int = 6, rate: float = 0.1, penalty: float = 1e-5, most: int = 256,
          seed: int = 3) -> FactorisationMachine:
    """Fit the machine to 0/1 labels by adaptive gradient steps on the logistic loss.

    Steps use up to ``most`` rows, fewer if there are few rows, so that small sets
    get enough steps too.
    """
    batch = max(8, min(most, len(rows) // 40))
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    bias, weights = float(np.log(share / (1 - share))), np.zeros(slots, np.float32)
    vectors = rng.normal(0, 0.05, (slots, rank)).astype(np.float32)
    seen_w, seen_v = np.full(slots, 1e-3, np.float32), np.full((slots, rank), 1e-3, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            sizes = np.array([len(rows[i][0]) for i in chosen])
            starts = np.cumsum(sizes) - sizes
            machine = FactorisationMachine(bias, weights, vectors)
            error = (sigmoid(machine.margins(index, value, starts)) - labels[chosen]).astype(np.float32)
            scaled = vectors[index] * value[:, None]
            sums = np.repeat(np.add.reduceat(scaled, starts, axis=0), sizes, axis=0)
            push = np.repeat(error, sizes) * value
            touched, inverse = np.unique(index, return_inverse=True)
            slope_w = np.bincount(inverse, push, len(touched)) + penalty * weights[touched]
            slope_v = np.column_stack([np.bincount(inverse, column, len(touched))
                                       for column in (push[:, None] * (sums - scaled)).T])
            slope_v += penalty * vectors[touched]
            seen_w[touched] += slope_w ** 2
            seen_v[touched] += slope_v ** 2
            weights[touched] -= rate * slope_w / np.sqrt(seen_w[touched])
            vectors[touched] -= 0.3 * rate * slope_v / np.sqrt(seen_v[touched])
            bias -= 0.1 * rate * float(error.mean())
    return FactorisationMachine(bias, weights, vectors)


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  metadata: tuple[str, ...] = ("n_chars",), max_rows: int = 12_000,
                  slots: int = 1 << 16, **options) -> FactorisationMachine:
    """Fit to at most ``max_rows`` labelled texts, chosen by a hash of their id.

    The executors turn texts into slots; only those of the bounded sample reach
    the driver. Without labels every text scores one half.
    """
    texts = labelled_texts(docs.select("doc_id", "text", *metadata), labels, "quality", max_rows, usable)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(slots, metadata)
        for whole in batches:
            for batch in slices(whole, "text"):
                extra = [batch.column(name).to_pylist() for name in metadata]
                rows = [features.of(text, more) for text, *more in zip(batch.column("text").to_pylist(), *extra)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.array([np.array(s, np.int32).tobytes() for s, _ in rows], pa.binary()),
                     pa.array([v.tobytes() for _, v in rows], pa.binary())], names=["label", "slots", "weights"])

    rows = texts.mapInArrow(encode, "label int, slots binary, weights binary").collect()
    vectors = [(np.frombuffer(r.slots, np.int32), np.frombuffer(r.weights, np.float32)) for r in rows]
    return train(vectors, np.array([r.label for r in rows], float), slots, **options)


def scores_of(batch: pa.RecordBatch, machine: FactorisationMachine, features: Features) -> np.ndarray:
    """Scores of an Arrow batch that holds ``text`` and the metadata columns."""
    metadata = [batch.column(name).to_pylist() for name in features.metadata]
    rows = [features.of(text, more) for text, *more in zip(batch.column("text").to_pylist(), *metadata)]
    sizes = np.array([len(slots) for slots, _ in rows])
    return sigmoid(machine.margins(np.concatenate([s for s, _ in rows]).astype(np.int64),
                                   np.concatenate([v for _, v in rows]), np.cumsum(sizes) - sizes))


def score_quality(docs: DataFrame, machine: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``doc_id`` of every row and ``score``, 0 to 1: how likely the text is good.

    Whole texts count. Null and empty texts are scored by their empty shape, null
    metadata has a slot of its own, and repeated rows get equal scores.
    """
    source = docs.select("doc_id", "text", *metadata)
    model = source.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(len(model.value.weights), metadata)
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(scores_of(batch, model.value, features))], names=["doc_id", "score"])

    return source.mapInArrow(score, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, machine: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",),
              least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(len(model.value.weights), metadata)
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                yield batch.filter(pa.array(scores_of(batch, model.value, features) >= least))

    return docs.mapInArrow(choose, docs.schema)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning only from labels outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    machine = learn_quality(docs, read_table(spark, tables_dir, "labels"), id_remainder("doc_id", 3) != 1)
    return score_quality(docs, machine).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
