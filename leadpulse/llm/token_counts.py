"""Counts the tokens of texts without producing their token ids.

Tokenizers first cut a text into pre-tokens, and no token crosses such a cut; white
space always starts a new one. So the number of pieces of a pre-token is the same
wherever it occurs: it is counted once for each distinct pre-token of the corpus and
joined to the frequencies of the pre-tokens in every document. The most frequent
ones cover nearly all text; their counts are a table of bounded size that every task
holds, so only rare pre-tokens are shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import read_table, slices, stored

# Pre-tokens that every task knows: their number and the length of each in bytes bound the table.
FREQUENT = 200_000
FREQUENT_BYTES = 48
# Distinct pre-tokens that a task adds up before it hands them on.
GATHERED = 300_000
# All characters that Unicode calls white space, and texts that show how a tokenizer treats it.
SPACES = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WITH_SPACES = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
PROBES = ("a b", "it's  two\n\n lines ", " 12 34\u3000!? ...", "x\xa0\n y\t")


class PreTokens:
    """Cuts texts into pre-tokens and counts the pieces of one, for a tokenizer's JSON definition.

    A pre-token is a word, with the white space before it if the tokenizer keeps
    white space. Special tokens that occur in a text are one piece each, which is
    the tokenizer's default. A tokenizer with pieces that reach over white space is
    refused.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.keeps_spaces = self.pieces(" \n ") > 0
        if any(self.pieces(probe) != sum(map(self.pieces, self.cut(probe))) for probe in PROBES):
            raise ValueError("this tokenizer has pieces that reach over white space")

    def cut(self, text: str | None) -> list[str]:
        """Pre-tokens of a text in order."""
        if self.keeps_spaces:
            return WITH_SPACES.findall(text or "")
        return [word.decode() for word in (text or "").encode().split()]

    def frequencies(self, text: str | None) -> Counter[str]:
        """How often a text has each of its pre-tokens."""
        return Counter(self.cut(text))

    def pieces(self, pre_token: str) -> int:
        """Number of tokens of one pre-token."""
        return len(self.tokenizer.encode(pre_token, add_special_tokens=False))


def count_pieces(docs: DataFrame, definition: str) -> DataFrame:
    """Every distinct ``pre_token`` of the texts, how often it ``occurs`` and its ``n_pieces``."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, counts = PreTokens(definition), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["pre_token", "occurs"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(cutter.cut(text.as_py()))
                if len(counts) >= GATHERED:
                    yield rows()
                    counts.clear()
        yield rows()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokens(definition)
        for batch in batches:
            sizes = [cutter.pieces(cut) for cut in batch.column("pre_token").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())],
                                             names=["pre_token", "occurs", "n_pieces"])

    kinds = "pre_token string, occurs long"
    # A fixed number of partitions: the rows are small but each takes some time to encode.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (docs.select("text").mapInArrow(occurrences, kinds).repartition(shares, "pre_token")
                .groupBy("pre_token").agg(F.sum("occurs").alias("occurs")))
    return distinct.mapInArrow(pieces, f"{kinds}, n_pieces long")


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    Counts equal those of the tokenizer in the JSON file at ``tokenizer_path``
    without added special tokens. Null and empty texts have no tokens. Repeated
    rows and rows that share a key each get a row of their own; a null key stays.
    Other columns are ignored. The ``frequent`` most frequent pre-tokens are kept
    by every task; this changes speed, never results.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    pieces = stored(count_pieces(docs, definition), "pre_tokens")
    top = (pieces.where(F.octet_length("pre_token") <= FREQUENT_BYTES)
           .orderBy(F.desc("occurs"), "pre_token").limit(frequent).select("pre_token", "n_pieces").toArrow())
    known = spark.sparkContext.broadcast(dict(zip(top["pre_token"].to_pylist(), top["n_pieces"].to_pylist())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, sizes = PreTokens(definition), known.value
        for whole in batches:
            for batch in slices(whole, "text"):
                n_bytes, n_known, rare, times = [], [], [], []
                for text in batch.column("text").to_pylist():
                    total, rest = 0, {}
                    for cut, n in cutter.frequencies(text).items():
                        size = sizes.get(cut)
                        if size is None:
                            rest[cut] = n
                        else:
                            total += n * size
                    n_bytes.append(len((text or "").encode()))
                    n_known.append(total)
                    rare.append(list(rest))
                    times.append(list(rest.values()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_known, pa.int64()),
                     pa.array(rare, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))],
                    names=["row", "id", "n_bytes", "n_known", "rare", "times"])

    # Row numbers only have to differ; they are fixed once the rows are written.
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), "text")
    kind = source.schema["id"].dataType.simpleString()
    rows = stored(source.mapInArrow(count, f"row long, id {kind}, n_bytes long, n_known long, "
                                           "rare array<string>, times array<long>"), "token_frequencies")
    rare = (rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("found"))
            .select("row", F.col("found.rare").alias("pre_token"), F.col("found.times").alias("times"))
            .join(pieces.select("pre_token", "n_pieces"), "pre_token")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("n_pieces")).alias("n_rare")))
    return (rows.select("row", "id", "n_bytes", "n_known").join(rare, "row", "left")
            .select(F.col("id").alias(key), "n_bytes",
                    (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_tokens")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Token counts of all documents and whether they exceed ``limit``, the context length of a model.

    The tokenizer defaults to the lower-casing word tokenizer in TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
