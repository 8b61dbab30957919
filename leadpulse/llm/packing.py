"""Packing: length buckets that minimise padding, and token-budget batches inside them.

A histogram of all lengths goes to the driver, where dynamic programming places
the bucket boundaries that pad the fewest tokens. Every sequence is padded to its
bucket's boundary, so a batch holds as many rows as fit the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.llm.common import read_table, stored

BINS_PER_OCTAVE = 256


def length_edge(length: Column) -> Column:
    """Upper edge of a length's histogram bin.

    Lengths below 512 have a bin each, longer ones 256 bins for each doubling, so
    the histogram stays small however long the longest text is.
    """
    width = F.greatest(F.lit(1), F.pow(2, F.floor(F.log2(F.greatest(length, F.lit(1)))) - 8)).cast("long")
    return (F.ceil(length / width) * width).cast("long")


def best_boundaries(edges: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``edges``, chosen so that padding is least.

    Every length is padded to the next chosen edge; the last edge is always chosen.
    """
    n = len(edges)
    if n == 0:
        return []
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best = np.concatenate([[0.0], edges * total[1:]])
    back = []
    for _ in range(min(buckets, n) - 1):
        now, came = best.copy(), np.full(n + 1, -1)
        for end in range(1, n + 1):
            cost = best[:end] + edges[end - 1] * (total[end] - total[:end])
            at = int(np.argmin(cost))
            if cost[at] < now[end]:
                now[end], came[end] = cost[at], at
        best = now
        back.append(came)
    chosen, end = [], n
    for came in reversed(back):
        if came[end] >= 0:
            chosen.append(int(edges[end - 1]))
            end = came[end]
    if end > 0:
        chosen.append(int(edges[end - 1]))
    return sorted(set(chosen))


def pack(sequences: DataFrame, key: str, length: str, buckets: int = 16, token_budget: int = 65_536,
         rows_per_part: int = 100_000) -> DataFrame:
    """Give every row its bucket and batch; all rows are packed, none is cut.

    Adds ``bucket_length`` (the padded length), ``batch_id`` and ``slot``, the place
    in the batch. Rows of a batch padded to ``bucket_length`` stay within
    ``token_budget``; a longer sequence has a batch of its own. A null length counts
    as zero. Large buckets are split by a hash of the row, so no task holds a whole
    bucket; only the last batch of each part may be short. Repeated rows take a slot each.
    """
    size = F.coalesce(F.col(length), F.lit(0)).cast("long")
    bins = sequences.groupBy(length_edge(size).alias("edge")).count().orderBy("edge").collect()
    edges, counts = np.array([r["edge"] for r in bins], float), np.array([r["count"] for r in bins])
    boundaries = best_boundaries(edges, counts, buckets)
    if not boundaries:
        return sequences.withColumns({"bucket_length": F.lit(0).cast("long"), "batch_id": F.lit(""), "slot": F.lit(0)})
    held = np.bincount(np.searchsorted(boundaries, edges), counts, len(boundaries))

    def by_bucket(values: list[int]) -> Column:
        chain = F
        for top, value in zip(boundaries[:-1], values):
            chain = chain.when(size <= top, F.lit(value))
        return F.lit(values[-1]) if chain is F else chain.otherwise(F.lit(values[-1]))

    rows = [max(1, token_budget // max(1, top)) for top in boundaries]
    parts = [int(-(-n // rows_per_part)) or 1 for n in held]
    spread = F.xxhash64(F.col(key), size)
    within = Window.partitionBy("bucket_length", "part").orderBy(spread, key)
    place = F.row_number().over(within) - 1
    return (sequences
            .withColumn("bucket_length", by_bucket(boundaries).cast("long"))
            .withColumn("part", F.pmod(spread, by_bucket(parts)).cast("int"))
            .withColumn("place", place)
            .withColumn("batch_id", F.concat_ws("-", "bucket_length", "part",
                                                F.floor(F.col("place") / by_bucket(rows)).cast("long")))
            .withColumn("slot", (F.col("place") % by_bucket(rows)).cast("int"))
            .drop("part", "place"))


def pack_documents(docs: DataFrame, **options) -> DataFrame:
    """Pack documents by their words plus one end token; null texts have only the end."""
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)) + 1
    lengths = stored(docs.select("doc_id", n_tokens.cast("long").alias("n_tokens")), "lengths")
    return pack(lengths, "doc_id", "n_tokens", **options)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padding-optimal batches over all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
