"""Approximate nearest neighbours by a forest of sorted hash strings.

Each tree gives every vector a long string of hyperplane signs and keeps the
strings sorted, so the vectors that share a prefix lie side by side. A query
starts from its longest matching prefixes and ascends in all trees at once, one
bit at a time, until the trees together offer enough candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.llm.common import read_table

BITS = 32


class PrefixForest:
    """Sorted hash strings of one block of vectors, ``trees`` times over.

    Inner products are ranked by direction after adding one coordinate that brings
    every vector to the same length; queries have zero there.
    """

    def __init__(self, vectors: np.ndarray, trees: int = 24, seed: int = 11):
        self.vectors, self.trees = vectors, trees
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, trees * BITS)).astype(np.float32)
        norms = (vectors ** 2).sum(1)
        strings = self._strings(vectors, np.sqrt(np.maximum(0.0, norms.max(initial=0.0) - norms)))
        self.order = [np.argsort(column, kind="stable") for column in strings.T]
        self.sorted = [column[order] for column, order in zip(strings.T, self.order)]

    def _strings(self, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        signs = np.column_stack([vectors, extra]).astype(np.float32) @ self.planes > 0
        weights = np.left_shift(np.uint64(1), np.arange(BITS - 1, -1, -1, dtype=np.uint64))
        return (signs.reshape(len(vectors), self.trees, BITS) * weights).sum(2, dtype=np.uint64)

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query the rows that share the shortest prefix needed to meet ``enough`` of them."""
        strings = self._strings(queries, np.zeros(len(queries)))
        low = np.zeros((len(queries), self.trees), np.int64)
        high = low.copy()
        climbing = np.arange(len(queries))
        for shift in range(BITS + 1):
            span = np.uint64(1) << np.uint64(shift)
            first = strings[climbing] // span * span
            for tree, column in enumerate(self.sorted):
                low[climbing, tree] = np.searchsorted(column, first[:, tree])
                high[climbing, tree] = np.searchsorted(column, first[:, tree] + span)
            climbing = climbing[(high[climbing] - low[climbing]).sum(1) < enough]
            if not len(climbing):
                break
        for starts, ends in zip(low, high):
            met = np.zeros(len(self.vectors), bool)
            for order, start, end in zip(self.order, starts, ends):
                met[order[start:end]] = True
            yield np.flatnonzero(met)


def nearest(forest: PrefixForest, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
            share: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of each query's best ``k`` candidates, its own id left out."""
    found = []
    enough = int(np.ceil(share * forest.trees * len(ids))) + k + 1
    for query_id, query, rows in zip(query_ids, queries, forest.candidates(queries, enough)):
        rows = rows[ids[rows] != query_id]
        rough = forest.vectors[rows] @ query
        if len(rows) > k:
            least = np.partition(rough, len(rows) - k)[len(rows) - k]
            rows = rows[rough >= least - 1e-9 * (1 + abs(least))]
        # Summed row by row, so equal vectors have equal scores wherever they lie.
        scores = (forest.vectors[rows] * query).sum(1)
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((ids[rows][best], scores[best]))
    return found


def needed_share(sample: list[list[float]], k: int, recall: float, trees: int, queries: int = 200) -> float:
    """Share of tree entries to look at so that sampled queries find ``recall`` of their true neighbours."""
    if len(sample) <= k + 1:
        return 1.0
    vectors = np.array(sample, float)
    forest, ids = PrefixForest(vectors, trees), np.arange(len(vectors))
    asked = ids[:queries]
    truth = nearest(forest, ids, asked, vectors[asked], k, 1.0)
    for share in (0.002, 0.005, 0.01, 0.02, 0.03, 0.045, 0.07, 0.1, 0.15, 0.2, 0.3, 0.5):
        got = nearest(forest, ids, asked, vectors[asked], k, share)
        if np.mean([np.isin(t, g).mean() for (t, _), (g, _) in zip(truth, got)]) >= recall:
            return share
    return 1.0


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` of rows that can be compared: finite, not zero, of the commonest length."""
    values = F.col("vector")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & values.isNotNull() & F.exists(values, lambda x: x != 0)
                      & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def search(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 20,
           recall: float = 0.96, trees: int = 24, block_rows: int = 50_000, query_rows: int = 5_000,
           sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of every query by inner product: ``query_id, rank, id, score``.

    ``is_query`` is a condition on the key. All rows are indexed, in blocks of about
    ``block_rows``; each block of queries meets each block of rows. How far queries
    ascend is learned from ``sample_rows`` vectors to reach ``recall``. Ties go to
    the smaller id, fewer rows than ``k`` give fewer answers, and rows with a null,
    zero or non-finite vector take no part. Repeated ids count once per vector.
    """
    rows = usable_vectors(vectors, key, vector).dropDuplicates(["id", "vector"])
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    share = needed_share([r.vector for r in sample], k, recall, trees)
    blocks, query_blocks = -(-total // block_rows) or 1, -(-total // (20 * query_rows)) or 1
    spread = F.xxhash64("id")
    index = (rows.withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))
             .withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    asked = (rows.where(is_query(F.col("id")))
             .withColumn("asked", F.pmod(F.shiftright(spread, 17), F.lit(query_blocks)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        def parts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)

        found = []
        if left.num_rows and right.num_rows:
            (ids, values), (query_ids, queries) = parts(left), parts(right)
            found = nearest(PrefixForest(values, trees), ids, query_ids, queries, k, share)
        sizes = [len(near) for near, _ in found]
        return pa.table({
            "query_id": pa.array(np.repeat(query_ids, sizes) if found else [], pa.int64()),
            "id": pa.array(np.concatenate([near for near, _ in found]) if found else [], pa.int64()),
            "score": pa.array(np.concatenate([score for _, score in found]) if found else [], pa.float64())})

    near = (index.groupBy("block", "asked").cogroup(asked.groupBy("block", "asked"))
            .applyInArrow(meet, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, among all others."""
    found = search(read_table(spark, tables_dir, "embeddings"), lambda key: key % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
