"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Every row becomes a leaf. The leaves of a group stand in a line; each run of three
neighbours is hashed into a parent, level by level, until one digest is left. The
digests of all groups are joined into one root in the same way. Whoever holds the
root can check a single row with the digests beside its path, its proof, and needs
no other row.

A level is a table of nodes with their place in the line. Windows with fixed
offsets show each node its siblings, so a level is one pass over a third of the rows
of the level before. Windows cover blocks of the line, so a huge group is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.llm.common import stored

ARITY = 3
# Neighbouring nodes that one window covers; any power of ARITY gives the same result.
BLOCK = ARITY ** 6
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def field(column: str) -> Column:
    """A value with its length in front, so that no two rows give the same joined text; null is ``-``."""
    value = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def digest(text: Column) -> Column:
    """SHA-256 as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def as_text(digests: Column) -> Column:
    """Digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def leaf(columns: tuple[str, ...] = LEAF_COLUMNS) -> Column:
    """Digest of a row's columns."""
    return digest(F.concat(*map(field, columns)))


def in_line(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Stored nodes with their ``place`` in their group, from 0, and the group's ``size``.

    Rows are dealt to tasks by ranges, numbered inside each and moved on by what lies
    before, so no task sorts a whole group.
    """
    parts = stored(nodes.repartitionByRange("group", *order).withColumn("part", F.spark_partition_id()), f"{name}_parts")
    group = Window.partitionBy("group")
    sizes = (parts.groupBy("group", "part").agg(F.count("*").alias("here"))
             .withColumn("before", F.sum("here").over(group.orderBy("part")) - F.col("here"))
             .withColumn("size", F.sum("here").over(group)))
    rank = F.row_number().over(Window.partitionBy("group", "part").orderBy(*order))
    return stored(parts.join(sizes.drop("here"), ["group", "part"])
                  .select("group", (F.col("before") + rank - 1).alias("place"), "size", "digest", "row"), f"{name}_line")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the joined digests of their siblings: those to the ``left`` and to the ``right`` in their run."""
    line = Window.partitionBy("group", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % ARITY
    run = F.least(F.lit(ARITY), F.col("size") - F.col("place") + slot)
    none = F.lit(b"")
    left = [F.when(slot >= back, F.lag("digest", back).over(line)).otherwise(none) for back in range(ARITY - 1, 0, -1)]
    right = [F.when(slot + on < run, F.lead("digest", on).over(line)).otherwise(none) for on in range(1, ARITY)]
    return nodes.withColumns({"left": F.concat(*left), "right": F.concat(*right)})


def parents(level: DataFrame) -> DataFrame:
    """The next level: the first child of every run hashes the run."""
    return level.where(F.col("place") % ARITY == 0).select(
        "group", F.floor(F.col("place") / ARITY).alias("place"), F.ceil(F.col("size") / ARITY).alias("size"),
        digest(as_text(F.concat("left", "digest", "right"))).alias("digest"),
        F.lit(None).cast(level.schema["row"].dataType).alias("row"))


def climb(line: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``line``, each node with its siblings, and the top node of every group.

    ``height`` of a top is the number of levels below it.
    """
    longest = line.agg(F.max("size")).first()[0] or 0
    levels, tops, nodes = [], [], line
    while True:
        tops.append(nodes.where("size = 1").withColumn("height", F.lit(len(levels))))
        if longest <= 1:
            return levels, reduce(DataFrame.unionByName, tops)
        levels.append(stored(with_siblings(nodes.where("size > 1")), f"{name}_level"))
        nodes, longest = parents(levels[-1]), -(-longest // ARITY)


def descend(levels: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """All nodes of the lowest level with ``path``, the siblings on their way up, lowest first.

    The ``path`` in ``tops`` leads on from there. Nodes also get their top's ``carried`` columns.
    """
    kept = ["group", "place", "digest", "row", "path", *carried]
    nodes = tops.where(F.col("height") == len(levels)).select(kept)
    for height in range(len(levels) - 1, -1, -1):
        above = nodes.select("group", F.col("place").alias("above"), F.col("path").alias("onward"), *carried)
        nodes = (levels[height].withColumn("above", F.floor(F.col("place") / ARITY)).join(above, ["group", "above"])
                 .withColumn("path", F.concat(F.array(F.struct("left", "right")), "onward")).select(kept)
                 .unionByName(tops.where(F.col("height") == height).select(kept)))
    return nodes


def build_manifest(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot`` of its source, ``root`` and ``path``.

    Digests are bytes. ``path`` holds the siblings to the ``left`` and ``right`` at
    every level from the leaf to the root. Leaves stand in order of ``doc_id`` within
    a source, sources in byte order, null first. A null value differs from an empty
    one. Rows that repeat a ``doc_id`` are leaves of their own, ordered by digest. An
    empty table gives no rows; other columns are ignored.
    """
    leaves = docs.select(field("source").alias("group"), leaf().alias("digest"), F.struct("doc_id", "source").alias("row"))
    levels, tops = climb(in_line(stored(leaves, "leaves"), ["row.doc_id", "digest"], "documents"), "documents")
    # The first leaf of a group names its source.
    names = (levels[0] if levels else tops).where("place = 0").select("group", "row")
    names = names.unionByName(tops.where("height = 0").select("group", "row")) if levels else names
    tops = stored(tops.drop("row").join(names, "group"), "subroots")
    sources = tops.select(F.lit("").alias("group"), "digest", F.struct(F.col("row.source").alias("source"), F.col("group").alias("key")).alias("row"))
    top_levels, root = climb(in_line(sources, ["row.source"], "sources"), "sources")
    no_path = F.expr("cast(array() as array<struct<left: binary, right: binary>>)")
    paths = descend(top_levels, root.withColumns({"path": no_path, "root": F.col("digest")}), ["root"])
    paths = paths.select(F.col("row.key").alias("group"), F.col("digest").alias("subroot"), "root", "path")
    return descend(levels, tops.join(paths, "group"), ["subroot", "root"]).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf to the root and from left to right."""
    joined = F.aggregate(path, F.lit(b""), lambda found, step: F.concat(found, step["left"], step["right"]))
    return digest(as_text(joined))


def verify(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """The manifest with each document's ``folded_root`` and whether that ``verified`` it.

    The leaf is computed from ``docs`` as received and folded with the siblings of the
    manifest. Rows that were lost or added have no folded root and are not verified.
    Rows that share a ``doc_id`` meet in the order of their leaves.
    """
    def ranked(rows: DataFrame, order: str) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(order)))

    received = ranked(docs.select("doc_id", leaf().alias("received")), "received").withColumnRenamed("doc_id", "id")
    folded = F.aggregate("path", F.col("received"), lambda found, step: digest(
        as_text(F.concat(step["left"], found, step["right"]))))
    both = ranked(manifest, "leaf").join(received.withColumnRenamed("copy", "nth"),
                                         F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("nth")), "full")
    return (both.withColumns({"doc_id": F.coalesce("doc_id", "id"), "folded_root": folded})
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
            .drop("id", "copy", "nth", "received"))
