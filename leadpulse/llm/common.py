"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.session import job_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage at a step that is dear to repeat: what follows survives a
    lost executor without running the earlier stages again.
    """
    path = job_dir(df.sparkSession, "llm", name, unique=True)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text; only space and the controls 9 to 13 separate words."""
    return (text or "").encode("utf-8", "replace").split()


def lower_ascii(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A-Z in lower case and all other letters untouched."""
    return (text or "").encode("utf-8", "replace").lower()


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of rows of about ``max_bytes`` of text.

    Keeps Python's memory level when some texts are very long; a single text is
    never cut.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def salted_hash(value: bytes, salt: int = 0) -> int:
    """A 64-bit hash that is the same in every process."""
    import xxhash

    return xxhash.xxh3_64_intdigest(value, salt)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class WordHashes:
    """Hashes of words, remembered for frequent ones up to a bound."""

    def __init__(self, limit: int = 400_000):
        self.limit = limit
        self.known: dict[bytes, int] = {}

    def of(self, found: Iterable[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > self.limit:
            known.clear()
        out = []
        for word in found:
            value = known.get(word)
            if value is None:
                value = known[word] = salted_hash(word)
            out.append(value)
        return np.array(out, np.uint64)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                   usable: Column | None = None) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``usable`` restricts the ids that may be learned from. The chosen labels are
    bounded by ``max_rows``, so they are broadcast and the documents are only
    scanned, never shuffled.
    """
    picked = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        picked = picked.where(usable)
    picked = (picked.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.join(F.broadcast(picked), "doc_id")


def id_remainder(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text, the split into folds."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))
