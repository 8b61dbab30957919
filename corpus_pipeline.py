"""Prepares a folder's documents for training: filter, deduplicate, clean, redact and pack.

Every stage is a function of (spark, docs, tables_dir). ``run`` writes each result
as Parquet to the shared folder and gives it to the next stage, so a stopped run
loses one stage at most. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import read_table, stored
from leadpulse.llm.near_duplicates import keep_one_of_each
from leadpulse.llm.packing import pack_documents
from leadpulse.llm.personal_data import learn_detector, redact
from leadpulse.llm.quality_classifier import keep_good, learn_quality
from leadpulse.llm.repeated_text import remove_repeats

# Passages of 50 words and more are at least about this many bytes long.
PASSAGE_BYTES = 256


def measured(docs: DataFrame) -> DataFrame:
    """The same rows with ``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good(docs, learn_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word sequences."""
    return keep_one_of_each(docs, width=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once."""
    return measured(remove_repeats(docs, PASSAGE_BYTES, facts=False))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind."""
    return measured(redact(docs, learn_detector(docs)))


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in a training batch."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
