"""The stages in a row over the small documents table."""

from __future__ import annotations

import corpus_pipeline


def test_near_copies_with_a_few_changed_words_go(spark, small_dir):
    words = [f"w{i}" for i in range(200)]
    changed = [f"{word}x" if i in (40, 80, 120, 160) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id long, text string")
    # They share 176 of 216 five-word sequences (81 %) and 186 of 210 three-word ones (89 %).
    assert {row.doc_id for row in corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()} == {1, 3}
