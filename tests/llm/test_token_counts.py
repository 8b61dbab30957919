"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from leadpulse.llm.token_counts import count_tokens, document_token_counts

TEXTS = ["The cat's  whiskers,\n\n and\tthe  dog.", "naïve CAFÉ — 12345 ☕ 日本語のテキスト", None, "", "   \n",
         "end<|endoftext|>start <|ENDOFTEXT|> <|endoftext", "a\xa0b　c\x1cd é", "x" * 5000, "the " * 3000,
         "mail a.b@c.example, it's we'll 3.14!!", "last \xa0\n words  "]


def expected(path: str, texts: list[str | None]) -> list[tuple[int, int]]:
    tokenizer = Tokenizer.from_file(path)
    return [(len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("frequent", [0, 5, 1000])
def test_counts_equal_the_tokenizer(spark, name, frequent):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(n, text, "extra") for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = count_tokens(docs, path, frequent=frequent).orderBy("doc_id").collect()
    assert [(row.n_bytes, row.n_tokens) for row in found] == expected(path, TEXTS)


def test_repeated_rows_and_null_keys_keep_their_own_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "one two"), (1, "one two"), (1, "one"), (None, "zyxwv"), (None, None)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, frequent=1)
    one, two, odd = (n for _, n in expected(path, ["one", "one two", "zyxwv"]))
    assert sorted((row.doc_id or 0, row.n_tokens) for row in found.collect()) == sorted(
        [(1, two), (1, two), (1, one), (0, odd), (0, 0)])


def test_empty_table_gives_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_all_documents_with_their_limit(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    counts = expected(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), [row.text for row in docs])
    found = {tuple(row) for row in document_token_counts(spark, odd_dir).collect()}
    assert found == {(row.doc_id, size, n, n > 2048) for row, (size, n) in zip(docs, counts)}
