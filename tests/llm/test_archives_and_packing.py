"""WARC archives round trip and length buckets against exhaustive search."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadpulse.llm.packing import best_boundaries, pack, pack_documents
from leadpulse.llm.warc import read_archives, write_archives
from leadpulse.session import job_dir

NOW = dt.datetime(2024, 1, 2, 3, 4, 5)


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least, compression", [(0, "gzip"), (6, "none")])
def test_archives_return_every_page(spark, least, compression):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [(5, "http://x.example/5", "same é"), (3, None, "same é"), (9, "http://x.example/a b\n", "same é"), (1, "u", None),
             (2, "u", ""), (7, "u", tricky), (8, "u", tricky + "x"), (4, "u", "tiny"), (6, "u", "tiny")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = job_dir(spark, "tests", "warc", unique=True)
    write_archives(table, path, NOW, least, records_per_file=2, compression=compression)
    rows = {int(r.page_id): r for r in read_archives(spark, path).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        equal = [i for i, _, other in pages if (other or "") == (html or "")]
        first = min(equal) if len((html or "").encode()) >= least else page
        row, data = rows[page], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest, row.intact) == (len(data), digest(html), True)
        assert (row.record_type, row.refers_to) == (("response", None) if page == first else ("revisit", str(first)))
        assert row.payload is None if page != first else bytes(row.payload) == data
    assert rows[9].url == "http://x.example/a%20b%20" and rows[3].url is None


def test_archives_of_odd_tables(spark):
    table = spark.createDataFrame([(None, "u", "x", 1), (2, "u", "x", 1), (2, "u", "x", 1)],
                                  "page_id long, url string, html string, digest int")
    path = job_dir(spark, "tests", "warc", unique=True)
    write_archives(table, path, NOW)
    assert {(r.page_id, r.record_type) for r in read_archives(spark, path).collect()} == {(None, "response"), ("2", "response")}
    write_archives(table.limit(0), f"{path}-none", NOW)
    assert read_archives(spark, f"{path}-none").count() == 0


def test_files_of_large_pages_hold_few_records(spark):
    sizes = {1: 10, 2: 40_000, 3: 3_000_000, 4: 3_000_001, 5: 9_000_000, 6: 9_000_000, 7: 0, 8: 32_768}
    table = spark.createDataFrame([(number, size) for number, size in sizes.items()], "page_id long, size int").selectExpr(
        "page_id", "'http://a.example' AS url", "repeat(chr(97 + cast(page_id % 5 AS int)), size) AS html").coalesce(1)
    path = job_dir(spark, "tests", "warc", unique=True)
    write_archives(table, path, NOW, records_per_file=256, compression="none")
    rows = {int(row.page_id): row for row in read_archives(spark, path).collect()}
    assert {number: row.payload_bytes for number, row in rows.items()} == sizes
    assert all(row.intact and len(row.payload) == sizes[number] for number, row in rows.items())
    largest = spark.read.format("binaryFile").load(path).selectExpr("max(length)").first()[0]
    assert largest < 9_100_000


def test_boundaries_pad_least():
    rng = np.random.default_rng(2)
    for _ in range(60):
        edges = np.unique(rng.integers(1, 60, rng.integers(1, 9))).astype(float)
        counts, buckets = rng.integers(1, 30, len(edges)), int(rng.integers(1, 5))

        def padded(chosen):
            return sum(n * min(c for c in chosen if c >= e) for e, n in zip(edges, counts))

        least = min(padded((*some, edges[-1])) for k in range(min(buckets, len(edges)))
                    for some in itertools.combinations(edges[:-1], k))
        got = best_boundaries(edges, counts, buckets)
        assert len(got) <= buckets and padded(got) == least


def test_batches_keep_the_budget_and_every_row(spark):
    rng = np.random.default_rng(1)
    lengths = [int(n) for n in rng.integers(0, 300, 500)] + [5000, 7]
    rows = spark.createDataFrame([(i if i else None, n) for i, n in enumerate(lengths)] + [(9, None)], "id long, n long")
    packed = pack(rows, "id", "n", buckets=5, token_budget=1000, rows_per_part=40).collect()
    assert Counter((r.id, r.n) for r in packed) == Counter((i if i else None, n) for i, n in [*enumerate(lengths), (9, None)])
    batches = defaultdict(list)
    for r in packed:
        assert (r.n or 0) <= r.bucket_length
        batches[r.batch_id].append(r)
    for batch in batches.values():
        assert len({r.bucket_length for r in batch}) == 1
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
        assert len(batch) * batch[0].bucket_length <= 1000 or len(batch) == 1


def test_packing_documents_without_text(spark):
    docs = spark.createDataFrame([(1, None), (2, " a\tb c ")], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens) for r in pack_documents(docs).collect()} == {(1, 1), (2, 3)}
    assert pack_documents(docs.limit(0)).count() == 0
