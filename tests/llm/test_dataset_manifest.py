"""The dataset manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from leadpulse.llm import dataset_manifest
from leadpulse.llm.dataset_manifest import build_manifest, verify

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, place int, root string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [h(*nodes[start:start + 3]) for start in range(0, len(nodes), 3)]
    return nodes[0]


def expected(rows: list[tuple]) -> tuple[dict, str]:
    """Subroot of each source and the root of all."""
    sources = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    subroots = {name: root([leaf(row) for row in sorted((row for row in rows if row[1] == name),
                                                        key=lambda row: (row[0], leaf(row)))]) for name in sources}
    return subroots, root(list(subroots.values()))


def documents(sizes: dict) -> list[tuple]:
    """Rows of sources of given sizes; the last three columns clash with names used inside."""
    return [(10 * n + at, source, None if n % 5 == 0 else "en", n, None if n % 7 == 0 else f"text\n{n} é", "x", 1, "y")
            for at, (source, size) in enumerate(sizes.items()) for n in range(size)]


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 3}, {"a": 4}, {"a": 28, None: 1, "": 2}, {"é": 10, "z": 9, "Z": 1, "a": 82, None: 5}])
def test_roots_and_proofs(spark, sizes, monkeypatch):
    monkeypatch.setattr(dataset_manifest, "BLOCK", 9)
    rows = documents(sizes)
    subroots, whole = expected(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs).collect()
    by_id = {row[0]: row for row in rows}
    assert len(manifest) == len(rows)
    for row in manifest:
        assert row.leaf.hex() == leaf(by_id[row.doc_id])
        assert row.subroot.hex() == subroots[by_id[row.doc_id][1]]
        found = row.leaf.hex()
        for step in row.path:
            found = h(step.left.hex(), found, step.right.hex())
        assert found == row.root.hex() == whole


def test_changed_lost_and_added_rows_are_found(spark):
    rows = documents({"a": 30, "b": 2})
    received = [row for row in rows if row[0] != 50]
    received[3] = (*received[3][:4], "changed", *received[3][5:])
    received.append((999, *rows[0][1:]))
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    found = {row.doc_id: row.verified for row in verify(manifest, spark.createDataFrame(received, SCHEMA)).collect()}
    assert sorted(doc for doc, right in found.items() if not right) == [received[3][0], 50, 999]
    assert len(found) == len(rows) + 1


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = documents({"a": 4}) * 2 + [(0, "a", "de", 1, "other", "x", 1, "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs)
    assert {row.root.hex() for row in manifest.collect()} == {expected(rows)[1]}
    checked = verify(manifest, docs).collect()
    assert len(checked) == len(rows) and all(row.verified for row in checked)


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert verify(build_manifest(docs), docs).count() == 0
