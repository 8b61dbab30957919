"""Personal data spans against the plain regular expressions, and redaction.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from leadpulse.llm.personal_data import Detector, document_personal_data, find_spans, fit, learn_detector, redact, strict_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NOTHING = Detector({}, {})


def passes(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *found.span()) for kind, pattern in PLAIN.items() for found in re.finditer(pattern, text)
            if passes(kind, found[0])]


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    pieces = ["a.b@c.de", "x@@y.zz", "@", ".", "+", "_", " ", "-", "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111",
              "5500000000000004", "+1 (555) 010-9999", "0", "9", "é", "a", "co", ")", "000.1.2.3"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 9)))
        assert strict_spans(text) == plain_spans(text), text


def test_long_runs_take_no_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1" * 50_000, "a@" * 50_000):
        strict_spans(text)


def made_up_texts() -> list[str]:
    rng = random.Random(1)
    number = lambda a, b: str(rng.randint(a, b))
    texts = []
    for _ in range(400):
        texts.append(f"write to {rng.choice('abc')}{number(1, 99)}@mail{number(1, 9)}.example.com today")
        texts.append(f"call +1 (555) 010-{number(1000, 9999)} or see room {number(100, 999)} {number(10, 99)}")
        texts.append(f"order {number(10**11, 10**12)} of {number(1, 28)}/{number(1, 12)}/{number(1990, 2024)}")
    return texts


def test_trees_add_close_relatives_and_leave_ordinary_numbers():
    detector = fit(made_up_texts())
    found = lambda text: [span for span, strict in detector.spans(text) if not strict]
    assert found("write to b7 @ mail3.example.com today")
    assert not found("order 482910473829 of 3/4/2001")
    spans = [s[1:] for s, _ in detector.spans("a@b.co +1 555 010 9999, c (at) d.org")]
    assert all(a[1] <= b[0] or b[1] <= a[0] for i, a in enumerate(spans) for b in spans[:i])


LOOSE_FORMS = {
    "email": ["ann (at) host (dot) org", "ann(at)host.org", "ann [at] mail [dot] host [dot] org", "ann @ host.org", "ann at host dot org"],
    "ip": ["10 . 20 . 30 . 40"],
    "card": ["4111.1111.1111.1111", "4111/1111/1111/1111", "4111_1111_1111_1111", "4111  1111  1111  1111", "4111 - 1111 - 1111 - 1111"],
    "phone": ["1 (555) 010-9999", "001 555 010 9999", "1.555.010.9999", "(555) 010-9999", "555-010-9999"],
}
HARMLESS = ["28/12/2001", "2024-10-28", "482910473829", "12 345 678", "1999-2004", "4111.1111.1111.1112", "4111111111111112",
            "978-3-161-48410-0", "12 @ 3.50", "10, 20, 30, 40", "12 15 18 22 31 44 7", "48.85661 2.352222", "100/200/300", "token 2100a60029d9170161913193002631848f5d"]


@pytest.mark.parametrize("texts", [[], made_up_texts(), [f"so {form} it is" for forms in LOOSE_FORMS.values() for form in forms] * 50],
                         ids=["no texts", "strict forms", "many loose forms"])
def test_every_loose_form_is_found_however_common_it_is(texts):
    detector = fit(texts)
    for kind, forms in LOOSE_FORMS.items():
        for form in forms:
            assert detector.spans(f"You get it: {form}. Then go") == [((kind, 12, 12 + len(form)), False)], form
            assert detector.spans(f"so {form} it is") == [((kind, 3, 3 + len(form)), False)], form
    assert detector.spans("call me on 5550109999 now") == [(("phone", 11, 21), False)]
    for text in HARMLESS:
        assert detector.spans(f"so {text} it is") == [], text


@pytest.fixture(scope="module")
def detector():
    return fit([])


def test_trees_weigh_several_features_and_thresholds_differ():
    detector = fit(made_up_texts())
    for kind, trees in detector.trees.items():
        used = {int(feature) for features, cuts, _ in trees.trees for feature, cut in zip(features, cuts) if cut < float("inf")}
        assert len(used) >= 3, kind
    assert len(set(detector.thresholds.values())) >= 3


@pytest.mark.parametrize("text", [
    "ISBN 0-306-40615-2", "IBAN DE89 3704 0044 0532 0130 00", "part no 123-456-7890", "ISSN 2049-3630", "EAN 4006381333931",
    "2020-11-12 10:33:21.123456", "VAT DE 123 456 789", "look at polka dot dresses", "SSN 123-45-6789"])
def test_numbers_of_things_stay(text, detector):
    assert detector.spans(f"so {text} it is") == []


@pytest.mark.parametrize("kind, text", [
    ("phone", "020 7946 0958"), ("phone", "0049 30 1234567"), ("phone", "+1 (555) 010-9999. 190.20.30.40"), ("ip", "10[.]20[.]30[.]40"),
    ("email", "ann.lee (at) mail.host.org"), ("card", "5500/0000/0000/0004")])
def test_further_loose_forms_go(kind, text, detector):
    spans = detector.spans(f"so {text} it is")
    assert [span[0] for span, strict in spans if not strict] == [kind]


def test_query_digests_equal_plain_python(spark, tmp_path):
    texts = {1: "a@b.co or 10.0.0.1, +1 (555) 010-9999", 2: "é ann (at) host (dot) org and c@d.ef", 3: None, 4: "nothing 12"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.doc_id: row for row in document_personal_data(spark, str(tmp_path)).collect()}
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        strict = plain_spans(text or "")
        row, listed = rows[doc_id], ",".join(f"{kind}:{start}:{end}" for kind, start, end in strict)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [[s[0] for s in strict].count(kind) for kind in PLAIN]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    assert rows[2].spans == "email:2:25,email:30:36"


def test_spans_and_redaction_of_a_table(spark):
    docs = spark.createDataFrame([(1, "é a@b.co, 10.0.0.1", "k"), (None, None, None), (3, "", "k"), (3, "", "k")],
                                 "doc_id long, text string, spans string")
    rows = {r.doc_id: [(s.kind, s.start, s.end, s.strict) for s in r.spans] for r in find_spans(docs, NOTHING).collect()}
    assert rows == {1: [("email", 2, 8, True), ("ip", 10, 18, True)], None: [], 3: []}
    clean = redact(docs, NOTHING)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "é [EMAIL], [IP]", None: None, 3: ""}
    assert find_spans(docs.limit(0), learn_detector(docs.limit(0))).count() == 0
