"""Personal data: formats found by rule, further spans chosen by boosted trees.

Four strict formats are always personal data. Around them, loose generators
propose many more spans, which may overlap: addresses with spaced or spelled-out
signs, numbers without a plus or with unusual separators. Boosted trees rate each
proposal by its shape and surroundings; those above a calibrated threshold are added.
They learn from strict matches rewritten in loose forms, and from harmless numbers and
phrases put in the same places. Which of the two an example is follows from how it was
made. Thresholds are set on forms that the trees did not learn from.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import read_table, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The strict formats. Possessive repeats and the look-behinds change no match;
# they keep very long runs of digits or letters from being tried at every place.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
LETTERS = LOCAL[:52]
DIGIT, SIGN = re.compile("[0-9]"), re.compile(r"@|[0-9]{2}|[aA][tT][)\]]|\x20(?:dot|DOT)\x20")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What the loose generators propose for each kind.
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}"
                        r"(?:\x20?(?:@|[(\[](?:at|AT)[)\]])\x20?|\x20(?:at|AT)\x20(?=[A-Za-z0-9-]{1,63}\x20(?:dot|DOT)\x20))"
                        r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20\.\x20|\x20?[(\[](?:dot|DOT)[)\]]\x20?|\x20(?:dot|DOT)\x20)"
                        r"[A-Za-z0-9-]{1,63}){1,6}"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\x20?[.,]\x20?|[(\[]\.[)\]])[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20./_-]{0,3}[0-9]){8,15}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+|00)?\(?[0-9]{1,4}\)?(?:[\x20()./-]{0,2}[0-9]){6,12}(?![0-9])"),
}

# Words that announce a phone number, with up to two short words after them.
CALL = re.compile(r"\b(?:t[eé]l|phone|call|cell|mobil|fax|sms|whatsapp|dial|m[oó]vil|llam|appel|anruf)\w*"
                  r"(?:\W{1,3}\w{1,4}){0,2}\W{1,3}$", re.IGNORECASE)
# Words and signs that announce the number of a thing.
LABEL = re.compile(r"(?:#|\b(?:no|nr|num\w*|id|ref\w*|code|order|item|serial|version))\W{0,3}$", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; searched from each @ outwards."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield "email", start, found.end()
            done = at = found.end()
        else:
            done = at = at + 1


def strict_spans(text: str) -> list[Span]:
    """All spans of the strict formats, by kind as listed and then by place."""
    spans = list(strict_emails(text))
    if not DIGIT.search(text):
        return spans
    for found in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        if 16 <= len(found[0]) <= 40 and 16 <= len(number := digits_of(found[0])) <= 19 and luhn(number):
            spans.append(("card", *found.span()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 8 <= len(digits_of(found[0])) <= 15:
                spans.append(("phone", *found.span()))
    return spans


def proposals(text: str) -> Iterator[Span]:
    """Spans the loose generators propose; they may overlap each other and strict spans."""
    for kind, pattern in LOOSE.items() if SIGN.search(text) else ():
        for found in pattern.finditer(text):
            yield kind, *found.span()


FEATURES = ("length", "digits", "letters", "groups", "longest group", "shortest group", "first group", "last group",
            "kinds of separators", "hyphens", "dots", "slashes", "commas", "spaces", "brackets", "plus or zeros first",
            "largest part", "check digit", "letters at the end", "capitals", "letter before", "letter after",
            "number before", "number after", "capitals before", "label before", "call before")


def describe(text: str, span: Span) -> list[float]:
    """FEATURES of one proposal: its format and the characters around it."""
    _, start, end = span
    body, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 3]
    number, groups = digits_of(body), re.findall("[0-9]+", body) or [""]
    sizes = [len(group) for group in groups]
    word = (before.split() or [""])[-1]
    return [
        len(body), len(number), sum(c.isalpha() for c in body), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        len({c for c in body if not c.isalnum()}), body.count("-"), body.count("."), body.count("/"), body.count(","),
        body.count(" "), body.count("(") + body.count("["), body.startswith(("+", "00")),
        max(int(group or 0) for group in groups) if max(sizes) < 10 else 10**10, bool(number) and luhn(number),
        len(body) - len(body.rstrip(LETTERS)), sum(c.isupper() for c in body), before[-1:].isalpha(), after[:1].isalpha(),
        bool(re.search(r"[0-9]\W{0,2}$", before)), bool(re.match(r"\W{0,2}[0-9]", after)),
        len(word) > 1 and word.upper() == word != word.lower(), bool(LABEL.search(before)), bool(CALL.search(before)),
    ]


def digits(rng: random.Random, *sizes: int, signs: str = "-./ ") -> str:
    """Groups of random digits joined by one of the signs."""
    return rng.choice(signs).join("".join(rng.choices("0123456789", k=size)) for size in sizes)


def fours(number: str, sign: str) -> str:
    return sign.join(re.findall(".{1,4}", number))


def loose_email(body: str, rng: random.Random) -> list[tuple[str, str]]:
    name, domain = body.split("@")
    signs = [(" @ ", "."), (" @ ", " . "), (" (at) ", " (dot) "), (" (at) ", "."), ("(at)", "."), ("(at)", "(dot)"),
             (" [at] ", " [dot] "), ("[at]", "."), (" at ", " dot ")]
    return [("", name + at + domain.replace(".", dot)) for at, dot in signs]


def loose_ip(body: str, rng: random.Random) -> list[tuple[str, str]]:
    return [("", body.replace(".", dot)) for dot in (" . ", "[.]", "(.)")]


def loose_card(body: str, rng: random.Random) -> list[tuple[str, str]]:
    return [("", fours(digits_of(body), sign)) for sign in (".", "/", "_", "  ", "--", " - ", " / ")]


def loose_phone(body: str, rng: random.Random) -> list[tuple[str, str]]:
    number = digits_of(body).zfill(10)
    land, area, middle, last = number[:-10] or "1", number[-10:-7], number[-7:-4], number[-4:]
    call = rng.choice(["call ", "tel: ", "Tel. ", "phone ", "TEL ", "fax: "])
    return [("", f"{land} ({area}) {middle}-{last}"), ("", f"00{land} {area} {middle} {last}"), ("", f"00{land}{area}{middle}{last}"),
            ("", f"{land}.{area}.{middle}.{last}"), ("", f"{land} {area} {middle} {last}"), ("", f"{land}-{area}-{middle}-{last}"),
            ("", f"{area}-{middle}-{last}"), ("", f"{area}.{middle}.{last}"), ("", f"({area}) {middle}-{last}"),
            (call, number), (call, f"{area}-{middle}-{last}"), (call, " ".join(re.findall("..", "0" + number[-9:])))]


LOOSE_FORMS = {"email": loose_email, "ip": loose_ip, "card": loose_card, "phone": loose_phone}


def harmless_forms(rng: random.Random) -> list[str]:
    """Numbers and phrases that resemble personal data, one of each form."""
    some, shape = rng.randint, rng.choice([(3, 3, 4), (10,), (1, 3, 3, 4)])
    number = digits(rng, 16)
    wrong = number if not luhn(number) else number[:-1] + str((int(number[-1]) + 1) % 10)
    uneven = [some(1, 7) for _ in range(some(2, 4))] + [rng.choice([1, 5, 6])]
    capitals = "".join(rng.choices("ABCDEFGHIKLMNOPRSTUVW", k=some(2, 4)))
    first, second, third = (rng.choice(["look", "noon", "home", "polka", "dresses", "table", "later", "there"]) for _ in range(3))
    return [
        digits(rng, *rng.choice([(2, 2, 4), (4, 2, 2), (1, 1, 4), (1, 2, 4), (2, 2, 2)]), signs="./-"),
        digits(rng, some(1, 3), *[3] * some(2, 3), signs=" .,"),
        digits(rng, some(7, 14)),
        rng.choice(["-", " - ", " "]).join([digits(rng, 4), digits(rng, 4)]),
        digits(rng, *[some(1, 2) for _ in range(some(5, 9))]),
        " ".join(digits(rng, some(1, 3), some(2, 7), signs=".") for _ in range(some(2, 4))),
        digits(rng, *uneven),
        digits(rng, 3, 3, 3),
        rng.choice(["no ", "nr. ", "#", "id: ", "ref. ", "order ", "item no. "]) + digits(rng, *shape),
        capitals + rng.choice(["", " ", "-"]) + digits(rng, *shape),
        capitals + digits(rng, 2) + " " + digits(rng, *[4] * some(2, 5), some(1, 4), signs=" "),
        "".join(rng.choices("0123456789abcdef", [4] * 10 + [1] * 6, k=40)),
        wrong, fours(wrong, rng.choice(" -")), fours(wrong, rng.choice("./_")), fours(wrong, rng.choice(["  ", " - ", "--"])),
        rng.choice([", ", ","]).join(str(some(1, 255)) for _ in range(4)),
        rng.choice([" . ", ". ", "[.]"]).join(str(some(256, 999)) for _ in range(4)),
        ". ".join(str(some(1, 255)) for _ in range(4)),
        f"{some(1, 99)} @ {some(1, 99)}.{some(10, 99)}",
        f"{first} @ {second}.{third.title()}",
        f"{first} at {second} dot {rng.choice(['dresses', 'table', 'later', 'there'])}",
        rng.choice([".", " . ", "(.)"]).join(rng.sample([str(some(256, 999)), *[str(some(0, 255)) for _ in range(3)]], 4)),
        ", ".join(f"{some(0, 99)}.{some(0, 99)}" for _ in range(2)),
        ". ".join(str(count) for count in range(some(1, 99), 200))[:some(12, 40)],
    ]


def made_up(kind: str, rng: random.Random) -> tuple[str, str, str, str]:
    """An invented place as in ``places``, so that every kind is known even if the texts hold none."""
    card = digits(rng, 15)
    body = {
        "email": rng.choice(["jo", "ann.lee", "info", "k"]) + rng.choice(["", digits(rng, 2)])
                 + "@" + rng.choice(["mail.example.org", "example.com", "host.de"]),
        "ip": ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": next(card + str(last) for last in range(10) if luhn(card + str(last))),
        "phone": f"+{rng.randint(1, 99)} {digits(rng, 3, 3, 4)}",
    }[kind]
    return kind, body, rng.choice(["", "see ", "so it was ", "contact: ", "and (", "\n"]), rng.choice([" now", ". So", ", a", ""])


def places(texts: list[str], rng: random.Random, each: int = 400, most: int = 250) -> Iterator[tuple[str, str, str, str]]:
    """Kind and text of strict matches, with what stands before and after them.

    ``each`` of every kind: up to ``most`` chosen from the texts, the others made up.
    """
    found = {kind: [] for kind in KINDS}
    for text in texts:
        for kind, start, end in strict_spans(text):
            found[kind].append((kind, text[start:end], text[max(0, start - 24):start], text[end:end + 3]))
    for kind, own in found.items():
        chosen = rng.sample(own, min(most, len(own)))
        yield from chosen
        for _ in range(each - len(chosen)):
            yield made_up(kind, rng)


@dataclass(frozen=True)
class BoostedTrees:
    """Additive trees: each holds its tests (feature and cut) from the top down and the leaf values."""

    base: float
    trees: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds that each row is personal data."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, leaves in self.trees:
            node = np.zeros(len(x), int)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 50, rate: float = 0.3, depth: int = 3, least: int = 5) -> BoostedTrees:
    """Fit the trees one after another to the slope and curve of the logistic loss."""
    share = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.001
    base = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return BoostedTrees(base, ())
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, 33), method="lower"))[:-1] for column in x.T]
    bins = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges, x.T)])
    features, width = x.shape[1], 33
    bins += np.arange(features) * width
    margins, trees = np.full(len(x), base), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margins))
        slope, curve = y - p, p * (1 - p)
        if np.abs(slope).max() < 0.05:
            break
        node, chosen, cuts = np.zeros(len(x), int), [], []
        for level in range(depth):
            own = node - 2 ** level + 1
            cells = (own[:, None] * features * width + bins).ravel()
            # Sums of the rows up to each edge, for every node and feature.
            below = [np.bincount(cells, np.repeat(values, features), 2 ** level * features * width)
                     .reshape(2 ** level, features, width).cumsum(2) for values in (slope, curve, np.ones(len(x)))]
            above = [values[:, :, -1:] - values for values in below]
            gain = (below[0] ** 2 / (below[1] + 1) + above[0] ** 2 / (above[1] + 1)
                    - below[0][:, :, -1:] ** 2 / (below[1][:, :, -1:] + 1))
            gain[np.minimum(below[2], above[2]) < least] = 0
            for best, place in zip(gain.reshape(2 ** level, -1).max(1), gain.reshape(2 ** level, -1).argmax(1)):
                feature, edge = divmod(int(place), width)
                chosen.append(feature)
                cuts.append(edges[feature][edge] if best > 1e-9 else np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), np.array(chosen)[node]] > np.array(cuts)[node])
        leaf = node - len(chosen)
        leaves = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, curve, 2 ** depth) + 1)
        margins += leaves[leaf]
        trees.append((np.array(chosen), np.array(cuts), leaves))
    return BoostedTrees(base, tuple(trees))


@dataclass(frozen=True)
class Detector:
    """The strict formats together with each kind's trees and the margin a proposal must pass."""

    trees: dict[str, BoostedTrees]
    thresholds: dict[str, float]

    def spans(self, text: str | None) -> list[tuple[Span, bool]]:
        """Spans of a whole text by kind as listed and then by place, and whether each is strict.

        Chosen spans never overlap another span: strict ones stay as they are, and of
        two overlapping proposals the better rated one wins, then the earlier.
        """
        text = text or ""
        strict = strict_spans(text)
        kept = [(span, True) for span in strict]
        taken = [(start, end) for _, start, end in strict]
        offers = [s for s in proposals(text) if all(s[2] <= a or s[1] >= b for a, b in taken)]
        rated = []
        for kind, trees in self.trees.items():
            own = [span for span in offers if span[0] == kind]
            if own:
                margins = trees.margins(np.array([describe(text, span) for span in own], float))
                rated += [(-margin, span) for margin, span in zip(margins, own) if margin >= self.thresholds[kind]]
        for _, span in sorted(rated):
            if all(span[2] <= a or span[1] >= b for a, b in taken):
                kept.append((span, False))
                taken.append(span[1:])
        return sorted(kept, key=lambda found: (KINDS.index(found[0][0]), found[0][1]))


def training_cases(texts: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind the features of proposals, whether they are personal data, and the number of their form."""
    rng, cases = random.Random(0), {kind: [] for kind in KINDS}
    for kind, body, before, after in places(texts, rng):
        # Only a form's own words announce it: after a "call" from the text no number is known to be harmless.
        before = "" if CALL.search(before) else before
        forms = list(enumerate(LOOSE_FORMS[kind](body, rng)))
        for number, (lead, form) in rng.sample(forms, min(3, len(forms))):
            changed, start = before + lead + form + after, len(before + lead)
            whole = start, start + len(form)
            for span in proposals(changed):
                # Parts of personal data teach nothing, the whole taken for another kind does.
                if span[1:] == whole:
                    cases[span[0]].append((describe(changed, span), span[0] == kind, number))
        for number, form in rng.sample(list(enumerate(harmless_forms(rng))), 4):
            changed = before + form + after
            for span in proposals(changed):
                if span[1] < len(before + form) and span[2] > len(before):
                    cases[span[0]].append((describe(changed, span), False, number))
    return {kind: (np.array([c[0] for c in own], float), np.array([c[1] for c in own], float), np.array([c[2] for c in own]))
            for kind, own in cases.items()}


def threshold(margins: np.ndarray, right: np.ndarray, weight: float) -> float:
    """The margin that best parts right from wrong cases, missing one being ``weight`` times as bad as a false alarm."""
    order = np.argsort(-margins, kind="stable")
    hits, margins = np.cumsum(right[order]), np.append(margins[order], -np.inf)
    # Cases of equal margin are taken together.
    ends = np.flatnonzero(margins[1:] < margins[:-1])
    if not len(ends) or not hits[-1]:
        return np.inf
    best = ends[np.argmax(hits[ends] / (ends + 1 + weight * hits[-1]))]
    return float((margins[best] + max(margins[best + 1], margins[best] - 10)) / 2)


def fit(texts: list[str], weight: float = 0.5, folds: int = 4) -> Detector:
    """Learn each kind's trees from texts, and the threshold a proposal must pass.

    The threshold is set on margins of forms that were left out of training, one
    fold of forms after another, so it allows for forms that nobody thought of. It is
    never below even odds, nor so high that the final trees miss the forms they know.
    """
    trees, thresholds = {}, {}
    for kind, (x, y, form) in training_cases(texts).items():
        margins = np.zeros(len(x))
        for fold in range(folds):
            left_out = form % folds == fold
            margins[left_out] = boost(x[~left_out], y[~left_out]).margins(x[left_out])
        trees[kind] = boost(x, y)
        known = float(np.quantile(trees[kind].margins(x[y == 1]), 0.02))
        thresholds[kind] = max(0.0, min(known, threshold(margins, y, weight)))
    return Detector(trees, thresholds)


def surroundings(text: str | None, reach: int = 60, longest: int = 1_000) -> list[str]:
    """Pieces of a text around every @ and number; close signs share a piece of up to about ``longest`` characters."""
    pieces: list[list[int]] = []
    for found in SIGN.finditer(text or ""):
        start, end = max(0, found.start() - reach), found.end() + reach
        if pieces and start <= pieces[-1][1] and end <= pieces[-1][0] + longest:
            pieces[-1][1] = end
        else:
            pieces.append([start, end])
    return [text[start:end] for start, end in pieces]


def learn_detector(docs: DataFrame, max_rows: int = 20_000, pieces: int = 20, **options) -> Detector:
    """Fit to at most ``max_rows`` texts chosen by a hash of their id, ``pieces`` places of each.

    Only the surroundings of @ signs and numbers reach the driver, once for rows that repeat an id.
    """
    picked = (docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [surroundings(text)[:pieces] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.string()))],
                                             names=["doc_id", "pieces"])

    rows = (texts.mapInArrow(cut, f"doc_id {kind}, pieces array<string>").where(F.size("pieces") > 0)
            .groupBy("doc_id").agg(F.min("pieces").alias("pieces")).orderBy("doc_id").collect())
    return fit([piece for row in rows for piece in row.pieces], **options)


def find_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every whole text, in code points, end exclusive.

    ``strict`` marks spans of the strict formats. Null and empty texts have no spans.
    """
    source = docs.select("doc_id", "text")
    model = source.sparkSession.sparkContext.broadcast(detector)
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                rows = [[dict(zip(("kind", "start", "end", "strict"), (*span, strict)))
                         for span, strict in model.value.spans(text)] for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(item))],
                                                 names=["doc_id", "spans"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        find, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int, strict: boolean>>")


def joined(spans: list[tuple[Span, bool]]) -> list[Span]:
    """Spans from left to right, overlapping ones as one span of the first one's kind."""
    out: list[Span] = []
    for kind, start, end in sorted((span for span, _ in spans), key=lambda s: (s[1], -s[2])):
        if out and start < out[-1][2]:
            out[-1] = (*out[-1][:2], max(end, out[-1][2]))
        else:
            out.append((kind, start, end))
    return out


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """The same rows and columns with every span in ``text`` replaced by its kind, as in ``[EMAIL]``."""
    model = docs.sparkSession.sparkContext.broadcast(detector)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = []
                for text in batch.column("text").to_pylist():
                    for kind, start, end in reversed(joined(model.value.spans(text))):
                        text = f"{text[:start]}[{kind.upper()}]{text[end:]}"
                    texts.append(text)
                at = batch.schema.get_field_index("text")
                yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_spans(docs, learn_detector(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
