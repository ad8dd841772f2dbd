"""Personal data: patterns against plain expressions, the tagger on texts that it wasn't taught with.

All addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from custodia.llm import personal_data

EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def spans_by_hand(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (name, expression) in enumerate(EXPRESSIONS.items()):
        for match in re.finditer(expression, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            luhn = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits[::-1])) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if name == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[name]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_patterns_equal_plain_expressions():
    rng = random.Random(3)
    parts = ["a", "é", "@", "@b", ".c", ".", "-", " ", "+", "+1 ", "(", ")", "12", "255", "256", "007", "9.", "4111111111111111", "4111 1111-1111 1111",
             "_d@e.f", "1.2.3.4", "1.2.3.4.5.6.7.8", "%", "\n", "+49 (30) 123-4567", "٣"]
    seen = 0
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = spans_by_hand(text)
        assert personal_data.match_patterns(text)[0] == want, text
        seen += len(want)
    assert seen > 10_000


def test_patterns_take_long_texts_in_their_stride():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "@" * 500_000, "a@" * 500_000, "1." * 500_000, "+1" * 500_000, "+" * 500_000, "1 " * 500_000):
        personal_data.match_patterns(text)


def written(rng: random.Random, kind: int) -> str:
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    if kind == 0:
        return f"{rng.choice(['ann', 'bob.lee', 'x_y', 'kim'])}{number(2)}@{rng.choice(['post', 'mail', 'corp'])}{number(1)}.{rng.choice(['example.com', 'org', 'net'])}"
    if kind == 1:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        first = "4" + number(14)
        return next(first + d for d in "0123456789" if personal_data.passes_luhn(first + d))
    return f"+{rng.randint(1, 9)} ({number(3)}) {number(3)}-{number(4)}"


def page(rng: random.Random, respelled: np.random.Generator | None = None) -> tuple[str, set]:
    """Words and plain numbers with personal data between them, and where that is."""
    text, spans = "", set()
    for _ in range(rng.randint(1, 3)):
        text += " ".join(rng.choices(["the", "item", "was", "seen", "in", "2024", "at", "room", "12", "for", "(all)", "3.5", "days"], k=rng.randint(5, 30))) + " "
        kind = rng.randrange(4)
        found = written(rng, kind)
        if respelled is not None:
            found = personal_data.respell(found, kind, respelled)
        spans.add((len(text), kind, len(text) + len(found)))
        text += found + rng.choice([" ", ", ", ".\n"])
    return text, spans


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, page(rng)[0]) for i in range(900)], "doc_id long, text string")
    return personal_data.fit_tagger(docs)


def test_tagger_finds_other_spellings_in_new_texts(model):
    rng, respelled = random.Random(2), np.random.default_rng(2)
    pages = [page(rng, respelled) for _ in range(400)]
    found = [set(spans) for spans in personal_data.tag(model, [text for text, _ in pages])]
    hits = sum(len(got & want) for got, (_, want) in zip(found, pages))
    assert hits > 0.85 * sum(len(want) for _, want in pages)
    assert hits > 0.85 * sum(map(len, found))


def test_tagger_adds_to_patterns_and_leaves_clean_texts_alone(spark, model):
    long = "word " * 300_000
    texts = [None, "", "no data, 12 of 40 items", "ann.21@post1.example.com", "the item was seen at room for ann.21 (at) post1.example.com, in the room for days", "no 4111111111111112 card",
             long + "192.168.7.21 " + long, "1234 " * 2000, "ann.21@post1.example.com"]
    docs = spark.createDataFrame([(i, t, "old", 5) for i, t in enumerate(texts)], "doc_id long, text string, spans string, start int")
    rows = {r.doc_id: r for r in personal_data.personal_data(docs, model).collect()}
    got = {i: [(s.kind, s.start, s.end, s.by) for s in r.spans] for i, r in rows.items()}
    assert got[0] == got[1] == got[2] == got[5] == []
    assert got[3] == got[8] == [("email", 0, 24, "pattern")]
    assert got[4] == [("email", 30, 59, "tagger")]
    assert got[6] == [("ip", 1_500_000, 1_500_012, "pattern")]
    assert rows[3].start == 5


def test_digest_of_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "call +1 (555) 010-9999 or 10.0.0.1"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data_digest(docs).collect()}
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (0, 1, 0, 1)
    assert rows[1].base_sha256 == hashlib.sha256(b"phone:5:22,ip:26:34").hexdigest() and rows[1].spans.startswith("phone:5:22")
    assert rows[2].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[2].spans == ""
    assert personal_data.personal_data_digest(docs.limit(0)).count() == 0


def test_best_set_of_spans_has_no_overlap():
    spans = [(0, 0, 10, 5.0), (8, 1, 20, 7.0), (20, 0, 25, 1.0), (0, 2, 25, 7.5), (0, 0, 10, 5.0)]
    assert personal_data._without_overlap(spans) == [(8, 1, 20), (20, 0, 25)]
