"""Periodic runs against a search over every period and place."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from custodia.llm import periods


def runs_by_hand(words) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period as long as it can, unless a shorter period does as well."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            if end > at and length >= max(24, 3 * q):
                found.setdefault((at, length), q)
            at = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[str]:
    """Words with periodic stretches of all kinds, some nested or touching."""
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 4) + [rng.choice("abd")]
        words += (unit * rng.randint(1, 12))[:rng.randint(1, 200)]
        words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 6))]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng, seen = random.Random(4), 0
    for _ in range(600):
        words = made_up(rng)
        want = runs_by_hand(words)
        assert periods.find_runs(np.array([ord(w) for w in words], np.int64)) == want, words
        seen += len(want)
    assert seen > 600


def test_long_periods_and_one_word_over_and_over():
    assert periods.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert periods.find_runs(np.tile(np.arange(5000), 4)[:15_000]) == [(0, 15_000, 5000)]
    assert periods.find_runs(np.tile(np.arange(5000), 3)[:14_999]) == []


def test_documents_keep_one_period(spark):
    rng = random.Random(9)
    texts = [None, "", " \n ", "one", "x " * 24, " x" * 23, "é a b\n" * 9 + " end", " ".join(f"w{i}" for i in range(400_000)) + " a b" * 20]
    texts += [rng.choice(["", "  "]) + rng.choice([" ", "\n", "\t\r"]).join(made_up(rng)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in periods.run_digest(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(400_000, 40, 2)] if i == 7 else runs_by_hand(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert got[i] == (len(runs), *(best or (None,) * 3), best and best[1] * 1000 // best[2],
                          hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                          hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in gone)).hexdigest()), text
    assert periods.collapse_runs(docs).columns == ["doc_id", "start", "n_words", "runs", "collapsed"]
    assert periods.run_digest(docs.limit(0)).count() == 0
