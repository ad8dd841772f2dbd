"""The Merkle manifest against trees built one node at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from custodia.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf int, run int, top int, tree int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top digest and, for each leaf, its siblings to the left and right on every level."""
    paths, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        above, joined = [], []
        for at in range(0, len(leaves), 8):
            run = leaves[at:at + 8]
            for k in range(len(run)):
                for leaf in members[at + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(sha("".join(run)))
            joined.append(sum(members[at:at + 8], []))
        leaves, members = above, joined
    return leaves[0], paths


@pytest.mark.parametrize("sent_trees", [0, 10_000])
def test_manifest_equals_trees_built_by_hand(spark, monkeypatch, sent_trees):
    monkeypatch.setattr(manifest, "SENT_TREES", sent_trees)
    sizes = {None: 1, "": 8, "de": 9, "en": 150, "fr": 65, "z": 2, "Ü": 3, "é": 1, "x1": 1, "x2": 1}
    rows, number = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            number += 7 if number % 3 else 2
            text = None if number % 11 == 0 else f"Text {number} é" if number % 5 else ""
            received = text and text.upper() if number % 4 == 0 else text
            rows.append((number, None if number % 13 == 0 else "web", lang, number % 17, text, received, 1, 2, 3, 4))
    rows += [rows[40], rows[40], (None, None, "en", None, None, None, 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)

    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), digest(row[:5]), digest((*row[:4], row[5]))))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: tree([leaf for _, leaf, _ in sorted(trees[lang])]) for lang in langs}
    root, upper = tree([tops[lang][0] for lang in langs])
    want = []
    for lang, above in zip(langs, upper):
        for (key, leaf, copy), path in zip(sorted(trees[lang]), tops[lang][1]):
            folded = copy
            for left, right in path + above:
                folded = sha(left + folded + right)
            want.append((key[1] if key[0] else None, leaf, tops[lang][0], root, sha("".join(a + b for a, b in path + above)), folded, copy == leaf))
    got = [tuple(r) for r in manifest.verify_copies(docs, "received").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = manifest.dataset_manifest(docs)
    assert kept.columns == ["doc_id", "source", "lang", "n_chars", "received", "run", "top", "tree", "leaf", "subroot", "root", "path"]
    assert kept.select("run", "top", "tree").distinct().collect() == [(2, 3, 4)]


@pytest.mark.parametrize("n", [0, 1])
def test_manifest_of_hardly_any_rows(spark, n):
    docs = spark.createDataFrame([(1, "a", "en", 3, "abc", "abc", 0, 0, 0, 0)] * n, SCHEMA)
    got = manifest.verify_copies(docs, "received").collect()
    alone = digest((1, "a", "en", 3, "abc"))
    assert [tuple(r) for r in got] == [(1, alone, alone, alone, sha(""), alone, True)] * n


def test_a_changed_number_changes_the_digest(spark):
    one = spark.range(1).select(manifest.row_digest(F.lit("1"), F.lit("23")), manifest.row_digest(F.lit("12"), F.lit("3")), manifest.row_digest(F.lit("-"), F.lit(None)),
                                manifest.row_digest(F.lit(None), F.lit("-"))).first()
    assert len(set(one)) == 4
