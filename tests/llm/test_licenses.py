"""Licence scans against plain searches. Texts around the licences are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from custodia.llm.licenses import PHRASES, TEMPLATES, PassageAutomaton, license_scan


def scanned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in license_scan(docs).collect()}


def named_places(text):
    """Words of a text and all places of the names, by comparing word by word."""
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
              if words[at:at + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def expected(text):
    n, places = named_places(text)
    at = [p for p, _ in places]
    return n, len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_every_name_and_longest_match(seed):
    rng = random.Random(seed)
    some = lambda low, high: [rng.randint(1, 3) for _ in range(rng.randint(low, high))]
    templates = {name: some(5, 15) for name in "ab"}
    names = {i: some(2, 4) for i in range(4)}
    text = some(40, 60)
    automaton = PassageAutomaton(templates, names)
    matches, places = automaton.run(text, 1)
    assert sorted(places) == sorted((at, at + len(w), name) for name, w in names.items()
                                    for at in range(len(text)) if text[at:at + len(w)] == w)
    for end, length, state in matches:
        passage = text[end - length:end]
        assert automaton.ends[state] == {(name, at) for name, w in templates.items()
                                         for at in range(length, len(w) + 1) if w[at - length:at] == passage}


def test_names_equal_a_search_word_by_word(spark, odd):
    docs = spark.read.parquet(odd + "/documents.parquet").select("doc_id", "text")
    got = sorted(map(repr, ((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                            for r in license_scan(docs).collect())))
    assert got == sorted(map(repr, ((r.doc_id, *expected(r.text)) for r in docs.collect())))


def test_names_at_edges_and_in_long_texts(spark):
    texts = [None, "", "MIT", "license mit", "MIT License", "mit-license mit LICENSE", "the mit", "license",
             "GNU General Public License general public license", "x " * 700_000 + "Apache License", "é mit license é"]
    got = scanned(spark, texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text)


def test_short_notices(spark):
    cases = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "CC BY-NC-SA": "cc-by-nc-sa", "CC BY 4.0": "cc-by", "BSD 3-Clause License": "bsd",
             "// SPDX-License-Identifier: Apache-2.0": "apache", "SPDX-License-Identifier: MIT": "mit", "by cc": ""}
    got = scanned(spark, cases)
    assert {text: got[i].labels for i, text in enumerate(cases)} == cases
    assert got[0].score == 0.5 and got[0].base_labels == ""


def test_edited_and_whole_licence_texts(spark):
    edited = TEMPLATES["bsd"].replace("with or without modification", "with or without changes").replace(
        "the following disclaimer in the documentation", "the following disclaimer within the documentation")
    assert edited != TEMPLATES["bsd"]
    got = scanned(spark, [edited, *TEMPLATES.values()])
    assert got[0].labels == "bsd" and got[0].score > 0.8
    for i, label in enumerate(TEMPLATES, 1):
        assert label in got[i].labels.split(",") and got[i].score == 1.0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, spans int").withColumn("score", F.lit("x"))
    assert license_scan(docs).count() == 0
