"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

import random

from custodia.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows):
    def shingles(text):
        words = (text or "").split()
        return {tuple(w.lower() for w in words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                a, b = sorted((find(i), find(j)))
                label[b] = a
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    smallest = {k: min((d for d in v if d is not None), default=None) for k, v in groups.items()}
    return [(doc_id, len(sets[i]), smallest[find(i)]) for i, (doc_id, _) in enumerate(rows)]


def made_up_rows():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows, original = [], [[word() for _ in range(60)] for _ in range(4)]
    for i in range(120):
        words = list(rng.choice(original))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = word()
        rows.append((i, " ".join(words)))
    return rows + [(200, None), (201, ""), (202, " \n"), (203, "Two words"), (204, "two  WORDS"), (205, rows[0][1]),
                   (205, rows[0][1]), (None, rows[1][1]), (206, "lone")]


def test_equals_all_pairs(spark):
    rows = made_up_rows()
    out = nd.near_duplicates(spark.createDataFrame([(a, b, "x") for a, b in rows], SCHEMA)).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in out), key=key) == sorted(brute_force(rows), key=key)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    left = nd.without_near_duplicates(spark.createDataFrame([(a, b, "x") for a, b in rows], SCHEMA)).collect()
    want = {c for d, n, c in brute_force(rows)}
    assert sorted(r.doc_id for r in left) == sorted(want) and left[0].kept == "x"


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
