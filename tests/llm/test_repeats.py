"""Repeated passages against a brute-force search, on rows made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa

from custodia.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - repeats.PASSAGE_BYTES + 1):
            passage = data[at:at + repeats.PASSAGE_BYTES]
            if passage in seen:
                gone[at:at + repeats.PASSAGE_BYTES] = b"\x01" * repeats.PASSAGE_BYTES
            seen.add(passage)
        out[doc_id] = (len(data), sum(gone), len(re.findall(b"\x01+", bytes(gone))),
                       bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(40)) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 60)
            parts += [passage[cut:], word()]
        rows.append((i, " ".join(parts)))
    return rows + [(100, None), (101, ""), (102, "ab" * 300), (103, "x" * 150), (104, "\x00" * 260),
                   (105, rows[3][1]), (105, rows[3][1]), (None, rows[4][1] + " tail"), (106, "é" * 5000)]


def test_equals_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], SCHEMA)
    got = repeats.without_repeats(docs).collect()
    assert len(got) == len(rows)
    want = brute_force(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_shards_of_one_anchor_agree_with_a_single_shard(monkeypatch):
    rng = random.Random(5)
    core = bytes(rng.choice(b"abc") for _ in range(120))
    pieces = [bytes(rng.choice(b"xyz") for _ in range(rng.randint(0, 30))) + core[rng.randint(0, 8):] for _ in range(90)]
    table = pa.table({"anchor": [1] * 90, "doc_id": list(range(90)), "text_id": [0] * 90,
                      "start": [0] * 90, "bytes": pa.array(pieces, pa.binary())})

    def found():
        out = [b.to_pydict() for b in repeats._search(iter(table.to_batches(max_chunksize=7)))]
        return sorted((d, s, e) for b in out for d, s, e in zip(b["doc_id"], b["start"], b["end"]))

    whole = found()
    monkeypatch.setattr(repeats, "SHARD_PIECES", 9)
    assert found() == whole and whole


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(1)
    rows = np.zeros((20, 192), np.uint8)
    for r in rows:
        n = rng.integers(0, 185)
        r[:n] = rng.integers(1, 3, n)
    order, shared = repeats.suffix_array(rows)
    text = [rows.ravel()[p:(p // 192 + 1) * 192].tobytes().rstrip(b"\0") for p in order]
    assert text == sorted(text)
    for a, b, n in zip(text, text[1:], shared[1:]):
        assert a[:n] == b[:n] and (len(a) == n or len(b) == n or a[n] != b[n])


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
