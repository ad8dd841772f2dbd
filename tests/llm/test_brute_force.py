"""Operators on documents against plain Python versions, on the odd copy and on made-up rows."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from custodia.llm import chat, contamination, near_duplicates, quality, secrets, sharding
from custodia.llm.queries import benchmark_hits, document_secrets, sharded_documents

#: Patterns of secrets, with the group that needs a number of characters.
PATTERNS = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
            ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_passages_equal_a_search_of_all_windows(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    windows = {}
    for item in items:
        words = words_of(item.text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add("" if item.item_id is None else str(item.item_id))
    sizes = {len(w) for w in windows}
    want = Counter()
    for doc in docs:
        words, hit, found = words_of(doc.text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                ids = windows.get(tuple(words[i:i + size]))
                if ids:
                    hit.update(range(i, i + size))
                    found |= ids
        want[doc.doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()] += 1
    got = Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in benchmark_hits(spark, odd).collect())
    assert got == want and any(key[2] for key in want)


def test_secrets_equal_plain_patterns(spark, odd):
    want = Counter()
    for doc in spark.read.parquet(odd + "/documents.parquet").select("doc_id", "text").collect():
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, group, least) in enumerate(PATTERNS)
                 for m in re.finditer(pattern, doc.text or "") if len(m[group]) >= least]
        counts = Counter(rank for _, rank, _ in spans)
        want[doc.doc_id, counts[0], counts[1], counts[2],
             hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()] += 1
    got = Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in document_secrets(spark, odd).collect())
    assert got == want and any(sum(key[1:4]) for key in want)


def test_shards_hold_every_document_once(spark, odd):
    docs = spark.read.parquet(odd + "/documents.parquet").select("doc_id", "text").collect()
    rows = sharded_documents(spark, odd).collect()
    raw = [(d.doc_id, (d.text or "").encode()) for d in docs]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in raw)
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(shards) == list(range(16)) and all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert {r.law for r in rows} == {"rows"} and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_shuffles_are_uniform(spark):
    """Rows of every part of the input reach every shard and every quarter of its slots equally often."""
    seen, out = Counter(), None
    for seed in range(12):
        shuffled = sharding.shuffle_into_shards(spark.range(0, 240, 1, 5), 4, seed=seed)
        out = shuffled if out is None else out.unionByName(shuffled)
    for r in out.collect():
        seen[r.id // 48, r.shard] += 1
        seen["slot", r.id // 48, r.slot // 15] += 1
    # 5 groups of 48 rows over 4 shards (and 4 quarters of slots), 12 seeds: 144 expected in each cell.
    cells = [seen[g, s] for g in range(5) for s in range(4)] + [seen["slot", g, q] for g in range(5) for q in range(4)]
    assert sum((c - 144) ** 2 / 144 for c in cells[:20]) < 33 and sum((c - 144) ** 2 / 144 for c in cells[20:]) < 33


def test_chat_digests_equal_plain_ones(spark, odd):
    turns = spark.read.parquet(odd + "/conversations.parquet")
    talks = {}
    for r in turns.collect():
        talks.setdefault(r.conv_id, []).append((r.turn, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in chat.conversation_digest(turns).collect()}
    assert got.keys() == talks.keys()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, rows in talks.items():
        if len({turn for turn, *_ in rows}) < len(rows):
            continue  # rows that share a turn have no order between them
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))  # a missing turn comes first
        learned = "".join(text for _, role, text in rows if role == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(rows), sha("".join(f"{role}\n{text}\n" for _, role, text in rows)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


CLASHING = ["_id", "_key", "_site", "_part", "_shift", "_whole", "blob", "findings", "row", "spans"]


@pytest.mark.parametrize("keep", [
    secrets.without_secrets, near_duplicates.without_near_duplicates,
    lambda docs: contamination.without_overlap(docs, docs.sparkSession.createDataFrame([("q", "never seen here")], "item_id string, text string")),
    lambda docs: quality.rate_documents(docs, docs.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int")),
], ids=["secrets", "near duplicates", "benchmark", "quality"])
def test_columns_named_like_helpers_are_kept(spark, keep):
    docs = spark.createDataFrame([(1, "a plain text of seven words here", "s", "en"), (2, None, None, None)],
                                 "doc_id long, text string, source string, lang string")
    docs = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in CLASHING))
    kept = keep(docs)
    assert kept.columns[:len(docs.columns)] == docs.columns
    assert sorted(map(repr, kept.select(*docs.columns).collect())) == sorted(map(repr, docs.collect()))
