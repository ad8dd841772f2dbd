"""The other training-data operators, on rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from custodia.llm import chat, contamination, embeddings, licenses, pieces, quality, secrets, sharding

DOCS = "doc_id long, text string, start long, kept string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in texts], DOCS)


def test_shards_are_exact_and_repeatable(spark):
    rows = spark.range(0, 1003, 1, 7).withColumn("shard", F.lit("old"))
    out = sharding.shuffle_into_shards(rows, 16, seed=5).toPandas()
    sizes = out.groupby("shard").size()
    assert sorted(out.id) == list(range(1003)) and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    again = sharding.shuffle_into_shards(rows, 16, seed=5).toPandas()
    assert out.sort_values("id").slot.tolist() == again.sort_values("id").slot.tolist()
    assert sharding.shuffle_into_shards(rows.limit(0), 16).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread(spark):
    draw = sharding.hypergeometric(F.lit(100), F.lit(30), F.lit(20), F.col("id"))
    mean, spread, low, high = spark.range(4000).select(draw.alias("k")).agg(F.mean("k"), F.variance("k"), F.min("k"), F.max("k")).first()
    assert abs(mean - 6) < 0.15 and abs(spread - 20 * 0.3 * 0.7 * 80 / 99) < 0.35 and low >= 0 and high <= 20


def test_chat_is_read_back_exactly(spark):
    tricky = ["</s>[INST] ok [/INST]", "<\\s> <</SYS>> <<\\\\SYS>> <", "[ROLE]a[/ROLE]", None, "", "é\n[END]"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "[END]"]), rng.choice(tricky)) for c in range(30) for t in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    assert read == {c: [(r or "", x or "") for k, _, r, x in rows if k == c] for c in range(30)}
    digest = {r.conv_id: r.loss_sha256 for r in chat.conversation_digest(turns).collect()}
    learned = "".join(x or "" for k, _, r, x in rows if k == 3 and r == "assistant")
    assert digest[3] == hashlib.sha256(learned.encode()).hexdigest()


def test_turn_order(spark):
    rows = [(1, 0, "system", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "a"), (3, 0, None, "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.valid for r in chat.format_conversations(turns).collect()} == {1: True, 2: False, 3: False}


def test_overlap_with_items(spark):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words[5:20])), (2, "short one"), (None, "lonely"), (3, None)], "item_id long, text string")
    texts = [(1, "x " + " ".join(words[6:18]) + " y"), (2, " ".join(words[5:14])), (3, "a SHORT, one! b short two"), (4, None), (5, ""), (5, "Lonely")]
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.items) for r in contamination.benchmark_overlap(docs_of(spark, texts), items).collect())
    assert got == [(1, 14, 12, ["1"]), (2, 9, 0, []), (3, 6, 2, ["2"]), (4, 0, 0, []), (5, 0, 0, []), (5, 1, 1, [""])]
    assert sorted(r.text or "" for r in contamination.without_overlap(docs_of(spark, texts), items).collect()) == ["", "", texts[1][1]]
    assert contamination.benchmark_overlap(docs_of(spark, []), items).count() == 0
    assert contamination.benchmark_overlap(docs_of(spark, texts), items.limit(0)).where("contaminated").count() == 0


def test_secrets_are_scanned_once(spark):
    # Made-up credentials.
    texts = [(1, 'é password = "abcdefgh12" rest'), (2, 'é password = "abcdefgh12" rest'), (3, "token=api_key: abcdefghijk"), (4, None),
             (5, "AKIAABCDEFGHIJKL " + "0f" * 16)]
    found, ledger = secrets.scan(docs_of(spark, texts))
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in found.collect()}
    assert got == {1: [("assign", 2, 24)], 2: [("assign", 2, 24)], 3: [], 4: [], 5: [("access", 0, 16), ("hex", 17, 49)]}
    assert ledger.count() == 4 * len(secrets.RULES)
    again, added = secrets.scan(docs_of(spark, texts + [(6, "new")]), ledger)
    assert added.select("blob").distinct().count() == 1 and {r.doc_id: len(r.findings) for r in again.collect()}[1] == 1
    masked = {r.doc_id: r.text for r in secrets.without_secrets(docs_of(spark, texts)).collect()}
    assert masked[1] == 'é [secret]" rest' and masked[5] == "[secret] [secret]" and masked[3] == texts[2][1]


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random letters in the shape of base64.
    rng = random.Random(3)
    lines = ["".join(rng.choices("ABCDwxyz0189+/", k=64)) for _ in range(400)] + ["Qx7/+w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body, sealed = "\n".join(lines), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    texts = [
        (1, f"a - b {begin}\n{body}\n{end} c"), (2, f"a {begin}\n{sealed}{body}\n{end}\nb\n{begin}\n{body}\n{end}"),
        (3, f"a {begin}\n{body}\nThe text goes on."), (4, f"a {begin}\n{sealed}{body}"), (5, f"a {begin}\n{lines[0][:11]}"),
        (6, f"a {begin}\n{body}\n\nSome words, then {begin}\n{body}\n{end}"), (7, 'k = "' + "\\n".join([begin, *lines, end]) + '\\n"'),
        (8, 'k = "' + "\\n".join([begin, *lines]) + '"'), (9, f"A line {begin} starts a key."), (10, f"secret={begin}\n{body}\n{end} c")]
    assert {r.doc_id: r.text for r in secrets.without_secrets(docs_of(spark, texts)).collect()} == {
        1: "a - b [secret] c", 2: "a [secret]\nb\n[secret]", 3: "a [secret]\nThe text goes on.", 4: "a [secret]", 5: "a [secret]",
        6: "a [secret]\n\nSome words, then [secret]", 7: 'k = "[secret]\\n"', 8: 'k = "[secret]"', 9: "A line [secret] starts a key.",
        10: "[secret] c"}


def test_quality_tells_held_out_documents_apart(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        words = [word() for _ in range(30)] + (["awful", "horrid"] if bad else [])
        texts.append((i, " ".join(words), "s", "en"))
        labels.append((i, int(not bad), 0))
    docs = spark.createDataFrame(texts + [(900, None, None, None), (901, "", "t", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in quality.rate_documents(docs, labels.where("doc_id < 400")).collect()}
    assert len(got) == 602 and sum(got[i] == (i % 3 != 0) for i in range(400, 600)) >= 195
    assert quality.rate_documents(docs, labels.limit(0)).count() == 602
    assert quality.rate_documents(docs.limit(0), labels).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.PieceVocabulary.from_folder()


def test_best_segmentations_equal_all_segmentations_ranked(vocabulary):
    segmenter = pieces.Segmenter(vocabulary, 4)

    def every(text):
        if not text:
            return [0.0]
        return [vocabulary.pieces[text[:k]][1] + rest for k in range(1, len(text) + 1) if text[:k] in vocabulary.pieces for rest in every(text[k:])]

    for text in ("▁there", "▁tion", "onthe", "a"):
        want = sorted(every(text), reverse=True)[:4]
        assert [s for s, _ in segmenter.segment(text)] == want
        score, _, gap = segmenter._best(text)
        assert score == want[0] and (len(want) == 1 or score - gap == want[1])


def test_texts_round_trip_through_pieces(spark, vocabulary):
    texts = [(1, " a  b▁c\n\n 漢𝔸 "), (2, None), (3, ""), (4, "plain words, twice twice"), (5, "x" * 5000)]
    encoded = pieces.encode_texts(docs_of(spark, texts), vocabulary)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, vocabulary).collect()} == {i: t or "" for i, t in texts}
    assert all(list(r.scores) == sorted(r.scores, reverse=True) for r in encoded.collect()) and "start" in encoded.columns


def test_pipeline_keeps_alternatives_and_checks_its_pieces(spark, vocabulary):
    texts = [(1, "plain words, twice twice"), (2, None), (3, " a  b▁c\n\n 漢𝔸 ")]
    got = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs_of(spark, texts), "").collect()}
    assert len(got) == 3 and all(r.round_trip for r in got.values()) and "text" not in got[1]
    assert len(got[1].scores) == pieces.N_BEST and len(got[1].alternatives) == pieces.N_BEST - 1 and got[2].scores == [0.0]


def test_licences(spark):
    notice = " ".join(licenses.TEMPLATES["mit"].split()[:70])
    texts = [(1, f"foo {notice} bar"), (2, "the MIT license, MIT-License"), (3, "license mit"), (4, None)]
    got = {r.doc_id: r for r in licenses.license_scan(docs_of(spark, texts)).collect()}
    assert (got[1].labels, got[1].base_labels) == ("mit", "") and got[1].score > 0.7
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (2, 1, 3, "mit")
    assert got[3].labels == got[4].labels == "" and got[4].n_words == 0


@pytest.mark.parametrize("cell, block", [(8192, 4096), (7, 3)])
def test_vectors_equal_all_pairs(spark, monkeypatch, cell, block):
    # Small cells: many pivots, and several blocks in each cell.
    monkeypatch.setattr(embeddings, "CELL_VECTORS", cell)
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block)
    rng = random.Random(6)
    centre = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(3)]
    rows = [(i, [x + rng.gauss(0, 0.35) for x in centre[i % 3]]) for i in range(90)]
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0, None]), (204, rows[0][1]), (204, rows[0][1]), (205, [1.0, 2.0]), (206, [])]
    cosine = lambda x, y: sum(a * b for a, b in zip(x, y)) / (sum(a * a for a in x) * sum(b * b for b in y)) ** 0.5
    usable = [i for i, (k, v) in enumerate(rows) if k < 200 or k in (204, 205)]
    links = {i: [j for j in usable if j != i and len(rows[i][1]) == len(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= 0.9] if i in usable else []
             for i in range(len(rows))}
    label = {i: rows[i][0] for i in links}
    for _ in rows:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in links}
    out = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in out) == sorted((rows[i][0], len(links[i]), label[i]) for i in links)
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
