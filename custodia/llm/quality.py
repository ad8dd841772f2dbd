"""Which documents are fit for training: word and form evidence, shrunk by site.

Evidence of a single document comes from labelled ones. Each word's share of unfit
documents is drawn towards the overall share in proportion to how rarely the word
occurs, and a logistic model weighs the strongest words with the text's form. On top,
every site and every part of a site has its own share of unfit documents, estimated
over the whole corpus: a part leans on its site and a site on the corpus, the more
so the fewer documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.llm.words import LOWER, NOT_ALPHANUMERIC, hash_spans, in_small_batches, split_words, text_blocks
from custodia.session import saved

#: The classifier is fitted on this many labelled documents at most, chosen by a hash of their id.
LABELLED_DOCUMENTS = 40_000
WORD_BUCKETS = 1 << 20
#: Weight of the overall share against a word's own documents, and against a site's.
WORD_PRIOR = 20.0
SITE_PRIOR = 100.0
SITE_TABLE_ROWS = 100_000

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b > 127 for b in range(256)])
_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?" for b in range(256)])


def _buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, tuple[float, ...]]]:
    """Per text its distinct word buckets and its form: capitals, symbols, repeated words."""
    for _, bounds, data in text_blocks(texts):
        starts, ends, first = split_words(data, bounds, NOT_ALPHANUMERIC)
        words = (hash_spans(LOWER[data], starts, ends) % np.uint64(WORD_BUCKETS)).astype(np.int64)
        sums = [np.concatenate([[0], np.cumsum(kind[data])])[bounds] for kind in (_UPPER, _LETTER, _SYMBOL)]
        upper, letters, symbols = (np.diff(s) for s in sums)
        for i in range(len(bounds) - 1):
            found = np.unique(words[first[i]:first[i + 1]])
            n = int(first[i + 1] - first[i])
            yield found, (upper[i] / max(letters[i], 1), symbols[i] / max(n, 1), 1 - len(found) / max(n, 1))


def _features(found: np.ndarray, form: tuple[float, ...], unfit: np.ndarray, all_: np.ndarray, prior: float, own: float | None) -> list[float]:
    """Model inputs of one text; ``own`` is its label if it is itself among the counted ones."""
    bad, n = unfit[found], all_[found]
    if own is not None:
        bad, n = bad - own, n - 1
    share = (bad + WORD_PRIOR * prior) / (n + WORD_PRIOR)
    odds = np.log(share / (1 - share)) - np.log(prior / (1 - prior))
    strongest = np.partition(odds, -3)[-3:] if len(odds) > 3 else np.append(odds, 0.0)
    return [float(strongest.max()), float(strongest.sum()), float(odds.mean()) if len(odds) else 0.0, *form]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, WORD_BUCKETS), np.int64)
    for batch in batches:
        for label, (found, _) in zip(batch.column("unfit").to_pylist(), _buckets(batch.column("text"))):
            counts[int(label)][found] += 1
    bucket = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(counts[1][bucket]), pa.array(counts.sum(axis=0)[bucket])],
                                     ["bucket", "unfit", "n"])


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def document_evidence(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with evidence: the log-odds that a document is unfit, from its text alone."""
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(((F.min("quality") < 1) | (F.coalesce(F.max("toxic"), F.lit(0)) > 0)).alias("unfit"))
             .orderBy(F.xxhash64("doc_id")).limit(LABELLED_DOCUMENTS))
    sample = docs.select("doc_id", "text").join(F.broadcast(saved(known)), "doc_id").select("text", "unfit")
    counts = sample.mapInArrow(_count_words, "bucket long, unfit long, n long").groupBy("bucket").agg(
        F.sum("unfit").alias("unfit"), F.sum("n").alias("n")).toArrow()
    unfit, all_ = np.zeros(WORD_BUCKETS, np.float32), np.zeros(WORD_BUCKETS, np.float32)
    for table, name in ((unfit, "unfit"), (all_, "n")):
        table[counts.column("bucket").to_numpy()] = counts.column(name).to_numpy()
    totals = {r.unfit: r["count"] for r in sample.groupBy("unfit").count().collect()}
    prior = (totals.get(True, 0) + 1) / (sum(totals.values()) + 2)
    words = docs.sparkSession.sparkContext.broadcast((unfit, all_))

    def sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("unfit").to_pylist()
            x = [_features(*text, *words.value, prior, float(y)) for y, text in zip(own, _buckets(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column("unfit")], ["x", "unfit"])

    weights = np.zeros(7)
    if len(totals) == 2:
        fitted = sample.mapInArrow(sample_features, "x array<double>, unfit boolean").toArrow().combine_chunks()
        weights = _fit(np.array(fitted.column("x").to_pylist()), np.array(fitted.column("unfit").to_pylist(), float))
    else:
        weights[-1] = np.log(prior / (1 - prior))

    def add_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [[*_features(*text, *words.value, prior, None), 1.0] for text in _buckets(batch.column("text"))]
            evidence = np.array(x).reshape(-1, 7) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(evidence)], [*batch.schema.names, "evidence"])

    docs = docs.select(*[c for c in docs.columns if c != "evidence"])
    return docs.mapInArrow(add_evidence, T.StructType([*docs.schema.fields, T.StructField("evidence", T.DoubleType())]))


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def rate_documents(docs: DataFrame, labels: DataFrame, site: str = "source", part: str = "lang") -> DataFrame:
    """``docs`` with evidence, unfit_probability and accepted (less than one half).

    ``docs`` needs doc_id, text and the columns named by ``site`` and ``part``;
    ``labels`` needs doc_id, quality (1: good) and toxic (1: yes). Everything else is
    passed through; columns named like the new ones are replaced. NULL and empty texts
    are judged by their site. NULL sites and parts are groups like others. Labels that
    disagree count as unfit. Without labels of both kinds nothing is told apart, and
    the overall share decides.
    """
    docs = in_small_batches(docs).select(*[c for c in docs.columns if c not in ("unfit_probability", "accepted")])
    judged = document_evidence(docs, labels)
    parts = saved(judged.select(site, part, (1 / (1 + F.exp(-F.col("evidence")))).alias("p"))
                  .groupBy(F.col(site).alias("_site"), F.col(part).alias("_part")).agg(F.sum("p").alias("p"), F.count("*").alias("n")))
    sites = parts.groupBy(F.col("_site").alias("_of")).agg(F.sum("p").alias("site_p"), F.sum("n").alias("site_n"))
    total, n = parts.agg(F.coalesce(F.sum("p"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    overall = (total + 0.5) / (n + 1)
    site_share = (F.col("site_p") + SITE_PRIOR * overall) / (F.col("site_n") + SITE_PRIOR)
    shifts = saved(parts.join(sites, F.col("_site").eqNullSafe(F.col("_of"))).select(
        "_site", "_part", (_log_odds((F.col("p") + SITE_PRIOR * site_share) / (F.col("n") + SITE_PRIOR))
                           - float(np.log(overall / (1 - overall)))).alias("_shift")))
    if shifts.count() <= SITE_TABLE_ROWS:
        shifts = F.broadcast(shifts)
    odds = judged["evidence"] + shifts["_shift"]
    return (judged.join(shifts, judged[site].eqNullSafe(shifts["_site"]) & judged[part].eqNullSafe(shifts["_part"]))
            .select(*(judged[c] for c in judged.columns), (1 / (1 + F.exp(-odds))).alias("unfit_probability"), (odds < 0).alias("accepted")))
