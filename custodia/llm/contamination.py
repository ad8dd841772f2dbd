"""Benchmark passages inside training documents, found by winnowing.

Every run of ten words holds six runs of five; the smallest of their hashes is
kept as a fingerprint on both sides, so any shared run of ten words shares a
fingerprint. Documents and items meet on fingerprints, and each meeting is
extended word by word to the passage that they have in common. An item of fewer
than ten words is compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.filters import key_bitmap, may_contain
from custodia.llm.words import LOWER, NOT_ALPHANUMERIC, hash_runs, hash_spans, in_small_batches, mix, split_words, text_blocks
from custodia.session import saved

WINDOW_WORDS = 10
GRAM_WORDS = 5
_REACH = WINDOW_WORDS - GRAM_WORDS
_AROUND = WINDOW_WORDS + _REACH

_U = np.uint64
_SPOT = pa.struct([("at", pa.int32()), ("print", pa.int64()), ("around", pa.list_(pa.int64()))])
_SPOTS = "array<struct<at:int, print:long, around:array<long>>>"


def _fingerprints(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the smallest gram in each window of ten words."""
    grams = hash_runs(words, GRAM_WORDS)
    windows = len(words) - WINDOW_WORDS + 1
    if windows <= 0:
        return np.zeros(0, np.int64), grams[:0]
    least = grams[:windows].copy()
    for k in range(1, _REACH + 1):
        np.minimum(least, grams[k:k + windows], out=least)
    text_end = np.repeat(first[1:], np.diff(first))
    whole = np.arange(windows) + WINDOW_WORDS <= text_end[:windows]
    chosen = np.zeros(len(grams), bool)
    for k in range(_REACH + 1):
        chosen[k:k + windows] |= whole & (least == grams[k:k + windows])
    at = np.flatnonzero(chosen)
    return at, grams[at]


def _surroundings(words: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, blank: int) -> np.ndarray:
    """The words from five before each gram to five behind it; ``blank`` beyond the text."""
    places = at[:, None] + np.arange(-_REACH, _AROUND - _REACH)
    inside = (places >= low[:, None]) & (places < high[:, None])
    return np.where(inside, words[np.clip(places, 0, max(len(words) - 1, 0))], _U(blank))


def _spots(texts: pa.Array, short: list[int], bitmap: np.ndarray | None) -> tuple[np.ndarray, pa.Array]:
    """Per text its number of words and its fingerprints; ``short`` lists whole runs to take besides."""
    counts, sizes, found = [], [], {"at": [], "print": [], "around": []}
    for _, bounds, data in text_blocks(texts):
        data = LOWER[data]
        starts, ends, first = split_words(data, bounds, NOT_ALPHANUMERIC)
        words = hash_spans(data, starts, ends)
        text_end = np.repeat(first[1:], np.diff(first))
        at, prints = _fingerprints(words, first)
        for length in short:
            runs = mix(hash_runs(words, length) + _U(length))
            whole = np.flatnonzero(np.arange(len(runs)) + length <= text_end[:len(runs)])
            at, prints = np.concatenate([at, whole]), np.concatenate([prints, runs[whole]])
        if bitmap is not None:
            passed = may_contain(bitmap, prints)
            at, prints = at[passed], prints[passed]
        order = np.argsort(at, kind="stable")
        at, prints = at[order], prints[order]
        text = np.searchsorted(first, at, "right") - 1
        counts.append(np.diff(first))
        sizes.append(np.bincount(text, minlength=len(bounds) - 1))
        found["at"].append(at - first[text])
        found["print"].append(prints.view(np.int64))
        found["around"].append(_surroundings(words, at, first[text], first[text + 1], 0 if bitmap is not None else 1).view(np.int64))
    if not counts:
        return np.zeros(0, np.int64), pa.array([], pa.list_(_SPOT))
    around = np.concatenate(found["around"])
    around = pa.ListArray.from_arrays(pa.array(np.arange(len(around) + 1) * _AROUND, pa.int32()), pa.array(around.ravel()))
    spots = pa.StructArray.from_arrays([pa.array(np.concatenate(found["at"]), pa.int32()),
                                        pa.array(np.concatenate(found["print"])), around], fields=list(_SPOT))
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    return np.concatenate(counts), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spots)


def _mark(short: list[int], bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spots = _spots(batch.column("text"), short, bitmap and bitmap.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), spots],
                                             ["id", "n_words", "spots"])
    return run


def _mark_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of long items; the run of all words of a short one."""
    for batch in batches:
        text = batch.column("text").fill_null("")
        counts, spots = _spots(text, [], None)
        rows = spots.to_pylist()
        for i in np.flatnonzero((counts > 0) & (counts < WINDOW_WORDS)).tolist():
            n = int(counts[i])
            rows[i] = [s for s in _spots(text.slice(i, 1), [n], None)[1].to_pylist()[0]]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(rows, pa.list_(_SPOT))],
                                         ["id", "n_words", "spots"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The common passage around each shared fingerprint, where it is a window or longer."""
    for batch in batches:
        n = batch.num_rows
        at = batch.column("at").to_numpy().astype(np.int64)
        size = batch.column("n_words").to_numpy()
        same = (batch.column("around").flatten().to_numpy().reshape(n, _AROUND)
                == batch.column("item_around").flatten().to_numpy().reshape(n, _AROUND))
        before = np.logical_and.accumulate(same[:, :_REACH][:, ::-1], axis=1).sum(axis=1)
        behind = np.logical_and.accumulate(same[:, _REACH + GRAM_WORDS:], axis=1).sum(axis=1)
        short = size < WINDOW_WORDS
        start = np.where(short, at, at - before)
        end = np.where(short, at + size, at + GRAM_WORDS + behind)
        hit = short | ((end - start >= WINDOW_WORDS) & same[:, _REACH:_REACH + GRAM_WORDS].all(axis=1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("item_id"), pa.array(start), pa.array(end)],
            ["row", "item_id", "start", "end"]).filter(pa.array(hit))


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (sorted ids as strings), contaminated.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. ``n_hit`` counts the words inside any passage of ten words (or a whole
    shorter item) that also stands in an item. NULL and empty texts have no words
    and are never hit. Repeated rows each give a row; items that share an id count
    once, and an item without an id counts under an empty one.
    """
    marked = saved(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
                   .mapInArrow(_mark_items, f"id string, n_words long, spots {_SPOTS}"))
    prints = marked.select(F.col("id").alias("item_id"), "n_words", F.explode("spots").alias("s")).select(
        "item_id", "n_words", F.col("s.print").alias("print"), F.col("s.around").alias("item_around")).distinct()
    short = [r.n_words for r in marked.where(f"n_words between 1 and {WINDOW_WORDS - 1}").select("n_words").distinct().collect()]
    bitmap = key_bitmap(prints, F.col("print"))
    rows = saved(in_small_batches(docs).select(F.col("doc_id").alias("id"), "text")
                 .mapInArrow(_mark(sorted(short), bitmap), f"id long, n_words long, spots {_SPOTS}")
                 .withColumn("row", F.monotonically_increasing_id()))
    met = (rows.select("row", F.explode("spots").alias("s")).select("row", "s.at", "s.print", "s.around").join(prints, "print")
           .select("row", "at", "around", "item_id", "n_words", "item_around"))
    hits = saved(met.mapInArrow(_extend, "row long, item_id string, start long, end long").distinct())
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.select("row", "start", "end").distinct()
               .withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    named = hits.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (rows.select("row", F.col("id").alias("doc_id"), "n_words").join(covered, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated")))


def without_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that share a passage with an item."""
    key = F.xxhash64(docs["doc_id"], docs["text"])
    hit = benchmark_overlap(docs.select(key.alias("doc_id"), "text"), items).where("contaminated").select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(hit, key == hit["_key"], "left_anti")
