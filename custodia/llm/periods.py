"""Periodic runs of words: stretches in which the same few words come again and again.

Two equal stretches that begin q words apart, and are at least as long as that, are one
run of period q. They are found from the suffixes of a text: suffixes are united in order of
descending common prefix, each class with its start positions in order, and two
positions that become neighbours in a class while their common prefix covers their
distance are such a pair. Every run is met once, at its first word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.words import BLANKS, hash_runs, hash_spans, mix, split_words, text_blocks

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: A run of q words' period has two stretches, q words apart, of at least this common length.
SEED_WORDS = min(max(LEAST_WORDS - q, (LEAST_REPEATS - 1) * q) for q in range(1, LEAST_WORDS))

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a sequence in order, and the common prefix of each with the one before (0 for the first)."""
    n = len(ids)
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64)
    ranks, width = [rank], 1
    while True:
        after = np.full(n, -1, np.int64)
        after[:n - width] = rank[width:]
        key = rank * (n + 1) + after + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        rank, width = new, width * 2
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank.astype(np.int32))
    # Ranks of stretches of 1, 2, 4 ... words tell, longest first, how far two neighbours agree.
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n, np.int64)
    for level in reversed(range(len(ranks))):
        inside = np.maximum(a, b) + (1 << level) <= n
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        step = same.astype(np.int64) << level
        common[1:] += step
        a, b = a + step, b + step
    return order, common


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period.

    A run has at least 24 words and three periods, and no word next to it continues it.
    """
    if len(ids) < LEAST_WORDS:
        return []
    order, common = suffix_order(ids)
    joints = np.flatnonzero(common >= SEED_WORDS)
    joints = joints[np.argsort(-common[joints], kind="stable")]
    values, starts, lengths = ids.tolist(), order.tolist(), common.tolist()
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def class_of(k: int) -> int:
        top = k
        while (up := parent.get(top, top)) != top:
            top = up
        while k != top:
            parent[k], k = top, parent.get(k, k)
        return top

    runs = []
    for k in joints.tolist():
        length, one, other = lengths[k], class_of(k - 1), class_of(k)
        large, small = members.pop(one, None) or [starts[one]], members.pop(other, None) or [starts[other]]
        if len(large) < len(small):
            one, other, large, small = other, one, small, large
        arrived = set(small)
        for position in small:
            large.insert(bisect_left(large, position), position)
        parent[other], members[one] = one, large
        for position in small:
            at = bisect_left(large, position)
            pairs = [(position, large[at + 1])] if at + 1 < len(large) else []
            if at and large[at - 1] not in arrived:
                pairs.append((large[at - 1], position))
            for first, second in pairs:
                period = second - first
                if (second in arrived and first in arrived) or length < max(LEAST_WORDS - period, (LEAST_REPEATS - 1) * period):
                    continue
                if first == 0 or values[first - 1] != values[second - 1]:
                    runs.append((first, period + length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _may_repeat(texts: pa.Array) -> np.ndarray:
    """Mask of the texts in which some stretch of ``SEED_WORDS`` words stands twice; no other text has a run."""
    found = np.zeros(len(texts), bool)
    for first, bounds, data in text_blocks(texts):
        starts, ends, words = split_words(data, bounds, BLANKS)
        stretches = hash_runs(hash_spans(data, starts, ends), SEED_WORDS)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
        whole = np.flatnonzero(text[:len(stretches)] == text[len(text) - len(stretches):])
        key = stretches[whole] + mix(text[whole].astype(np.uint64))
        order = np.argsort(key)
        found[first + text[whole[order[1:][np.diff(key[order]) == 0]]]] = True
    return found


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        found, kept, sizes = [], [], []
        for text, may_repeat in zip(texts, _may_repeat(texts)):
            words = (text.as_py() or "").encode().split()
            runs = []
            if may_repeat:
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
            sizes.append(len(words))
            found.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                words = [words[k] for k in np.flatnonzero(keep).tolist()]
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes, pa.int64()), pa.array(found, _RUNS), pa.array(kept, pa.string())],
                                         ["row", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with n_words, its periodic runs, and its text with one period left of each.

    Words are separated by blanks, and ``collapsed`` joins them by single spaces. A word stays unless
    some run holds it after that run's first period. ``docs`` needs text; its other
    columns are kept, save those named like the new ones. A NULL text has no words.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "runs", "collapsed")]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(_collapse, schema).select("row.*", "n_words", "runs", "collapsed")


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and digests of all runs and of what is left.

    The strongest run has the greatest length for its period; of equal ones the first, then the one of the shorter period.
    """
    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    strongest = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), stronger)
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return collapse_runs(docs).withColumn("strongest", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
