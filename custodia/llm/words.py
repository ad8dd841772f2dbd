"""Vectorised word splitting and hashing over Arrow text columns.

Texts are handled as UTF-8 bytes in blocks of a quarter of a megabyte, so memory in a
task is bounded by the block and by the longest single text. Every separator
used here is an ASCII byte, so a run of other bytes is a whole word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows travel to Python workers and back in batches of about this size, however long their texts are.
BATCH_BYTES = "4m"
BLOCK_BYTES = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: blanks only, or every ASCII byte but letters and digits.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: ASCII capitals as lower case, every other byte as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_powers = [np.ones(1, _U), np.ones(1, _U)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` each; those for a very long text aren't kept."""
    if len(_powers[0]) >= n:
        return _powers
    size = max(n, BLOCK_BYTES * 2)
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        table = np.full(size, _U(base))
        table[0] = 1
        tables.append(np.cumprod(table, dtype=_U))
    if size == BLOCK_BYTES * 2:
        _powers[:] = tables
    return tables


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on sends smaller batches to Python, so that workers stay small."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts: first row, byte bounds of each text, and the bytes.

    NULL counts as an empty text. A text longer than ``limit`` is a block of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, raw_bounds, raw = texts.buffers()
    bounds = np.frombuffer(raw_bounds, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, bounds[first:last + 1] - bounds[first], data[bounds[first]:bounds[last]]
        first = last


def split_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (plus the total)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = bounds[(bounds > 0) & (bounds < len(data))]
    starts = inside & ~before
    starts[cut] = inside[cut]
    ends = before & ~inside
    ends[cut] = before[cut]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans have equal hashes wherever they lie."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(_U))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, by the run's first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, _U)
    total = np.zeros(n, _U)
    for k in range(length):
        total = (total + words[k:k + n]) * _U(_BASE)
    return mix(total)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``length`` blank-separated words.

    ASCII capitals count as lower case. A text of fewer words is one run; without
    words the set is empty.
    """
    for _, bounds, data in text_blocks(texts):
        data = LOWER[data]
        starts, ends, first = split_words(data, bounds, BLANKS)
        words = hash_spans(data, starts, ends)
        runs = hash_runs(words, length)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= length:
                yield np.unique(runs[a:b - length + 1])
            else:
                yield hash_runs(words[a:b], b - a) if b > a else runs[:0]
