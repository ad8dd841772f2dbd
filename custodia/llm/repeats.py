"""Byte passages that stand in the corpus more than once, found with suffix arrays.

A passage is 100 bytes. Each text is cut into pieces so that equal passages always
get the same anchor (the smallest hash of the 16-byte strings inside them), and
only pieces whose anchor occurs again are looked at any further:

* a piece that is equal to an earlier one repeats as a whole;
* different pieces with one anchor go to one shard. Its suffix array, built by
  prefix doubling of the groups that are not yet in order, puts equal passages next
  to each other, and their common prefixes tell which are equal for 100 bytes.
  Shards of one anchor are merged by binary search in the sorted fingerprints (128 bits) of their passages.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.filters import key_bitmap, may_contain
from custodia.llm.words import hash_spans, in_small_batches, mix, text_blocks
from custodia.session import saved

PASSAGE_BYTES = 100
_ANCHOR_BYTES = 16
_ANCHORS = PASSAGE_BYTES - _ANCHOR_BYTES + 1
#: Room for the widest piece, of 184 bytes, and some zeros behind it.
_ROW = 192
#: A piece's start and length in one number, in the order of starts.
_SPAN = 256
_PLACE = np.uint64(0xFFFFFFFF)
SHARD_PIECES = 1 << 11
_U = np.uint64


def _eight_bytes(data: np.ndarray, order: str) -> np.ndarray:
    return np.ndarray(max(len(data) - 7, 0), f"{order}u8", data, strides=(1,)).astype(_U)


def cut_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of pieces that hold every passage of the texts in ``data`` exactly once."""
    starts = len(data) - PASSAGE_BYTES + 1
    if starts <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = _eight_bytes(np.ascontiguousarray(data), "<")
    grams = mix(eight[:-8] * _U(0xD6E8FEB86659FD93) + eight[8:])
    # The place in the lower half finds the leftmost of equal hashes along with the smallest.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=_U)
    width = 1
    while width * 2 <= _ANCHORS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:starts], least[_ANCHORS - width:][:starts])
    whole = np.arange(starts) + PASSAGE_BYTES <= np.repeat(bounds[1:], np.diff(bounds))[:starts]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    start = np.flatnonzero(new)
    stops = np.append(np.flatnonzero(new | ~whole), starts)
    end = stops[np.searchsorted(stops, start, "right")] + PASSAGE_BYTES - 1
    return grams[least[start] & _PLACE].view(np.int64), start, end


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, bounds, data in text_blocks(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(cut_pieces(data, bounds)[0])], ["anchor"])


def _pieces(anchors, wanted=None):
    """Pieces whose anchor is in a bitmap; with ``wanted``, only those it lets through, with their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, owners = batch.column("doc_id"), batch.column("text_id").to_numpy(), batch.column("document").to_numpy()
            for row, bounds, data in text_blocks(batch.column("text")):
                anchor, start, end = cut_pieces(data, bounds)
                known = may_contain(anchors.value, anchor)
                anchor, start, end = anchor[known], start[known], end[known]
                piece = hash_spans(data, start, end).view(np.int64)
                text = np.searchsorted(bounds, start, "right") - 1
                at = start - bounds[text]
                if wanted is not None:
                    known = may_contain(wanted.value, place_key(anchor, owners[row + text], at))
                    anchor, start, end, piece, text, at = (x[known] for x in (anchor, start, end, piece, text, at))
                columns = {"anchor": pa.array(anchor), "doc_id": docs.take(pa.array(row + text)), "text_id": pa.array(texts[row + text])}
                if wanted is None:
                    columns |= {"piece": pa.array(piece), "span": pa.array(at * _SPAN + end - start)}
                else:
                    columns |= {"start": pa.array(at), "bytes": pa.array([data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())], pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)
    return run


def place_key(anchor: np.ndarray, document: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One key for a piece at its place."""
    return mix(mix(anchor.view(_U)) + mix(document.view(_U)) + start.astype(_U)).view(np.int64)


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = place_key(*(batch.column(c).to_numpy() for c in ("anchor", "document", "start")))
        yield pa.RecordBatch.from_arrays([pa.array(key)], ["key"])


def suffix_array(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of zero-padded byte rows, as flat positions, and each one's common prefix with the one before.

    Byte 255 never occurs in UTF-8, so bytes are raised by one and zero ends a row.
    Each pass sorts only the groups that are still equal, by the rank of what follows.
    """
    n_rows, width = rows.shape
    flat = np.append(np.ascontiguousarray(rows).ravel(), np.zeros(8, np.uint8))
    places = np.flatnonzero(flat)
    head = _eight_bytes(flat, ">")[places]
    order = np.argsort(head, kind="stable")
    ordered = places[order]
    new = np.append(True, head[order][1:] != head[order][:-1])
    rank = np.zeros(n_rows * width + width, np.int64)
    group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    rank[ordered] = group + 1
    reach = 8
    while reach < width:
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_):
            break
        at = ordered[open_]
        follow = np.where(at % width + reach < width, rank[at + reach], 0)
        key = group[open_] * (len(new) + 1) + follow
        inner = np.argsort(key, kind="stable")
        ordered[open_], key = at[inner], key[inner]
        new[open_] = np.append(True, key[1:] != key[:-1])
        group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        rank[ordered[open_]] = group[open_] + 1
        reach *= 2
    return ordered, _common_prefixes(flat, ordered, n_rows, width)


def _common_prefixes(flat: np.ndarray, ordered: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    """Kasai's scan of every row at once: from one suffix to the next a common prefix shrinks by one at most."""
    place = np.full(n_rows * width, -1)
    place[ordered] = np.arange(len(ordered))
    shared = np.zeros(len(ordered), np.int64)
    length = np.zeros(n_rows, np.int64)
    flat = np.append(flat, np.zeros(width, np.uint8))
    for column in range(width):
        here = np.arange(n_rows) * width + column
        rank = place[here]
        live = np.flatnonzero(rank > 0)
        length = np.maximum(length - 1, 0)
        length[rank <= 0] = 0
        if not len(live):
            continue
        before = ordered[rank[live] - 1]
        going = live
        while len(going):
            x, y = flat[here[going] + length[going]], flat[before + length[going]]
            same = (x == y) & (x != 0)
            going, before = going[same], before[same]
            length[going] += 1
        shared[rank[live]] = length[live]
    return shared


class _Passages:
    """Sorted fingerprints of the distinct passages of one anchor's shards so far, each with its first place."""

    def __init__(self):
        self.text, self.place = np.zeros(0, "S16"), np.zeros(0, np.int64)

    def first_places(self, data: np.ndarray, start: np.ndarray, place: np.ndarray) -> np.ndarray:
        """First place of each passage (from ``start`` in ``data``), here or in an earlier shard; takes the new ones in."""
        halves = [hash_spans(d, start, start + PASSAGE_BYTES) for d in (data, 255 - data)]
        text = np.stack(halves, axis=1).astype(">u8").view("S16").ravel()
        order = np.argsort(text)
        text, place = text[order], place[order]
        at = np.searchsorted(self.text, text)
        known = at < len(self.text)
        known[known] = self.text[at[known]] == text[known]
        first = place.copy()
        first[known] = np.minimum(place[known], self.place[at[known]])
        self.place[at[known]] = first[known]
        self.text = np.insert(self.text, at[~known], text[~known])
        self.place = np.insert(self.place, at[~known], place[~known])
        return first[np.argsort(order)]


def _repeats_in_shard(pieces: list[bytes], first_piece: int, earlier: _Passages | None) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of each passage that also stands further in front, in order.

    Pieces come in the order of their places; ``first_piece`` counts those of earlier shards.
    """
    rows = np.zeros((len(pieces), _ROW), np.uint8)
    for i, piece in enumerate(pieces):
        rows[i, :len(piece)] = np.frombuffer(piece, np.uint8)
        rows[i, :len(piece)] += 1
    ordered, shared = suffix_array(rows)
    size = np.count_nonzero(rows, axis=1)
    row, offset = np.divmod(ordered, _ROW)
    long_enough = size[row] - offset >= PASSAGE_BYTES
    new = shared < PASSAGE_BYTES
    new[:1] = True
    group = np.cumsum(new)[long_enough]
    row, offset = row[long_enough], offset[long_enough]
    place = (first_piece + row) * _ROW + offset
    _, head, group = np.unique(group, return_index=True, return_inverse=True)
    first = np.full(len(head), np.iinfo(np.int64).max)
    np.minimum.at(first, group, place)
    if earlier is not None and len(head):
        first = earlier.first_places(rows.ravel(), row[head] * _ROW + offset[head], first)
    return np.divmod(np.sort(place[place > first[group]]) - first_piece * _ROW, _ROW)


def _repeated_runs(shard: pa.Table, first_piece: int, earlier: _Passages | None) -> Iterator[pa.RecordBatch]:
    row, offset = _repeats_in_shard(shard.column("bytes").to_pylist(), first_piece, earlier)
    if len(row):
        new = np.append(True, (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1))
        head, tail = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
        source = shard.take(pa.array(row[head]))
        start = source.column("start").to_numpy()
        yield from pa.table({"doc_id": source.column("doc_id"), "text_id": source.column("text_id"), "start": start + offset[head],
                             "end": start + offset[tail] + PASSAGE_BYTES}).combine_chunks().to_batches()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages of pieces that come sorted by anchor and, within one, by place.

    A shard holds all pieces of its anchors. Where an anchor has too many pieces, its
    shards follow each other and share the passages seen so far.
    """
    held, open_anchor, known, seen, last = None, None, None, 0, None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            places = batch.select(["anchor", "doc_id", "text_id", "start"]).to_pandas()
            again = (places == places.shift()) | (places.isna() & places.shift().isna())
            again = again.all(axis=1).to_numpy()
            if len(places):
                again[0] = last is not None and places.iloc[0].equals(last)
                last = places.iloc[-1].rename(0)
            # A document that is given twice is still one place.
            table = pa.Table.from_batches([batch]).filter(pa.array(~again))
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        if held is None or (batch is not None and held.num_rows < SHARD_PIECES):
            continue
        anchors = held.column("anchor").to_numpy()
        if known is not None:
            rest = int(np.searchsorted(anchors, open_anchor, "right"))
            yield from _repeated_runs(held.slice(0, rest), seen, known)
            seen += rest
            held, anchors = held.slice(rest), anchors[rest:]
        if not len(anchors):
            continue
        known, seen = None, 0
        whole = int(np.searchsorted(anchors, anchors[-1])) if batch is not None else len(anchors)
        if whole:
            yield from _repeated_runs(held.slice(0, whole), 0, None)
            held = held.slice(whole)
        elif len(anchors) >= SHARD_PIECES:
            open_anchor, known, seen = anchors[-1], _Passages(), len(anchors)
            yield from _repeated_runs(held, 0, known)
            held = held.slice(len(anchors))


def _touched(documents, wanted: bool):
    """Only the texts whose document is (or isn't) in a bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(documents.value, batch.column("document").to_numpy()) == wanted))
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        spans = batch.column("spans")
        for i, text in enumerate(batch.column("text")):
            data = (text.as_py() or "").encode()
            gone = np.zeros(len(data) + 1, np.int64)
            if spans[i].is_valid:
                start, end = (spans[i].values.field(k).to_numpy() for k in (0, 1))
                np.add.at(gone, start, 1)
                np.add.at(gone, end, -1)
            gone = np.cumsum(gone)[:-1] > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of passages that start earlier in the corpus.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (the other bytes). A
    passage is 100 bytes within one document; it starts earlier in a document of a
    smaller doc_id or further in front in the same one. What counts is the text as
    given, not what is left of it. A NULL text is empty. Rows that repeat doc_id and
    text are one document and get equal results; a NULL doc_id comes before all others.
    """
    texts = in_small_batches(docs).select("doc_id", F.xxhash64("text").alias("text_id"), "text").withColumn("document", F.xxhash64("doc_id", "text_id"))
    repeated = (texts.select("text").mapInArrow(_anchors, "anchor long")
                .groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    anchors = key_bitmap(repeated, F.col("anchor"))
    columns = "anchor long, doc_id long, text_id long"
    pieces = saved(texts.mapInArrow(_pieces(anchors), columns + ", piece long, span long"))
    place = F.struct("doc_id", "text_id", "span")
    start = lambda span: F.floor(F.col(span) / _SPAN)
    firsts = saved(pieces.groupBy("anchor", "piece").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    copies = (pieces.join(firsts.where("first < last").select("anchor", "piece", "first"), ["anchor", "piece"])
              .where(place > F.col("first")).select("doc_id", "text_id", start("span").alias("start"), (start("span") + F.col("span") % _SPAN).alias("end")))

    varied = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    varied = firsts.join(varied, "anchor").select("anchor", F.xxhash64("first.doc_id", "first.text_id").alias("document"), start("first.span").alias("start"))
    wanted = key_bitmap(varied.mapInArrow(_with_key, "key long"), F.col("key"))
    shards = (texts.mapInArrow(_pieces(anchors, wanted), columns + ", start long, bytes binary")
              .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_id", "start"))
    inner = shards.mapInArrow(_search, "doc_id long, text_id long, start long, end long")
    spans = saved(copies.unionByName(inner).groupBy("doc_id", "text_id")
                  .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    # Only texts that lose something have to move to their spans.
    touched = key_bitmap(spans, F.xxhash64("doc_id", "text_id"))
    moved = texts.mapInArrow(_touched(touched, True), texts.schema)
    same = moved.doc_id.eqNullSafe(spans.doc_id) & (moved.text_id == spans.text_id)
    moved = moved.join(spans, same, "left").select(moved.doc_id, "text", "spans")
    whole = texts.mapInArrow(_touched(touched, False), texts.schema).select(
        "doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return moved.unionByName(whole).mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
