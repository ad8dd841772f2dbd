"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A forward Viterbi pass gives the best score up to every character. That score is an
exact estimate for an A* search from the end backwards, which therefore meets
segmentations in the order of their scores; it runs where a text is least certain. No piece reaches across most pairs of
neighbouring characters; texts fall apart there into short units, each of which is
segmented once. The best alternatives of a text change its least certain units.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from custodia.llm.words import in_small_batches

SPACE = "▁"
#: Stands for a real U+2581 in a text while blanks are written as that character.
_REAL_MARK = "\udc81"
UNKNOWN_PENALTY = 10.0
NO_RANK = -1e8
CACHED_UNITS = 100_000
N_BEST = 3
_UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceVocabulary:
    """Pieces with ids and scores, as read from a model file on the driver."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.digest = hashlib.sha256(model.serialized_model_proto()).hexdigest()
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.pieces[piece] = (i, model.get_score(i))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        # Pieces without a rank of their own carry a huge negative score; they count as the rarest.
        rarest = min((s for _, s in self.pieces.values() if s > NO_RANK), default=0.0) - 1
        self.pieces = {p: (i, max(s, rarest)) for p, (i, s) in self.pieces.items()}
        self.unknown = rarest - UNKNOWN_PENALTY

    @classmethod
    def from_folder(cls, folder: str | None = None, name: str = "piece_bpe_32k.model") -> PieceVocabulary:
        """The model ``name`` in ``folder``, by default the one named by TOKENIZER_DIR."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


class Segmenter:
    """Segments units and remembers them."""

    def __init__(self, vocabulary: PieceVocabulary, n_best: int):
        self.vocabulary, self.n_best = vocabulary, n_best
        # Every beginning of a piece; None where it isn't a piece itself.
        self.table = {p[:k]: None for p in vocabulary.pieces for k in range(1, len(p))} | vocabulary.pieces
        self.joined = {p[k:k + 2] for p in vocabulary.pieces for k in range(len(p) - 1)}
        self.clear()

    def clear(self) -> None:
        self.names: list[str] = []
        self.parts: dict[str, tuple[float, list[int], float]] = {}
        self.ranked: dict[str, list[tuple[float, list[int]]]] = {}
        self.ids, self.starts, self.scores, self.gaps = array("i"), array("q", [0]), array("d"), array("d")

    def _lattice(self, text: str) -> tuple[list[tuple[int, int, float, object]], list[float], list[int]]:
        """Arcs (start, end, score, id or character), the best score up to each place, and the arc it came by."""
        table, unknown = self.table, self.vocabulary.unknown
        n = len(text)
        arcs, score, by = [], [0.0] + [-np.inf] * n, [-1] * (n + 1)
        for start in range(n):
            base, end = score[start], start + 1
            found = table.get(text[start:end], False)
            if not found:
                size = unknown * len(self._raw(text[start]))
                arcs.append((start, end, size, text[start]))
                if base + size > score[end]:
                    score[end], by[end] = base + size, len(arcs) - 1
            while found is not False:
                if found:
                    arcs.append((start, end, found[1], found[0]))
                    if base + found[1] > score[end]:
                        score[end], by[end] = base + found[1], len(arcs) - 1
                end += 1
                found = table.get(text[start:end], False) if end <= n else False
        return arcs, score, by

    def _raw(self, character: str) -> bytes:
        return (SPACE if character == _REAL_MARK else character).encode()

    def _ids(self, arc: tuple) -> list[int]:
        return [arc[3]] if isinstance(arc[3], int) else [self.vocabulary.byte_ids[b] for b in self._raw(arc[3])]

    def segment(self, text: str) -> list[tuple[float, list[int]]]:
        """The best segmentations of ``text`` as (score, ids), best first."""
        arcs, score, _ = self._lattice(text)
        into: list[list[tuple]] = [[] for _ in range(len(text) + 1)]
        for arc in arcs:
            into[arc[1]].append(arc)
        found: list[tuple[float, list[int]]] = []
        # Entries: minus the best total score through here, place, a tie-breaker, score behind it, arcs behind it.
        # Among equal scores the one nearest to the start comes first.
        order = itertools.count()
        queue = [(-score[-1], len(text), next(order), 0.0, None)]
        visits = [0] * (len(text) + 1)
        while queue and len(found) < self.n_best:
            total, at, _, behind, chain = heapq.heappop(queue)
            visits[at] += 1
            if visits[at] > self.n_best:
                continue
            if at == 0:
                ids = []
                while chain:
                    ids += self._ids(chain[0])
                    chain = chain[1]
                found.append((-total, ids))
                continue
            for arc in into[at]:
                own = arc[2] + behind
                heapq.heappush(queue, (-(score[arc[0]] + own), arc[0], next(order), own, (arc, chain)))
        return found

    def _best(self, text: str) -> tuple[float, list[int], float]:
        """Score and ids of the best segmentation, and how much worse the next one is."""
        arcs, score, by = self._lattice(text)
        path, at = [], len(text)
        while at:
            path.append(by[at])
            at = arcs[by[at]][0]
        path.reverse()
        ids = [i for k in path for i in self._ids(arcs[k])]
        if self.n_best == 1 or len(arcs) == len(path):
            return score[-1], ids, np.inf
        behind = [-np.inf] * len(text) + [0.0]
        next_best, path = -np.inf, set(path)
        for k in range(len(arcs) - 1, -1, -1):
            start, end, own, _ = arcs[k]
            own += behind[end]
            if own > behind[start]:
                behind[start] = own
            if k not in path and own + score[start] > next_best:
                next_best = own + score[start]
        return score[-1], ids, score[-1] - next_best

    def _split(self, unit: str) -> list[str]:
        """Parts of a unit that no piece joins."""
        cuts = [i for i in range(1, len(unit)) if unit[i - 1:i + 1] not in self.joined]
        return [unit[a:b] for a, b in zip([0, *cuts], [*cuts, len(unit)])] if cuts else [unit]

    def alternatives(self, number: int) -> list[tuple[float, list[int]]]:
        """All wanted segmentations of a known unit, best first."""
        unit = self.names[number]
        if unit not in self.ranked:
            out = [(0.0, [])]
            for part in self._split(unit):
                out = heapq.nsmallest(self.n_best, ((a + b, x + y) for a, x in out for b, y in self.segment(part)), key=lambda s: -s[0])
            self.ranked[unit] = out
        return self.ranked[unit]

    def add(self, unit: str) -> int:
        """Number of a new unit."""
        total, gap = 0.0, np.inf
        for part in self._split(unit):
            known = self.parts.get(part)
            if known is None:
                known = self.parts[part] = self._best(part)
            total += known[0]
            self.ids.extend(known[1])
            gap = min(gap, known[2])
        self.starts.append(len(self.ids))
        self.scores.append(total)
        self.gaps.append(gap)
        self.names.append(unit)
        return len(self.names) - 1


class _Known(dict):
    """Unit numbers; a missing unit is segmented when it is first asked for."""

    def __init__(self, segmenter: Segmenter):
        self.segmenter = segmenter

    def __missing__(self, unit: str) -> int:
        number = self[unit] = self.segmenter.add(unit)
        return number


def split_units(text: str) -> list[str]:
    """Units of a text after SentencePiece's own preparation: a blank in front, blanks as marks."""
    return _UNITS.findall(SPACE + text.replace(SPACE, _REAL_MARK).replace(" ", SPACE)) if text else []


def _alternatives(segmenter: Segmenter, units: np.ndarray, gaps: np.ndarray, sizes: np.ndarray) -> list[tuple[float, list[dict]]]:
    """The next best segmentations of a text: how much worse, and what they change.

    With n wanted, only the n - 1 units with the smallest gaps can differ from the best.
    """
    wanted = segmenter.n_best - 1
    if not len(units) or not wanted:
        return []
    weakest = np.argpartition(gaps, wanted - 1)[:wanted] if len(gaps) > wanted else np.arange(len(gaps))
    choices = []
    for at in weakest.tolist():
        best = segmenter.scores[units[at]]
        choices.append([(0.0, None)] + [(best - s, (at, ids)) for s, ids in segmenter.alternatives(units[at])[1:]])
    ranked = heapq.nsmallest(wanted + 1, itertools.product(*choices), key=lambda c: sum(x[0] for x in c))
    out = []
    for choice in ranked[1:]:
        changes = [{"at": int(sizes[:c[0]].sum()), "size": int(sizes[c[0]]), "ids": c[1]} for _, c in choice if c]
        out.append((sum(x[0] for x in choice), sorted(changes, key=lambda c: c["at"])))
    return out


_CHANGE = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])
_segmenters: dict[tuple[str, int], tuple[Segmenter, _Known]] = {}


def _encode(vocabulary, n_best: int, check: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One segmenter per Python worker; it outlives the task.
        key = vocabulary.value.digest, n_best
        if key not in _segmenters:
            segmenter = Segmenter(vocabulary.value, n_best)
            _segmenters[key] = segmenter, _Known(segmenter)
        segmenter, known = _segmenters[key]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                if len(known) > CACHED_UNITS:
                    segmenter.clear()
                    known.clear()
                numbers, texts = [], part.column("text").to_pylist()
                for text in texts:
                    units = split_units(text or "")
                    numbers.append(np.fromiter(map(known.__getitem__, units), np.int64, len(units)))
                ids, starts = np.array(segmenter.ids, np.int32), np.array(segmenter.starts)
                scores, gaps = np.array(segmenter.scores), np.array(segmenter.gaps)
                pieces, totals, changes, lengths = [], [], [], [0]
                for units in numbers:
                    sizes = starts[units + 1] - starts[units] if len(units) else np.zeros(0, np.int64)
                    ends = np.cumsum(sizes)
                    n = int(ends[-1]) if len(ends) else 0
                    pieces.append(ids[np.arange(n) + np.repeat(starts[units] - ends + sizes, sizes)] if n else ids[:0])
                    best = float(scores[units].sum()) if n else 0.0
                    others = _alternatives(segmenter, units, gaps[units], sizes) if n else []
                    totals.append([best] + [best - worse for worse, _ in others])
                    changes.append([c for _, c in others])
                    lengths.append(lengths[-1] + n)
                encoded = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(pieces)))
                others = [part.column(i) for i, c in enumerate(part.schema.names) if c != "text"]
                names = [c for c in part.schema.names if c != "text"]
                columns = [*others, encoded, pa.array(totals, pa.list_(pa.float64())), pa.array(changes, pa.list_(pa.list_(_CHANGE)))]
                if check:
                    columns.append(pa.array([spelled(vocabulary.value.bytes_of, p) == (t or "").encode() for p, t in zip(pieces, texts)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, [*names, "pieces", "scores", "alternatives", "round_trip"][:len(columns)])
    return run


def _added(docs: DataFrame, dropped: str, added: str) -> T.StructType:
    added = T._parse_datatype_string(added)
    return T.StructType([f for f in docs.schema.fields if f.name != dropped and f.name not in added.names] + added.fields)


def spelled(bytes_of: list[bytes], pieces: np.ndarray) -> bytes:
    """The text of some pieces, without the blank that encoding puts in front."""
    return b"".join(map(bytes_of.__getitem__, pieces.tolist()))[1:]


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary, n_best: int = N_BEST, check: bool = False) -> DataFrame:
    """``docs`` with text replaced by pieces, scores and alternatives.

    ``pieces`` are the ids of the best segmentation. ``scores`` holds the ``n_best``
    highest scores. Each of ``alternatives`` lists what the next segmentations change:
    the ``size`` pieces from ``at`` become ``ids``. A text with one segmentation has no
    alternatives; NULL and empty texts have no pieces and score 0. Characters outside
    the vocabulary become their bytes. With ``check``, the pieces are decoded again at once, and round_trip tells
    whether they spell the text. Other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = _added(docs, "text", "pieces array<int>, scores array<double>, "
                                  "alternatives array<array<struct<at:int, size:int, ids:array<int>>>>" + ", round_trip boolean" * check)
    keep = [c for c in docs.columns if c == "text" or c in schema.names]
    return in_small_batches(docs).select(*keep).mapInArrow(_encode(shared, n_best, check), schema)


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``encoded`` with the text that its pieces spell; no pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts = [spelled(table, p.values.to_numpy()) if p.is_valid else b""
                     for p in batch.column("pieces")]
            columns = [(c, batch.column(i)) for i, c in enumerate(batch.schema.names) if c != "text"]
            yield pa.RecordBatch.from_arrays([*(c for _, c in columns), pa.array(texts, pa.binary()).cast(pa.string())],
                                             [*(n for n, _ in columns), "text"])

    return encoded.mapInArrow(run, _added(encoded, "text", "text string"))
