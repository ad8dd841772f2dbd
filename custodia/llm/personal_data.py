"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Patterns find what is written in the usual way. A tagger, taught by what the patterns
find in a sample of the texts and by other spellings of it, adds what they miss, such as
``name (at) host`` or a card number in odd groups. It reads overlapping windows
around everything that could belong to such data; from all windows' findings, the
set of spans is kept that scores most without an overlap.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.tagger import Tagger, best_labels, train
from custodia.session import saved

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
#: Windows that the tagger is taught with: at most so many with personal data, and half as many without.
SAMPLE_WINDOWS = 1500
WINDOW = 96
_STRIDE = WINDOW // 2
_CONTEXT = 24
_AT_ONCE = 1024
_SLICE = 1 << 20

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_BEFORE_HOST = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# No match can begin inside a run of digits, so only its first digit is tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by", pa.string())]))
#: The tagger's character for each ASCII one: capitals as small letters, all digits alike. 0 is padding, 129 any other character.
_CHARACTER = np.array([1 + (ord("0") if chr(c).isdigit() else ord(chr(c).lower())) for c in range(128)] + [129], np.uint8)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def match_patterns(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans (start, number of the kind, end) that patterns find, and those that a check refutes."""
    found, refuted = [], []
    free = 0
    for host in _HOST.finditer(text):
        at = host.start()
        start = free + len(text[free:at].rstrip(_NAME))
        if start < at:
            found.append((start, 0, host.end()))
            free = host.end()
        else:
            free = at + 1

    def judge(kind: int, match: re.Match, good: bool) -> None:
        if good:
            found.append((match.start(), kind, match.end()))
        else:
            refuted.append(match.span())

    for match in _IP.finditer(text):
        judge(1, match, all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match[0].split("."))))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 14 <= len(digits) <= 19:
            judge(2, match, passes_luhn(digits))
    for match in _PHONE.finditer(text):
        judge(3, match, 10 <= len(re.sub("[^0-9]", "", match[0])) <= 15)
    return sorted(found), sorted(refuted)


def _windows(text: str) -> list[tuple[int, bool, bool]]:
    """Windows over the surroundings of every digit, ``@`` and bracketed ``at``: start, and whether the window is its stretch's first and last."""
    marks = []
    for at in range(0, len(text), _SLICE):
        codes = np.frombuffer(text[at:at + _SLICE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        mark = ((codes >= 48) & (codes <= 57)) | (codes == 64)
        mark[:-2] |= ((codes[:-2] == 40) | (codes[:-2] == 91)) & (codes[1:-1] == 97) & (codes[2:] == 116)
        marks.append(np.flatnonzero(mark[:_SLICE]) + at)
    marks = np.concatenate(marks) if marks else np.zeros(0, np.int64)
    if not len(marks):
        return []
    breaks = np.flatnonzero(np.diff(marks) > 2 * _CONTEXT)
    out = []
    for first, last in zip(marks[np.r_[0, breaks + 1]].tolist(), marks[np.r_[breaks, len(marks) - 1]].tolist()):
        start, end = max(0, first - _CONTEXT), min(len(text), last + 1 + _CONTEXT)
        starts = range(start, max(start + 1, end - _STRIDE), _STRIDE)
        out += [(s, s == starts[0], s == starts[-1]) for s in starts]
    return out


def _characters(windows: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(w.ljust(WINDOW, "\0") for w in windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, WINDOW)
    return np.where(codes == 0, 0, _CHARACTER[np.minimum(codes, 128)])


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows as text, each with one digit a character: 0 outside, then for each kind one for the first and one for other characters."""
    for batch in batches:
        windows, labels = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            if not (cuts := _windows(text)):
                continue
            spans, _ = match_patterns(text)
            starts = [s for s, _, _ in spans]
            for at, _, _ in cuts:
                window, label = text[at:at + WINDOW], ["0"] * WINDOW
                for start, kind, end in spans[max(0, bisect_right(starts, at) - 4):bisect_right(starts, at + WINDOW)]:
                    for k in range(max(start, at), min(end, at + WINDOW)):
                        label[k - at] = str(2 * kind + 1 + (k > start))
                windows.append(window)
                labels.append("".join(label))
        yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(labels, pa.string())], ["window", "labels"])


def respell(found: str, kind: int, rng: np.random.Generator) -> str:
    """Another spelling of personal data, as people use it to escape patterns or by habit."""
    pick = lambda *choices: choices[rng.integers(len(choices))]
    if kind == 0:
        name, host = found.rsplit("@", 1)
        return name + pick(" (at) ", "(at)", "[at]", " [at] ", " @ ") + host.replace(".", pick(".", " (dot) ", "[dot]", " dot ", " . "))
    if kind == 1:
        return found.replace(".", pick("[.]", " . ", "(.)", ","))
    digits = re.sub("[^0-9]", "", found)
    if kind == 2:
        return pick(".", "/", "_", "  ", " - ").join(digits[k:k + 4] for k in range(0, len(digits), 4))
    between = pick(".", "/", " ", "-", " - ")
    return pick("", "00", "+") + between.join([digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]]).strip(between)


def teach(sample: list[tuple[str, str]], seed: int = 0) -> Tagger | None:
    """A tagger for windows and labels as ``_labelled`` gives them, each also with its data spelled differently."""
    rng = np.random.default_rng(seed)
    windows, labels = [], []
    for window, label in sample:
        windows.append(window)
        labels.append(label)
        new, new_label, at = "", "", 0
        for span in re.finditer("12*|34*|56*|78*", label):
            kind = int(span[0][0]) // 2
            if span.end() == WINDOW or (kind == 0 and "@" not in window[span.start():span.end()]):
                continue
            spelled = respell(window[span.start():span.end()], kind, rng)
            new += window[at:span.start()] + spelled
            new_label += label[at:span.start()] + span[0][0] + str(2 * kind + 2) * (len(spelled) - 1)
            at = span.end()
        if at:
            windows.append((new + window[at:])[:WINDOW])
            labels.append((new_label + label[at:]).ljust(WINDOW, "0")[:WINDOW])
    if not any(set(label) != {"0"} for label in labels):
        return None
    marks = np.frombuffer("".join(labels).encode(), np.uint8).reshape(-1, WINDOW).astype(np.int64) - 48
    return train(_characters(windows), marks, 130, 2 * len(KINDS) + 1, seed=seed)


def fit_tagger(docs: DataFrame, sample: int = SAMPLE_WINDOWS) -> Tagger | None:
    """A tagger taught by the patterns' findings in ``docs``; None if they find nothing.

    Equal windows count once, so copies don't crowd out the rest of the sample.
    """
    windows = saved(docs.select("text").mapInArrow(_labelled, "window string, labels string").distinct())
    with_data = F.col("labels").rlike("[1-9]")
    order = F.xxhash64("window", "labels"), F.col("window")
    rows = windows.where(with_data).orderBy(*order).limit(sample).collect() + windows.where(~with_data).orderBy(*order).limit(sample // 2).collect()
    return teach([tuple(r) for r in rows])


def _without_overlap(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
    """The spans (start, kind, end, score) of the greatest total score of which no two overlap."""
    spans = sorted(set(spans), key=lambda s: (s[2], s))
    ends = [s[2] for s in spans]
    best, taken = [0.0], []
    for k, (start, _, _, score) in enumerate(spans):
        before = bisect_right(ends, start, 0, k)
        taken.append(before if best[before] + score > best[k] else None)
        best.append(max(best[k], best[before] + score))
    out, k = [], len(spans)
    while k:
        if taken[k - 1] is None:
            k -= 1
        else:
            out.append(spans[k - 1][:3])
            k = taken[k - 1]
    return out[::-1]


def tag(model: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans (start, number of the kind, end) that the tagger finds in each text.

    A span that a window's edge cuts is left to the next window, which holds all of it
    if it has no more than half a window's characters; longer ones aren't found.
    """
    found: list[list] = [[] for _ in texts]
    waiting: list[tuple] = []

    def read() -> None:
        labels, margin = best_labels(model, _characters([texts[i][at:at + WINDOW] for i, at, _, _ in waiting]))
        for row in np.flatnonzero(labels.any(axis=1)).tolist():
            i, at, first, last = waiting[row]
            for span in re.finditer(b"\\x01\\x02*|\\x03\\x04*|\\x05\\x06*|\\x07\\x08*", labels[row].tobytes()):
                if (span.start() or first) and (span.end() < WINDOW or last):
                    found[i].append((at + span.start(), int(labels[row, span.start()]) // 2, at + span.end(), float(margin[row, span.start():span.end()].sum())))
        waiting.clear()

    for i, text in enumerate(texts):
        for window in _windows(text):
            waiting.append((i, *window))
            if len(waiting) == _AT_ONCE:
                read()
    if waiting:
        read()
    return [_without_overlap(spans) if spans else [] for spans in found]


def personal_data(docs: DataFrame, model: Tagger | None = None) -> DataFrame:
    """``docs`` with spans: an array of kind, start, end (in characters, end excluded) and by, ``pattern`` or ``tagger``.

    Spans are listed by start, then kind. The tagger only adds spans that touch none that a pattern found,
    nor one that a pattern found and a check refuted, such as a card number with a wrong
    check digit. Without ``model`` one is fitted to ``docs``. A NULL text is empty; a column named spans is replaced.
    """
    model = model or fit_tagger(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            tagged = tag(model, texts) if model else [[] for _ in texts]
            out = []
            for text, added in zip(texts, tagged):
                found, refuted = match_patterns(text)
                spans = [(start, kind, end, "pattern") for start, kind, end in found]
                if added:
                    settled = sorted([(start, end) for start, _, end in found] + refuted)
                    # Of the settled spans that start before an added one ends, the one that reaches farthest decides.
                    starts, reach = [s for s, _ in settled], np.maximum.accumulate([0] + [e for _, e in settled])
                    spans += [(start, kind, end, "tagger") for start, kind, end in added if reach[bisect_right(starts, end - 1)] <= start]
                out.append([{"kind": KINDS[kind], "start": start, "end": end, "by": by} for start, kind, end, by in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, _SPANS)], ["row", "spans"])

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "spans")).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long,by:string>>"
    return rows.mapInArrow(scan, schema).select("row.*", "spans")


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of spans that patterns find, by kind, a digest of them, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    by_pattern = F.filter("spans", lambda s: s["by"] == "pattern")
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(docs.select("doc_id", "text")).select("doc_id", *map(count, KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                                                               listed(F.col("spans")).alias("spans"))
