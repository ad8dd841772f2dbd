"""Licence texts in documents, by matching statistics on a suffix automaton.

One automaton holds the words of all templates, names and short notices. A document's
words run through it and give, at each word, the longest passage that ends there, and
with it every name that ends there. Long matches are chained to spans where they follow
each other in one template, and the share of the template that the best chain covers is
its score. A licence's name or a short notice alone counts as well.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from custodia.llm.words import LOWER, NOT_ALPHANUMERIC, hash_spans, split_words, text_blocks

#: Names whose words must stand next to each other, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Other names and short notices, and their labels. One inside a longer one doesn't count.
NOTICES = {
    "BSD License": "bsd", "BSD 2-Clause": "bsd", "BSD 3-Clause": "bsd", "ISC License": "isc", "Mozilla Public License": "mpl",
    "CC0 1.0": "cc0", "CC BY": "cc-by", "CC BY-SA": "cc-by-sa", "CC BY-NC": "cc-by-nc", "CC BY-ND": "cc-by-nd",
    "CC BY-NC-SA": "cc-by-nc-sa", "CC BY-NC-ND": "cc-by-nc-nd",
    "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache", "SPDX-License-Identifier: GPL": "gpl",
    "SPDX-License-Identifier: LGPL": "lgpl", "SPDX-License-Identifier: AGPL": "agpl", "SPDX-License-Identifier: BSD": "bsd",
    "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: MPL-2.0": "mpl", "SPDX-License-Identifier: Unlicense": "unlicense",
}

#: Opening passages of licence texts and notices, by label.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but
        WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
        any purpose, commercial or non-commercial, and by any means.""",
}
LONG_MATCH = 6
MOST_GAP = 12
LABEL_SHARE = 0.5
NAME_SCORE = 0.5


def _words(text: str) -> np.ndarray:
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    return hash_spans(data, *split_words(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)[:2])


class PassageAutomaton:
    """Suffix automaton of word sequences; each state knows where its passages end in templates.

    It also knows the names that its passages end with, as pairs of length and key.
    """

    def __init__(self, templates: dict[str, list[int]], names: dict[Hashable, list[int]]):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [set()]
        for template, words in templates.items():
            last = 0
            for at, word in enumerate(words, 1):
                last = self._add(last, word)
                self.ends[last].add((template, at))
        whole = {}
        for name, words in names.items():
            last = 0
            for word in words:
                last = self._add(last, word)
            whole.setdefault(last, []).append((len(words), name))
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()
        self.names = [[] for _ in self.next]
        for state in by_length:
            self.names[state] = whole.get(state, []) + self.names[self.link[state]]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for ``before`` plus ``word``, cut out of a longer one where needed."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        new = self._copy(state, self.length[before] + 1)
        self.link[state] = new
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = new
            before = self.link[before]
        return new

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        self.ends.append(set())
        new = len(self.next) - 1
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def run(self, words: list[int], least: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, Hashable]]]:
        """Matches of ``least`` words or more that the next word doesn't prolong, as end, length and
        state, and all places of names, as start, end and key."""
        matches, places = [], []
        state = length = 0
        for at, word in enumerate(words):
            if word not in self.next[state]:
                if length >= least:
                    matches.append((at, length, state))
                while state > 0 and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
                places += [(at + 1 - size, at + 1, name) for size, name in self.names[state] if size <= length]
        if length >= least:
            matches.append((len(words), length, state))
        return matches, places


def covered_spans(automaton: PassageAutomaton, matches: list[tuple[int, int, int]], sizes: dict[str, int]) -> dict[str, tuple[float, int, int]]:
    """Per template the best chain of long matches: share covered, first word and end.

    A match may stand at several places of a template; each place continues the best chain
    that ends at most ``MOST_GAP`` words before it, in the text as in the template.
    """
    best, chains = {}, {}
    for end, length, state in matches:
        start, added = end - length, {}
        for name, place in automaton.ends[state]:
            covered, begin = length, start
            for last, last_place, before, first in chains.get(name, ()):
                new = min(length, end - last, place - last_place)
                near = start - last <= MOST_GAP and place - length - last_place <= MOST_GAP
                if new > 0 and near and before + new > covered:
                    covered, begin = before + new, first
            added.setdefault(name, []).append((end, place, covered, begin))
            share = min(1.0, covered / sizes[name])
            if share > best.get(name, (0,))[0]:
                best[name] = (share, begin, end)
        for name, ends in added.items():
            chains[name] = [c for c in chains.get(name, ()) if start - c[0] <= MOST_GAP] + ends
    return best


def _outermost(places: list[tuple[int, int, str]]) -> set[str]:
    """Labels of the places that don't lie within a longer one."""
    found, reach = set(), -1
    for start, end, label in sorted(places, key=lambda p: (p[0], -p[1])):
        if end > reach:
            found.add(label)
            reach = end
    return found


def _pairs(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]


def _scan(templates: dict[str, str], phrases: dict[str, str], notices: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = {name: _words(text) for name, text in templates.items()}
        names = {(base, text): _words(text) for base, texts in ((True, phrases), (False, notices)) for text in texts}
        automaton = PassageAutomaton({k: w.tolist() for k, w in passages.items()}, {k: w.tolist() for k, w in names.items()})
        sizes = {name: len(words) for name, words in passages.items()}
        known = np.unique(np.concatenate([np.array([], np.uint64), *(_pairs(w) for w in [*passages.values(), *names.values()])]))
        for batch in batches:
            out = []
            for _, bounds, data in text_blocks(batch.column("text")):
                data = LOWER[data]
                starts, ends, first = split_words(data, bounds, NOT_ALPHANUMERIC)
                words = hash_spans(data, starts, ends)
                text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                rows = [{"n_words": n, "places": [], "base": set(), "notices": [], "matches": []} for n in np.diff(first).tolist()]
                # A match can't reach across two neighbours that stand together in no template or name.
                inside = np.isin(_pairs(words), known) & (text_of[:-1] == text_of[1:])
                edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
                for a, b in edge.reshape(-1, 2).tolist():
                    row, at = rows[text_of[a]], a - int(first[text_of[a]])
                    matches, places = automaton.run(words[a:b + 1].tolist(), LONG_MATCH)
                    row["matches"] += [(at + end, length, state) for end, length, state in matches]
                    for start, end, (base, text) in places:
                        if base:
                            row["places"].append(at + start)
                            row["base"].add(phrases[text])
                        else:
                            row["notices"].append((at + start, at + end, notices[text]))
                for row in rows:
                    found = covered_spans(automaton, row["matches"], sizes)
                    row["spans"] = [{"label": k, "share": s, "start": a, "end": b} for k, (s, a, b) in sorted(found.items())]
                    row["named"] = row["base"] | _outermost(row["notices"])
                out += rows
            labels = [sorted(r["named"] | {s["label"] for s in r["spans"] if s["share"] >= LABEL_SHARE}) for r in out]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([r["n_words"] for r in out], pa.int64()),
                pa.array([len(r["places"]) for r in out], pa.int64()),
                pa.array([min(r["places"], default=None) for r in out], pa.int64()),
                pa.array([max(r["places"], default=None) for r in out], pa.int64()),
                pa.array([",".join(sorted(r["base"])) for r in out], pa.string()), pa.array([",".join(x) for x in labels], pa.string()),
                pa.array([max([NAME_SCORE if r["named"] else 0.0, *(s["share"] for s in r["spans"])]) for r in out], pa.float64()),
                pa.array([r["spans"] for r in out], pa.list_(pa.struct(
                    [("label", pa.string()), ("share", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))),
            ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])
    return run


def license_scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                 notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: words, places and labels of licence names, labels, score and covered spans.

    ``docs`` needs doc_id and text; other columns are ignored. ``phrases`` give places and
    ``base_labels``. ``labels`` adds those of ``notices`` and of every template that is covered by half or more.
    Names and notices have two words or more. ``score`` is the
    largest share covered, at least one half where a licence is named. NULL and empty
    texts have no words, no labels and score 0. Repeated rows each give a row.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan(templates, phrases, notices), (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label:string, share:double, start:long, end:long>>"))
