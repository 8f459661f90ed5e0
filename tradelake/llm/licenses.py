"""Licence notices in texts, found with a suffix automaton of the words of licence templates.

The automaton holds every run of words of all templates. Streaming a text through it gives the
longest run that ends at each word. Long runs that follow one another in the text and in a
template are chained; a template is found where chains cover enough of it. Where notices of several licences fit one place, the one that
explains most words counts.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.words import NO_LETTER, span_hashes, word_spans

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and text of notices as their licences word them.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
     "this permission notice shall be included in all copies or substantial portions of the Software."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
     "conditions and the following disclaimer."),
    ("gpl", "This work is licensed under the GNU General Public License, version 2."),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "Licensed under the Mozilla Public License, version 2.0."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("epl", "Licensed under the Eclipse Public License, version 2.0."),
    ("isc", "Released under the ISC License."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Released under the BSD License."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("unlicense", "Released under the Unlicense."),
    ("cc0", "Licensed under CC0 1.0."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all-rights-reserved", "All rights reserved."),
]
#: Names of the terms of Creative Commons licences, which stand in all versions.
CC_TERMS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
TEMPLATES += [
    (f"cc-{short.lower()}", notice)
    for short, long in CC_TERMS.items() for version, kind in CC_VERSIONS.items()
    for notice in (f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {long} {version} {kind} License.")
]
#: Words of the shortest run that counts, and words of the text that may lie between two runs of a chain.
SHORTEST_RUN = 3
GAP = 12
#: Share of a template's words that must be covered.
COVERED = 0.75


def text_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text: runs of digits, letters without ASCII capitals, and other non-ASCII characters."""
    data = (text or "").encode().lower()  # lower-cases A to Z only
    return span_hashes(data, *word_spans(data, NO_LETTER))


class TemplateAutomaton:
    """Suffix automaton of several word sequences; each state knows where its runs first end in each template."""

    def __init__(self, templates: list[tuple[str, str]]):
        sequences = [text_words(text) for _, text in templates]
        self.labels = [label for label, _ in templates]
        self.lengths = [len(words) for words in sequences]
        self.vocabulary = np.unique(np.concatenate(sequences))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [{}]
        for template, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(np.searchsorted(self.vocabulary, words).tolist()):
                last = self._extend(last, word)
                self.ends[last].setdefault(template, at)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for template, at in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[template] = min(at, above.get(template, at))

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            self.link[new] = known if self.length[known] == self.length[state] + 1 else self._split(state, word, known)
        return new

    def _split(self, state: int, word: int, known: int) -> int:
        """Part the shorter runs of ``known``, those that follow ``state``, from its longer ones."""
        short = self._state(self.length[state] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = short
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def runs(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """Longest runs shared with a template that nothing longer holds: (first word, words, state)."""
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[place] == words, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        found = []
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start < SHORTEST_RUN:
                continue
            state, length = 0, 0
            for at, word in enumerate(place[start:end].tolist(), start):
                if word not in self.next[state] and length >= SHORTEST_RUN:
                    found.append((at - length, length, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
            if length >= SHORTEST_RUN:
                found.append((end - length, length, state))
        return found

    def spans(self, words: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Covered templates in the text: label, first word, last word, share of the template covered."""
        chains: dict[int, list[list[int]]] = {}
        for start, length, state in self.runs(words):
            for template, end in self.ends[state].items():
                own = chains.setdefault(template, [])
                first = end - length + 1
                # A run that starts within the one before it counts only with its new words.
                if own and start <= own[-1][1] + GAP and end > own[-1][2]:
                    chain = own[-1]
                    chain[3] += min(length, start + length - 1 - chain[1], end - max(chain[2], first - 1))
                    chain[1:3] = start + length - 1, end
                else:
                    own.append([start, start + length - 1, end, length])
        found = [
            (template, first, last, min(covered, self.lengths[template]))
            for template, own in chains.items() for first, last, _, covered in own
            if covered >= COVERED * self.lengths[template]
        ]
        fit = lambda span: (span[3], span[3] / self.lengths[span[0]], -span[0])
        found.sort(key=lambda span: span[1])
        beaten = [False] * len(found)
        for n, span in enumerate(found):  # only spans that start within this one can overlap it from here on
            for other in range(n + 1, len(found)):
                if found[other][1] > span[2]:
                    break
                beaten[n] |= fit(found[other]) > fit(span)
                beaten[other] |= fit(span) > fit(found[other])
        return [
            (self.labels[span[0]], *span[1:3], span[3] / self.lengths[span[0]]) for span, lost in zip(found, beaten, strict=True) if not lost
        ]


@lru_cache(maxsize=1)
def template_automaton(templates: tuple[tuple[str, str], ...]) -> TemplateAutomaton:
    """The automaton of the templates, built once in each worker process."""
    return TemplateAutomaton(list(templates))


@lru_cache(maxsize=1)
def _phrases() -> list[tuple[np.ndarray, str]]:
    return [(text_words(phrase), label) for phrase, label in PHRASES.items()]


def phrase_places(words: np.ndarray) -> list[tuple[int, str]]:
    """First word and label of every place where the words of a phrase stand one after another."""
    found = []
    for phrase, label in _phrases():
        last = len(words) - len(phrase) + 1
        if last > 0:
            same = np.logical_and.reduce([words[k : last + k] == word for k, word in enumerate(phrase)])
            found += [(at, label) for at in np.flatnonzero(same).tolist()]
    return found


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence phrases and covered licence ``templates`` (label, text) in each text of ``docs`` (doc_id, text).

    Returns for every row: doc_id, n_words, n_base (places of phrases), first_word and last_word
    (the first and last place, else null), base_labels and labels (of phrases; of templates too;
    sorted, joined by commas), score (covered share of the best template; 1 for a phrase), and
    spans (label, first and last word, share). A null text is empty; other columns are ignored.
    """

    notices = tuple(map(tuple, templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = template_automaton(notices)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = text_words(text.as_py())
                places, spans = phrase_places(words), automaton.spans(words)
                starts, base = [at for at, _ in places], {label for _, label in places}
                rows.append((
                    len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {span[0] for span in spans})),
                    1.0 if places else max((span[3] for span in spans), default=0.0),
                    [dict(zip(("label", "first_word", "last_word", "share"), span, strict=True)) for span in spans],
                ))
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", *names])

    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label string, first_word long, last_word long, share double>>"
    )
