"""Finding licence notices by matching texts against templates with markup.

A template is the notice's wording. ``[...]`` marks an optional region and
``<n>`` a replaceable one of up to n words; everything else is mandatory. Each
template becomes an automaton over words: a text holds the notice where the
automaton runs from its first to its last state.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmetrics.llm.common import PUNCTUATION, Block, blocks, table, word_hash

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices by label. Public wording, without punctuation.
TEMPLATES = {
    "mit-notice": "released under the mit license",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files [the software] to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
        and to permit persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [including the next paragraph] shall be included in all
        copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but not limited to the
        warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <6> be
        liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from
        out of or in connection with the software or the use or other dealings in the software""",
    "apache-2-notice": """licensed under the apache license version 2 0 [the license you may not use this file except in
        compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0]""",
    "gpl-notice": "[this <3> is] licensed under the gnu general public license [as published by the free software foundation] version <1> [or later]",
    "cc-by-nc-notice": "[this <3> is] licensed under [a] cc by nc 4 0 [international] [license]",
    "all-rights-reserved": "[copyright <6>] all rights reserved",
}


class Automaton:
    """A template as states 0 .. last; each state reads a word or may be skipped."""

    def __init__(self, template: str):
        self.word: list[int | None] = []  # what a state reads; None reads any word
        self.skip: dict[int, list[int]] = {}  # states reached from a state without reading
        opened: list[int] = []
        for mark in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template):
            at = len(self.word)
            if mark == "[":
                opened.append(at)
            elif mark == "]":
                self.skip.setdefault(opened.pop(), []).append(at)
            elif mark[0] == "<":
                count = int(mark[1:-1])
                for k in range(count):
                    self.skip.setdefault(at + k, []).append(at + count)
                self.word += [None] * count
            else:
                self.word.append(word_hash(mark))
        self.begin = self._reach({0})
        #: Words that a match can start with.
        self.first = {self.word[s] for s in self.begin if s < len(self.word) and self.word[s] is not None}
        #: A word that every match holds: the longest of the mandatory ones.
        plain = re.sub(r"<\d+>", " ", template)
        while plain != (plain := re.sub(r"\[[^\[\]]*\]", " ", plain)):
            pass
        self.needs = word_hash(max(plain.split(), key=len))

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skip.get(todo.pop(), ()):
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def match(self, words: np.ndarray) -> int:
        """Length of the longest match at the beginning of ``words``; 0 if none."""
        states, best = self.begin, 0
        for k, word in enumerate(words.tolist(), 1):
            states = self._reach({s + 1 for s in states if s < len(self.word) and self.word[s] in (None, word)})
            if not states:
                break
            if len(self.word) in states:
                best = k
        return best


def _runs(block: Block, phrase: list[int]) -> np.ndarray:
    """Where the phrase's words stand consecutively within one text."""
    n = len(block.words) - len(phrase) + 1
    if n <= 0:
        return np.empty(0, np.int64)
    hit = np.ones(n, bool)
    for k, word in enumerate(phrase):
        hit &= block.words[k : k + n] == np.uint64(word)
    at = np.flatnonzero(hit)
    return at[block.text[at] == block.text[at + len(phrase) - 1]]


def scan(batches: Iterator[pa.RecordBatch], phrases: Mapping[str, str], templates: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    worded = [([word_hash(w) for w in p.split()], label) for p, label in phrases.items()]
    automata = [(Automaton(t), label) for label, t in templates.items()]
    for batch in batches:
        rows = []
        for block in blocks(batch.column("text"), PUNCTUATION):
            offsets = block.per_text()
            found = [[[], set(), set(), 0] for _ in range(block.size)]  # starts, base labels, all labels, covered words
            for phrase, label in worded:
                for at in _runs(block, phrase).tolist():
                    own = found[block.text[at]]
                    own[0].append(at - int(offsets[block.text[at]]))
                    own[1].add(label)
                    own[2].add(label)
            for automaton, label in automata:
                holders = np.unique(block.text[block.words == np.uint64(automaton.needs)])
                for text in holders.tolist():
                    words = block.words[offsets[text] : offsets[text + 1]]
                    starts = np.flatnonzero(np.isin(words, np.array(list(automaton.first), np.uint64)))
                    end = 0
                    for at in starts.tolist():
                        if at >= end and (length := automaton.match(words[at : at + len(automaton.word)])):
                            found[text][2].add(label)
                            found[text][3] += length
                            end = at + length
            for text, (starts, base, labels, covered) in enumerate(found):
                n = int(offsets[text + 1] - offsets[text])
                rows.append((n, len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(labels)), min(1.0, covered / n) if n else 0.0))
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = list(zip(*rows)) or [()] * 7
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", *names])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licence phrases and notices in every row of ``docs`` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased. Returns n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start, NULL without any),
    base_labels, labels (also those of notices) and score: the share of words
    that notices cover. NULL and empty texts have no words and no labels.
    Repeated rows get equal results; other columns are ignored.
    """
    columns = docs.select("doc_id", "text")
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(
        lambda batches: scan(batches, phrases, templates),
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(table(spark, folder, "documents"))
