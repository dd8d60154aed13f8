"""Recognise licence notices by phrases and by templates with markup.

A template is licence wording in which ``[[words]]`` may be missing, ``{{n}}``
stands for up to n words of any kind and ``<<a|b>>`` for one of several wordings.
It is compiled into an automaton over words. A text is accepted where all
mandatory words follow each other exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.common import read_table
from tallystream.llm.license_templates import TEMPLATES
from tallystream.llm.texts import chunks
from tallystream.session import ship_code

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Lower-cases A-Z and turns every byte that is no part of a word into a space.
_FOLD = bytes(low[0] if (low := bytes([b]).lower()) in [bytes([k]) for k in _KEPT] else 32 for b in range(256))
ANY = None


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class Automaton:
    """Word automaton of one template.

    ``steps[state]`` lists ``(word or ANY, next state)``; ``skips[state]`` lists
    states that are reached without a word.
    """

    def __init__(self, template: str) -> None:
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        for optional, free, choice, plain in re.findall(r"\[\[(.*?)\]\]|\{\{(\d+)\}\}|<<(.*?)>>|([^\[{<]+)", template):
            start = len(self.steps) - 1
            if choice:
                self._add_choice(start, choice.split("|"))
                continue
            for word in [ANY] * int(free) if free else words_of(optional or plain):
                if free:
                    self.skips[-1].append(start + int(free))
                self.steps[-1].append((word, len(self.steps)))
                self.steps.append([])
                self.skips.append([])
            if optional:
                self.skips[start].append(len(self.steps) - 1)
        self.last = len(self.steps) - 1
        #: The first run of plain words, which any accepted text holds.
        self.anchor = b" ".join(words_of(max(re.findall(r"(?:^|[\]}>])([^\[\]{}<>]+)", template), key=len)))

    def _add_choice(self, start: int, wordings: list[str]) -> None:
        ends = []
        for wording in wordings:
            at = start
            for word in words_of(wording):
                self.steps[at].append((word, len(self.steps)))
                at = len(self.steps)
                self.steps.append([])
                self.skips.append([])
            ends.append(at)
        for end in ends:
            self.skips[end].append(len(self.steps))
        self.steps.append([])
        self.skips.append([])

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            new = set(self.skips[todo.pop()]) - states
            states |= new
            todo += new
        return states

    def accept(self, words: list[bytes], start: int) -> int | None:
        """Where the longest accepted run from ``start`` stops, if there is one."""
        states, stop = self._closed({0}), None
        for i in range(start, len(words) + 1):
            if self.last in states:
                stop = i
            if i == len(words) or not states:
                break
            states = self._closed({to for s in states for word, to in self.steps[s] if word is ANY or word == words[i]})
        return stop

    def starts(self) -> set[bytes | None]:
        return {word for s in self._closed({0}) for word, _ in self.steps[s]}


def _places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which ``phrase`` stands in space-enclosed text."""
    at, seen, words = joined.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        words += joined.count(b" ", seen, at)
        seen = at
        yield words
        at = joined.find(b" " + phrase + b" ", at + 1)


class Matcher:
    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        self.phrases = [(p.encode(), len(p.split()), label) for p, label in phrases.items()]
        self.templates = [(label, Automaton(t)) for label, lines in templates.items() for t in lines.splitlines()]

    def match(self, text: str) -> dict:
        words = words_of(text)
        joined = b" " + b" ".join(words) + b" "
        base, labels, covered = [], set(), set()
        for phrase, size, label in self.phrases:
            for at in _places(joined, phrase):
                base.append((at, label))
                covered.update(range(at, at + size))
        for label, automaton in self.templates:
            if b" " + automaton.anchor + b" " not in joined:
                continue
            begin = automaton.starts()
            for at, word in enumerate(words):
                if (ANY in begin or word in begin) and (stop := automaton.accept(words, at)) is not None:
                    labels.add(label)
                    covered.update(range(at, stop))
        starts, known = [at for at, _ in base], {label for _, label in base}
        return {
            "n_words": len(words),
            "n_base": len(base),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(known)),
            "labels": ",".join(sorted(known | labels)),
            "score": len(covered) / len(words) if words else 0.0,
        }


COLUMNS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
}


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence labels of every row; ``templates`` has one template a line; ``score`` is the share of words in licence wording.

    Null and empty texts have no words, no labels and a score of 0.
    """
    ship_code()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(phrases, templates)
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                rows = defaultdict(list)
                for text in texts:
                    for name, value in matcher.match(text).items():
                        rows[name].append(value)
                found = {name: pa.array(rows[name], kind) for name, kind in COLUMNS.items()}
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, len(texts))} | found)

    kinds = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(match, f"doc_id long, {kinds}")


def run_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(read_table(spark, folder, "documents"))
