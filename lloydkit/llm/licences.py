"""Licence mentions and copied licence notices in texts, by a positional index of rare words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.llm.licence_texts import NOTICES, PHRASES
from lloydkit.llm.words import words
from lloydkit.session import ship_package

#: Words that at most this many templates have are rare: those with the highest inverse document frequency.
MOST_TEMPLATES = 3
#: Words that may be added or missing between two rare words of a notice that stay together.
SLACK = 6
#: Least share of a notice's rare words that must stand in their places.
LEAST_SHARE = 0.5

FOUND = "array<struct<kind:string,label:string,first:long,last:long,score:double>>"


def runs_of(sequence: np.ndarray, phrase: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Where all of ``phrase`` stands consecutively in ``sequence[first:last]``."""
    part = sequence[first:last]
    places = np.flatnonzero(part[:max(0, len(part) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        places = places[part[places + i] == phrase[i]]
    return places + first


@dataclass
class LicenceIndex:
    """Rare words of licence templates with their postings: which templates have them, and where."""

    phrases: dict[str, str]
    notices: list[tuple[str, list[str], str]]
    place: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        def numbers(text: str) -> np.ndarray:
            return np.array([self.place.setdefault(w, len(self.place)) for w in words(text.encode())], dtype=np.int32)

        self.templates = [(label, numbers(phrase)) for phrase, label in self.phrases.items()]
        self.texts = [(label, [numbers(p) for p in required], numbers(text)) for label, required, text in self.notices]
        everywhere = Counter(int(w) for _, text in self.templates for w in set(text.tolist()))
        among = Counter(int(w) for _, _, text in self.texts for w in set(text.tolist()))
        total = len(self.templates) + len(self.texts)
        self.idf = np.array([math.log((1 + total) / (1 + everywhere[w] + among[w])) for w in range(len(self.place))])
        #: For every phrase, the place of its word with the highest frequency weight.
        self.rarest = [int(self.idf[text].argmax()) for _, text in self.templates]
        rare = {w for w, n in among.items() if n <= MOST_TEMPLATES}
        posts = [(w, t, i) for t, (_, _, text) in enumerate(self.texts) for i, w in enumerate(text.tolist()) if w in rare]
        self.posts = np.array(sorted(posts), dtype=np.int64).reshape(-1, 3)
        self.first_post = np.searchsorted(self.posts[:, 0], np.arange(len(self.place) + 1))
        self.rare_words = np.bincount(self.posts[:, 1], minlength=len(self.texts))

    def mentions(self, text: np.ndarray) -> Iterator[tuple]:
        """Every place where the words of a phrase stand consecutively, looked up by its rarest word."""
        known = np.flatnonzero(text >= 0)
        value = text[known]
        for (label, phrase), rarest in zip(self.templates, self.rarest):
            start = known[value == phrase[rarest]] - rarest
            start = start[(start >= 0) & (start + len(phrase) <= len(text))]
            for i, w in enumerate(phrase):
                start = start[text[start + i] == w]
            for at in start.tolist():
                yield "phrase", label, at, at + len(phrase), 1.0

    def copies(self, text: np.ndarray) -> Iterator[tuple]:
        """Notices whose rare words stand in the same order and distances, with all required phrases.

        The place of a word in the text less its place in a notice is the same for all words of a
        copy; words added or left out move it a little.
        """
        known = np.flatnonzero(text >= 0)
        first, last = self.first_post[text[known]], self.first_post[text[known] + 1]
        n = last - first
        post = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        _, template, place = self.posts[post].T
        at = np.repeat(known, n)
        order = np.lexsort((at - place, template))
        template, place, at = template[order], place[order], at[order]
        apart = np.diff(at - place, prepend=0)
        starts = np.flatnonzero((np.diff(template, prepend=-1) != 0) | (apart > SLACK))
        for begin, end in zip(starts, np.append(starts[1:], len(at))):
            t = int(template[begin])
            if end - begin < LEAST_SHARE * self.rare_words[t]:
                continue
            share = len(np.unique(place[begin:end])) / self.rare_words[t]
            label, required, notice = self.texts[t]
            low = max(0, int(at[begin:end].min()) - len(notice))
            high = int(at[begin:end].max()) + len(notice)
            if share >= LEAST_SHARE and all(len(runs_of(text, phrase, low, high)) for phrase in required):
                yield "notice", label, int(at[begin:end].min()), int(at[begin:end].max()) + 1, float(share)

    def scan(self, text: bytes | None) -> tuple[int, list[tuple]]:
        """The text's number of words, and all mentions and copied notices in it."""
        found = words(text)
        numbers = np.fromiter(map(self.place.get, found, repeat(-1)), dtype=np.int32, count=len(found))
        return len(found), [*self.mentions(numbers), *self.copies(numbers)]


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, list[str], str]] = NOTICES) -> DataFrame:
    """Every row's ``id, n_words`` and ``found``: the licences that its text mentions or copies.

    Each finding has its ``kind`` (``phrase`` or ``notice``), ``label``, first word and end (words
    count from 0) and ``score``: 1 for a phrase, for a notice the share of its rare words in place.
    ``phrases`` maps phrases to labels; ``notices`` lists labels, required phrases and texts.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII. Null and empty
    texts have no words. Rows are read one by one, so repeated rows and null ids come out as they went in.
    """
    ship_package(docs.sparkSession)
    index = LicenceIndex(phrases, notices)
    names = ["kind", "label", "first", "last", "score"]

    @F.arrow_udf(f"n_words long, found {FOUND}")
    def scan(texts: pa.Array) -> pa.Array:
        sizes, found = zip(*(index.scan(t.as_py()) for t in texts)) if len(texts) else ((), ())
        rows = [[dict(zip(names, x)) for x in each] for each in found]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(rows, kind)], names=["n_words", "found"])

    return docs.select(F.col(id_col).alias("id"), scan(F.col(text_col).cast("binary")).alias("scan")).select("id", "scan.n_words", "scan.found")
