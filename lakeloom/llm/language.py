"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent runs of one to three letters, word edges counting
as a letter, from the most frequent down. A text is compared with each language by the
out-of-place distance: for each n-gram of the text's own profile, how far its place is
from its place in the language's profile, or the profile's full length if it is missing.
The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.tables import with_results

#: Places in a profile, and the answer for texts without letters.
PROFILE_SIZE, UNKNOWN = 400, "und"
_letters: list[np.ndarray] = []


def _points(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one 0 before, between and after words."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.concatenate([[0], np.where(_letters[0][points], points, 0), [0]]).astype(np.uint64)
    return points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]


def letter_grams(text: str | None) -> np.ndarray:
    """Codes of all runs of one, two and three letters of a text, repeats included."""
    p = _points(text) if isinstance(text, str) else np.zeros(0, np.uint64)
    if len(p) < 3:
        return np.zeros(0, np.uint64)
    pairs = (p[:-1] << np.uint64(21)) | p[1:]
    triples = (pairs[:-1] << np.uint64(21)) | p[2:]
    return np.concatenate([p[p != 0], pairs, triples[p[1:-1] != 0]])


def _ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, ties by code."""
    codes, counts = np.unique(grams, return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def fit(docs: DataFrame, size: int = PROFILE_SIZE, text: str = "text", language: str = "lang") -> dict[str, list[int]]:
    """A profile for each non-null language, from all of its texts.

    N-grams are counted within each task first, then summed by Spark; only
    ``size`` n-grams a language reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, texts in b.groupby("lang")["text"]:
                codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                for start in range(0, len(texts), 500):
                    more, n = np.unique(np.concatenate([letter_grams(t) for t in texts.iloc[start : start + 500]]), return_counts=True)
                    codes, where = np.unique(np.concatenate([codes, more]), return_inverse=True)
                    counts = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
                yield pd.DataFrame({"lang": name, "gram": codes.astype(np.int64), "n": counts})

    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("lang is not null and text is not null")
    total = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for name, gram, _ in total.select("lang", "gram", place.alias("place")).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(name, []).append(gram)
    return profiles


class Profiles:
    """The profiles of all languages as one table, for looking up a text's n-grams at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.names, self.size = sorted(profiles), size
        self.codes = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        self.places = np.full((len(self.codes) + 1, len(self.names)), -size, np.int64)  # the last row stands for unknown n-grams
        for k, name in enumerate(self.names):
            own = np.array(profiles[name], np.uint64)
            self.places[np.searchsorted(self.codes, own), k] = np.arange(len(own))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and the second distance's share of the two nearest: 0.5 is a tie, 1 an exact match."""
        own = _ranked(letter_grams(text), self.size)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        known = np.where(self.codes[at] == own, at, len(self.codes))
        places = self.places[known]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(own))[:, None])).sum(0)
        order = np.argsort(apart, kind="stable")
        first = float(apart[order[0]])
        second = float(apart[order[1]]) if len(order) > 1 else float(self.size * len(own))
        return self.names[order[0]], second / (first + second) if first + second else 0.5


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``docs`` with ``result.lang_pred`` and ``result.score`` for every whole text; ``und`` and 0 for texts without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles))

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return with_results(docs, [text], predict, "lang_pred string, score double")
