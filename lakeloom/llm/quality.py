"""Document quality by a regularised quadratic discriminant over transformed document statistics.

Each class of documents gets a normal density over a dozen statistics of the text
(lengths, shares of symbols, capitals, digits and common words, repetition). The
class covariances are shrunk towards their pooled mean and a scaled identity, so
that they can be inverted even for classes with few rows. The score is the
probability of the good class from the difference of the two log densities, each a
Mahalanobis distance and a determinant taken from a cached Cholesky factor.

Class counts, means and covariances are sums over all labelled rows, taken by Spark
in one aggregation; only those sums reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.tables import with_results
from lakeloom.llm.words import Words, slices, to_bytes

STATISTICS = (
    "log_words", "mean_word_length", "word_length_spread", "symbol_share", "words_ending_in_symbols", "separator_words",
    "capital_share", "digit_share", "line_length", "distinct_words", "short_words", "distinct_lines",
)
_KINDS = {name: np.zeros(256, bool) for name in ("upper", "digit", "plain_mark", "symbol", "letter")}
_KINDS["upper"][65:91] = _KINDS["digit"][48:58] = True
_KINDS["plain_mark"][[ord(c) for c in ".,;:'\"()?!-"]] = True
_KINDS["letter"][65:91] = _KINDS["letter"][97:123] = _KINDS["letter"][128:] = True
_KINDS["symbol"][33:127] = True
_KINDS["symbol"] &= ~(_KINDS["letter"] | _KINDS["digit"] | _KINDS["plain_mark"])


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are taken through square roots and counts through logarithms."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for a, b in slices(texts):
        words = Words(texts[a:b])
        codes, lengths = words.codes(), (words.ends - words.starts).astype(float)
        last, first = words.buffer[words.ends - 1], words.buffer[words.starts]
        ends_odd = _KINDS["symbol"][last] & (lengths > 1)
        alone = ~(_KINDS["letter"][first] | _KINDS["digit"][first]) & (lengths <= 2)
        for i, text in enumerate(texts[a:b]):
            lo, hi = words.bounds[i], words.bounds[i + 1]
            if lo == hi:
                continue
            n, size = hi - lo, len(text)
            counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            share = {k: counts[v].sum() / size for k, v in _KINDS.items()}
            lines = text.split(b"\n")
            out[a + i] = (
                np.log1p(n), np.log(lengths[lo:hi].mean()), np.log1p(lengths[lo:hi].std()), np.sqrt(share["symbol"]),
                np.sqrt(ends_odd[lo:hi].mean()), np.sqrt(alone[lo:hi].mean()), np.sqrt(share["upper"]), np.sqrt(share["digit"]),
                np.log1p(n / len(lines)), np.log((len(np.unique(codes[lo:hi])) + 1) / (n + 1)) / np.log(n + 2),
                np.sqrt((lengths[lo:hi] <= 3).mean()), np.sqrt(len(set(lines)) / len(lines)),
            )
    return out


@dataclass
class Discriminant:
    """Priors, means and Cholesky factors of the two classes; ``score`` is the probability of class 1."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def from_sums(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = 0.1, ridge: float = 0.01) -> Discriminant:
        """From each class's row count, sums and sums of products.

        A class without rows takes the pooled mean and covariance, so its score is its prior.
        """
        total = max(counts.sum(), 1.0)
        size = sums.shape[1]
        overall = sums.sum(0) / total
        pooled = squares.sum(0) / total - np.outer(overall, overall)
        means, factors = np.tile(overall, (2, 1)), np.zeros((2, size, size))
        for c in (0, 1):
            own = pooled
            if counts[c]:
                means[c] = sums[c] / counts[c]
                own = squares[c] / counts[c] - np.outer(means[c], means[c])
            mixed = (1 - shrinkage) * own + shrinkage * pooled
            scale = max(np.trace(pooled) / size, 1e-6)
            factors[c] = np.linalg.cholesky((1 - ridge) * mixed + ridge * scale * np.eye(size))
        return cls((counts + 1) / (total + 2), means, factors)

    def score(self, x: np.ndarray) -> np.ndarray:
        density = []
        for c in (0, 1):
            z = np.linalg.solve(self.factors[c], (x - self.means[c]).T)
            density.append(np.log(self.priors[c]) - 0.5 * (z**2).sum(0) - np.log(np.diag(self.factors[c])).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``result.measures``: the statistics of every whole text, zeros if it has no words."""

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"measures": list(statistics([to_bytes(t) for t in texts]))})

    return with_results(docs, [text], run, "measures array<double>")


def fit(labelled: DataFrame) -> Discriminant:
    """Learn from every row (measures, label) whose label is 0 or 1; rows with another or no label are left out."""
    size = len(STATISTICS)

    def moments(batches):
        for b in batches:
            x, y = np.reshape([*b["measures"]], (-1, size)), b["label"].to_numpy()
            yield pd.DataFrame([(c, float((y == c).sum()), x[y == c].sum(0).tolist(), (x[y == c].T @ x[y == c]).ravel().tolist()) for c in (0, 1)], columns=["label", "n", "sums", "squares"])

    rows = labelled.select("measures", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    parts = rows.mapInPandas(moments, "label int, n double, sums array<double>, squares array<double>")
    total = parts.groupBy("label").agg(
        F.sum("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]), F.array(*[F.sum(F.col("squares")[i]) for i in range(size * size)])
    ).collect()  # two rows
    counts, sums, squares = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for c, n, s, q in total:
        counts[c], sums[c], squares[c] = n, s, np.reshape(q, (size, size))
    return Discriminant.from_sums(counts, sums, squares)


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``measured`` with ``result.score``: the probability that a text with these ``measures`` is good."""

    def run(measures: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"score": model.score(np.reshape([*measures], (-1, len(STATISTICS))))})

    return with_results(measured, ["measures"], run, "score double")
