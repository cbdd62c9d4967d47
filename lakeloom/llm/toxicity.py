"""Toxic text classifier: a small convolutional network over hashed word embeddings.

Every word of the whole text gets the sum of two embeddings, of its hash and of the
hash of its first letters, so inflected forms share what is learned. Filters one, two
and three words wide run over the embeddings; the largest response of each filter
anywhere in the text feeds a logistic output. A toxic word counts the same in a short
note and deep inside a long page.

The network learns from every labelled row. It starts on the first ``START_ROWS`` of them;
if there are more, every Spark partition of all rows trains the network further, and what
the partitions changed is averaged. Scores are then calibrated by language: the threshold that separates best differs between languages, so
the logit is shifted by the threshold of the language that the text's own words point to.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.tables import with_results
from lakeloom.llm.words import Words, slices, to_bytes

#: Rows that the network starts on, rows that later training and words that scoring hold in memory at a time, and the network's shape.
START_ROWS, ROWS_AT_ONCE, WORDS_AT_ONCE = 12_000, 4_000, 1 << 17
BUCKETS, PREFIX, DIMENSIONS, FILTERS, WIDTHS = 1 << 15, 4, 8, 12, (1, 2, 3)
_MARKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two bucket numbers for each lower-cased word of every text, and the first row of each text.

    Two empty rows (bucket ``BUCKETS``) end every text, so no filter reaches into the next one.
    """
    rows, firsts, at = [], [], 0
    plain = [t.translate(_MARKS) for t in texts]
    for a, b in slices(plain):
        words = Words(plain[a:b])
        keys = np.stack([words.codes() % np.uint64(BUCKETS), words.codes(PREFIX) % np.uint64(BUCKETS)], 1).astype(np.int32)
        places = np.arange(len(keys)) + 2 * np.repeat(np.arange(b - a), np.diff(words.bounds))
        out = np.full((len(keys) + 2 * (b - a), 2), BUCKETS, np.int32)
        out[places] = keys
        rows.append(out)
        firsts.append(at + words.bounds[:-1] + 2 * np.arange(b - a))
        at += len(out)
    return (np.concatenate(rows), np.concatenate(firsts)) if rows else (np.zeros((0, 2), np.int32), np.zeros(0, np.int64))


def lowered(texts) -> list[bytes]:
    return [to_bytes(t.lower()) if isinstance(t, str) else b"" for t in texts]


@dataclass
class Network:
    """Weights of the network, and the calibration by language."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float
    languages: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS + 1, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        embedding = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        embedding[BUCKETS] = 0
        filters = {w: rng.normal(0, 0.5 / np.sqrt(w), (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
        return cls(embedding, filters, np.zeros(FILTERS * len(WIDTHS), np.float32), rng.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32), -2.0)

    def _parts(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters.values(), self.bias, self.output]

    def weights(self) -> np.ndarray:
        """Every trained number, one after the other."""
        return np.concatenate([*[p.ravel().astype(float) for p in self._parts()], [self.offset]])

    def set_weights(self, weights: np.ndarray) -> None:
        at = 0
        for part in self._parts():
            part[...] = weights[at : at + part.size].reshape(part.shape)
            at += part.size
        self.offset = float(weights[-1])

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter at every word, before pooling."""
        x = self.embedding[rows[:, 0]] + self.embedding[rows[:, 1]]
        x = np.concatenate([x, np.zeros((max(WIDTHS), DIMENSIONS), np.float32)])
        n = len(rows)
        return np.concatenate([sum(x[k : n + k] @ f[k * DIMENSIONS : (k + 1) * DIMENSIONS] for k in range(w)) for w, f in self.filters.items()], 1)

    def logits(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        pooled = np.maximum.reduceat(self.responses(rows), firsts, axis=0)
        return np.maximum(pooled + self.bias, 0) @ self.output + self.offset

    def language(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.languages[rows[:, 0]], firsts, axis=0).argmax(1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability-like score of each text, 0.5 at its language's threshold."""
        out = np.zeros(len(texts))
        for a, b in slices(texts):
            rows, firsts = word_buckets(texts[a:b])
            out[a:b] = self.logits(rows, firsts) - self.thresholds[self.language(rows, firsts)]
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def _train(net: Network, docs: list[np.ndarray], labels: np.ndarray, epochs: int, rate: float, seed: int = 11) -> None:
    """Adagrad on the log loss; a filter's gradient reaches only the words at which it responded most."""
    rng = np.random.default_rng(seed)
    state = {k: np.full_like(v, 1e-4) for k, v in (("e", net.embedding), ("b", net.bias), ("o", net.output), *net.filters.items())}
    spread = np.concatenate([np.full(FILTERS, w) for w in WIDTHS])
    balance = 0.5 / max(labels.mean(), 0.05) if labels.any() else 1.0

    def step(key, weights, gradient, at=slice(None)):
        state[key][at] += gradient**2
        weights[at] -= rate * gradient / np.sqrt(state[key][at])

    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for batch in np.array_split(order, max(1, len(order) // 16)):
            rows = np.concatenate([docs[i] for i in batch])
            firsts = np.concatenate([[0], np.cumsum([len(docs[i]) for i in batch])])
            found = net.responses(rows)
            peaks = np.stack([a + found[a:b].argmax(0) for a, b in zip(firsts[:-1], firsts[1:])])
            pooled = np.take_along_axis(found, peaks, 0) + net.bias
            active = np.maximum(pooled, 0)
            y = labels[batch]
            error = (1 / (1 + np.exp(-(active @ net.output + net.offset))) - y) * np.where(y == 1, balance, 1.0) / len(batch)
            back = (error[:, None] * net.output * (pooled > 0)).astype(np.float32)
            step("o", net.output, (error @ active).astype(np.float32))
            step("b", net.bias, back.sum(0))
            net.offset -= rate * float(error.sum())
            touched = np.zeros((len(rows) + max(WIDTHS), DIMENSIONS), np.float32)
            for w, f in net.filters.items():
                own = spread == w
                at, g = peaks[:, own], back[:, own]
                slope = np.zeros_like(f)
                for k in range(w):
                    inside = np.minimum(at + k, len(rows) - 1)
                    x = net.embedding[rows[inside, 0]] + net.embedding[rows[inside, 1]]
                    part = slice(k * DIMENSIONS, (k + 1) * DIMENSIONS)
                    slope[part] = np.einsum("df,dfe->ef", g, x)
                    np.add.at(touched, at + k, g[..., None] * f[part].T[None])
                step(w, f, slope)
            hit = np.flatnonzero(touched[: len(rows)].any(1))
            keys, where = np.unique(rows[hit].T.ravel(), return_inverse=True)
            gradient = np.zeros((len(keys), DIMENSIONS), np.float32)
            np.add.at(gradient, where, np.tile(touched[hit], (2, 1)))
            gradient[keys == BUCKETS] = 0
            step("e", net.embedding, gradient, keys)


def _calibrate(net: Network, found: pd.DataFrame) -> None:
    """For each language the logit threshold with the best F1; languages with under 20 toxic rows use that of all rows.

    ``found`` has the columns language, logit, n (rows with that logit) and toxic (how many of them are).
    """

    def best(rows: pd.DataFrame) -> float:
        rows = rows.sort_values("logit", ascending=False, kind="stable")
        z, hits = rows["logit"].to_numpy(), rows["toxic"].cumsum().to_numpy()
        k = int(np.argmax(2 * hits / (rows["n"].cumsum().to_numpy() + hits[-1])))
        return float((z[k] + z[min(k + 1, len(z) - 1)]) / 2)

    overall = best(found) if found["toxic"].any() else float(found["logit"].to_numpy().max(initial=0) + 1)
    own = [found[found["language"] == k] for k in range(net.languages.shape[1])]
    net.thresholds = np.array([best(rows) if rows["toxic"].sum() >= 20 else overall for rows in own])


def _word_counts(docs: list[np.ndarray], languages: list[str | None], known: list[str]) -> np.ndarray:
    """How often each bucket's words occur in the texts of each known language."""
    counts = np.zeros((BUCKETS + 1, len(known)))
    for k, name in enumerate(known):
        own = [d[:, 0] for d, x in zip(docs, languages) if x == name]
        if own:
            counts[:, k] = np.bincount(np.concatenate(own), minlength=BUCKETS + 1)
    return counts


def _learn_languages(net: Network, counts: np.ndarray) -> None:
    counts = counts + 0.5
    counts /= counts.sum(0)
    net.languages = np.log(counts / counts.mean(1, keepdims=True)).astype(np.float32)
    net.languages[BUCKETS] = 0


def fit_sample(texts: list[str | None], labels: np.ndarray, languages: list[str | None], epochs: int = 5, rate: float = 0.05) -> Network:
    """Train on four fifths of the given rows and calibrate on the rest. Without rows, every text gets a low score."""
    net = Network.fresh()
    labels = np.asarray(labels, dtype=float)
    if not len(labels):
        net.thresholds = np.full(1, 3.0)
        return net
    rows, firsts = word_buckets(lowered(texts))
    docs = np.split(rows, firsts[1:])
    known = sorted({x for x in languages if isinstance(x, str)}) or [""]
    _learn_languages(net, _word_counts(docs, languages, known))
    last = np.arange(len(docs)) % 5 == 4 if len(docs) >= 50 else np.zeros(len(docs), bool)
    learn = np.flatnonzero(~last)
    _train(net, [docs[i] for i in learn], labels[learn], epochs, rate)
    kept = np.flatnonzero(last) if last.any() else learn
    measured = []
    for a, b in slices([docs[i] for i in kept], WORDS_AT_ONCE):
        lengths = np.array([len(docs[i]) for i in kept[a:b]])
        rows, firsts = np.concatenate([docs[i] for i in kept[a:b]]), np.cumsum(lengths) - lengths
        measured.append(pd.DataFrame({"language": net.language(rows, firsts), "logit": net.logits(rows, firsts), "n": 1, "toxic": labels[kept[a:b]]}))
    _calibrate(net, pd.concat(measured, ignore_index=True))
    return net


def fit(docs: DataFrame, labels: DataFrame, start_rows: int = START_ROWS) -> Network:
    """Learn from every one of ``docs`` (doc_id, text, lang) with a label 0 or 1 in ``labels`` (doc_id, label).

    Four fifths train the network and the last fifth calibrates it. ``lang`` only names
    the languages for the calibration; no score reads it.
    """
    order = F.xxhash64("doc_id")
    labelled = labels.where("label in (0, 1)").select("doc_id", "label", order.alias("h"))
    count = labelled.count()
    last = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 4
    first = labelled if count <= start_rows else labelled.where(~last)
    chosen = first.orderBy("h", "doc_id", "label").limit(start_rows)
    texts = docs.select("doc_id", "text", "lang")
    start = texts.join(F.broadcast(chosen), "doc_id").select("text", "lang", "label", "h")

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["h", "label"], kind="stable")
        return pd.DataFrame({"model": [pickle.dumps(fit_sample(rows["text"].tolist(), rows["label"].to_numpy(), rows["lang"].tolist()))]})

    trained = start.groupBy().applyInPandas(train, "model binary").collect()  # one task, on a bounded number of rows
    net = pickle.loads(trained[0][0]) if trained else fit_sample([], np.zeros(0), [])
    if count > start_rows:
        _train_further(net, texts.where(~last), labelled.select("doc_id", "label"))
        _calibrate(net, _counted_logits(net, texts.where(last), labelled))
    return net


def _train_further(net: Network, docs: DataFrame, labels: DataFrame, epochs: int = 3, rate: float = 0.05) -> None:
    """Train ``net`` on all labelled ``docs``, side by side in the partitions of their join with ``labels``.

    Each weight moves by the mean of its changes in those partitions that changed it. They
    send the numbers that changed in pieces, which Spark adds up piece by piece. Texts are
    shuffled once.
    """
    known = sorted(r.lang for r in docs.where("lang is not null").select("lang").distinct().collect()) or [""]
    shared = docs.sparkSession.sparkContext.broadcast(net)
    size = 1 << 12

    def further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, counts = pickle.loads(pickle.dumps(shared.value)), 0
        for batch in batches:
            for a in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[a : a + ROWS_AT_ONCE]
                words, firsts = word_buckets(lowered(part["text"]))
                texts = np.split(words, firsts[1:])
                _train(own, texts, part["label"].to_numpy(dtype=float), epochs, rate)
                counts = counts + _word_counts(texts, part["lang"].tolist(), known)
        if isinstance(counts, np.ndarray):
            values = np.concatenate([own.weights() - shared.value.weights(), counts.ravel()])
            at = np.flatnonzero(values)
            pieces, starts = np.unique(at // size, return_index=True)
            yield pd.DataFrame({"piece": pieces, "at": np.split(at % size, starts[1:]), "change": np.split(values[at], starts[1:])})

    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        at = np.concatenate(pieces["at"].tolist())
        total, moved = np.bincount(at, np.concatenate(pieces["change"].tolist()), size), np.bincount(at, minlength=size)
        return pd.DataFrame({"piece": [pieces["piece"].iloc[0]], "total": [total], "moved": [moved]})

    changes = docs.join(labels.hint("merge"), "doc_id").select("text", "lang", "label").mapInPandas(further, "piece int, at array<int>, change array<float>")
    added = changes.groupBy("piece").applyInPandas(add, "piece int, total array<double>, moved array<int>").collect()
    if added:
        weights = net.weights()
        n, end = len(weights), len(weights) + (BUCKETS + 1) * len(known)
        total, moved = np.zeros(end + size), np.ones(end + size)
        for row in added:
            place = slice(row.piece * size, (row.piece + 1) * size)
            total[place], moved[place] = row.total, np.maximum(row.moved, 1)
        net.set_weights(weights + total[:n] / moved[:n])
        counts = total[n:end].reshape(BUCKETS + 1, len(known))
        seen = counts.any(0)
        _learn_languages(net, counts[:, seen] if seen.any() else counts[:, :1])


def _counted_logits(net: Network, docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Labelled rows of ``docs``, and how many of them are toxic, by language and logit in steps of 1/64. Only numbers are joined."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def measure(column: pd.Series) -> pd.DataFrame:
        texts, parts = lowered(column), [pd.DataFrame({"language": [], "logit": []})]
        for a, b in slices(texts):
            words, firsts = word_buckets(texts[a:b])
            logits = np.round(np.clip(shared.value.logits(words, firsts), -500, 500) * 64) / 64
            parts.append(pd.DataFrame({"language": shared.value.language(words, firsts), "logit": logits}))
        return pd.concat(parts)

    measured = with_results(docs.select("doc_id", "text"), ["text"], measure, "language int, logit double").select("doc_id", "result.*")
    counted = measured.join(labels, "doc_id").groupBy("language", "logit")
    return counted.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).toPandas()


def score_texts(docs: DataFrame, model: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``result.score``: how likely each whole text is toxic, calibrated to 0.5. Empty and missing texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"score": shared.value.score(lowered(texts))})

    return with_results(docs, [text], score, "score double")
