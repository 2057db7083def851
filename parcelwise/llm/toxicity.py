"""Toxic spans tagged by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Token labels are derived first: in
a toxic document, a token is toxic if its word, or the first letters of it, occurs in so
many toxic documents and so few others that chance is ruled out. The field learns from
these tokens and their surroundings. Scoring runs forward and backward over a document's
words; the largest marginal is its score, and words with a marginal of one half or more
give the offending offsets.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import bounded_batches, whole_text

SAMPLE_ROWS = 4_000  # labelled documents the model is fitted on, at most
SAMPLE_CHARS = 20_000  # longer documents are left out of that sample, to bound its size
SURROUNDINGS = 12  # words on either side of a toxic one that the field learns from
EVIDENCE = 13.0  # log-odds against chance from which a feature marks tokens as toxic
KEPT = 100_000  # words that a worker remembers before it starts anew

_SIGNS = string.punctuation + string.digits + "«»„“”‘’¡¿…–—"
RESULT = "score double, spans array<struct<start:int,end:int>>"


def features(token: str) -> tuple[str, ...]:
    """The word without case and outer signs, and its first four and five letters."""
    word = token.strip(_SIGNS).lower()
    return (word, *(f"{word[:n]}-" for n in (4, 5) if len(word) > n)) if word else ()


def toxic_features(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Features that stand in toxic documents far more often than chance allows.

    A feature counts once for each pair of neighbours it has, so that copies of a document
    do not add up.
    """
    def contexts(label: bool, known: set[str]) -> Counter:
        seen: set[tuple[str, str, str]] = set()
        for tokens in (text.split() for text, t in zip(texts, toxic, strict=True) if t == label):
            for at, token in enumerate(tokens):
                if not known.isdisjoint(features(token)):
                    around = tokens[at - 1] if at else "", tokens[at + 1] if at + 1 < len(tokens) else ""
                    seen.update((f, *around) for f in features(token) if f in known)
        return Counter(f for f, _, _ in seen)

    if toxic.all() or not toxic.any():
        return set()
    needed = EVIDENCE / np.log(len(toxic) / toxic.sum())  # places that rule out chance
    places = Counter(f for text, t in zip(texts, toxic, strict=True) if t
                     for token in text.split() for f in features(token))
    found = contexts(True, {f for f, n in places.items() if n > needed})
    found = {f: n for f, n in found.items() if n > needed}
    clean = contexts(False, set(found))
    return {f for f, n in found.items() if clean[f] <= 0.02 * n}


class TaggingField:
    """A field over two states, clean and toxic, with a weight per feature and transition."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.bias, self.steps = -4.0, np.zeros((2, 2))
        self.scores: dict[str, float] = {}

    def fit(self, texts: list[str], toxic: np.ndarray, rounds: int = 50, rate: float = 0.3) -> TaggingField:
        marks = toxic_features(texts, toxic)
        names: dict[str, int] = {"": 0}
        rows, labels, width = [], [], 2 * SURROUNDINGS + 1
        rng = np.random.default_rng(0)
        for text, label in zip(texts, toxic, strict=True):
            tokens = text.split()
            tagged = np.array([bool(label) and not marks.isdisjoint(features(t)) for t in tokens], bool)
            centres = np.flatnonzero(tagged)[:3] if tagged.any() else \
                rng.integers(0, len(tokens), 1) if tokens and not label else []
            for centre in centres:
                start = max(0, min(int(centre) - SURROUNDINGS, len(tokens) - width))
                part = [features(t) for t in tokens[start:start + width]]
                if len(part) == width:
                    rows.append([[names.setdefault(f, len(names)) for f in t] + [0] * (3 - len(t)) for t in part])
                    labels.append(tagged[start:start + width])
        if not marks or not rows:
            return self
        x, y = np.array(rows), np.array(labels, float)
        w, params = np.zeros(len(names)), np.concatenate([[self.bias], self.steps.ravel()])
        moments = [np.zeros(len(w) + 5), np.zeros(len(w) + 5)]
        for step in range(1, rounds + 1):
            single, pairs = self._marginals(params[0] + w[x].sum(axis=2), params[1:].reshape(2, 2))
            error = y - single
            gradient = np.concatenate([
                [error.sum()], (self._pair_counts(y) - pairs).ravel(),
                np.bincount(x.ravel(), np.repeat(error.ravel(), 3), len(w)) - 0.1 * w])
            moments[0] += 0.1 * (gradient - moments[0])
            moments[1] += 0.01 * (gradient ** 2 - moments[1])
            move = moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
            params, w = params + rate * move[:5], w + rate * move[5:]
            w[0] = 0.0
        self.bias, self.steps = float(params[0]), params[1:].reshape(2, 2)
        self.weights = {f: float(w[i]) for f, i in names.items() if abs(w[i]) > 0.5 and f}
        return self

    @staticmethod
    def _pair_counts(y: np.ndarray) -> np.ndarray:
        a, b = y[:, :-1], y[:, 1:]
        return np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])

    @staticmethod
    def _marginals(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of the toxic state per token, and expected transitions over all rows."""
        n, length = scores.shape
        odds = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
        move = np.exp(np.clip(steps, -10, 10))
        forward, backward = np.empty((n, length, 2)), np.ones((n, length, 2))
        forward[:, 0] = odds[:, 0]
        for t in range(1, length):
            step = (forward[:, t - 1] @ move) * odds[:, t]
            forward[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            step = (backward[:, t + 1] * odds[:, t + 1]) @ move.T
            backward[:, t] = step / step.sum(axis=1, keepdims=True)
        both = forward * backward
        pairs = forward[:, :-1, :, None] * move * (backward * odds)[:, 1:, None, :]
        return both[:, :, 1] / both.sum(axis=2), (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))

    def token_score(self, token: str) -> float:
        """The weight that a token adds towards the toxic state."""
        score = self.scores.get(token)
        if score is None:
            if len(self.scores) > KEPT:
                self.scores.clear()
            score = self.scores[token] = sum(self.weights.get(f, 0.0) for f in features(token))
        return score

    def tag(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """The largest marginal of a word, and the offsets of words at one half or more."""
        scores = list(map(self.token_score, text.split())) or [0.0]  # a text without words scores like a plain one
        marginals = self._chain(np.array(scores) + self.bias)
        spans = []
        if marginals.max() >= 0.5:
            # str.split() and \s agree on what separates words.
            spans = [m.span() for m, p in zip(re.finditer(r"\S+", text), marginals) if p >= 0.5]
        return float(marginals.max()), spans

    def _chain(self, scores: np.ndarray) -> np.ndarray:
        odds = np.exp(np.clip(scores, -30, 30)).tolist()
        (cc, ct), (tc, tt) = np.exp(np.clip(self.steps, -10, 10)).tolist()
        before, ratio = [], 0.0  # of toxic to clean, given the words up to here
        for i, o in enumerate(odds):
            ratio = o * (ct + tt * ratio) / (cc + tc * ratio) if i else o
            before.append(ratio)
        after, ratio = [], 1.0  # of toxic to clean, given the words behind
        for o in reversed(odds):
            after.append(ratio)
            ratio = (tc + tt * o * ratio) / (cc + ct * o * ratio)
        both = np.array(before) * np.array(after[::-1])
        return both / (1 + both)


def fit_tagger(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
               text_col: str = "text", label_col: str = "toxic", sample_chars: int = SAMPLE_CHARS) -> TaggingField:
    """Fit a field on at most `sample_rows` labelled documents, a quarter of them toxic if there are enough.

    The sample is drawn by a hash of the id from documents of up to `sample_chars` characters. Rows without a text or label are not used; without any
    toxic document the field finds nothing toxic.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .where(F.col("text").isNotNull() & (F.length("text") <= sample_chars))
    judged = texts.select("id").join(
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")), "id")

    def drawn(toxic: int, rows: int) -> DataFrame:
        return judged.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(rows)

    chosen = drawn(1, sample_rows // 4).union(drawn(0, sample_rows - sample_rows // 4))
    sample = texts.join(F.broadcast(chosen), "id").orderBy("id").collect()  # no more than `sample_rows` ids
    return TaggingField().fit([r["text"] for r in sample], np.array([r["toxic"] for r in sample], bool))


def score_toxicity(docs: DataFrame, tagger: TaggingField, text_col: str = "text") -> DataFrame:
    """The rows of `docs` with `toxicity`: a struct of the `score` (0 to 1) and the toxic `spans`.

    Spans are character offsets. Null and empty texts get the score of a plain word and no
    spans. An existing column named `toxicity` is replaced.
    """
    bounded_batches(docs.sparkSession)
    tagger.scores = {}
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # bounded by the sample's words

    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.tag(text) for text in texts]
            yield pd.DataFrame({"score": [s for s, _ in found],
                                "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in found]})

    return docs.withColumn("toxicity", score(whole_text(text_col)))
