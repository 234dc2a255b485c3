"""Toxic documents by a classifier that is held to equal scores when groups of people are swapped.

A logistic model over the distinct words of a text and their beginnings. For every labelled
sentence that names a group of people, a counterfactual sentence names another group of the same
kind; the squared difference of the two scores is added to the loss. A neutral mention of a group
then can't become evidence of toxicity, however often insults stand beside it in the labels.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erawise.llm.labelled import held_out, labelled_sample
from erawise.llm.texts import map_texts
from erawise.session import materialize

# Documents that the model is fitted on, at most.
FIT_DOCUMENTS = 8_000
FEATURES = 1 << 18
BEGINNINGS = (4, 5, 6)
# A feature counts if at least so many labelled texts have it and its chi-square is so large.
LEAST_TEXTS, LEAST_CHI_SQUARE = 5, 20.0
# Terms that name groups of people, by kind; within a kind each can take another's place.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "lesbian", "straight", "bisexual"),
    ("immigrants", "refugees", "citizens"), ("young", "old"), ("deaf", "blind", "disabled"),
)
# A-Z lower-cased; ASCII characters that are no letters stand between words.
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_SENTENCE = re.compile(rb"[^.!?\n]+")


def features(word: bytes) -> list[int]:
    """Hashed features of a word: the word itself and its beginnings."""
    parts = {word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) >= n)}
    return [zlib.crc32(p) % FEATURES for p in parts]


def distinct_words(text: bytes) -> set[bytes]:
    return set(text.translate(_LETTERS).split())


def text_features(text: bytes) -> list[int]:
    return [f for word in distinct_words(text) for f in features(word)]


def swapped_features(text: bytes, terms=IDENTITY_TERMS) -> list[list[int]]:
    """For every sentence that names a group: its features, then those with the groups swapped."""
    other = {a.encode(): b.encode() for kind in terms for a, b in zip(kind, (*kind[1:], kind[0]))}
    pairs = []
    lower = text.lower()
    if not other.keys() & set(re.findall(rb"\w+", lower)):
        return pairs
    swap = re.compile(rb"\b(" + b"|".join(sorted(other, key=len, reverse=True)) + rb")\b")
    for sentence in _SENTENCE.findall(lower):
        changed = swap.sub(lambda m: other[m[0]], sentence)
        if changed != sentence:
            pairs += [text_features(sentence), text_features(changed)]
    return pairs


def _rows(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all rows end to end, and the row of each."""
    lengths = [len(x) for x in lists]
    flat = np.fromiter((f for x in lists for f in x), np.int32, sum(lengths))
    return flat, np.repeat(np.arange(len(lists), dtype=np.int32), lengths)


def fit(texts: list, labels: list[int], pairs: list, swap_penalty: float = 1.0,
        decay: float = 1e-2, steps: int = 80, rate: float = 0.3) -> np.ndarray:
    """Weights of the hashed features, the constant last, by adaptive gradient descent.

    With labels of one class only, every text gets that class; without any, every score is 0.5.
    """
    weights = np.zeros(FEATURES + 1)
    if len(set(labels)) < 2:
        weights[-1] = 4.0 * (2 * labels[0] - 1) if labels else 0.0
        return weights
    y = np.array(labels, float)
    flat, row = _rows(texts)
    swapped, of = _rows(pairs)
    sign = np.where(of % 2, -1.0, 1.0)
    squares = np.full(FEATURES + 1, 1e-8)
    weights[-1] = np.log(y.mean() / (1 - y.mean()))
    for _ in range(steps):
        margins = np.bincount(row, weights[flat], len(y)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - y) / len(y)
        gradient = np.append(np.bincount(flat, error[row], FEATURES), error.sum())
        if len(pairs):
            gap = np.bincount(of // 2, sign * weights[swapped], len(pairs) // 2)
            gradient[:-1] += np.bincount(swapped, swap_penalty * 2 * sign * gap[of // 2], FEATURES) / len(gap)
        gradient[:-1] += decay * weights[:-1] / len(y)
        squares += gradient ** 2
        weights -= rate * gradient / np.sqrt(squares)
    return weights


def telling_features(sample: DataFrame) -> set[int]:
    """Features of ``text`` that depend on ``label``, by their chi-square among the texts that have them."""
    rows, share = sample.agg(F.count("*"), F.avg("label")).first()
    if not rows or share in (0, 1):
        return set()
    held = map_texts(sample, lambda texts: [[sorted(set(text_features(t))) for t in texts]],
                     "features array<int>", keep=["label"])
    counts = held.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    gap, spread = F.col("toxic") - F.col("texts") * share, F.col("texts") * share * (1 - share)
    telling = counts.where((F.col("texts") >= LEAST_TEXTS) & (gap * gap / spread > LEAST_CHI_SQUARE))
    return {r.feature for r in telling.select("feature").collect()}


def train(docs: DataFrame, labels: DataFrame, modulus: int = 5, fold: int = 0,
          fit_documents: int = FIT_DOCUMENTS, terms=IDENTITY_TERMS) -> np.ndarray:
    """Weights fitted on at most ``fit_documents`` labelled rows outside the held-out fold."""
    sample = materialize(labelled_sample(docs, labels, "toxic", modulus, fold, fit_documents), "sample")
    telling = telling_features(sample)

    def compute(texts):
        kept = lambda found: [f for f in found if f in telling]
        return [[kept(text_features(t)) for t in texts],
                [[*map(kept, swapped_features(t, terms))] for t in texts]]

    rows = map_texts(sample, compute, "features array<int>, swapped array<array<int>>", keep=["label"]).toPandas()
    return fit(list(rows.features), list(rows.label), [x for r in rows.swapped for x in r])


def _scores(texts: list[bytes], weights: dict[int, float], constant: float) -> np.ndarray:
    class Worth(dict):
        """The sum of a word's weights, worked out once per batch of texts."""

        def __missing__(self, word):
            worth = self[word] = sum(weights.get(f, 0.0) for f in features(word))
            return worth

    worth = Worth()
    margins = constant + np.array([sum(map(worth.__getitem__, distinct_words(t))) for t in texts], float)
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _scorer(weights: np.ndarray):
    known = {int(i): float(weights[i]) for i in np.flatnonzero(weights[:-1])}
    return lambda texts: _scores(texts, known, float(weights[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, modulus: int = 5, fold: int = 0,
                   fit_documents: int = FIT_DOCUMENTS, terms=IDENTITY_TERMS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, toxic``) teaches from rows outside the held-out fold, of which at most
    ``fit_documents`` are used; null labels are ignored. ``score`` lies between 0 and 1, and
    ``predicted`` is 1 from 0.5 on. Null and empty texts get the score of the model's constant;
    without labels every score is 0.5. Repeated rows are scored alike, once each.
    """
    scorer = _scorer(train(docs, labels, modulus, fold, fit_documents, terms))
    scored = map_texts(docs, lambda texts: [scorer(texts)], "score double")
    return scored.select("doc_id", held_out(modulus, fold).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` with a score below ``threshold``, or all while there are no labels."""
    weights = train(docs, labels, **options)
    if not weights.any():
        return docs
    scorer = _scorer(weights)
    scored = map_texts(docs, lambda texts: [scorer(texts)], "__score__ double", keep=docs.columns)
    return scored.where(F.col("__score__") < threshold).drop("__score__")
