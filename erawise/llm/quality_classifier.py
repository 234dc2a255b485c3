"""Document quality by a support vector machine on n-gram indicators with naive Bayes scaling.

Each text becomes the set of its one- to three-grams of word shapes (letter case, digits,
punctuation, and whether a word repeats the one before it). An indicator is worth the logarithm of
its share among good documents over its share among bad ones; a linear hinge-loss model over these
values is then fitted by dual coordinate descent.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erawise.llm.labelled import held_out, labelled_sample
from erawise.llm.texts import map_texts
from erawise.session import materialize

# Documents that the model is fitted on, at most.
FIT_DOCUMENTS = 12_000
MIN_DOCUMENTS = 3
_CLASSES = bytes(
    0x61 if chr(b).islower() and b < 128 or b >= 128 else 0x41 if 65 <= b <= 90
    else 0x30 if 48 <= b <= 57 else b for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


class _Shapes(dict):
    """Shapes of words, worked out once per batch of texts."""

    def __missing__(self, word: bytes) -> bytes:
        shape = self[word] = _RUN.sub(rb"\1\1", word.translate(_CLASSES))[:12]
        return shape


def shape_ngrams(text: bytes, shapes: dict) -> set[bytes]:
    """The distinct one- to three-grams of a text's word shapes; ``=`` stands for a repeated word."""
    words = text.split()
    row = [b"=" if w == before else shapes[w] for w, before in zip(words, [b"", *words])]
    return {*row, *map(b" ".join, set(zip(row, row[1:]))),
            *map(b" ".join, set(zip(row, row[1:], row[2:])))}


def count_ratios(sample: DataFrame) -> dict[bytes, float]:
    """The log-count ratio of every n-gram in at least ``MIN_DOCUMENTS`` rows of ``text, label``."""
    def grams(texts):
        shapes = _Shapes()
        return [[list(shape_ngrams(t, shapes)) for t in texts]]

    held = map_texts(sample, grams, "grams array<binary>", keep=["label"])
    counts = (held.select("label", F.explode("grams").alias("gram")).groupBy("gram")
              .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
              .where(F.col("good") + F.col("bad") >= MIN_DOCUMENTS).orderBy("gram").collect())
    good, bad = (np.array([r[k] for r in counts], float) + 1 for k in ("good", "bad"))
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    return {bytes(r.gram): float(x) for r, x in zip(counts, ratios)}


def fit(columns: list[np.ndarray], labels: list[int], ratio: np.ndarray, cost: float = 1.0,
        epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and constant from the n-gram numbers of each text, by dual coordinate descent.

    With labels of one class only, every text gets that class; without any, every score is 0.5.
    """
    weights, constant = np.zeros(len(ratio)), 0.0
    if len(set(labels)) < 2:
        return weights, 2.0 * (2 * labels[0] - 1) if labels else 0.0
    values = [ratio[c] / max(1.0, np.linalg.norm(ratio[c])) for c in columns]
    alpha, order = np.zeros(len(labels)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(labels)):
            c, x, y = columns[i], values[i], 2 * labels[i] - 1
            gradient = y * (weights[c] @ x + constant) - 1
            step = np.clip(alpha[i] - gradient / (x @ x + 1), 0, cost) - alpha[i]
            alpha[i] += step
            weights[c] += step * y * x
            constant += step * y
    return weights, float(constant)


def margin(grams: set[bytes], model: dict[bytes, tuple[float, float]], constant: float) -> float:
    """The signed distance of a text from the boundary; positive means good."""
    pairs = [model[g] for g in grams if g in model]
    total, norm = sum(w * r for w, r in pairs), sum(r * r for _, r in pairs) ** 0.5
    return constant + total / max(1.0, norm)


def score_quality(docs: DataFrame, labels: DataFrame, modulus: int = 3, fold: int = 1,
                  fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, quality``) teaches from rows outside the held-out fold, of which at most
    ``fit_documents`` are used; null labels are ignored. ``score`` lies between 0 and 1. Null and
    empty texts have no n-grams and get the score of the model's constant; without labels every
    score is 0.5. Repeated rows are scored alike, once each.
    """
    sample = materialize(labelled_sample(docs, labels, "quality", modulus, fold, fit_documents), "sample")
    ratios = count_ratios(sample)
    index = {gram: i for i, gram in enumerate(ratios)}

    def numbers(texts):
        shapes = _Shapes()
        return [[[index[g] for g in shape_ngrams(t, shapes) if g in index] for t in texts]]

    rows = map_texts(sample, numbers, "grams array<int>", keep=["label"]).toPandas()
    weights, constant = fit(list(rows.grams), [*map(int, rows.label)], np.array([*ratios.values()]))
    model = {g: (float(weights[i]), ratios[g]) for g, i in index.items()}

    def score(texts):
        shapes = _Shapes()
        margins = np.array([margin(shape_ngrams(t, shapes), model, constant) for t in texts], float)
        scores = 1 / (1 + np.exp(-2 * margins))
        return [scores, (scores >= 0.5).astype(np.int32)]

    scored = map_texts(docs, score, "score double, predicted int")
    return scored.select("doc_id", held_out(modulus, fold).alias("held_out"), "score", "predicted")
