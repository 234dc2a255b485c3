"""The probability of whole documents under a recurrent language model and under word counts.

Words are counted over all training documents, and the model learns from all of them: every task
fits a copy on its documents, and the copies' average is what the next round starts from. The model
knows the most frequent words; for any other it predicts that one follows, and the counts say which,
so every text has a probability. Frequent words' counts travel with the tasks. Rare ones are looked
up by a join, which only carries the few words that the frequent ones leave.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erawise.llm import recurrent_model
from erawise.llm.labelled import held_out
from erawise.llm.texts import map_texts
from erawise.llm.word_counts import frequent_words
from erawise.session import materialize

# Distinct words whose counts are sent to every task, at most.
FREQUENT_WORDS = 200_000
# Words that the recurrent model tells apart, at most, and how often each must occur.
MODEL_WORDS, MODEL_COUNT = 8_192, 10
# Rounds of fitting; each takes its own share of the training documents, so every one is read once.
ROUNDS = 3
# Numbers of the model that travel in one row while copies are averaged.
PIECE = 2_048
END = b" "  # no word holds a space
OTHER = 0


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased, and the end."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts of ``docs``."""
    def count(batches):
        for batch in batches:
            seen = Counter()
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(tokens(text or b""))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                             names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _averaged(taught: DataFrame, parts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``parts`` (a model and its step sizes) after each task has fitted a copy on its rows of ``taught``.

    Copies weigh by the words that they learned from. They are added up piece by piece in tasks, so
    the driver receives one model, however many tasks there are.
    """
    def fit(batches):
        own = {k: v.copy() for k, v in parts.items()}
        model, squares = ({k[1]: v for k, v in own.items() if k[0] == kind} for kind in ("model", "squares"))
        texts = (np.frombuffer(t, np.uint16) for batch in batches for t in batch.column(0).to_pylist())
        if seen := recurrent_model.learn(model, squares, texts):
            flat = np.concatenate([v.ravel() for v in own.values()])
            cut = [flat[i:i + PIECE].tobytes() for i in range(0, len(flat), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cut)), pa.int32()), pa.array([seen] * len(cut), pa.int64()),
                                              pa.array(cut, pa.binary())], names=["piece", "seen", "values"])

    def average(batches):
        sums = {}
        for batch in batches:
            for piece, seen, values in zip(*(c.to_pylist() for c in batch.columns)):
                words, total = sums.get(piece, (0, 0.0))
                sums[piece] = words + seen, total + seen * np.frombuffer(values, np.float32).astype(np.float64)
        means = [(total / words).astype(np.float32).tobytes() for words, total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(means, pa.binary())],
                                         names=["piece", "values"])

    copies = taught.select("numbers").mapInArrow(fit, "piece int, seen long, values binary")
    means = copies.repartition("piece").mapInArrow(average, "piece int, values binary").toPandas()
    if means.empty:
        return parts
    flat = np.frombuffer(b"".join(means.sort_values("piece")["values"]), np.float32)
    ends = np.cumsum([v.size for v in parts.values()])
    return {k: v.reshape(parts[k].shape) for k, v in zip(parts, np.split(flat, ends[:-1]))}


def fit_model(taught: DataFrame, word_counts: np.ndarray, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """A recurrent model of all texts of ``taught``, whose ``numbers`` hold 16-bit word numbers.

    ``word_counts`` says how often each number occurs. Rows are dealt to the rounds by a hash.
    """
    model = recurrent_model.new_model(word_counts)
    parts = {("model", k): v for k, v in model.items()}
    parts |= {("squares", k): v for k, v in recurrent_model.new_squares(model).items()}
    for turn in range(rounds):
        parts = _averaged(taught.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == turn), parts)
    return {k: v for (kind, k), v in parts.items() if kind == "model"}


def score_documents(docs: DataFrame, modulus: int = 10, fold: int = 0, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Rows of the held-out fold teach nothing; the model learns from all others. ``base_score`` is the
    base-10 logarithm of the text's probability by word counts, with 0.1 added to each, ``score``
    that of the recurrent model. A null or empty text is an end alone. Without training rows nothing
    is known and all words are equally likely. Repeated rows are scored alike, once each.
    """
    counts = materialize(count_words(docs.where(~held_out(modulus, fold))), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts, FREQUENT_WORDS)
    top_counts = top.n.to_numpy(np.float64)
    places, last = {bytes(w): i for i, w in enumerate(top.word)}, len(top)
    logs = np.append(np.log10((top_counts + 0.1) / (total + 0.1 * (distinct + 1))), 0.0)
    known = min(MODEL_WORDS - 1, int((top_counts >= MODEL_COUNT).sum()))
    rest = math.log10(max(1e-12, 1 - (10 ** logs[:known]).sum()))

    def number(texts):
        found = []
        for text in texts:
            words = tokens(text)
            at = np.fromiter(map(places.get, words, repeat(last)), np.int32, len(words))
            rare, chances = np.flatnonzero(at == last), logs[at]
            other = at >= known
            found.append((len(words), len(words) - len(rare), chances.sum(), chances[other].sum() - rest * other.sum(),
                          np.where(other, OTHER, at + 1).astype(np.uint16).tobytes(), [words[i] for i in rare]))
        return [*zip(*found)] or [[]] * 6

    numbered = map_texts(docs, number, "n_tokens long, n_frequent long, base double, extra double, numbers binary, "
                                       "rare array<binary>")
    numbered = materialize(numbered.withColumn("row", F.monotonically_increasing_id()), "numbered")
    model = fit_model(numbered.where(~held_out(modulus, fold)),
                      np.array([total - top_counts[:known].sum(), *top_counts[:known]]), rounds)

    def score(texts):
        return [recurrent_model.score(model, [np.frombuffer(t, np.uint16) for t in texts]) / math.log(10)]

    scored = map_texts(numbered, score, "own double", text_col="numbers",
                       keep=["doc_id", "row", "n_tokens", "n_frequent", "base", "extra"])
    rare = numbered.select("row", F.explode("rare").alias("word"))
    looked_up = rare.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    chance = F.log10((F.col("n") + 0.1) / F.lit(total + 0.1 * (distinct + 1)))
    per_row = looked_up.groupBy("row").agg(F.sum(chance).alias("rest"), F.count_if(F.col("n") > 0).alias("found"))
    added = F.coalesce("rest", F.lit(0.0))
    return scored.join(per_row, "row", "left").select(
        "doc_id", held_out(modulus, fold).alias("held_out"), "n_tokens",
        (F.col("n_frequent") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + added).alias("base_score"),
        (F.col("own") + F.col("extra") + added).alias("score"))
