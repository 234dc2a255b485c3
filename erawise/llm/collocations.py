"""Phrases whose words stand together more often than chance explains.

Texts go into shards of a few million words. A shard's word positions are sorted by the words that
start there, as in an FM-index: all occurrences of a phrase then form one interval of rows, and every
row knows the row of the position one word further right (the inverse of the Burrows-Wheeler
transform's last-to-first mapping). Intervals grow by a word at both ends at once: a row belongs to a
longer phrase if it lies in the interval of the phrase without its last word, and its right neighbour
in the interval of the phrase without its first word.

Counts are summed over all shards after every step, and only phrases that are frequent everywhere
together grow further. No longer phrase is lost by that, since it is never more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erawise.session import materialize

MIN_COUNT, LONGEST, TOP = 100, 5, 2000
# Text that a task collects before it indexes the language with most of it, in bytes.
SHARD_BYTES = 24 << 20
# Lower-cases A-Z, makes a tab a space and every character that ends a piece a line feed.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
# Shares into which the phrases of a language are dealt before its best are chosen.
SHARES = 64
INDEX = "shard long, lang string, steps binary, phrase string, start int, n int"


def _ranks(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of the pairs ``(high, low)``, and the order that sorts them."""
    key = high << 32 | low
    order = np.argsort(key)
    key = key[order]
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
    return ranks, order


def index_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """``steps`` of the sorted rows, and every word with the start and length of its interval."""
    text = b"\n".join([*texts, b""]).translate(FOLD).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([text], pa.large_binary()), b" ").flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    ids, words = words.indices.to_numpy().astype(np.int64), words.dictionary
    end = pc.index(words, pa.scalar(b"\n", words.type)).as_py()
    ids = ids[(ids != end) | (np.roll(ids, -1) != end)]
    ids = np.append(ids, end)
    two, _ = _ranks(ids, np.roll(ids, -1))
    four, _ = _ranks(two, np.roll(two, -2))
    _, order = _ranks(four, np.roll(ids, -4))
    row = np.empty(len(ids), np.int32)
    row[order] = np.arange(len(ids), dtype=np.int32)
    counts = np.bincount(ids, minlength=len(words))
    starts, real = np.cumsum(counts) - counts, np.arange(len(words)) != end
    return row[(order + 1) % len(ids)], words.filter(pa.array(real)), starts[real], counts[real]


def grow_phrases(steps: np.ndarray, phrases: pa.Array, starts: np.ndarray, counts: np.ndarray
                 ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """All phrases that are one word longer and consist of two of ``phrases``, with their intervals.

    Rows outside the given intervals can't be part of longer phrases. They are left out of the ``steps``
    returned, which the new intervals refer to; a step to such a row becomes -1.
    """
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = np.repeat(starts, counts) + within
    phrase_at = np.full(len(steps) + 1, -1, np.int32)  # the last entry is that of step -1
    phrase_at[rows] = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
    kept = np.flatnonzero(phrase_at >= 0)
    new_row = np.full(len(phrase_at), -1, np.int32)
    new_row[kept] = np.arange(len(kept), dtype=np.int32)
    head, tail = phrase_at[kept], phrase_at[steps[kept]]
    changed = np.ones(len(kept), bool)
    changed[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])
    first = np.flatnonzero(changed)
    lengths = np.diff(np.append(first, len(kept)))
    whole = tail[first] >= 0
    first, lengths = first[whole], lengths[whole]
    last_words = pc.replace_substring_regex(phrases, pattern="^.* ", replacement="")
    longer = pc.binary_join_element_wise(phrases.take(pa.array(head[first])), last_words.take(pa.array(tail[first])), " ")
    return new_row[steps[kept]], longer, first, lengths


def _table(shard: int, lang: str, steps: np.ndarray, phrases: pa.Array, starts: np.ndarray,
           counts: np.ndarray) -> pa.Table:
    """A row with the index itself and one for each phrase. Neighbouring steps are stored as differences,
    which are small, since the steps of a word's rows ascend."""
    n = len(phrases)
    packed = np.diff(steps, prepend=np.int32(0)).tobytes()
    columns = [pa.array([shard] * (n + 1), pa.int64()), pa.array([lang] * (n + 1), pa.string()),
               pa.concat_arrays([pa.array([packed], pa.binary()), pa.nulls(n, pa.binary())]),
               pa.concat_arrays([pa.nulls(1, pa.string()), phrases.cast(pa.string())]),
               pa.array(np.append(0, starts), pa.int32()), pa.array(np.append(0, counts), pa.int32())]
    return pa.table(columns, names=["shard", "lang", "steps", "phrase", "start", "n"])


def index_shards(docs: DataFrame) -> DataFrame:
    """The index of every shard and the interval of each of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes, shard = {}, {}, TaskContext.get().partitionId() << 32

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            nonlocal shard
            sizes.pop(lang)
            yield from _table(shard, lang, *index_words(held.pop(lang))).to_batches()
            shard += 1

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                text = text.as_py()
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sum(sizes.values()) > SHARD_BYTES:
                    yield from flush(max(sizes, key=sizes.get))
        for lang in list(held):
            yield from flush(lang)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, INDEX)


def _grow_shard(index: pa.Table, live: pa.Table) -> pa.Table:
    if not len(index) or not len(live):
        return pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("steps", pa.binary()), ("phrase", pa.string()),
                          ("start", pa.int32()), ("n", pa.int32())]).empty_table()
    steps = np.cumsum(np.frombuffer(index["steps"][0].as_py(), np.int32), dtype=np.int32)
    grown = grow_phrases(steps, live["phrase"].combine_chunks(), live["start"].to_numpy().astype(np.int64),
                         live["n"].to_numpy().astype(np.int64))
    return _table(index["shard"][0].as_py(), index["lang"][0].as_py(), *grown)


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, a`` of all phrases with ``a >= min_count`` occurrences and at most
    ``longest`` words (five, as rows are sorted by that many), and ``lang, n`` with all words counted."""
    stored = materialize(index_shards(docs), "phrase-index")
    totals = stored.where("phrase IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    everywhere = F.sum("n").over(Window.partitionBy("lang", "phrase"))  # one row per shard
    phrases = None
    for words in range(1, longest + 1):
        live = stored.where("phrase IS NOT NULL").drop("steps").withColumn("a", everywhere)
        live = materialize(live.where(F.col("a") >= min_count), "phrases")
        frequent = live.groupBy("lang", "phrase").agg(F.max("a").alias("a")).withColumn("words", F.lit(words))
        phrases = phrases.unionByName(frequent) if phrases else frequent
        if words < longest:
            index = stored.where("steps IS NOT NULL").select("shard", "lang", "steps")
            live = live.select(F.col("shard").alias("of"), "phrase", "start", "n")
            stored = materialize(index.groupBy("shard").cogroup(live.groupBy("of")).applyInArrow(_grow_shard, INDEX),
                                 "phrase-index")
    phrases = materialize(phrases, "phrases")
    return phrases, totals


def _part(first: Column | int, words: Column) -> Column:
    return F.call_function("substring_index", words, F.lit(" "), first)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two or more words lies within a piece, which ends at ``.,;:!?`` or a line break, and occurs
    ``a >= min_count`` times, overlaps included. Cut in two, its parts occur ``l`` and ``r`` times; of all cuts
    the one with the lowest ``score = floor(1000 * a * n / (l * r))`` counts, where ``n`` is the number of the
    language's words. Phrases that only occur inside one longer phrase are left out. Only ``lang`` and ``text``
    are read. A null language is ``und``; null and empty texts hold no word, and repeated rows count again.
    """
    phrases, totals = count_phrases(docs, min_count, longest)
    counts = phrases.select("lang", "phrase", "a")
    longer = (phrases.where("words > 2")
              .select("lang", "a", F.explode(F.array(_part(F.col("words") - 1, F.col("phrase")),
                                                     _part(1 - F.col("words"), F.col("phrase")))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    candidates = (phrases.where("words > 1").join(longer, ["lang", "phrase"], "left")
                  .where("within IS NULL OR within < a").drop("within"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _part(F.col("k"), F.col("phrase")),
                             "right": _part(F.col("k") - F.col("words"), F.col("phrase"))})
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    wide = lambda c: F.col(c).cast("decimal(17,0)")
    cuts = cuts.withColumns({"_over": wide("a") * wide("n") * 1000, "_under": wide("l") * wide("r")})
    scored = (cuts.withColumn("score", F.expr("_over div _under"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    scored = (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best)))
              .where(F.col("rank") <= top))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
