"""Passages that repeat across documents, found by compact windows over min-hashes.

A text is read as overlapping runs of ``RUN`` words. Under one hash function, all its subsequences
whose smallest hash lies at the same place form a compact window: that place with the widest stretch
around it in which nothing is smaller, a node of the Cartesian tree over the hashes. Two documents
that share a passage have windows around it with the same smallest hash. Windows that agree under
several hash functions, at about the same distance, are then compared word by word. Each value is only
compared with the widest window of the first document that has it, so a passage in m documents gives
m - 1 comparisons. That document may share less than the passage and hide others that share it all: what
has no match by then is compared with every earlier document that also has the words beside the smallest hash.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erawise.llm.texts import map_texts
from erawise.operators.keys import sized_broadcast
from erawise.session import materialize

RUN, LEAST_WORDS, SIMILARITY = 5, 50, 0.8
FUNCTIONS, LEAST_FUNCTIONS = 4, 2
# Windows that one without a match is first compared with, in its group.
FIRST_COMPARED = 4
# Parts of documents whose places are sent to every task, at most; beyond that, texts are shuffled to them.
BROADCAST_PARTS = 4_000_000
# Text hashed at once, in bytes; its words stay whole.
BLOCK_BYTES = 1 << 20
_WORD = r"[^\x20\x09-\x0D]+"
_BLANK, _BASE = re.compile(rb"\s"), 0xD1342543DE82EF95
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@lru_cache(64)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for every word: a polynomial in its bytes, read off running sums over the whole text."""
    data = np.frombuffer(text, np.uint8)
    blank = (data == 32) | ((data > 8) & (data < 14))
    padded = np.ones(len(data) + 2, bool)
    padded[1:-1] = blank
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(10, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, size)[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts]
    return (hashes ^ (hashes >> np.uint64(32))) * _FACTORS[1]


def run_hashes(text: bytes) -> np.ndarray:
    """A hash for every run of ``RUN`` words, A-Z lower-cased."""
    text, blocks, start = text.lower(), [], 0
    while start < len(text):
        blank = _BLANK.search(text, start + BLOCK_BYTES)
        end = blank.end() if blank else len(text)
        blocks.append(word_hashes(text[start:end]))
        start = end
    hashes = np.concatenate(blocks) if blocks else np.zeros(0, np.uint64)
    n = max(0, len(hashes) - RUN + 1)
    total = np.zeros(n, np.uint64)
    for i in range(RUN):
        total = (total ^ hashes[i:i + n]) * _FACTORS[0]
        total ^= total >> np.uint64(29)
    return total


def compact_windows(hashes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(at, left, right)`` of all windows of at least ``least`` hashes, the smallest being at ``at``.

    Only the smallest hash of some stretch of ``least`` can have a window, and only another such
    hash can end it. Equal hashes are told apart by their place.
    """
    n = len(hashes)
    if n < least:
        return []
    bits = np.uint64(n.bit_length())
    low, width = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64), 1
    keys = low
    while 2 * width <= least:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:n - least + 1], low[least - width:])
    places = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    places = places[np.flatnonzero(np.diff(places, prepend=-1))]
    found, open_ = [], []  # open_: (key, at, left) of windows that nothing has ended yet
    for at, key in zip(places.tolist(), keys[places].tolist()):
        while open_ and open_[-1][0] > key:
            _, before, left = open_.pop()
            found.append((before, left, at - 1))
        open_.append((key, at, open_[-1][1] + 1 if open_ else 0))
    return found + [(at, left, n - 1) for _, at, left in open_]


def _aligned(ours: np.ndarray, theirs: np.ndarray, shifts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal runs, ascending on both sides, where ``ours`` lies one of ``shifts`` behind ``theirs``."""
    at, other = [], []
    for shift in shifts:
        lo, hi = max(0, shift), min(len(ours), len(theirs) + shift)
        at.append(lo + np.flatnonzero(ours[lo:hi] == theirs[lo - shift:hi - shift]) if hi > lo else np.zeros(0, np.int64))
        other.append(at[-1] - shift)
    at, other = np.concatenate(at), np.concatenate(other)
    if len(shifts) == 1:
        return at, other
    order = np.lexsort((-other, at))
    at, other = at[order], other[order]
    ends, last, before = [], [], []  # the longest ascending chain: smallest end for each length
    for i, place in enumerate(other.tolist()):
        k = bisect_left(ends, place)
        before.append(last[k - 1] if k else -1)
        ends[k:k + 1], last[k:k + 1] = [place], [i]
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return at[chain[::-1]], other[chain[::-1]]


def shared_segments(ours: np.ndarray, theirs: np.ndarray, shifts: list[int], least: int,
                    similarity: float) -> list[tuple[int, int, int, float]]:
    """``(start, end, other_start, similarity)`` of the longest stretches that two lists share.

    A stretch starts and ends with runs that both have, and what it spans on either side has the
    Jaccard ``similarity``. Its parts may lie at different ``shifts``, as after an inserted word.
    A stretch that falls short because runs recur in it is searched again for parts without any
    difference, and what no stretch covers is searched at each shift alone.
    """
    found, free = [], np.ones(len(ours), bool)
    for chosen in [shifts, *([s] for s in shifts if len(shifts) > 1)]:
        at, other = _aligned(ours, theirs, chosen)
        at, other = at[free[at]], other[free[at]]
        parts = [(0, len(at), similarity)]
        while parts:
            lo, hi, wanted = parts.pop()
            if hi - lo < 2 or at[hi - 1] - at[lo] + 1 < least:
                continue
            a, b = at[lo:hi], other[lo:hi]
            # From match p to match q the similarity is reached where level[p] <= level[q] + 1 - wanted.
            level = (1 + wanted) * np.arange(hi - lo) - wanted * (a + b)
            first = np.searchsorted(-np.minimum.accumulate(level), -(level + 1 - wanted + 1e-6))
            spans = np.minimum(a - a[first], b - b[first]) + 1
            q = int(np.argmax(spans))
            p = int(first[q])
            if spans[q] < least:
                continue
            own, their = set(ours[a[p]:a[q] + 1].tolist()), set(theirs[b[p]:b[q] + 1].tolist())
            alike = len(own & their) / len(own | their)
            if alike >= similarity:
                found.append((int(a[p]), int(a[q]) + 1, int(b[p]), alike))
                free[a[p]:a[q] + 1] = False
            elif wanted < 1:
                parts.append((lo + p, lo + q + 1, 1.0))
            parts += [(lo, lo + p, wanted), (lo + q + 1, hi, wanted)]
    return found


def _beside(runs: np.ndarray, at: np.ndarray, side: int) -> np.ndarray:
    """A short hash, above 0, of the nine words before (``side`` -1) or after (1) the runs ``at``; 0 past the text's ends."""
    near, far = at + side * RUN, at + side * (2 * RUN - 1)
    inside = (far >= 0) & (far < len(runs))
    near, far = np.where(inside, near, at), np.where(inside, far, at)
    mixed = (runs[near] * _FACTORS[2]) ^ (runs[far] * _FACTORS[3])
    return np.where(inside, (mixed >> np.uint64(49)).astype(np.int64) + 1, 0)


def _windows(docs: DataFrame, least: int) -> DataFrame:
    def windows(text: bytes) -> np.ndarray:
        runs, found = run_hashes(text), []
        for k in range(FUNCTIONS):
            mixed = (runs ^ (runs >> np.uint64(31))) * _FACTORS[k]
            places = np.array(compact_windows(mixed, least), np.int64).reshape(-1, 3)
            at = places[:, 0]
            values = (mixed[at] >> np.uint64(3)).astype(np.int64) * FUNCTIONS + k
            found.append(np.column_stack([values, places, _beside(runs, at, -1), _beside(runs, at, 1)]))
        return np.concatenate(found)

    def compute(texts):
        found = [*map(windows, texts)]
        return [[w[:, 0] for w in found], *([w[:, i].astype(np.int32) for w in found] for i in range(1, 6))]

    columns = ("at", "left", "right", "words_before", "words_after")
    found = map_texts(docs, compute, ", ".join(["value array<long>", *(f"{c} array<int>" for c in columns)]))
    return found.select("doc_id", F.inline(F.arrays_zip("value", *columns)))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, start, end, first_doc_id, first_start, similarity`` for every repeated passage.

    A row tells that words ``start`` to ``end`` (exclusive) of a document repeat words of an earlier
    one from about ``first_start`` on: at least ``least_words`` words, with that Jaccard similarity
    over runs of five. The first document with a passage has no row for it, nor have passages
    repeated within one document alone. A copy of an earlier text is one passage. Null, empty and short texts have no passages; rows without an
    id or repeating one are one document.
    """
    least = least_words - RUN + 1
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    copies = materialize(_copies(docs), "copies")
    known = sized_broadcast(copies)
    whole = docs.join(known, "doc_id").select(
        "doc_id", F.lit(0).alias("start"), F.regexp_count("text", F.lit(_WORD)).alias("end"), "first_doc_id",
        F.lit(0).alias("first_start"), F.lit(1.0).alias("similarity")).where(F.col("end") >= least_words)
    docs = docs.join(known, "doc_id", "left_anti")
    windows = materialize(_windows(docs, least), "windows")
    # The widest window of the first document, stored so that a value held by many rows can be split.
    widest = F.min(F.struct("doc_id", F.col("left") - F.col("right"), "at", "left", "right")).alias("w")
    firsts = windows.groupBy("value").agg(widest, F.max("doc_id").alias("last")).where("w.doc_id < last")
    firsts = materialize(firsts.select("value", F.col("w.doc_id").alias("first"), *(
        F.col(f"w.{c}").alias(f"first_{c}") for c in ("at", "left", "right"))), "firsts")
    shared = materialize(_overlaps(windows.join(firsts, "value"), F.pmod("value", F.lit(FUNCTIONS)).cast("int"),
                                   "value", "at", "left", "right", "words_before", "words_after"), "shared")
    hits = shared.where("doc_id <> first").where(F.col("to") - F.col("from") >= least)
    found = materialize(_verified(docs, _pairs(hits, least, LEAST_FUNCTIONS), least, similarity), "found")
    found = _joined(_hidden(docs, shared, found, least, similarity)).unionByName(whole)
    return found.groupBy("doc_id", "start", "end").agg(
        F.min("first_doc_id").alias("first_doc_id"), F.min_by("first_start", "first_doc_id").alias("first_start"),
        F.max("similarity").alias("similarity"))


def _overlaps(joined: DataFrame, function: Column, *keep: str) -> DataFrame:
    """What two windows around the same smallest hash can have in common: ``from`` and ``to``, and their ``shift``."""
    before = F.least(F.col("at") - F.col("left"), F.col("first_at") - F.col("first_left"))
    after = F.least(F.col("right") - F.col("at"), F.col("first_right") - F.col("first_at"))
    return joined.select("doc_id", *keep, function.alias("function"), "first", (F.col("at") - F.col("first_at")).alias("shift"),
                         (F.col("at") - before).alias("from"), (F.col("at") + after + 1).alias("to"))


def _copies(docs: DataFrame) -> DataFrame:
    """``doc_id, first_doc_id`` of the documents whose whole text an earlier one has."""
    digests = materialize(docs.select("doc_id", F.sha2("text", 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"))
    return digests.join(firsts, "digest").where("doc_id > first_doc_id").groupBy("doc_id").agg(
        F.min("first_doc_id").alias("first_doc_id"))


def _joined(found: DataFrame) -> DataFrame:
    """``found`` with exact passages made one where they overlap and continue each other on both sides.

    A passage inside another of the same two documents is left out.
    """
    exact = found.where("similarity = 1").withColumn("shift", F.col("start") - F.col("first_start"))
    line = Window.partitionBy("doc_id", "first_doc_id", "shift").orderBy("start", "end")
    reached = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    exact = (exact.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(line))
             .groupBy("doc_id", "first_doc_id", "shift", "passage")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_start").alias("first_start"),
                  F.max("similarity").alias("similarity")))
    found = found.where("similarity < 1").unionByName(exact.drop("shift", "passage"))
    before = Window.partitionBy("doc_id", "first_doc_id").orderBy("start", F.desc("end"), F.desc("similarity"), "first_start")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("reached", reached).where("reached IS NULL OR end > reached").drop("reached")


def _hidden(docs: DataFrame, shared: DataFrame, found: DataFrame, least: int, similarity: float) -> DataFrame:
    """``found`` with the passages whose smallest hashes an earlier document has without the passage.

    So few words differ in a passage that those before or after a smallest hash are the same, so windows
    are brought together by both. What a document repeats with the same words on both sides counts once,
    with its widest window. Those still open are compared with the first few of their group, then
    with ever more, until each lies in a passage or was compared with all before it.
    """
    passages = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    covered = F.exists("found", lambda p: (p["start"] <= F.col("at")) & (p["end"] >= F.col("at") + RUN))
    sides = F.array(*(F.when(F.col(c) > 0, F.xxhash64("value", F.lit(c), c)) for c in ("words_before", "words_after")))
    keys = materialize(shared.join(passages, "doc_id", "left").select(
        F.explode(sides).alias("key"), "doc_id", F.xxhash64("words_before", "words_after").alias("beside"), "at", "left", "right",
        (~F.coalesce(covered, F.lit(False))).alias("open"))
        .where("key IS NOT NULL"), "keys")
    groups = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last"))
    groups = materialize(groups.where("first < last").select("key"), "open-keys")
    place = F.row_number().over(Window.partitionBy("key").orderBy("doc_id", "at"))
    widest = F.min(F.struct((~F.col("open")).alias("closed"), F.col("left") - F.col("right"), "at", "left", "right", "open")).alias("w")
    once = keys.join(groups, "key").groupBy("key", "doc_id", "beside").agg(widest)
    once = once.select("key", "doc_id", *(F.col(f"w.{c}").alias(c) for c in ("at", "left", "right", "open")))
    ranked = materialize(once.withColumn("place", place), "ranked")
    open_, done, upto = ranked.where("open"), 0, FIRST_COMPARED
    while open_.where(F.col("place") > done + 1).limit(1).count():
        firsts = ranked.where(F.col("place").between(done + 1, upto)).select(
            "key", F.col("place").alias("first_place"), F.col("doc_id").alias("first"),
            *(F.col(c).alias(f"first_{c}") for c in ("at", "left", "right")))
        hits = _overlaps(open_.join(firsts, "key").where("place > first_place"), F.lit(0))
        pairs = _pairs(hits.where("doc_id <> first").where(F.col("to") - F.col("from") >= least), least, 1)
        more = materialize(_verified(docs, pairs, least, similarity), "found")
        found = found.union(more)
        covers = (F.col("start") <= F.col("at")) & (F.col("end") >= F.col("at") + RUN)
        passages = more.select(F.col("doc_id").alias("_doc"), "start", "end")
        open_ = open_.where(F.col("place") > upto + 1).join(passages, (F.col("doc_id") == F.col("_doc")) & covers, "left_anti")
        open_, done, upto = materialize(open_, "open"), upto, upto * 8
    return found


def _pairs(hits: DataFrame, least: int, functions: int) -> DataFrame:
    """``doc_id, first, from, to, first_from, first_to, shifts``: parts of two documents to compare.

    Hits of the same documents at neighbouring shifts are one part. If no piece of a passage has
    ``least`` runs by itself, fewer than half as many can have been inserted between two of them.
    """
    near = Window.partitionBy("doc_id", "first").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(near) > least // 2, F.lit(False)).cast("int")
    pairs = (hits.withColumn("apart", apart).withColumn("group", F.sum("apart").over(near))
             .groupBy("doc_id", "first", "group")
             .agg(F.min("from").alias("from"), F.max("to").alias("to"), F.sort_array(F.collect_set("shift")).alias("shifts"),
                  F.bit_or(F.expr("shiftleft(1, function)")).alias("functions")))
    pairs = pairs.where(F.bit_count("functions") >= functions).select(
        "doc_id", "first", "from", "to", F.greatest(F.lit(0), F.col("from") - F.array_max("shifts")).alias("first_from"),
        (F.col("to") - F.array_min("shifts")).alias("first_to"), "shifts")
    return materialize(pairs, "pairs")


def _verified(docs: DataFrame, pairs: DataFrame, least: int, similarity: float) -> DataFrame:
    # Both sides come from one plan, so texts are hashed and shuffled once for both.
    runs = _cut(docs, pairs.select("doc_id", "from", "to").union(pairs.select("first", "first_from", "first_to")))
    ours = runs.withColumnRenamed("runs", "ours")
    theirs = runs.select(F.col("doc_id").alias("first"), F.col("from").alias("first_from"),
                         F.col("to").alias("first_to"), F.col("runs").alias("theirs"))
    both = pairs.join(ours, ["doc_id", "from", "to"]).join(theirs, ["first", "first_from", "first_to"])
    schema = "doc_id long, start int, end int, first_doc_id long, first_start int, similarity double"

    def verify(batches):
        for batch in batches:
            rows = []
            for doc, start, first, first_start, shifts, own, other in zip(
                    *(c.to_pylist() if i < 5 else c for i, c in enumerate(batch.columns))):
                moved = [s - start + first_start for s in shifts]
                for lo, hi, at, alike in shared_segments(own.values.to_numpy(), other.values.to_numpy(), moved, least, similarity):
                    rows.append((doc, start + lo, start + hi + RUN - 1, first, first_start + at, alike))
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "start", "end", "first_doc_id", "first_start", "similarity"])

    return both.select("doc_id", "from", "first", "first_from", "shifts", "ours", "theirs").mapInArrow(verify, schema)


def _cut(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """``doc_id, from, to, runs``: the run hashes of the given parts of documents."""
    wanted = parts.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("parts"))
    wanted = materialize(wanted, "parts")
    held = wanted.agg(F.sum(F.size("parts"))).first()[0] or 0
    rows = docs.select("doc_id", "text").join(F.broadcast(wanted) if held <= BROADCAST_PARTS else wanted, "doc_id")

    def cut(batches):
        for batch in batches:
            for doc, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
                runs = run_hashes((text or "").encode()).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(wanted), pa.int64()), pa.array([p["from"] for p in wanted], pa.int32()),
                     pa.array([p["to"] for p in wanted], pa.int32()),
                     pa.array([runs[p["from"]:p["to"]] for p in wanted], pa.list_(pa.int64()))],
                    names=["doc_id", "from", "to", "runs"])

    made = rows.mapInArrow(cut, "doc_id long, from int, to int, runs array<long>")
    return made.dropDuplicates(["doc_id", "from", "to"])
