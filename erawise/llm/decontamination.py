"""Benchmark passages inside documents, found by winnowed fingerprints.

Every span of ``SPAN`` words keeps the smallest hash of its ``GRAM``-word runs. Spans with equal
words keep equal hashes, so documents and benchmark items that share a span always share a
fingerprint; documents are first reduced to spans whose fingerprint some item has, and each such hit
is then extended to the whole span, word by word. Items shorter than a span are one span of their
own length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erawise.operators.keys import sized_broadcast
from erawise.session import materialize

SPAN, GRAM = 10, 8
# What stands between words: all of ASCII but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of a document that are handled in one piece, to bound the memory of very long texts.
BLOCK = 4096


def words(text: Column) -> Column:
    """The words of a text as they stand; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def lowered(text: Column) -> Column:
    """``text`` with A-Z lower-cased; ``lower`` is faster, but alters letters outside ASCII too."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def _spans(texts: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """``keys, start, length, print, w0 .. w9`` for every span of the given lengths.

    ``texts`` has the keys and an array ``words``. ``w0 ..`` are hashes of the span's words, zero
    past its length.
    """
    n = F.size("words")
    starts = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(BLOCK))
    blocks = texts.select(*keys, F.inline(F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.transform(F.slice("words", at + 1, F.lit(BLOCK + SPAN - 1)),
                                    lambda w: F.xxhash64(w)).alias("h")))))
    size = F.size("h")
    columns = [F.col("h"), *(F.slice("h", i + 1, F.greatest(size - i, F.lit(0))) for i in range(1, SPAN))]
    rows = blocks.select(*keys, "at", F.posexplode(F.arrays_zip(
        *(c.alias(f"w{i}") for i, c in enumerate(columns)))).alias("i", "w"))
    rows = rows.where(F.col("i") < BLOCK).select(
        *keys, (F.col("at") + F.col("i")).alias("start"), *(F.col(f"w.w{i}").alias(f"w{i}") for i in range(SPAN)))

    def printed(length: int) -> Column:
        gram = min(GRAM, length)
        runs = [reduce(Column.bitwiseXOR, (F.shiftleft(f"w{i + j}", j) for j in range(gram)))
                for i in range(length - gram + 1)]
        return F.least(*runs) if len(runs) > 1 else runs[0]

    parts = [rows.where(F.col(f"w{length - 1}").isNotNull()).select(
        *keys, "start", F.lit(length).alias("length"), printed(length).alias("print"),
        *(F.col(f"w{i}") if i < length else F.lit(0).cast("long").alias(f"w{i}") for i in range(SPAN)))
        for length in lengths]
    for part in parts[1:]:
        parts[0] = parts[0].union(part)
    return parts[0]


def _covered(spans: Column) -> Column:
    """How many words the (start, end) pairs of an array cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda had, s: F.struct(
        (had.n + F.greatest(s.end - F.greatest(s.start, had.end), F.lit(0))).alias("n"),
        F.greatest(had.end, s.end).alias("end")), lambda had: had.n)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every row of ``docs``.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. ``n_hit`` counts words inside
    any occurrence of a benchmark span; ``items_sha256`` digests the ids of the items concerned,
    sorted as strings and comma-joined. Null, empty and wordless texts hit nothing and are never
    hit; with an empty benchmark nothing is contaminated. Items without an id count as hits but not
    as items. Repeated rows are kept, with the same result each.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(lowered(F.col("text"))).alias("words"))
    items = items.where(F.size("words") > 0)
    short = F.least(F.size("words"), F.lit(SPAN))
    lengths = sorted(r[0] for r in items.select(short).distinct().collect())  # SPAN numbers at most
    texts = docs.select("doc_id", "text")
    whole = texts.select("doc_id", F.xxhash64("text").alias("copy"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    none = F.sha2(F.lit(""), 256)
    if not lengths:
        zero = F.lit(0).cast("long")
        return whole.select("doc_id", "n_words", zero.alias("n_hit"), zero.alias("n_items"),
                            none.alias("items_sha256"), F.lit(False).alias("contaminated"))
    span = ["length", *(f"w{i}" for i in range(SPAN))]
    known = _spans(items.withColumn("own", short), ["item", "own"], lengths).where("length = own")
    known = known.groupBy("print", *span).agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = _spans(texts.select("doc_id", F.xxhash64("text").alias("copy"), words(lowered(F.col("text"))).alias("words")),
                   ["doc_id", "copy"], lengths)
    found = found.join(sized_broadcast(known.select("print").distinct()), "print", "left_semi")
    hits = found.join(sized_broadcast(known), ["print", *span]).select(
        "doc_id", "copy", "items", F.struct("start", (F.col("start") + F.col("length")).alias("end")).alias("at"))
    per_text = hits.groupBy("doc_id", "copy").agg(
        _covered(F.collect_set("at")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    per_text = per_text.toDF("hit_id", "hit_copy", "n_hit", "items")
    joined = whole.join(per_text, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                        & (F.col("copy") == F.col("hit_copy")), "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(F.sha2(F.array_join("items", ","), 256), none).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` has a text that holds a benchmark span."""
    hits = materialize(benchmark_hits(docs, benchmark).where("contaminated").select("doc_id").distinct(), "hits")
    return docs.join(sized_broadcast(hits), "doc_id", "left_anti").select(docs.columns)
