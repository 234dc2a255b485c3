"""Near-duplicate documents by SimHash fingerprints and a covering code of anchor points.

A fingerprint of 64 bits is the bitwise majority over the hashes of a text's word shingles. Two
fingerprints that differ in at most three bits differ in at most one bit of one 32-bit half. The
anchors of a half are the words of the Hamming code over 31 of its bits, the last bit being free:
every half lies within one bit of an anchor (its home), and a half one bit away lies within two
bits of that same anchor. So each fingerprint is copied to the anchors within covering radius plus
threshold, 17 at most per half, and is compared only with the fingerprints at home there.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erawise.llm.components import connected_components
from erawise.llm.texts import map_texts
from erawise.operators.keys import sized_broadcast
from erawise.session import materialize

HASH_SEED = 42
MAX_BITS = 3
# Bits of a half that have bit j set in their number (1 to 31): the parity checks of the code.
CHECKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1) for j in range(5)]
VOTE_ROWS = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text, unsigned; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), ">u8", n)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, VOTE_ROWS):
        part = hashes[start:start + VOTE_ROWS].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` for every row; ``bits`` is the fingerprint as a signed long."""
    def compute(texts):
        prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return [prints.view(np.int64)]

    return map_texts(docs, compute, "bits long")


def _flip(i: Column) -> Column:
    """The bit numbered ``i`` of a half, counted from 1; number 0 stands for no bit."""
    return F.shiftright(F.call_function("shiftleft", F.lit(1).cast("long"), i), 1)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst`` pairs of distinct fingerprints in ``bits`` that differ in 1 to ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    halves = prints.select("bits", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("bits").bitwiseAND(0xFFFFFFFF).alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("bits", 32).alias("half")))))
    syndrome = sum(F.shiftleft(F.bit_count(F.col("half").bitwiseAND(F.lit(m))) % 2, j)
                   for j, m in enumerate(CHECKS))
    halves = halves.withColumn("syndrome", syndrome.cast("int"))
    halves = halves.withColumn("home", F.col("half").bitwiseXOR(_flip(F.col("syndrome"))))
    near = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.col("half").bitwiseXOR(
        _flip(i)).bitwiseXOR(_flip(i.bitwiseXOR(F.col("syndrome")))))
    free = F.array(F.col("home").bitwiseXOR(F.lit(1 << 31)))
    guests = halves.select("side", F.explode(F.array_distinct(F.concat(near, free))).alias("home"),
                           F.col("bits").alias("dst"))
    homes = halves.select("side", "home", F.col("bits").alias("src"))
    differing = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    return (guests.join(homes.hint("shuffle_hash"), ["side", "home"])
            .where((F.col("src") < F.col("dst")) & (differing <= max_bits)).select("src", "dst"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest ``doc_id`` that
    links of at most ``max_bits`` differing bits reach, the row's own included. Equal fingerprints
    are merged before any comparison, so exact copies cost nothing more; edits that stay within
    three bits only move bits whose vote is nearly tied, so even large groups of near copies have
    few distinct fingerprints. Null and empty texts have fingerprint zero and are linked like any
    other. A null ``doc_id`` keeps its row and never names a component that has another id.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(links(distinct, max_bits))
    grouped = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    grouped = materialize(grouped, "groups")
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.join(names, "root").select("bits", "component_id"), "components")
    return prints.join(sized_broadcast(named), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: the one with the smallest ``doc_id``.

    Of rows that repeat an id, one stays. Rows without an id can't be named and all stay.
    """
    groups = materialize(near_duplicates(docs, shingle, max_bits), "near-duplicates")
    surplus = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(sized_broadcast(surplus), "doc_id", "left_anti")
    repeated = materialize(groups.where("doc_id is not null").groupBy("doc_id").count()
                           .where("count > 1").select("doc_id"), "repeated")
    if not repeated.isEmpty():
        once = kept.join(sized_broadcast(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(sized_broadcast(repeated), "doc_id", "left_anti").union(once)
    return kept.select(docs.columns)
