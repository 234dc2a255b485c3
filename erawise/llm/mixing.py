"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, over and over up to the repeat limit. A packet
of words leaves its queue at a virtual finish time: the words its source has sent by then, divided
by the source's target. All packets are then taken in order of that time until the budget is spent,
which serves every source in proportion to its target, whatever the sizes of its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erawise.operators.keys import sized_broadcast
from erawise.session import materialize

GAP = r"[\x20\x09-\x0D]+"
# Documents of a source that are put in order by one task, about.
QUEUE_DOCUMENTS = 2_000
# Words that leave a queue at once; a longer document leaves in several packets.
PACKET = 64
# Ranges of virtual time that are summed before the one with the end of the budget is ordered.
TIME_RANGES = 1 << 16


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``source, source_size, docs, target`` from ``source, source_size, docs``.

    Sources get the weights in turn, by code point with null last, and ``share`` times all words
    between them. None gets more than ``repeats`` times its own size: what is over goes to the
    others by weight until no target is too large. With ``cap / weight`` ascending, the sources that
    reach their cap come first; the first one that doesn't sets the level for all others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ratio, everyone = Window.orderBy("ratio", "turn"), Window.partitionBy()
    rows = sources.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn") % len(weights) + 1))
    rows = rows.withColumn("cap", F.col("source_size") * float(repeats)).withColumn("ratio", F.col("cap") / F.col("weight"))
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", *(F.coalesce(F.sum(c).over(before), F.lit(0.0)).alias(f"{c}_before") for c in ("cap", "weight")),
                       F.sum("weight").over(everyone).alias("all_weight"),
                       (F.sum("source_size").over(everyone) * share).alias("budget"))
    level = (F.col("budget") - F.col("cap_before")) / (F.col("all_weight") - F.col("weight_before"))
    first = F.when(level < F.col("ratio"), F.struct("ratio", "turn", level.alias("level")))
    rows = rows.withColumn("level", F.min(first).over(everyone)["level"])
    return rows.select("source", "source_size", "docs", F.coalesce(
        F.least("cap", F.col("weight") * F.col("level")), "cap").alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                repeats: int = 2, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs`` (``doc_id, text, source``).

    ``size`` counts the text's words, ``target`` is what the row's source should give, and ``taken``
    is what the mix takes of the row, repeats counted: at most ``repeats`` times its size. Null and
    empty texts have size 0 and are never taken; a null source is a source of its own. The order
    depends on ``seed`` and the rows alone, so reruns agree; among repeated rows it doesn't matter
    which comes first. Large sources are ordered in slices, none by one task alone.
    """
    gaps = F.array_remove(F.split(F.coalesce("text", F.lit("")), GAP), "")
    sized = materialize(docs.select("doc_id", "source", F.size(gaps).cast("long").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = materialize(source_targets(totals, weights, share, repeats), "targets")
    targets = targets.withColumnRenamed("source", "of")
    rows = sized.join(sized_broadcast(targets), F.col("source").eqNullSafe(F.col("of")))
    mixed = F.xxhash64(F.lit(seed), "doc_id", "size")
    slices = F.ceil(F.col("docs") / QUEUE_DOCUMENTS)
    rows = rows.withColumn("mixed", mixed).withColumn("slice", F.pmod("mixed", slices))
    per_slice = rows.groupBy("of", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(F.col("of").alias("source_of"), F.col("slice").alias("part"),
                                 F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("of", "slice").orderBy("mixed", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(sized_broadcast(per_slice), F.col("of").eqNullSafe(F.col("source_of"))
                     & (F.col("slice") == F.col("part")))
    queued = materialize(rows.select("doc_id", "size", "source_size", "target",
                                     (F.col("ahead") + F.col("offset")).alias("ahead")), "queues")
    end = _end_of_budget(queued, repeats, share)
    sent = sum((_sent(F.col("ahead") + turn * F.col("source_size"), end) for turn in range(repeats)), F.lit(0))
    return queued.select("doc_id", "size", "source_size", "target", sent.cast("long").alias("taken"))


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``target`` and ``taken`` from ``mix_sources``.

    Rows that repeat an id get the largest ``taken`` among them.
    """
    mixed = mix_sources(docs, **options).where("taken > 0").groupBy(F.col("doc_id").alias("__id__")).agg(
        F.max("target").alias("__target__"), F.max("taken").alias("__taken__"))
    mixed = sized_broadcast(materialize(mixed, "mix"))
    rest = [c for c in docs.columns if c not in ("target", "taken")]
    return docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("__id__"))).select(
        *rest, F.col("__target__").alias("target"), F.col("__taken__").alias("taken"))


def _sent(ahead, end: float):
    """Words of a document that leave by virtual time ``end`` with ``ahead`` words before it."""
    due = F.lit(end) * F.col("target") - ahead
    return F.when(due >= F.col("size"), F.col("size")).otherwise(
        F.greatest(F.floor(due / PACKET) * PACKET, F.lit(0)))


def _end_of_budget(queued: DataFrame, repeats: int, share: float) -> float:
    """The virtual finish time of the last packet within the budget."""
    turns = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    packets = (queued.where("size > 0 and target > 0").withColumn("turn", turns)
               .withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(PACKET).cast("long"))))
               .withColumn("words", F.least(F.lit(PACKET), F.col("size") - F.col("from"))))
    sent = F.col("ahead") + F.col("turn") * F.col("source_size") + F.col("from") + F.col("words")
    packets = packets.select("words", (sent / F.col("target")).alias("finish")).where("finish <= 2")
    packets = packets.withColumn("range", F.floor(F.col("finish") * (TIME_RANGES // 2)))
    budget = (queued.agg(F.sum("size")).first()[0] or 0) * share
    spent = F.sum("words").over(Window.orderBy("range"))
    last = (packets.groupBy("range").agg(F.sum("words").alias("words")).withColumn("spent", spent)
            .where(F.col("spent") >= budget).orderBy("range").first())
    if last is None:
        return 2.0
    left = budget - (last.spent - last.words)
    spent = F.sum("words").over(Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0))
    inside = packets.where(F.col("range") == last.range).withColumn("spent", spent)
    end = inside.where(F.col("spent") <= left).agg(F.max("finish")).first()[0]
    return end if end is not None else last.range / (TIME_RANGES // 2)
