"""Quality rules as a ledger: measured once, judged as often as wanted.

Every text is measured in one pass, and every rule leaves one bit in ``failed``. Policies name the
rules that count; a new version of a policy, or the effect of leaving a rule out, needs the stored
bits only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erawise.llm.texts import map_texts

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_shouts long")
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
# A rule is true where a text fails it; its place in this list is its bit in the ledger.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "10 * n_shouts > 3 * n_words",
}
BASE = ("few_words", "repeated_words")
POLICIES = {"basic-1": BASE, "web-1": tuple(RULES)}


def repeated_words(words: Sequence[bytes]) -> int:
    """Words inside runs of three that occur twice or more, the first occurrence included."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    seen, twice = set(), set()
    for run in runs:
        (twice if run in seen else seen).add(run)
    covered = end = 0
    for i, run in enumerate(runs):
        if run in twice:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: bytes) -> tuple[int, ...]:
    words, chars = text.split(), text.decode()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(chars) - sum(map(chars.count, SPACES)), sum(map(chars.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), chars.count("!"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed`` for every row of ``docs`` (``doc_id, text``).

    Null and empty texts measure zero throughout and fail only for having few words. Repeated rows
    are measured alike, once each.
    """
    measured = map_texts(docs, lambda texts: list(zip(*map(measure, texts))) or [[]] * 7, MEASURES)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def failures(rules: Sequence[str]) -> Column:
    """The bits of ``failed`` that the given rules have set; zero where a text passes them all."""
    return F.col("failed").bitwiseAND(sum(1 << i for i, name in enumerate(RULES) if name in rules))


def judge(ledger: DataFrame, policy: str = "web-1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of a policy of ``POLICIES``."""
    return ledger.withColumns({"base_failed": failures(BASE) != 0,
                               "kept": (failures(BASE) == 0) & (failures(POLICIES[policy]) == 0)})


def ablations(ledger: DataFrame, policy: str = "web-1") -> DataFrame:
    """``rule, failed, failed_alone`` per rule of a policy, in texts of the ledger.

    ``failed_alone`` tells how many more texts the policy would keep without the rule. Texts are
    first counted by their failure bits, so each rule reads a table of at most 2^rules rows.
    """
    rules = POLICIES[policy]
    counts = ledger.groupBy(failures(rules).alias("bits")).agg(F.count("*").alias("texts"))
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit"))
                               for i, name in enumerate(RULES) if name in rules)))
    rows = counts.select("bits", "texts", each.alias("r")).groupBy("r.rule")
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("texts"))), F.lit(0)).cast("long")
    return rows.agg(total(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
                    total(F.col("bits") == F.col("r.bit")).alias("failed_alone"))
