"""Secrets in document texts: known forms, and credential values that would be costly to guess.

Fixed patterns find assignments, access keys and long hexadecimal strings. Any other value that
stands behind a credential word is judged by how many guesses an attacker needs: the cheapest way
to cut it into known words, dates, repeats, keyboard walks and brute-force characters. Known are
common words of passwords and the most frequent words of the documents themselves. A word that is on
neither list but spelled like those that are is taken to stand in some dictionary.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erawise.llm.texts import map_texts
from erawise.llm.word_counts import frequent_words
from erawise.session import materialize

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Values behind credential words, with any characters up to white space or a closing quote.
CONTEXT = re.compile(
    r"""(?:passw(?:or)?d|passphrase|passcode|pwd|secret|token|api[_-]?key|credential|private[_-]?key)"""
    r"""["']?(?:[ \t]*[:=]+[ \t]*|[ \t]+is[ \t]+)["']?([^\s"']+)""", re.ASCII | re.IGNORECASE)
CONTEXT_HINTS = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "api", "credential", "private")
# Common words of passwords, most frequent first; a word's rank is its guess cost.
COMMON_WORDS = (
    "password pass admin root user login welcome letmein master dragon monkey shadow sunshine "
    "princess football baseball superman batman secret love hello test demo guest changeme default "
    "summer winter spring autumn monday friday january december example sample access key token "
    "required none null true false value string your my the this new old").split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?")
LETTER_RUN = re.compile(r"[^\W\d_]+")
_STEPS = {a + b for row in KEY_ROWS for r in (row, row[::-1]) for a, b in zip(r, r[1:])}
# Words of the documents that count as known, at most, and the letters that one may have.
DOCUMENT_WORDS, LONGEST_WORD = 50_000, 24
# Occurrences that make any word known, however it is spelled.
WIDESPREAD = 100
# Mean cost of a letter after the one before it, as a base-10 logarithm, up to which a word is
# spelled like others, and the cost of such a word: an attacker's dictionary of three million.
SPELLING, UNLISTED = 1.4, 6.5
# Base-10 logarithm of the guesses from which a value counts as a secret.
GUESSES = 8.0


class Letters:
    """How likely letters follow each other in words, from pairs of neighbours in a list of words."""

    def __init__(self, words: Iterable[str]):
        self.words = set(words)
        self.pairs = Counter(pair for word in self.words for pair in self._pairs(word))
        self.firsts = Counter()
        for pair, n in self.pairs.items():
            self.firsts[pair[0]] += n

    @staticmethod
    def _pairs(word: str) -> list[str]:
        return [a + b for a, b in zip(f" {word}", f"{word} ")]

    def spell(self, word: str) -> bool:
        """Whether ``word`` is spelled like the other words of the list."""
        pairs, own = self._pairs(word), word in self.words
        cost = 0.0
        for pair in pairs:
            n, first = self.pairs[pair], self.firsts[pair[0]]
            if own:
                n, first = n - pairs.count(pair), first - sum(p[0] == pair[0] for p in pairs)
            cost -= math.log10((n + 0.1) / (first + 2.6))
        return cost / len(pairs) <= SPELLING


class Known(NamedTuple):
    """What a guesser knows: words by rank, and how words are spelled."""
    ranks: dict[str, int]
    letters: Letters


COMMON = Known({word: rank for rank, word in enumerate(COMMON_WORDS, 1)}, Letters(COMMON_WORDS))


def known_words(docs: DataFrame) -> Known:
    """The most frequent alphabetic words of all texts, and the common words of passwords.

    What stands behind a credential word isn't counted, so that no secret makes itself known. A word
    that isn't spelled like the others, such as a secret that a second text repeats, only counts as
    known if it occurs ``WIDESPREAD`` times.
    """
    def count(batches):
        for batch in batches:
            seen = Counter()
            for text in batch.column(0).to_pylist():
                low = (text or "").lower()
                if any(hint in low for hint in CONTEXT_HINTS):
                    low = CONTEXT.sub(" ", low)
                seen.update(low.split())
            words = [w for w in seen if len(w) <= LONGEST_WORD and w.isalpha()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())],
                                             names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = frequent_words(materialize(counts, "word-counts"), DOCUMENT_WORDS)
    letters = Letters([*top.word, *COMMON_WORDS])
    ranks = {word: rank for rank, (word, n) in enumerate(zip(top.word, top.n), 1) if n >= WIDESPREAD or letters.spell(word)}
    return Known(ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in COMMON.ranks.items()}, letters)


def guess_cost(value: str, known: Known = COMMON) -> float:
    """Base-10 logarithm of the guesses that the cheapest segmentation of ``value`` needs."""
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    unlisted = {m.start(): m.end() for m in LETTER_RUN.finditer(low) if len(m[0]) <= LONGEST_WORD and known.letters.spell(m[0])}

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    repeat = walk = 0  # ends of the runs that the current character lies in
    for i, char in enumerate(low):
        here = best[i]
        reach(i + 1, here + (1.0 if char.isdigit() else 1.42 if value[i].islower() else 1.8))
        for end in range(i + 2, min(n, i + LONGEST_WORD) + 1):
            if rank := known.ranks.get(low[i:end]):
                reach(end, here + math.log10(rank + 1) + 0.3 * (value[i:end] != low[i:end]))
        if i in unlisted:
            reach(unlisted[i], here + UNLISTED + 0.3 * (value[i:unlisted[i]] != low[i:unlisted[i]]))
        if date := DATE.match(low, i):
            reach(date.end(), here + (2.1 if len(date[0]) == 4 else 4.6))
            reach(i + 4, here + 2.1)
        if repeat <= i:
            repeat = i + 1
            while repeat < n and low[repeat] == char:
                repeat += 1
        if walk <= i + 1:
            walk = i + 1
            while walk < n and low[walk - 1:walk + 1] in _STEPS:
                walk += 1
        for end, start_cost in ((repeat, 1.6), (walk, 1.9)):
            if end - i >= 3:
                reach(end, here + start_cost + math.log10(end - i))
    return best[n]


def find_spans(text: str, guesses: float = GUESSES, known: Known = COMMON) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in code points, by start and then kind."""
    low = text.lower()
    spans, context = [], any(hint in low for hint in CONTEXT_HINTS)
    if context:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if context:
        found, at, covered = sorted((start, end) for _, start, end in spans), 0, 0
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            while at < len(found) and found[at][0] <= start:
                at, covered = at + 1, max(covered, found[at][1])
            if covered < end and guess_cost(m[1].rstrip(".,;:!?)"), known) >= guesses:
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, guesses: float = GUESSES) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_guess`` for every row of ``docs``.

    ``spans`` joins ``kind:start:end`` of all findings, ``base_sha256`` digests those of the fixed
    patterns alone. A null or empty text has none: counts are zero and ``spans`` is empty. Texts are
    scanned whole, repeated rows each on their own.
    """
    known = known_words(docs)

    def scan(texts):
        found = [find_spans(t.decode(), guesses, known) for t in texts]
        count = lambda kind: [sum(s[0] == kind for s in spans) for spans in found]
        base = [_joined([s for s in spans if s[0] != "guess"]) for spans in found]
        return [count("assign"), count("access"), count("hex"),
                [hashlib.sha256(b.encode()).hexdigest() for b in base], [*map(_joined, found)], count("guess")]

    return map_texts(docs, scan, "n_assign long, n_access long, n_hex long, base_sha256 string, "
                                 "spans string, n_guess long")


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]", guesses: float = GUESSES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other rows and columns stay."""
    known = known_words(docs)

    def redact(texts):
        out = []
        for text in map(bytes.decode, texts):
            parts, at = [], 0
            for _, start, end in find_spans(text, guesses, known):
                if end > at:
                    parts += [text[at:start], mark] if start >= at else []
                    at = end
            out.append("".join([*parts, text[at:]]))
        return [out]

    clean = map_texts(docs, redact, "__redacted__ string", keep=docs.columns)
    return clean.withColumn("text", F.when(F.col("text").isNotNull(), F.col("__redacted__"))).drop("__redacted__")
