"""Upload parsing, quarantine and coercion against a brute-force Python reading of the lines."""

import csv
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from erawise.operators.uploads import coerce_numeric, normalize_era, unquote
from erawise.plans import uploads

FIELDS = ["id", "era", "target"] + [f"feature_{i:02d}" for i in range(8)]
HEADER = ",".join(FIELDS)


def _reference_parse(lines: pd.DataFrame):
    records, quarantined = {}, {}
    for f, n, line in lines[["file_name", "line_no", "line"]].itertuples(index=False):
        clean = line[:-1] if line.endswith("\r") else line
        clean = clean[1:] if clean.startswith("\ufeff") else clean
        if clean.strip() == "" or clean == HEADER:
            continue
        fields = next(csv.reader([clean], quotechar='"', doublequote=True))
        if len(fields) == 11:
            records[(f, n)] = [None if x == "" else x for x in fields]
        else:
            quarantined[(f, n)] = (line, len(fields))
    return records, quarantined


def _reference_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    if re.fullmatch(r"[+-]?(inf|infinity)", t.lower()):
        return -math.inf if t.startswith("-") else math.inf
    return None


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return pd.read_parquet(f"{sf001}/upload_lines.parquet")


def test_parse_matches_csv_module(spark, sf001, lines):
    want, _ = _reference_parse(lines)
    got = {(r.file_name, r.line_no): list(r[2:]) for r in
           uploads.parse_upload_csv(spark, sf001).collect()}
    assert got == want


def test_quarantine_matches_csv_module(spark, sf001, lines):
    _, want = _reference_parse(lines)
    got = {(r.file_name, r.line_no): (r.line, r.n_fields, r.reason) for r in
           uploads.quarantine_upload_lines(spark, sf001).collect()}
    assert {k: v[:2] for k, v in got.items()} == want
    assert all(r == ("too_few_fields" if n < 11 else "too_many_fields")
               for _, n, r in got.values())


def test_coercion_and_load(spark, sf001, lines):
    records, _ = _reference_parse(lines)
    coerced = {(r.file_name, r.line_no): r for r in
               uploads.coerce_upload_values(spark, sf001).collect()}
    assert set(coerced) == set(records)
    best = {}
    for key, fields in sorted(records.items()):
        row = coerced[key]
        for name, text in zip(FIELDS[2:], fields[2:]):
            assert getattr(row, name) == _reference_number(text), (key, name, text)
        era = fields[1].strip(" ") if fields[1] is not None else None
        want_era = era.zfill(4) if era and re.fullmatch(r"[0-9]{1,4}", era) else None
        assert row.era == want_era
        ident = fields[0].strip(" ") if fields[0] is not None else None
        if ident is not None and want_era is not None:
            best[ident] = row
    loaded = {r.id: r for r in uploads.load_upload_exports(spark, sf001).collect()}
    assert set(loaded) == set(best)
    for ident, row in best.items():
        assert loaded[ident].era == row.era and loaded[ident].target == row.target


@pytest.mark.parametrize("text,value", [
    ("1", 1.0), (" 2 ", 2.0), ("1e3", 1000.0), ("inf", math.inf), ("-Infinity", -math.inf),
    ("2.0", 2.0), ("abc", None), ("", None), ("NaN", None), ("1d", None), ("1f", None),
    ("0x10", None), ("1,000", None), ("n/a", None), ("-", None), ("２", None)])
def test_coerce_numeric_cases(spark, text, value):
    from pyspark.sql import functions as F
    got = spark.createDataFrame([(text,)], "v string").select(
        coerce_numeric(F.col("v")).alias("x")).first().x
    assert got == value


@pytest.mark.parametrize("field,value", [
    ('"a\rb"', "a\rb"), ('"a\u2028b"', "a\u2028b"), ('"a""b"', 'a"b'), ('""', None), ('"', '"'), ('"a"\n', '"a"\n'), ("", None)])
def test_quoted_fields_lose_their_quotes_whatever_they_hold(spark, field, value):
    row = spark.createDataFrame([(field,)], "f string").select(unquote(F.col("f")).alias("v")).first()
    assert row.v == value


def test_normalize_era(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([("12",), (" 0361 ",), ("12345",), ("1a",), (None,)], "v string")
    got = [r.e for r in rows.select(normalize_era(F.col("v")).alias("e")).collect()]
    assert got == ["0012", "0361", None, None, None]


def test_unclosed_quotes_carriage_returns_and_long_replies(spark):
    """Damaged lines and a long reply, made up for this test."""
    from pyspark.sql import functions as F

    from erawise.operators.batches import accepted_reply
    from erawise.operators.uploads import coerce_numeric, split_fields

    lines = {'id1,0001,0.5,1,"1,0': 5, 'a,"b,""c",d': 3, ",,": 3, "": 1}
    rows = spark.createDataFrame([(k, v) for k, v in lines.items()], "line string, n int")
    assert not rows.where(F.size(split_fields(F.col("line"))) != F.col("n")).collect()
    values = spark.createDataFrame([("1\r\n",), ("1e2",)], "v string").select(coerce_numeric(F.col("v").substr(1, 2)))
    assert [r[0] for r in values.collect()] == [None, None]
    bodies = ["[" + ",".join(["1.5"] * 50_000) + "]", "[1, 2]", "[ ]", "[1,]", "[1,2", "[true]", None]
    replies = spark.createDataFrame([(b,) for b in bodies], "body string")
    accepted = replies.select(accepted_reply(F.lit("application/json"), F.col("body"))).collect()
    assert [r[0] for r in accepted] == [True, True, True, False, False, False, False]


def test_correlation_far_from_zero(spark):
    from erawise.operators.profile import correlation_matrix

    rows = [(1e6 + 0.01 * (i % 7), 1e6 + 0.01 * (i % 7) + 0.01 * (i % 3)) for i in range(210)]
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(spark.createDataFrame(rows, ["x", "y"]), ["x", "y"]).collect()}
    assert abs(got["x", "y"] - (4 / (4 + 2 / 3)) ** 0.5) < 1e-4
