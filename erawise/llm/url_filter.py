"""Allow and block rules for web addresses, carried over redirects and canonical links.

A rule names a host, with all its subdomains, and the beginning of a path; the longest rule that
fits an address decides. Pages that no rule fits follow the addresses that are the same page:
redirects and canonical links are edges, and a component of aliases is blocked if a blocked address
is among them and no explicitly allowed one is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erawise.llm.components import connected_components
from erawise.operators.keys import sized_broadcast
from erawise.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
# The tags that name another address of the same page, and the address in them.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``verdict, rule`` of the longest rule that fits, null without one; on a tie allow wins."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """What tells pages apart: host, path and query, but neither scheme nor fragment; no path is ``/``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(host_of(url), F.when(rest.startswith("/") | ~url.contains("://"), F.lit("")).otherwise(F.lit("/")), rest)


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path carried out."""
    part = lambda i: F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)$", i)
    steps = F.split(F.regexp_replace(part(2), r"/\.\.?$", "$0/"), "/")
    done = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return F.concat(part(1), F.lit("/"), F.array_join(done, "/"), part(3))


def _absolute(link: Column, page: Column) -> Column:
    """``link`` as found on ``page``, made absolute."""
    part = lambda pattern: F.regexp_extract(page, rf"(?s)^(.*?://[^/?#]*{pattern})", 1)
    site, folder = part(""), part("(?:/[^?#]*/|/)")
    return _without_dots(
        F.when(link.contains("://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link)).when(link.startswith("?"), F.concat(part("[^?#]*"), link))
        .otherwise(F.concat(F.when(folder == "", F.concat(site, F.lit("/"))).otherwise(folder), link)))


def alias_links(pages: DataFrame) -> DataFrame:
    """``page, alias``: the url of a page and another address of it, from redirects and canonical links."""
    found = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REDIRECT, 1))
    rows = pages.where("url is not null and html is not null").select("url", F.explode(found).alias("link"))
    return rows.where("link <> '' and link not like '#%'").select(
        F.col("url").alias("page"), _absolute(F.col("link"), F.col("url")).alias("alias"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url, html``).

    ``rule`` is null where none fits; the verdict then comes from the page's aliases and is
    ``allow`` where nothing speaks against it. Null urls and such without ``://`` have an empty host
    and path, fit no rule and have no aliases. Repeated rows get the same verdict each. ``rules`` is
    a list that a person maintains; it becomes part of the plan.
    """
    links = materialize(alias_links(pages), "aliases")
    ends = links.select("page").union(links.select("alias")).distinct().select(
        _address(F.col("page")).alias("node"),
        rule_for(host_of(F.col("page")), path_of(F.col("page")), rules)["verdict"].alias("said"))
    roots = connected_components(links.select(_address(F.col("page")), _address(F.col("alias"))))
    blocked = (ends.join(roots, "node").groupBy("root").agg(F.min("said").alias("least"), F.max("said").alias("most"))
               .where("least = 'block'").select("root"))
    blocked = materialize(roots.join(blocked, "root").select(F.col("node").alias("address")).distinct(), "blocked")
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          _address(F.col("url")).alias("address"))
    judged = judged.withColumn("own", rule_for(F.col("host"), F.col("path"), rules))
    judged = judged.join(sized_broadcast(blocked.withColumn("by_alias", F.lit("block"))), "address", "left")
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                         F.coalesce("own.verdict", "by_alias", F.lit("allow")).alias("verdict"))
