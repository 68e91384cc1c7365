"""Judging URLs by host rules and a weighted vocabulary.

Rules settle the URLs they fit. For the rest, one Aho-Corasick pass finds all
vocabulary terms at once; a term counts only when no letter or digit touches
it, so ``track`` does not hit ``soundtracks``. One strict term rejects a URL,
and so do several distinct soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Terms that alone mark a page as unwanted, and terms that do so together.
STRICT_TERMS = ["casino", "escort", "hentai", "jackpot", "pills", "porn", "viagra", "warez", "xxx"]
SOFT_TERMS = ["ads", "adult", "bet", "bonus", "cheap", "crack", "deals", "free", "loan", "poker",
              "promo", "sexy", "spin", "track", "win"]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct(size, rule, verdict)``, or null.

    ``rules`` are ``(verdict, "host/path")``. A rule fits its host and all its
    subdomains when the path starts with the rule's path.
    """
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        fit = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(fit & path.startswith(slash + rest), F.struct(
            F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.array_max(F.array(none, *fits))


def term_counter(strict: list[str], soft: list[str]):
    """A column function giving the distinct strict and soft terms in a URL."""
    @F.pandas_udf("strict int, soft int")
    def count(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for kind, words in enumerate((strict, soft)):
            for word in words:
                terms.add_word(word, (kind, word))
        terms.make_automaton()
        for batch in urls:
            rows = []
            for url in batch:
                text, found = (url or "").lower(), (set(), set())
                for end, (kind, word) in terms.iter(text):
                    start = end - len(word) + 1
                    if not (text[start - 1:start].isalnum() or text[end + 1:end + 2].isalnum()):
                        found[kind].add(word)
                rows.append((len(found[0]), len(found[1])))
            yield pd.DataFrame(rows, columns=["strict", "soft"])
    return count


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_column: str = "page_id",
               url_column: str = "url", strict: list[str] = STRICT_TERMS,
               soft: list[str] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, term counts.

    ``verdict`` is that of the longest fitting rule; without one it is
    ``block`` for one strict or ``soft_limit`` distinct soft terms, else
    ``allow``. A null or malformed URL has empty parts and is allowed.
    Repeated rows are judged each; other columns are not read.
    """
    url = F.col(url_column)
    judged = (pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"),
                           term_counter(strict, soft)(url).alias("terms"))
              .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)))
    unwanted = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= soft_limit)
    return judged.select(
        id_column, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(unwanted, "block").otherwise("allow")).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"))
