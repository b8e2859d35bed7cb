"""Verdicts on urls: explicit rules first, then a model of the words in host and path.

Names such as ``cheappills`` are split into words by the most probable
segmentation under a unigram model (Viterbi), whose counts come from the pages'
own text. A multinomial naive Bayes model then weighs the words. Its training
labels are seeded: a host counts as unwanted when one of its words names an
unwanted topic, and the model carries that over to the words such hosts share.

Every host counts once per word, so a host with very many pages has no more
say than others. Word counts are joined to the few substrings of distinct names,
never sent to every task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.session import checkpoint

# Words that name an unwanted topic; a host with one of them is a training example to block.
TOPICS = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery", "malware",
          "payday", "phishing", "pills", "poker", "porn", "roulette", "sex", "slots", "spam", "spyware", "tracker",
          "viagra", "warez", "xxx")

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_WORD = 24


def address(url: Column, part: int) -> Column:
    """The host (part 1, in lower case) or path (part 2) of a url; empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, CAPITALS, SMALL) if part == 1 else found


def rule_for(rules: tuple[tuple[str, str, str], ...], verdict: bool = False) -> Column:
    """The longest rule (or its verdict) for the columns ``host`` and ``path``; null without one.

    A rule holds for its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for host, path, result in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, result if verdict else host + path).otherwise(found)
    return found


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """``(word, n)``: how often each run of small Latin letters occurs in HTML texts, outside tags."""
    plain = F.translate(F.regexp_replace(F.coalesce(text, F.lit("")), r"<[^>]*>", " "), CAPITALS, SMALL)
    return (texts.select(F.explode(F.split(plain, r"[^a-z]+")).alias("word"))
            .where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable split of a name into words; an unknown word costs a factor of ten per letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        choices = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            score = math.log(n / total) if n else math.log(10 / total) - (end - start) * math.log(10)
            choices.append((best[start][0] + score, start))
        best.append(max(choices))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``(name, words)`` for distinct names. A name's own count only helps if it is a word of the texts too."""
    total = (counts.agg(F.sum("n")).first()[0] or 0) + len(TOPICS) + 1
    starts = F.explode(F.sequence(F.lit(1), F.length("name")))
    parts = (names.select("name", starts.alias("start"))
             .select("name", F.explode(F.transform(
                 F.sequence(F.lit(1), F.least(F.length("name") - F.col("start") + 1, F.lit(LONGEST_WORD))),
                 lambda size: F.substring(F.col("name"), F.col("start"), size))).alias("word")).distinct())
    topic = F.when(F.col("word").isin(*TOPICS), total // 1000 + 1)  # topics are words even if no text has them
    known = (parts.join(counts, "word", "left").select("name", "word", F.greatest("n", topic).alias("n"))
             .groupBy("name").agg(F.map_from_entries(F.filter(
                 F.collect_list(F.struct("word", "n")), lambda pair: pair["n"].isNotNull())).alias("known")))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([segment(one, dict(pairs), total) for one, pairs in zip(name, known)])

    return known.select("name", split("name", "known").alias("words"))


def score(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``(host, path, log_odds)`` that each distinct url is unwanted, from the words of its host and path."""
    names = lambda text: F.array_distinct(F.filter(F.split(F.lower(text), r"[^a-z]+"), lambda name: name != ""))
    distinct = checkpoint(urls.select("host", "path").distinct())
    named = distinct.select("host", "path", F.explode_outer(
        F.concat(F.transform(names("host"), lambda n: F.struct(n.alias("name"), F.lit(True).alias("of_host"))),
                 F.transform(names("path"), lambda n: F.struct(n.alias("name"), F.lit(False).alias("of_host"))))).alias("one")
    ).select("host", "path", "one.name", "one.of_host")
    pieces = checkpoint(segment_names(named.select("name").where("name is not null").distinct(), counts))
    by_host = (named.select("host", "name", "of_host").distinct().join(pieces, "name")
               .select("host", "of_host", F.explode("words").alias("word")).distinct())
    topical = F.max(F.col("of_host") & F.col("word").isin(*TOPICS))
    blocked = by_host.groupBy("host").agg(topical.cast("int").alias("blocked"))
    examples = checkpoint(by_host.join(blocked, "host").groupBy("word").agg(
        F.sum("blocked").alias("bad"), F.sum(1 - F.col("blocked")).alias("good")))
    bad, good = (n or 0 for n in examples.agg(F.sum("bad"), F.sum("good")).first())
    hosts = blocked.agg(F.sum("blocked"), F.count(F.lit(1))).first()
    prior = math.log(((hosts[0] or 0) + 0.5) / (hosts[1] - (hosts[0] or 0) + 0.5))
    share = (F.col("bad") + F.col("good")) / max(1, bad + good)  # words are smoothed towards their overall share
    weight = F.log((F.col("bad") + share) / (bad + 1)) - F.log((F.col("good") + share) / (good + 1))
    weights = (pieces.select("name", F.explode("words").alias("word"))
               .join(examples.select("word", weight.alias("weight")), "word")
               .groupBy("name").agg(F.sum("weight").alias("weight")))
    return (named.join(weights, "name", "left").groupBy("host", "path")
            .agg((F.coalesce(F.sum("weight"), F.lit(0.0)) + prior).alias("log_odds")))


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, log_odds)`` for every page; ``pages`` holds ``page_id, url, html``.

    A null url, or one without ``://``, has an empty host and path and is
    allowed unless the model's prior says otherwise. Repeated rows stay.
    """
    judged = pages.select("page_id", address(F.col("url"), 1).alias("host"), address(F.col("url"), 2).alias("path"))
    scored = score(judged, word_counts(pages, "html"))
    verdict = F.coalesce(rule_for(rules, verdict=True), F.when(F.col("log_odds") > 0, "block").otherwise("allow"))
    return judged.join(scored, ["host", "path"], "left").select(
        "page_id", "host", "path", rule_for(rules).alias("rule"), verdict.alias("verdict"), "log_odds")


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))
