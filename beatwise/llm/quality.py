"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule compares one measure of a text (symbols, capitals, repeated lines,
repeated phrases) with a cutoff of its own for every language. Cutoffs come
from labelled documents: going from lenient to strict, a cutoff is accepted
while an exact binomial test shows that at most the allowed share of good
documents lies above it. Testing in that fixed order needs no correction
between cutoffs of one rule; between rules and languages the error level is
divided by their number (Bonferroni). A language with too few labelled
documents to certify anything gets no cutoff, so nothing is rejected there.

Everything is DataFrame expressions; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.session import checkpoint

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STEPS = 200  # cutoffs are multiples of 1 / STEPS


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text."""
    windows = F.when(F.size(words) < 3, F.array().cast("array<struct<hash:bigint,at:int>>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))))

    def repeated(ordered: Column) -> Column:
        same = F.transform(ordered, lambda window, k: F.when(
            (window["hash"] == F.get(ordered, k - 1)["hash"]) | (window["hash"] == F.get(ordered, k + 1)["hash"]),
            window["at"]))
        return F.sort_array(F.filter(same, lambda at: at.isNotNull()))

    return F.aggregate(
        _let(F.sort_array(windows), repeated), F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last")),
        lambda state, at: F.struct((state["covered"] + F.least(F.lit(3), at - state["last"])).alias("covered"),
                                   at.alias("last")),
        lambda state: state["covered"])


def measure(documents: DataFrame) -> DataFrame:
    """``(doc_id, lang, n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines, n_repeat_words)``.

    One row per row of ``documents``, from whole texts; a null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    letters = F.length(text) - _count_of(text, BLANKS)
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    counted = _let(words, lambda found: F.struct(F.size(found).alias("words"), _repeated_words(found).alias("repeated")))
    by_line = _let(lines, lambda found: F.struct(F.size(found).alias("lines"),
                                                 (F.size(found) - F.size(F.array_distinct(found))).alias("same")))
    return (documents.select("doc_id", "lang", letters.cast("long").alias("word_chars"),
                             _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
                             _count_of(text, CAPITALS).cast("long").alias("n_capitals"),
                             counted.alias("counted"), by_line.alias("by_line"))
            .select("doc_id", "lang", F.col("counted.words").cast("long").alias("n_words"), "word_chars",
                    "n_symbols", "n_capitals", F.col("by_line.lines").cast("long").alias("n_lines"),
                    F.col("by_line.same").cast("long").alias("n_dup_lines"),
                    F.col("counted.repeated").cast("long").alias("n_repeat_words")))


RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _step(rule: str) -> Column:
    """The measure of a rule as a whole number of steps, rounded up."""
    part, whole = RULES[rule]
    return F.ceil(F.col(part) * STEPS / F.greatest(F.col(whole), F.lit(1))).cast("int")


def _tail(n: Column, k: Column, rate: float) -> Column:
    """P(X <= k) for X binomial with n trials; 1 where k is above the mean, which never passes a test."""
    zero = n * F.log(F.lit(1 - rate))
    summed = F.aggregate(
        F.sequence(F.lit(1).cast("long"), k), F.struct(zero.alias("log"), F.exp(zero).alias("sum")),
        lambda state, i: _let(
            state["log"] + F.log((n - i + 1) / i) + F.log(F.lit(rate / (1 - rate))),
            lambda log: F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))),
        lambda state: state["sum"])
    return F.when(k == 0, F.exp(zero)).when(k > n * rate, 1.0).otherwise(summed)


def certified_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """``(stratum, cutoffs)``: a map from rule to its strictest certified cutoff in steps.

    With probability ``1 - error`` no language loses more than ``limit`` of its
    good documents. ``labels`` holds ``(doc_id, quality)`` with 1 for good; null
    ids or labels are left out, and a document counts as good if every label says so.
    """
    good = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
            .agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))
    steps = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), _step(rule).alias("step")) for rule in RULES)))
    counts = checkpoint(
        measured.join(good, "doc_id").select(F.coalesce("lang", F.lit("")).alias("stratum"), steps.alias("r"))
        .groupBy("stratum", "r.rule", "r.step").agg(F.count(F.lit(1)).alias("docs")))
    tests = max(1, counts.select("stratum", "rule").distinct().count())
    group = Window.partitionBy("stratum", "rule")
    stricter = group.orderBy(F.desc("step"))
    above = F.sum("docs").over(stricter) - F.col("docs")
    return (counts.withColumn("n", F.sum("docs").over(group)).withColumn("above", above)
            .withColumn("passes", _tail(F.col("n"), F.col("above"), limit / len(RULES)) <= error / tests)
            .withColumn("certified", F.min("passes").over(stricter)).where("certified")
            .groupBy("stratum", "rule").agg(F.min("step").alias("step"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cutoffs")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` (too short, or mostly repeated phrases) and ``kept``.

    Certified languages each have about a thousand labelled documents or more,
    so the cutoffs are few and go to every task.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    above = F.lit(False)
    for rule in RULES:
        above = above | F.coalesce(_step(rule) > F.col("cutoffs")[rule], F.lit(False))
    return (measured.withColumn("stratum", F.coalesce("lang", F.lit("")))
            .join(F.broadcast(cutoffs), "stratum", "left").drop("stratum")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~above).drop("cutoffs"))


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs from the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    measured = checkpoint(measure(documents))
    return judge(measured, certified_cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
