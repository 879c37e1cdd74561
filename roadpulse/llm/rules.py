"""Rule-based quality filter that evaluates as few rules as possible.

Rules run as a short-circuit cascade: a document rejected by one rule is not
looked at by the next.  The order comes from a sample: rules that reject many
documents for little time go first.  The verdict is the same in any order.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
_SPACE_CHARS = " \t\n\x0b\f\r"


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, repeated-line and repeated-phrase counts of each text.

    A null text counts as empty.  Input columns named like an added one are
    replaced: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(_SPACE_CHARS))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a column of its own, since lambdas evaluate what they refer to per element.
    # The counts leave through explode, or filters on them would be pushed into those lambdas.
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    return (
        docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, SPACE, -1)))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_phrases", F.slice(F.transform("_words", lambda word, i: F.struct(
            F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
            i.alias("i"))), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
        .withColumn("_phrases", F.sort_array("_phrases"))
        .withColumn("_repeats", F.filter("_phrases", lambda p, k:
            F.coalesce(p["h"] == F.get("_phrases", k + 1)["h"], F.lit(False))
            | F.coalesce((k > 0) & (p["h"] == F.get("_phrases", F.greatest(k - 1, F.lit(0)))["h"]), F.lit(False))))
        .withColumn("_starts", F.sort_array(F.transform("_repeats", lambda p: p["i"])))
        .withColumn("n_repeat_words", F.aggregate(
            "_starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda state, i: F.struct((state["n"] + F.least(i - state["last"], F.lit(3))).alias("n"),
                                      i.alias("last")),
            lambda state: state["n"]))
        .withColumn("_counts", F.explode(F.array(F.struct(*counts))))
        .drop("_words", "_lines", "_phrases", "_repeats", "_starts", *counts)
        .select("*", "_counts.*").drop("_counts"))


def default_rules(text: str = "text") -> dict[str, Column]:
    """Rejecting conditions by name, over the columns of ``text_statistics``."""
    letters = F.regexp_count(F.col(text), F.lit(r"\p{L}"))
    return {
        "too_short": F.col("n_words") < 50,
        "repeated_phrases": 2 * F.col("n_repeat_words") > F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": ~(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))).between(2, 20),
        "capitals": 2 * F.regexp_count(F.col(text), F.lit(r"\p{Lu}")) > letters,
        "few_letters": 2 * letters < F.col("word_chars"),
    }


def order_by_yield(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 2000,
                   fraction: float = 0.05) -> list[str]:
    """Rule names by share of sampled documents rejected per second, best first.

    The sample of at most ``sample_rows`` rows only decides the order.
    """
    sample = docs.sample(fraction, seed=7).limit(sample_rows).persist()
    try:
        total = max(sample.count(), 1)
        gain = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule).alias("n")).first()["n"]
            gain[name] = (rejected + 0.5) / total / (time.perf_counter() - began)
        return sorted(rules, key=gain.get, reverse=True)
    finally:
        sample.unpersist()


def filter_by_rules(docs: DataFrame, rules: dict[str, Column], order: list[str]) -> DataFrame:
    """Add ``rejected_by``, the first rule of the order that rejects a row, or null.

    A condition that is null does not reject.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return docs.withColumn("rejected_by", verdict)
