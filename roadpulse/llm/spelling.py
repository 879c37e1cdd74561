"""Groups spelling variants of words by pivotal grams.

Two words one edit apart keep all bigrams but those that the edit touches.  Of
each word's bigrams, the three rarest are its prefix, and two of these that don't
overlap its pivots.  An edit lies behind the first pivot or before the second, so one
of them stays, with all letters on its other side.  Of two near words, one has such a
pivot in the prefix of the other, at the same distance from that end of the word.
Only such pairs of about equal length are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.session import work_root

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 5, 3, 2
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word) for each run of Latin letters, lower-cased in A-Z; a null text has none."""
    found = F.regexp_extract_all(F.translate(F.col(text), _UPPER, _UPPER.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(found).alias("word"))


def _grams(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(word) - 1),
                       lambda at: F.struct(F.substring(word, at, 2).alias("gram"), at.alias("at")))


def _marks(*values: Column) -> Column:
    """An aggregate with one of 64 bits set for each value."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(v, F.lit(64)).cast("int")) for v in values]
    return F.bit_or(reduce(Column.bitwiseOR, bits))


def _pivots(prefix: Column) -> Column:
    """The two bigrams of the prefix that don't overlap and are rarest together.

    By dynamic programming: the best choice that ends with a bigram is this bigram
    and the rarest one that ends before it.
    """
    def ending_with(last):
        before = F.array_min(F.filter(prefix, lambda g: g["at"] <= last["at"] - 2))
        return F.struct((before["seen"] + last["seen"]).alias("seen"), before.alias("one"), last.alias("two"))

    best = F.array_min(F.filter(F.transform(prefix, ending_with), lambda choice: choice["seen"].isNotNull()))
    return F.array(best["one"], best["two"])


def _upto(word: str, at: Column) -> Column:
    """What an edit behind a word's bigram leaves unchanged."""
    return F.concat(F.substring(word, F.lit(1), at + 1), F.lit("-"))


def _onwards(word: str, at: Column) -> Column:
    """What an edit before a word's bigram leaves unchanged."""
    return F.concat(F.lit("-"), F.substring(word, at, F.length(word)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs one inserted, deleted or replaced code point apart, both ways.

    ``words`` is a written table of different words of at least four code points, with their counts ``n``.
    """
    grams = words.select("word", "n", F.explode(_grams(F.col("word"))).alias("g")).select("word", "n", "g.*")
    seen = grams.groupBy("gram").agg(F.count("*").alias("seen"))
    ranked = grams.join(seen, "gram").groupBy("word", "n").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("seen", "gram", "at"))), 1, 3).alias("prefix"),
        # One edit changes two letters and four bigrams at most, which is quicker to see than the edit.
        _marks(F.ascii("gram"), F.ascii(F.substring("gram", 2, 1))).alias("letters"), _marks(F.hash("gram")).alias("grams"))
    ranked = ranked.withColumn("length", F.length("word")).checkpoint()
    first, second = (F.col("pivots")[i]["at"] for i in (0, 1))
    keys = F.explode(F.array(_upto("word", first), _onwards("word", second)))
    pivots = ranked.withColumn("pivots", _pivots(F.col("prefix"))).select(
        "word", "n", "letters", "grams", "length", keys.alias("same"))
    pivots = pivots.withColumn("length", F.explode(F.array(*[F.col("length") + change for change in (-1, 0, 1)])))
    keys = F.explode(F.flatten(F.transform("prefix", lambda g: F.array(_upto("word", g["at"]), _onwards("word", g["at"])))))
    others = ranked.select(keys.alias("same"), "length", F.col("letters").alias("near_letters"), F.col("grams").alias("near_grams"),
                           F.col("word").alias("near"), F.col("n").alias("near_n"))

    def changed(mark, most):
        return F.bit_count(F.col(mark).bitwiseXOR(F.col(f"near_{mark}"))) <= most

    found = pivots.join(others, ["same", "length"]).filter(
        changed("letters", 2) & changed("grams", 4) & (F.col("word") != F.col("near"))
        & (F.levenshtein("word", "near", 1) == 1))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                      F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(both.alias("pair")).select("pair.*").distinct()


def group_spellings(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    min_ratio: float = MIN_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the words that are long and frequent enough.

    ``words`` has a row for each occurrence.  A word's form is the most frequent
    word near it (of equals the first in code-point order), if that is ``min_ratio``
    times as frequent; its root is where following forms ends.  Null words and other
    columns are left out.
    """
    if min_length < 4 or min_ratio <= 1:
        raise ValueError("pivotal grams need words of four letters, and forms must be more frequent than their variants")
    work_root(words.sparkSession)
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n")).filter(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint()
    best = near_words(counted).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= min_ratio * F.col("n")
    near = best.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                       F.when(frequent, -F.col("best.rank")).alias("form_n")).checkpoint()
    return counted.join(near, "word", "left").join(_roots(near), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def _roots(near: DataFrame) -> DataFrame:
    """(word, root) for each word with a form.  Each round doubles the steps that are followed."""
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            return roots
