"""Group spelling variants: each word points to its frequent near neighbour.

Two words are near if they differ by one inserted, deleted or replaced
character. All rotations of all words, marked with a terminator, are sorted by
what follows an edited character: replacing or dropping the character at some
place of "word" leaves the same text behind it and before it, so the two words
meet under one rotation, here "rd|w" for "word", "ward" and "wrd". One scan over the
groups of equal rotations finds every near word.

How it scales
  * Words are counted before the shuffle, so frequent words cost nothing extra,
    and only the vocabulary is rotated.
  * A group fixes all characters but one. It holds at most one word for each
    letter of the alphabet and one without it, however large the corpus is.
  * Each word of a group leaves with a number and its best neighbour, not with
    pairs.

Defined cases
  * Null, empty and wordless texts have no words; repeated rows count each.
  * Rotations of very long words are compared by their SHA-256.
  * Of equally frequent neighbours the first in code-point order is taken.
  * Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.tables import ascii_lower, read_table, saved

LETTERS = "[A-Za-zÀ-ÿ]"
END = "\0"
DIGEST_ABOVE = 64


def lower_words(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, word): all letter runs of at least ``min_length``, with A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    # Most words have no capitals and are left alone.
    return words.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(ascii_lower(F.col("word"))))


def with_typing_errors(words: DataFrame, every: int) -> DataFrame:
    """Drop one character from about one word in ``every``, chosen by a checksum
    of document and word, so that a known share of the words is misspelt."""
    checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
    place = (F.col("h") % F.length("word")).cast("int")
    cut = F.concat(F.col("word").substr(F.lit(1), place), F.col("word").substr(place + 2, F.length("word")))
    return words.withColumn("h", checksum).withColumn("word", F.when(F.col("h") % every == 0, cut).otherwise(F.col("word"))).drop("h")


def vocabulary(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) for the words that are long and frequent enough."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotation(before: Column, after: Column) -> Column:
    text = F.concat(after, F.lit(END), before)
    return F.when(F.length(text) > DIGEST_ABOVE, F.sha2(text.cast("binary"), 256)).otherwise(text)


def _rotations(word: Column) -> Column:
    """Every rotation of a word, whole and with the character at its turn skipped.

    Dropping any letter of a double gives the same word. ``first`` marks one of
    them, so that such a neighbour counts once.
    """
    before = lambda i: F.substring(word, F.lit(1), i)
    letter = lambda i: F.substring(word, i + 1, F.lit(1))
    whole = F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.struct(
        _rotation(before(i), F.substring(word, i + 1, F.length(word))).alias("rotation"), F.lit(True).alias("whole"), F.lit(False).alias("first")))
    skipped = F.transform(F.sequence(F.lit(0), F.length(word) - 1), lambda i: F.struct(
        _rotation(before(i), F.substring(word, i + 2, F.length(word))).alias("rotation"), F.lit(False).alias("whole"),
        ((i == 0) | (letter(i) != letter(i - 1))).alias("first")))
    return F.concat(whole, skipped)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each word of (word, n) that has near words; ``best``
    is the most frequent of them, as (minus_n, word)."""
    rotated = words.where(F.length("word") > 0).select((-F.col("n")).alias("minus_n"), "word", F.inline(_rotations(F.col("word"))))
    groups = (
        rotated.groupBy("rotation")
        .agg(F.sort_array(F.collect_list(F.struct("minus_n", "word", "whole", "first"))).alias("members"))
        .where(F.size("members") > 1)
    )

    def neighbours(m: Column) -> Column:
        # Two skipped characters make a replacement, a skipped one and a whole word an indel.
        near = F.filter("members", lambda x: (x["word"] != m["word"]) & F.when(m["whole"], x["first"]).when(x["whole"], m["first"]).otherwise(True))
        return F.struct(m["word"].alias("word"), near.alias("near"))

    each = groups.select(F.inline(F.transform("members", neighbours))).where(F.size("near") > 0)
    best = F.struct(F.col("near")[0]["minus_n"].alias("minus_n"), F.col("near")[0]["word"].alias("word"))
    return each.select("word", F.size("near").alias("k"), best.alias("best")).groupBy("word").agg(F.sum("k").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), following the forms to the last one.

    Every round doubles the steps taken. A form is several times as frequent as
    its word, so chains are short and have no rings."""
    ways = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(further, "root", "left_semi").isEmpty():
            return ways
        ways = saved(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row for each row of (word, n).

    ``form`` is the most frequent near word if it is at least ``times`` as frequent
    as the word itself, else null. ``root`` is where the forms of forms end; a
    word without a form is its own root.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its word")
    found = near_words(words)
    form_n = -F.col("best.minus_n")
    named = saved(
        words.join(found, "word", "left")
        .withColumn("clear", form_n >= times * F.col("n"))
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("clear"), F.col("best.word")).alias("form"), F.when(F.col("clear"), form_n).alias("form_n")),
        "forms",
    )
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def misspelt_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variants among all words of ``documents`` with 7 letters or more, after
    one word in 31 has lost a letter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = vocabulary(with_typing_errors(lower_words(docs, 7), 31), 7, 2)
    return spelling_variants(saved(words, "vocabulary"))
