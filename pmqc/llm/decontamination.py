"""Find benchmark passages in training texts with a positional inverted index.

A passage is any run of ``window`` consecutive words of a benchmark item; an
item with fewer words is one passage. For every passage the term that is rarest
in the corpus is its anchor. The index stores the postings of all anchor terms
with their positions and the words around them, so lining up a posting with its
anchor shows at once how far both texts agree to either side.

How it scales
  * Term counts are combined before they are shuffled, and a passage with a term
    that the corpus lacks costs nothing more.
  * Anchor terms are broadcast in blocks of at most ``TERM_BLOCK``, a fixed
    bound; more terms mean more blocks, not a larger broadcast.
  * Postings of a frequent passage grow with its occurrences only.

Defined cases
  * A null text has no words. An item without words has no passage.
  * Rows that repeat an id are judged by their own texts; items that repeat an
    id count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.tables import ascii_lower, read_table, saved, text_key

GAP = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
TERM_BLOCK = 500_000
ABSENT = 1 << 62


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP), "")


def _before(words: Column, at: Column, window: int) -> Column:
    """Up to window - 1 words before position ``at``, the nearest first."""
    first = F.greatest(at - (window - 1), F.lit(0))
    return F.reverse(F.slice(words, first + 1, at - first))


def _agreement(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    stop = F.array_position(same, F.lit(False))
    return F.when(stop == 0, F.size(same)).otherwise(stop - 1).cast("int")


def anchors(docs: DataFrame, items: DataFrame, window: int = 13, present: bool = False) -> DataFrame:
    """(term, item_id, need, before, after): the rarest term of every passage.

    A passage with a term that the corpus lacks can't occur and gets no anchor.
    ``present`` asks for its rarest term that does occur, for inexact matches.
    """
    items = (
        items.select("item_id", words_of(F.col("text")).alias("words"), text_key(F.col("text")).alias("key"))
        .where(F.size("words") > 0)
        .dropDuplicates(["item_id", "key"])
    )
    terms = items.select("item_id", "key", F.posexplode("words").alias("pos", "term"))
    counts = docs.select(F.explode(words_of(F.col("text"))).alias("term")).groupBy("term").count()
    known = terms.select("term").distinct().join(counts, "term", "left").select("term", F.coalesce("count", F.lit(ABSENT if present else 0)).alias("frequency"))
    ranked = (
        terms.join(known, "term")
        .groupBy("item_id", "key")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "frequency", "term"))).alias("ranks"))
        .withColumn("words", F.transform("ranks", lambda r: r["term"]))
        .withColumn("ranks", F.transform("ranks", lambda r: F.struct(r["frequency"].alias("frequency"), r["pos"].alias("pos"))))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    rarest = F.array_distinct(F.transform(starts, lambda s: F.array_min(F.slice("ranks", s + 1, window))))
    at = F.col("rare.pos")
    occurs = F.col("rare.frequency").between(1, ABSENT - 1)
    return ranked.select("item_id", "words", F.explode(rarest).alias("rare")).where(occurs).select(
        F.get("words", at).alias("term"),
        "item_id",
        F.least(F.size("words"), F.lit(window)).alias("need"),
        _before(F.col("words"), at, window).alias("before"),
        F.slice("words", at + 1, window).alias("after"),
    )


def postings(docs: DataFrame, terms: DataFrame, window: int = 13) -> DataFrame:
    """(term, doc_id, text_key, pos, left, right) for each occurrence of the given terms."""
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    tokens = texts.select("doc_id", "text_key", "words", F.posexplode("words").alias("pos", "term"))
    blocks = -(-terms.count() // TERM_BLOCK) or 1
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    parts = [tokens.join(F.broadcast(terms.where(block == i)), "term", "left_semi") for i in range(blocks)]
    return reduce(DataFrame.unionByName, parts).select(
        "term", "doc_id", "text_key", "pos",
        _before(F.col("words"), F.col("pos"), window).alias("left"),
        F.slice("words", F.col("pos") + 1, window).alias("right"),
    )


def passage_matches(docs: DataFrame, items: DataFrame, window: int = 13, near: float | None = None) -> DataFrame:
    """(doc_id, text_key, item_id, first, last, exact): word ranges that agree with an item.

    An exact match is an unbroken run that holds a whole passage. A proximity
    match, asked for by ``near``, has at least that share of the passage's words
    at their own distance from the anchor. So it allows for replaced words, but not
    for a changed anchor, and words beyond an added or dropped one don't count.
    """
    found = saved(anchors(docs, items, window, near is not None), "anchors")
    index = saved(postings(docs, found.select("term").distinct(), window), "postings")
    left, right = _agreement(F.col("left"), F.col("before")), _agreement(F.col("right"), F.col("after"))
    exact = F.col("l") + F.col("r") >= F.col("need")
    in_place = lambda a, b: F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), lambda x: x))
    same = F.lit(0) if near is None else in_place("left", "before") + in_place("right", "after")
    return (
        index.join(found, "term")
        .select("doc_id", "text_key", "item_id", "pos", "need", left.alias("l"), right.alias("r"), same.alias("same"))
        .where(exact | (F.col("same") >= (near or 2.0) * F.col("need")))
        .select(
            "doc_id", "text_key", "item_id",
            (F.col("pos") - F.col("l")).alias("first"),
            (F.col("pos") + F.col("r") - 1).alias("last"),
            exact.alias("exact"),
        )
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """(doc_id, text_key, n_words, n_hit, items, contaminated), one row per row of ``docs``."""
    start = F.struct(F.lit(0).alias("hit"), F.lit(-1).alias("end"))
    step = lambda a, r: F.struct(
        (a["hit"] + F.greatest(F.lit(0), r["last"] - F.greatest(r["first"] - 1, a["end"]))).cast("int").alias("hit"),
        F.greatest(a["end"], r["last"]).cast("int").alias("end"),
    )
    hits = (
        passage_matches(docs, items, window)
        .where("exact")
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs"), F.collect_set("item_id").alias("items"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.aggregate("runs", start, step, lambda a: a["hit"]).alias("hit"), "items")
    )
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    n_hit = F.coalesce("hit", F.lit(0)).cast("bigint")
    return rows.join(hits, rows["doc_id"].eqNullSafe(hits["_id"]) & (rows["text_key"] == hits["_key"]), "left").select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * share - 1e-9)).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is in ``benchmark``, and in which of its items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated rows."""
    bad = contamination(docs, items).where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]) & (text_key(docs["text"]) == bad["_key"]), "left_anti")
