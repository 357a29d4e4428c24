"""Mix sources to target weights with pivotal dependent rounding.

Every document starts with the copy count that its source's target asks for,
say 1.3. Whole copies are certain; the rest is a probability. Pairs of
documents of a source then trade probability so that the expected words of the
pair stay the same, until one of the two is decided. What is undecided in one
group of documents goes on to the next level, so a source of any size is
reduced in a tree, and its words differ from the target by at most half a
document, mostly by less than a word.

How it scales
  * Only (id, size, source) travels. A hot source is split into groups of about
    ``GROUP`` documents by hash; each leaves one undecided document.
  * All draws are hashes of ids, so a rerun, whole or in part, decides alike.

Defined cases
  * A null text has size 0; a document of size 0 takes no words.
  * A null source is a source of its own, the last one.
  * Rows that repeat id, source and size are mixed as one text each; in the
    mixed documents all of them take the highest copy count among them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc.llm.tables import read_table, saved
from pmqc.llm.words import mix

WORD = "[^\\x20\\x09-\\x0D]+"
GROUP = 4096
TRIES = 64
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, n_docs, source_size, target): ``share`` times all words, dealt by weight.

    Sources in code point order, null last, take the weights in turn. No
    target exceeds ``most`` times its source's size; what is over goes to the
    others by weight. That ends where every source below its limit has the same
    words per weight, which one ordered pass over the sources finds.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        # Levels fall from the first source whose limit is not below its level; that one holds.
        .withColumn("level", F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(everything))
        .select("source", "n_docs", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def _draws(ids: np.ndarray, salt: int) -> np.ndarray:
    return mix(ids.view(np.uint64) ^ np.uint64(salt)).astype(np.float64) / 2.0**64


def _trade(size: list[float], chance: list[float], draws: list[float]) -> tuple[list[float], int]:
    """Decide all documents but one; returns the chances and the one left, or -1."""
    chance, held = list(chance), -1
    for i in range(len(size)):
        if not 0.0 < chance[i] < 1.0:
            continue
        if held < 0:
            held = i
            continue
        # Words move between the held document and this one until either is decided.
        a, b = size[held], size[i]
        up = min((1.0 - chance[held]) * a, chance[i] * b)
        down = min(chance[held] * a, (1.0 - chance[i]) * b)
        moved = up if draws[i] * (up + down) < down else -down
        p, q = chance[held] + moved / a, chance[i] - moved / b
        chance[held], chance[i] = (0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x for x in (p, q))
        if chance[held] in (0.0, 1.0):
            held = i if 0.0 < chance[i] < 1.0 else -1
    return chance, held


def settle(table: pa.Table) -> pa.Table:
    """Decide the documents of a group, from the largest to the smallest.

    One is left open for the next level. In a source's last group it is rounded,
    which costs up to half its words; other draws are tried until that is under
    one word, and the best of them counts.
    """
    size = table.column("size").to_numpy()
    ids = table.column("key").to_numpy()
    order = np.lexsort((ids, -size))
    chance = table.column("chance").to_numpy()[order].tolist()
    salt = int(table.column("level")[0].as_py()) + 0x2545F491
    size = size[order].tolist()
    last = table.column("groups")[0].as_py() == 1
    best, least = chance, float("inf")
    for attempt in range(TRIES if last else 1):
        after, held = _trade(size, chance, _draws(ids[order], salt + (attempt << 32)).tolist())
        off = 0.0
        if last and held >= 0:
            off = size[held] * min(after[held], 1.0 - after[held])
            after[held] = float(after[held] >= 0.5)
        if off < least:
            best, least = after, off
        if off < 1.0:
            break
    columns = {name: table.column(name).take(pa.array(order)) for name in table.column_names}
    return pa.table({**columns, "chance": pa.array(best, pa.float64())}).select(table.column_names)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, size: Column | None = None) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies), one row per row of ``docs``."""
    words = F.regexp_count("text", F.lit(WORD)) if size is None else size
    sizes = saved(docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("bigint").alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    wanted = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    known = targets.withColumnRenamed("source", "_source")
    state = (
        sizes.join(known, sizes["source"].eqNullSafe(known["_source"]))
        .withColumn("wanted", wanted)
        .select(
            "doc_id", "source", "size", "source_size", "target",
            F.floor("wanted").cast("int").alias("whole"),
            F.when(F.col("size") > 0, F.col("wanted") - F.floor("wanted")).otherwise(0.0).alias("chance"),
            F.xxhash64("doc_id", "size").alias("key"),
            F.ceil(F.col("n_docs") / GROUP).cast("int").alias("groups"),
        )
    )
    schema = state.withColumn("level", F.lit(0)).schema
    decided, level = [], 0
    groups = int(targets.agg(F.max("n_docs")).first()[0] or 0) // GROUP + 1
    while True:
        last = groups == 1
        part = F.pmod(F.xxhash64("key", F.lit(level)), F.col("groups"))
        state = saved(state.withColumn("level", F.lit(level)).groupBy("source", part.alias("part")).applyInArrow(settle, schema).drop("level"), "rounded")
        open_ones = (F.col("chance") > 0) & (F.col("chance") < 1)
        if last:
            break
        decided.append(state.where(~open_ones))
        state = state.where(open_ones).withColumn("groups", F.ceil(F.col("groups") / GROUP).cast("int"))
        groups = -(-groups // GROUP)
        level += 1
    for part in decided:
        state = state.unionByName(part)
    copies = F.col("whole") + F.col("chance")
    return state.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of ``documents`` takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a row for each copy, numbered in ``copy``."""
    mixed = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies")
    mixed = mixed.groupBy("_id", "_source", "_size").agg(F.max("copies").alias("_copies"))
    same = (
        docs["doc_id"].eqNullSafe(mixed["_id"])
        & docs["source"].eqNullSafe(mixed["_source"])
        & (F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)) == mixed["_size"])
    )
    return docs.join(mixed, same).select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
