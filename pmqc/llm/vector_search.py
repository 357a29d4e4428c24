"""Exact top-k search by inner product, one term at a time.

A vector's components become whole numbers, floor(scale * x); its terms are the
dimensions where that is not 0. Candidates are kept in blocks with a posting
list for each dimension. A block of queries goes through the dimensions: each
posting adds query weight times value to a dense score array. Every block
selects its best candidates, and the selections of all blocks are merged.

How it scales
  * Both sides are packed into blocks of fixed size, and each pair of blocks is
    one row, so no task holds more than two blocks and their scores.
  * Only k candidates per query leave a block.

Defined cases
  * Vectors that are null or empty, or hold null, NaN or infinite components,
    take no part, nor do rows without an id. Missing trailing components are 0.
  * Equal scores go to the smaller id. Rows that repeat a query are answered
    once; rows that repeat a candidate are candidates each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc.llm.tables import read_table, saved

BLOCK = 8192
QUERY_BLOCK = 512


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block: its ids in ascending order and its padded matrix."""
    table = table.sort_by("id")
    vectors = table.column("v").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), int(sizes.max())), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return pa.table({
        "block": table.column("block").slice(0, 1),
        "n": pa.array([len(sizes)], pa.int32()),
        "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
        "matrix": pa.array([matrix.tobytes()], pa.binary()),
    })


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all rows, by adding up postings term by term."""
    terms = min(queries.shape[1], rows.shape[1])
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * terms
    kind = np.int32 if reach < 2**31 else np.int64
    scores = np.zeros((len(queries), len(rows)), dtype=kind)
    for t in range(terms):
        asks = np.flatnonzero(queries[:, t])
        posting = np.flatnonzero(rows[:, t])
        weights, values = queries[asks, t].astype(kind), rows[:, t].astype(kind)
        if 2 * len(posting) < len(rows):
            scores[np.ix_(asks, posting)] += weights[:, None] * values[posting]
        else:  # a posting list of most rows is added as a whole column
            for q, w in zip(asks.tolist(), weights, strict=True):
                scores[q] += w * values
    return scores


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones the first places."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                q_ids, ids = np.frombuffer(r["q_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                queries = np.frombuffer(r["q_matrix"], np.int64).reshape(r["q_n"], -1)
                scores = accumulate(queries, np.frombuffer(r["matrix"], np.int64).reshape(r["n"], -1))
                out = []
                for i, q in enumerate(q_ids.tolist()):
                    others = np.flatnonzero(ids != q) if (ids == q).any() else slice(None)
                    line, names = scores[i][others], ids[others]
                    best = _best(line, k)
                    out.append((np.full(len(best), q), np.full(len(best), i), names[best], line[best].astype(np.int64)))
                columns = [np.concatenate(c) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0]), pa.array(np.full(len(columns[0]), r["q_block"]), pa.int32()), pa.array(columns[1]), pa.array(columns[2]), pa.array(columns[3])],
                    names=["query_id", "q_block", "q_row", "vec_id", "score"],
                )

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each query row."""
    ready = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = saved(
        vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("x"), is_query.alias("asks"))
        .where(F.col("id").isNotNull() & (F.size("x") > 0) & ready)
        .select("id", "asks", F.transform("x", lambda x: F.floor(x * scale).cast("bigint")).alias("v")),
        "vectors",
    )
    asked = whole.where("asks").select("id", "v").distinct()
    count, n_asked = whole.count(), asked.count()
    blocks, q_blocks = -(-count // BLOCK) or 1, -(-n_asked // QUERY_BLOCK) or 1
    schema = "block int, n int, ids binary, matrix binary"
    part = F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")
    packed = whole.select("id", "v", part.alias("block")).groupBy("block").applyInArrow(_pack, schema)
    queries = asked.select("id", "v", F.pmod(F.xxhash64("id", "v"), F.lit(q_blocks)).cast("int").alias("block")).groupBy("block").applyInArrow(_pack, schema)
    queries = queries.select(
        F.col("block").alias("q_block"), F.col("n").alias("q_n"), F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    found = queries.join(packed, "block").mapInArrow(_searcher(k), "query_id long, q_block int, q_row long, vec_id long, score long")
    order = Window.partitionBy("query_id", "q_block", "q_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` for every vector whose id is divisible by 20."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
  SELECT vec_id, [CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS v FROM embeddings
), pairs AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_inner_product(q.v::DOUBLE[], c.v::DOUBLE[]) AS BIGINT) AS score
  FROM whole q JOIN whole c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM pairs QUALIFY rank <= 20
"""
