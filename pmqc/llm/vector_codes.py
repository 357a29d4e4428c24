"""Compress vectors to short codes: a codebook for each part of the vector.

Components become whole numbers, floor(scale * x), and a vector is cut into
equal parts. Each part position has a codebook, learned by Lloyd's rounds: assign
every part to its nearest entry, then move each entry to the mean of its parts.
A vector is stored as the numbers of its parts' entries.

From the second round on most entries stand still. Each part therefore keeps its
entry and the exact distance to it. If that entry did not move, no other resting
entry can have become nearer, so only the entries that moved are compared. If it
did move, all entries are.

How it scales
  * A round is one pass over the rows without a shuffle. A task returns the sums
    and counts of its entries; only these are combined.
  * The codebooks are all that tasks share. Their size depends on the parameters
    and the vector length, not on the number of rows.

Defined cases
  * Rows whose vector is null or holds null, NaN or infinite components are left out.
  * Shorter vectors are filled up with zeros to the longest one, and all to a
    multiple of the number of parts.
  * Components beyond +-65,536 times 256 / scale count as that number, which keeps
    all sums exact.
  * With fewer rows than entries the codebooks have as many entries as rows.
  * Repeated rows count each. Of equally near entries the lowest number is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.tables import read_table, saved

LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """(vec_id, label, v): usable rows with their components as whole numbers."""
    usable = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = float(LARGEST)
    whole = F.transform("x", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(limit)), F.lit(-limit))).cast("int"))
    label = F.col("label").cast("string") if "label" in vectors.columns else F.lit(None).cast("string")
    return (
        vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), label.alias("label"), F.col(vector_col).cast("array<double>").alias("x"))
        .where(F.col("x").isNotNull() & usable)
        .select("vec_id", "label", whole.alias("v"))
    )


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The rows of a list column, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _lists(values: np.ndarray) -> pa.ListArray:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width, dtype=np.int32)), pa.array(values.ravel()))


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all entries."""
    reach = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(reach) ** 2 * max(rows.shape[1], 1) < 1 << 53:  # floats hold all of it exactly
        rows, entries = rows.astype(np.float64), entries.astype(np.float64)
    apart = (rows**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1) - 2 * (rows @ entries.T)
    return apart.astype(np.int64)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = distances(rows, entries)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(rows)), best]


def nearest_again(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, best: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest``, given the nearest entry and its distance from before some entries moved."""
    best, apart = best.copy(), apart.copy()
    lost = moved[best]
    best[lost], apart[lost] = nearest(rows[lost], entries)
    active = np.flatnonzero(moved)
    kept = np.flatnonzero(~lost)
    if len(active) and len(kept):
        rival, near = nearest(rows[kept], entries[active])
        rival = active[rival]
        wins = (near < apart[kept]) | ((near == apart[kept]) & (rival < best[kept]))
        best[kept[wins]], apart[kept[wins]] = rival[wins], near[wins]
    return best, apart


STATE = "vec_id long, label string, v array<int>, codes array<int>, apart array<long>"


def _assigner(books: np.ndarray, moved: np.ndarray | None):
    """Assign every part; ``moved`` marks the entries that differ from those of the pass before."""
    parts, _, size = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _matrix(batch.column(2), parts * size).reshape(-1, parts, size)
            codes, apart = np.zeros((2, len(cells), parts), dtype=np.int64)
            if moved is not None:
                codes, apart = _matrix(batch.column(3), parts), _matrix(batch.column(4), parts)
            for p in range(parts):
                if moved is None:
                    codes[:, p], apart[:, p] = nearest(cells[:, p], books[p])
                else:
                    codes[:, p], apart[:, p] = nearest_again(cells[:, p], books[p], moved[p], codes[:, p], apart[:, p])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _lists(codes.astype(np.int32)), _lists(apart)], names=["vec_id", "label", "v", "codes", "apart"])

    return assign


def _summer(parts: int, entries: int, size: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each part and entry the number and the component sums of this task's parts."""
        sums = np.zeros((parts, entries, 1 + size), dtype=np.int64)
        for batch in batches:
            cells = _matrix(batch.column(0), parts * size).reshape(-1, parts, size)
            codes = _matrix(batch.column(1), parts)
            for p in range(parts):
                np.add.at(sums[p, :, 0], codes[:, p], 1)
                np.add.at(sums[p, :, 1:], codes[:, p], cells[:, p])
        p, e = np.nonzero(sums[:, :, 0])
        columns = [pa.array(c) for c in (p, e, *sums[p, e].T)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", *[f"s{i}" for i in range(size)]])

    return add_up


def _moved_entries(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the floored mean of its parts."""
    parts, entries, size = books.shape
    names = ["n", *[f"s{i}" for i in range(size)]]
    schema = "part long, entry long, " + ", ".join(f"{c} long" for c in names)
    sums = assigned.select("v", "codes").mapInArrow(_summer(parts, entries, size), schema)
    books = books.copy()
    for row in sums.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect():  # one row for each entry
        books[row[0], row[1]] = np.array(row[3:], dtype=np.int64) // row[2]
    return books


def compressed(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256.0,
               id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(rows, codebooks): ``rows`` has vec_id, label, v, codes and apart (each part's
    squared distance to its entry); ``codebooks`` is parts x entries x components.

    The codebooks start from the rows with the smallest ids.
    """
    whole = saved(whole_vectors(vectors, id_col, vector_col, scale), "whole-vectors")
    longest = whole.agg(F.max(F.size("v"))).first()[0] or 0
    size = -(-longest // parts) or 1
    first = whole.select("vec_id", "v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()
    books = np.zeros((len(first), parts * size), dtype=np.int64)
    for i, row in enumerate(first):
        books[i, : len(row.v)] = row.v
    books = np.ascontiguousarray(books.reshape(len(first), parts, size).transpose(1, 0, 2))
    if not first:
        return whole.select("*", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("array<bigint>").alias("apart")), books
    rows = saved(whole.mapInArrow(_assigner(books, None), STATE), "codes")
    for _ in range(rounds):
        before, books = books, _moved_entries(rows, books)
        moved = (books != before).any(axis=2)
        rows = saved(rows.mapInArrow(_assigner(books, moved), STATE), "codes")
    return rows, books


def restored(rows: DataFrame, codebooks: np.ndarray, scale: float = 256.0) -> DataFrame:
    """(vec_id, embedding): the vectors that the codes stand for, at the middle of each step."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _matrix(batch.column(1), len(codebooks))
            cells = codebooks[np.arange(len(codebooks)), codes].reshape(len(codes), -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists((cells + 0.5) / scale)], names=["vec_id", "embedding"])

    return rows.select("vec_id", "codes").mapInArrow(look_up, "vec_id long, embedding array<double>")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of all ``embeddings``, with the error of each and of its label."""
    rows, books = compressed(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = rows.select(
        "vec_id", "label",
        F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        F.aggregate("apart", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("error"),
    )
    # A table of its own, so that a label with very many rows can be joined in several tasks.
    labels = saved(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
