"""Near-duplicate documents: SuperMinHash signatures, banding, exact
confirmation and union-find grouping.

Two texts are linked when their sets of distinct word shingles have a Jaccard
similarity of at least ``similarity``; linked documents form groups, and the
smallest id of a group stays.

How it scales
  * Texts with equal shingle sets are one class from the start, however many
    copies there are.
  * Classes that share a band of their signatures fall into one candidate
    group. A group is only a bound on where links can be: inside it all pairs
    are compared exactly, on full sets, in blocks of limited size, and just a
    spanning forest of the links leaves a task.
  * With 48 bands of 5 slots a pair at similarity 0.75 shares no band with a
    probability of 2e-6, less for closer pairs.

Defined cases
  * A text with fewer words than a shingle is one shingle of all its words; a
    null, empty or blank text has none and is linked with nothing.
  * Rows that repeat an id are judged by their own texts: a copy of one text leaves
    the others alone. Rows without an id can be copies of others but found no group of
    their own.
  * Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.components import connected_components
from pmqc.llm.tables import read_table, saved, text_key
from pmqc.llm.words import hash_words, mix, row_chunks, shingles, text_buffer

CHUNK = 1 << 20
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1_000_000
PACK_SHINGLES = 200_000
UNSET = np.uint64((1 << 64) - 1)


def super_minhash(elements: np.ndarray, rows: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures (n_rows x slots) of sets given as (element, row).

    Every element walks through its own random permutation of the slots. At
    step j it offers the slot it reaches the value j + r, r in [0, 1), and a
    slot keeps the lowest offer. Once all slots of a row are below j + 1, later
    steps can't change them, so the row stops there.
    """
    low = np.full(n_rows * slots, UNSET, dtype=np.uint64)
    order = np.zeros((0, slots), dtype=np.uint8 if slots <= 256 else np.uint16)
    for step in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64(((step + 1) * 0x9E3779B97F4A7C15) % (1 << 64)))
        pick = step + (((draw & np.uint64(0xFFFF)) * np.uint64(slots - step)) >> np.uint64(16)).astype(np.int64)
        if step:
            each = np.arange(len(elements))
            slot = order[each, pick].astype(np.int64)
            order[each, pick] = order[:, step]
        else:
            slot = pick
        np.minimum.at(low, rows * slots + slot, (draw >> np.uint64(16)) | np.uint64(step << 48))
        unfinished = (low.reshape(n_rows, slots).max(axis=1) >> np.uint64(48)) > step
        stay = unfinished[rows]
        if step:
            order = order[stay]
        else:
            order = np.tile(np.arange(slots, dtype=order.dtype), (int(stay.sum()), 1))
            order[np.arange(len(order)), pick[stay]] = 0
        elements, rows = elements[stay], rows[stay]
    return low.reshape(n_rows, slots)


def _digests(sets: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that identify each set, whatever its order."""
    out = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        total = np.zeros(n_rows, dtype=np.uint64)
        np.add.at(total, rows, mix(sets ^ np.uint64(salt)))
        out.append(total.view(np.int64))
    return out[0], out[1]


def _sketcher(width: int, bands: int, band_slots: int):
    factors = mix(np.arange(1, bands * band_slots + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in row_chunks(offsets, CHUNK):
                part = offsets[first : last + 1]
                words = hash_words(data[part[0] : part[-1]], part - part[0])
                sets, rows = shingles(words, width)
                n = last - first
                low = super_minhash(sets, rows, n, bands * band_slots)
                keys = mix((low * factors).reshape(n, bands, band_slots).sum(axis=2, dtype=np.uint64))
                d1, d2 = _digests(sets, rows, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        batch.column(2).slice(first, n),
                        pa.array(np.bincount(rows, minlength=n).astype(np.int64)),
                        pa.array(d1),
                        pa.array(d2),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, (n + 1) * bands, bands, dtype=np.int32)), pa.array(keys.view(np.int64).ravel())
                        ),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "d1", "d2", "bands"],
                )

    return sketch


def _set_packer(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full shingle sets of the texts whose digest is the wanted one."""
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for first, last in row_chunks(offsets, CHUNK):
                part, n = offsets[first : last + 1], last - first
                sets, rows = shingles(hash_words(data[part[0] : part[-1]], part - part[0]), width)
                d1, d2 = _digests(sets, rows, n)
                rest = batch.slice(first, n)
                right = (rest.column(1).to_numpy() == d1) & (rest.column(2).to_numpy() == d2)
                ends = np.searchsorted(rows, np.arange(n + 1))
                packed = pa.array([sets[ends[i] : ends[i + 1]].tobytes() if right[i] else None for i in range(n)], pa.binary())
                out = pa.RecordBatch.from_arrays([rest.column(3), rest.column(4), rest.column(5), packed], names=["node", "root", "blocks", "shingles"])
                yield out.filter(pa.array(right))

    return pack


def _linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the lowest index that it reaches over exact links."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    columns = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    use = shared[ids]
    owner, column = owner[use], columns[ids[use]]
    both = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 2048
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (low, low + width))
        cells = np.zeros((n, min(width, int(column[b - 1]) - low + 1)), dtype=np.float32)
        cells[owner[a:b], column[a:b] - low] = 1
        both += cells @ cells.T
    union = sizes[:, None] + sizes[None, :] - both
    link = both >= similarity * union - 1e-6
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        lower = np.where(link, label[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _confirmer(similarity: float):
    def confirm(table: pa.Table) -> pa.Table:
        nodes, roots = table.column("node").to_numpy(), table.column("root").to_numpy()
        packed = table.column("shingles").to_pylist()
        order = np.argsort(roots, kind="stable")
        a, b = [], []
        for members in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
            if len(members) > 1:
                label = _linked([np.frombuffer(packed[i], dtype=np.uint64) for i in members], similarity)
                low = nodes[members]
                apart = label != np.arange(len(members))
                a.append(low[apart])
                b.append(low[label[apart]])
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
        return pa.table({"a": join(a), "b": join(b)})

    return confirm


def grouped_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.75,
    width: int = 5,
    bands: int = 48,
    band_slots: int = 5,
) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, group, kept), one row per row of ``docs``.

    ``group`` numbers the groups of this call; it is null for texts without words.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), text_key(F.col(text_col)).alias("text_key"))
    sketches = saved(
        texts.mapInArrow(_sketcher(width, bands, band_slots), "doc_id long, text_key long, n_shingles long, d1 long, d2 long, bands array<long>"),
        "sketches",
    )
    filled = sketches.where("n_shingles > 0")
    classes = saved(
        filled.groupBy("d1", "d2")
        .agg(
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))).alias("example"),
            F.first("n_shingles").alias("n"),
            F.first("bands").alias("bands"),
        )
        .select("d1", "d2", F.monotonically_increasing_id().alias("node"), "example.*", "n", "bands"),
        "classes",
    )

    buckets = classes.where("doc_id is not null").select("node", F.explode("bands").alias("band"))
    # As a table of its own the smaller side of a join lets the engine split a hot key.
    leaders = saved(buckets.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").drop("last"), "leaders")
    groups = connected_components(buckets.join(leaders, "band").select(F.col("node").alias("a"), "b"))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())

    members = groups.join(classes.drop("bands"), "node")
    sizes = members.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = saved(members.join(saved(sizes, "sizes"), "root").select("node", "root", "blocks", "doc_id", "text_key", "d1", "d2", "n"), "members")
    packs = int((members.agg(F.sum("n")).first()[0] or 0) // PACK_SHINGLES) + 1
    sets = (
        texts.join(members.hint("merge"), ["doc_id", "text_key"])
        .select("text", "d1", "d2", "node", "root", "blocks")
        .mapInArrow(_set_packer(width), "node long, root long, blocks int, shingles binary")
    )
    # A group of one block shares a task with other small groups; a larger one
    # has a task for each pair of its blocks.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != block)
    pairs = F.transform(others, lambda x: F.struct(F.col("root").alias("pack"), F.least(block, x).alias("i"), F.greatest(block, x).alias("j")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(packs)).alias("pack"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    tasks = sets.select("node", "root", "shingles", F.explode(F.when(F.col("blocks") == 1, alone).otherwise(pairs)).alias("task"))
    links = tasks.groupBy("task").applyInArrow(_confirmer(similarity), "a long, b long")
    found = connected_components(links)

    linked = classes.select("node", "doc_id", "d1", "d2").join(found, "node", "left").withColumn("group", F.coalesce("root", "node"))
    linked = saved(linked.select("group", "doc_id", "d1", "d2"), "linked")
    first = saved(linked.groupBy("group").agg(F.min("doc_id").alias("root")), "groups")
    component = linked.join(first, "group").select("d1", "d2", "group", "root")
    return (
        sketches.drop("bands")
        .join(component, ["d1", "d2"], "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("component_id"),
            "group",
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``."""
    return grouped_texts(docs, **options).drop("text_key", "group")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that stay: one row of each group, with all its columns."""
    # An id can have several texts in one group; one of them stays. Texts without words have no group.
    blank = F.when(F.col("group").isNull(), F.col("text_key"))
    left = grouped_texts(docs).where("kept").groupBy(F.col("doc_id").alias("_id"), "group", blank).agg(F.min("text_key").alias("_key"))
    left = left.select("_id", "_key")
    keyed = docs.withColumn("_text", text_key(F.col("text")))
    stay = keyed.join(left, keyed["doc_id"].eqNullSafe(left["_id"]) & (keyed["_text"] == left["_key"]), "left_semi")
    return stay.dropDuplicates(["doc_id", "_text"]).drop("_text")
