"""Language identification by cross-parsing.

For each language a suffix automaton is built over labelled text. A text is
parsed against it into phrases, each the longest match that continues from the
last one's end. The closer the language, the longer its phrases. A larger sample makes
longer phrases as well, by the logarithm of its size, so the language that needs the
fewest phrases times this logarithm wins.

How it scales
  * The automata hold at most ``max_chars`` characters of text per language, taken in
    equal pieces from anywhere in its labelled texts. They are small tables whose
    size doesn't depend on the corpus.
  * Every text is parsed whole, in segments of ``SEGMENT`` bytes that advance
    side by side; no shuffle is needed.

Defined cases
  * A null text, or one without any letter, is ``und`` with score 0. So is any
    text if nothing was learned.
  * The score is 0.5 where two languages need the same number of phrases and
    tends to 1 with their distance. Ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.tables import read_table
from pmqc.llm.words import LOWER, row_chunks, text_buffer

CHUNK = 4 << 20
SEGMENT = 512
PIECES = 64


def byte_classes() -> np.ndarray:
    """Letters by themselves, bytes of non-ASCII letters by themselves, the rest as a gap."""
    classes = np.zeros(256, dtype=np.int32)
    classes[97:123] = np.arange(1, 27)
    classes[128:256] = np.arange(27, 155)
    return classes[LOWER]


CLASSES = byte_classes()
WIDTH = 155


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    follow, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] != length[p] + 1:
                copy = len(follow)
                follow.append(dict(follow[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return follow


def phrase_table(symbols: list[int]) -> np.ndarray:
    """The automaton as one table: next state * 2 + (1 if a new phrase begins).

    The last state is where every parse begins and where a symbol leads that the
    sample lacks: whatever comes next begins a phrase.
    """
    follow = suffix_automaton(symbols)
    start = np.full(WIDTH, len(follow), dtype=np.int32)
    for c, to in follow[0].items():
        start[c] = to
    table = np.tile(start * 2 + 1, (len(follow) + 1, 1))
    for state, to in enumerate(follow):
        if to:
            table[state, list(to)] = np.fromiter(to.values(), np.int32, len(to)) * 2
    return table.ravel()


def count_phrases(data: np.ndarray, offsets: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Phrases that each row needs in each language (rows x languages)."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // SEGMENT)
    rows = np.repeat(np.arange(len(sizes)), pieces)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = offsets[rows] + place * SEGMENT
    size = np.minimum(SEGMENT, offsets[rows + 1] - begin)
    order = np.argsort(-size, kind="stable")
    rows, begin, size = rows[order], begin[order], size[order]
    symbols = CLASSES[data]
    out = np.zeros((len(sizes), len(tables)))
    active = np.searchsorted(-size, -np.arange(SEGMENT), "left")  # segments longer than each step
    for k, table in enumerate(tables):
        state = np.full(len(rows), len(table) // WIDTH - 1, dtype=np.int32)
        phrases = np.zeros(len(rows), dtype=np.int32)
        for step in range(int(size.max(initial=0))):
            n = active[step]
            to = table[state[:n] * WIDTH + symbols[begin[:n] + step]]
            phrases[:n] += to & 1
            state[:n] = to >> 1
        out[:, k] = np.bincount(rows, phrases, minlength=len(sizes))
    return out


def learn(labelled: DataFrame, max_chars: int = 16_384) -> dict[str, np.ndarray]:
    """A phrase table for each language of (doc_id, text, lang), from a bounded sample.

    All labelled texts are cut into pieces from end to end, and each piece falls into
    one of ``PIECES`` shares. Of each share the piece with the lowest hash is taken, so
    a language with a single long text is learned from all over it.
    """
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{max_chars // PIECES}}}"), F.lit(0))
    sample = (
        labelled.where("lang is not null and text is not null")
        .select("lang", "doc_id", F.posexplode(pieces).alias("place", "piece"))
        .select("lang", "piece", F.xxhash64("doc_id", "place").alias("draw"), F.xxhash64("doc_id", "place", "piece").alias("turn"))
        .groupBy("lang", F.pmod("draw", F.lit(PIECES)).alias("share"))
        .agg(F.min_by("piece", "turn").alias("piece"))
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("share", "piece"))), lambda x: x["piece"]), "\n").alias("text"))
        .orderBy("lang")
    )
    return {r["lang"]: phrase_table(CLASSES[np.frombuffer(r["text"].encode(), np.uint8)].tolist()) for r in sample.collect()}


def identify(docs: DataFrame, tables: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and ``score``."""
    rest = [c for c in docs.columns if c != "text"]
    names, automata = list(tables), list(tables.values())
    # An automaton has up to twice as many states as its sample has symbols.
    sizes = np.log2([len(t) // WIDTH for t in automata] or [1])
    # Java's engine knows letters of all scripts and stops at the first one.
    marked = docs.select(*[F.col(f"`{c}`") for c in rest], F.when(F.col("text").rlike("\\p{L}"), F.col("text")).alias("_letters"))
    schema = docs.select(*[F.col(f"`{c}`") for c in rest], F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_letters")
            data, offsets = text_buffer(texts)
            known = texts.is_valid().to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for first, last in row_chunks(offsets, CHUNK) if automata else ():
                part = offsets[first : last + 1]
                phrases = count_phrases(data[part[0] : part[-1]], part - part[0], automata) * sizes
                best[first:last] = phrases.argmin(axis=1)
                least = np.sort(np.column_stack([phrases, np.full(len(phrases), np.inf)]), axis=1)
                score[first:last] = 1 - 0.5 * (np.maximum(least[:, 0], 1) / np.maximum(least[:, 1], 1)) ** 4
            chosen = [names[b] if k and names else "und" for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(chosen, pa.string()), pa.array(np.where(known, score, 0.0))], names=[*rest, "lang_pred", "score"]
            )

    return marked.mapInArrow(label, schema)


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every whole text of ``documents``; one in four ids is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    tables = learn(docs.select("doc_id", "text", "lang").where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), tables)
