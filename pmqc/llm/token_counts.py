"""Exact token counts of every prefix of every text.

A tokenizer's byte-pair merges give each text one sequence of tokens. If the
last token of a prefix is known, so is its count: one more than that of the
prefix before this token. And the token can be found from shorter prefixes: of
all tokens that end there, just one leaves with its predecessor a pair that the
merges would produce as well. So one pass over a text gives the count at every
prefix. Stored with the text, the counts answer questions like "how much of it
fits into 2,000 tokens?" (``longest_prefix``) without encoding anything again.

How it scales
  * Texts are split into words first, as the tokenizer does it. A task keeps the
    counts of words it has met, so most words cost one look-up.
  * Rows are worked on where they are, without a shuffle. The tokenizer's file,
    a few megabytes whatever the data, is sent to each executor once.
  * A word without end takes time in proportion to its length.

Defined cases
  * A null text counts as empty and has no tokens and no prefixes.
  * An added token written out in a text, such as an end mark, is one token, as
    the tokenizer's library has it by default; its own prefixes are ordinary text.
  * Bytes that are no valid UTF-8 count as U+FFFD, except in ``n_bytes``.
  * Repeated rows and rows without an id are counted each; other columns are ignored.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pmqc.llm.tables import read_table
from pmqc.llm.words import row_chunks, text_buffer

# How byte-level tokenizers split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES_BEFORE_WORD = regex.compile(r"\s{2,}(?=\S)")
# Characters on whose kind all versions of Unicode agree. Texts with others are
# split by the tokenizer's library itself, which takes longer.
SETTLED = regex.compile(r"[\0-͗Ѐ-ҁ‐-‧‰-⁞€™←-⇿　-〩ぁ-ゖァ-ヺ一-龥가-힣]*")
# The characters that stand for the bytes 0 to 255 in the tokenizer's vocabulary:
# printable ones stand for themselves, the rest is numbered from U+0100.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: b for b in PRINTABLE} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

CHUNK = 1 << 20
REMEMBERED = 400_000
LONG_WORD = 64
HEAD = 6


class Remembered(dict):
    """The results of a function, forgotten all at once when there are too many."""

    def __init__(self, work: Callable):
        self.work = work

    def __missing__(self, key):
        found = self.work(key)
        if len(key) <= LONG_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class PrefixCounter:
    """Token counts of all prefixes, for one byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        plan = json.loads(definition)
        split = plan["pre_tokenizer"] or {}
        if plan["model"]["type"] != "BPE" or plan["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("prefix counts need a byte-level BPE tokenizer without a normalizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in plan["added_tokens"]):
            raise ValueError("added tokens must not take in what stands around them")
        tokenizer = Tokenizer.from_str(definition)
        self.library_split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        byte_of = {name: b for b, name in BYTE_NAMES.items()}
        self.vocabulary = {bytes(byte_of[ord(c)] for c in token): i for i, token in enumerate(plan["model"]["vocab"], 1)}
        added = sorted((regex.escape(t["content"]) for t in plan["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(added)) if added else None
        self.words = Remembered(self._word)
        self.heads = Remembered(self._by_byte)
        self.pairs: dict[int, bool] = {}

    def _follows(self, last: bytes, token: bytes, pair: int) -> bool:
        """Whether the merges leave these two tokens side by side."""
        if len(self.pairs) >= 2 * REMEMBERED:
            self.pairs.clear()
        last, token = (t.decode("latin-1").translate(BYTE_NAMES) for t in (last, token))
        wanted = [last, token] if last else [token]
        found = self.pairs[pair] = [t.value for t in self.merge(last + token)] == wanted
        return found

    def _by_byte(self, word: bytes) -> tuple[list[int], list[int], list[int]]:
        """For each prefix of a word: where its last token starts, that token's
        number, and the count of tokens."""
        number, known = self.vocabulary.get, self.pairs.get
        if len(word) <= HEAD:
            starts, lasts, counts = [0], [0], [0]
        else:  # many words begin alike
            starts, lasts, counts = map(list.copy, self.heads[word[:HEAD]])
        for end in range(len(starts), len(word) + 1):
            # Just one start is right. Mostly the token before grows or a new one begins.
            start, other = starts[-1], end
            while True:
                token = number(word[start:end])
                if token is not None:
                    pair = lasts[start] << 32 | token
                    follows = known(pair)
                    if follows is None:
                        follows = self._follows(word[starts[start] : start], word[start:end], pair)
                    if follows:
                        break
                start = other = other - 1
            starts.append(start)
            lasts.append(token)
            counts.append(counts[start] + 1)
        return starts, lasts, counts

    def _word(self, text: str) -> bytes:
        """Counts (int32) of the prefixes of one word that end with a character."""
        raw = text.encode()
        counts = self._by_byte(raw)[2]
        if len(raw) != len(text):
            counts = [counts[0], *(c for c, b in zip(counts[1:], [*raw[1:], 0], strict=True) if b & 0xC0 != 0x80)]
        if text in ("'re", "'ve", "'ll"):  # half of it is no such ending yet, but two words
            counts[2] = 2
        return array("i", counts[1:]).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        """Counts of all prefixes of a text without added tokens, the empty one included."""
        if SETTLED.fullmatch(text):
            words = WORD.findall(text)
        else:
            words = [text[a:b] for _, (a, b) in self.library_split(text)]
        inner = np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        totals = inner[np.cumsum(sizes) - 1]
        out = np.zeros(len(text) + 1, dtype=np.int32)
        out[1:] = inner + np.repeat(np.cumsum(totals) - totals, sizes)
        # White space is one word as long as nothing follows it.
        for spaces in SPACES_BEFORE_WORD.finditer(text):
            out[spaces.end()] = out[spaces.start()] + np.frombuffer(self.words[spaces[0]], dtype=np.int32)[-1]
        return out

    def prefixes(self, text: str) -> np.ndarray:
        """The token counts of the first 1, 2, ... and all characters of a text."""
        done, start, before = [], 0, 0
        for mark in self.added.finditer(text) if self.added else ():
            counts = self._plain(text[start : mark.end() - 1]) + before
            before = counts[mark.start() - start] + 1
            done += [counts[1:], np.array([before], dtype=np.int32)]
            start = mark.end()
        return np.concatenate([*done, self._plain(text[start:])[1:] + before]).astype(np.int32)


@lru_cache(maxsize=2)
def prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def prefix_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, prefix_tokens), one row per row of ``docs``:
    ``prefix_tokens`` holds the token count of the first 1, 2, ... characters."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(definition.value)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in row_chunks(offsets, CHUNK):
                ends = offsets[first : last + 1].tolist()
                rows = [counter.prefixes(data[a:b].tobytes().decode("utf-8", "replace")) for a, b in zip(ends, ends[1:], strict=False)]
                places = np.cumsum([0, *map(len, rows)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(offsets[first : last + 1])),
                        pa.array([int(r[-1]) if len(r) else 0 for r in rows], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(np.concatenate(rows))),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens", "prefix_tokens"],
                )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>")


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens. One more
    character can lower the count, so this is the last prefix that fits."""
    fits = F.transform(prefix_tokens, lambda n: n <= budget)
    return F.when(F.array_contains(fits, True), F.size(fits) + 1 - F.array_position(F.reverse(fits), True)).otherwise(0)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each of the ``documents``, and whether it has more than ``limit`` tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = prefix_counts(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
