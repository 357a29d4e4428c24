"""Prefix counts equal what the tokenizer's library gives for every prefix."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pmqc.llm import token_counts
from tests.llm.tables import write_tables

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "b", "re", "'re", "'ll", "'", "'s", "  ", "\n", " ", "\t", " ", "\r\n", "<|endoftext|>", "<|endof", "é", "中文", "☃", "՘",
          "Ᲊ", "😀", "the", "ing", "walk", "12", "!", "ß", "  \n  "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def counter():
    with open(FILE, encoding="utf-8") as f:
        return token_counts.PrefixCounter(f.read())


def size(library, text):
    return len(library.encode(text, add_special_tokens=False))


def test_every_prefix(library, counter):
    rng = random.Random(6)
    for _ in range(1500):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14)))
        assert counter.prefixes(text).tolist() == [size(library, text[:i]) for i in range(1, len(text) + 1)], text


def test_words_without_end(library, counter):
    rng = random.Random(7)
    for text in ("a" * 3000, " " * 3000 + "x", "=-" * 1500, "".join(rng.choice("abcdef") for _ in range(3000))):
        assert counter.prefixes(text)[-1] == size(library, text)


def test_texts_are_split_like_the_library_does_it(library):
    for code in [*range(1, 0x3100), *range(0x4E00, 0xD800, 97)]:
        if token_counts.SETTLED.fullmatch(chr(code)):
            for around in ("a{}", "1{}", "!{}", "  {}b"):
                text = around.format(chr(code))
                assert [m.span() for m in token_counts.WORD.finditer(text)] == [place for _, place in library.pre_tokenizer.pre_tokenize_str(text)]


def test_table_and_longest_prefix(spark, library):
    texts = [None, "", "It's  walking\n\nhome.<|endoftext|> End", "é" * 700, "word " * 600, "word " * 600]
    docs = spark.createDataFrame([(i % 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = token_counts.prefix_counts(docs, FILE)
    found = rows.join(docs.drop("n_tokens").distinct(), "doc_id").where("doc_id = 2").select(
        *[token_counts.longest_prefix(F.col("prefix_tokens"), b).alias(f"b{b}") for b in (0, 3, 7, 99)]).first()
    want = [max([i for i in range(len(texts[2]) + 1) if size(library, texts[2][:i]) <= b]) for b in (0, 3, 7, 99)]
    assert list(found) == want
    got = token_counts.document_token_counts(spark, write_tables(documents=docs)).collect()
    expected = [(i % 5, len((t or "").encode()), size(library, t or ""), size(library, t or "") > 512) for i, t in enumerate(texts)]
    assert sorted(map(tuple, got)) == sorted(expected) and {r.over_limit for r in got} == {True, False}


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        token_counts.PrefixCounter(f.read())
