"""Spelling variants equal a comparison of all words with all."""

import random
import zlib
from collections import Counter

import pytest

from pmqc.llm import spelling
from tests.llm.tables import write_tables


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_comparison(counts, times=10):
    """{word: (form, root, n, n_near, form_n)}"""
    forms, rows = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(w, o))
        clear = others and -others[0][0] >= times * n
        forms[w] = others[0][1] if clear else None
        rows[w] = [forms[w], w, n, len(others), -others[0][0] if clear else None]
    for w, row in rows.items():
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {w: tuple(r) for w, r in rows.items()}


def found(df):
    rows = df.collect()
    out = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(out) == len(rows)
    return out


def test_all_near_words_are_found(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(700):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(1, 7)))
        counts[word] = 10 ** rng.randint(0, 5) + rng.randint(0, 2)
    counts["x" * 70], counts["x" * 69 + "y"], counts["x" * 71] = 5, 60, 700  # longer than a stored rotation
    got = found(spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert got == by_comparison(counts)
    assert any(root not in (word, form) for word, (form, root, *_) in got.items())


def test_no_words_and_equal_counts(spark):
    assert found(spelling.spelling_variants(spark.createDataFrame([], "word string, n long"))) == {}
    got = found(spelling.spelling_variants(spark.createDataFrame([("cat", 20), ("bat", 20), ("at", 2)], "word string, n long")))
    assert got["at"] == ("bat", "bat", 2, 2, 20) and got["cat"] == (None, "cat", 20, 2, None)
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string, n long"), times=1)


def test_whole_texts_with_typing_errors(spark):
    rng = random.Random(5)
    base = ["Elephants", "grünlich", "ÉTRANGER", "keyboard", "short", "keyboards", "l'hôpital"]
    texts = [" ".join(rng.choice(base) for _ in range(rng.choice([0, 3, 400]))) for _ in range(40)] + [None, "", "7-12 \n", "keyboard" * 50, "keyboard" * 50]
    rows = [(i, t, "word") for i, t in enumerate(texts)] + [(3, "keyboard keyboard", "h")]
    counts = Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc, text, _ in rows:
        runs = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "").split()
        for run in runs:
            run = run.translate(lower)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert len(counts) > 8
    folder = write_tables(documents=spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert found(spelling.misspelt_words(spark, folder)) == by_comparison(counts)
