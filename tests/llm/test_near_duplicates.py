"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np

from pmqc.llm.near_duplicates import near_duplicates, one_of_each_group, super_minhash
from pmqc.llm.words import mix

SCHEMA = "doc_id long, text string, node string, bands int"


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def shingle_set(text):
    w = words_of(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                root[max(find(i), find(j))] = min(find(i), find(j))
    low = {}
    for i, (d, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), d), d)
    return {(d, len(sets[i]), low[find(i)], low[find(i)] == d) for i, (d, _) in enumerate(rows)}


def made_up_rows():
    """Random texts with exact copies, edited copies and chains of edits."""
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "straße", "中文"]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "One  TWO"), (905, "one two three"), (906, "x")]
    number = 1000
    for _ in range(25):
        words = rnd.choices(vocabulary, k=rnd.choice([6, 30, 80, 200]))
        for _ in range(rnd.choice([1, 3, 8])):
            rows.append((number, " ".join(words)))
            number -= 3
            words = list(words)
            for _ in range(rnd.choice([0, 1, 2, 4])):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary).upper()
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame([(d, t, "clash", 1) for d, t in rows], SCHEMA))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("pmqc.llm.near_duplicates.BLOCK_TEXTS", 4)
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame([(d, t, "clash", 1) for d, t in rows], SCHEMA))
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(4, text), (4, text), (7, text), (8, None), (9, "other words"), (None, text), (None, "no id here")]
    got = one_of_each_group(spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA))
    assert sorted((r.doc_id or -1, r.text) for r in got.collect() if r.text) == [(-1, "no id here"), (4, text), (9, "other words")]
    assert got.count() == 4


def test_texts_that_share_an_id_are_judged_apart(spark):
    first, other = "a b c d e f g h i j k l m n o p q r s t u v w x y z", "an unrelated text of its own words"
    rows = [(5, first), (0, first + " end"), (5, other), (8, other), (9, "k l m n o p"), (9, "K L M N O P"), (9, "k l m n o  p")]
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 23, 0, True), (5, 3, 5, True), (5, 22, 0, False), (8, 3, 5, False)] + [(9, 2, 9, True)] * 3
    stay = [(r.doc_id, r.text.lower().replace("  ", " ")) for r in one_of_each_group(docs).collect()]
    assert sorted(stay) == [(0, first + " end"), (5, other), (9, "k l m n o p")]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert one_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signature_estimates_similarity():
    rnd = np.random.default_rng(1)
    a = mix(rnd.integers(0, 1 << 62, 300).astype(np.uint64))
    b = a.copy()
    b[:60] = mix(b[:60])
    low = super_minhash(np.concatenate([a, b]), np.repeat([0, 1], 300), 2, 240)
    assert abs((low[0] == low[1]).mean() - 240 / 360) < 0.1
    alone = super_minhash(a[:1], np.zeros(1, np.int64), 1, 240)
    assert len(set(alone[0].tolist())) == 240
