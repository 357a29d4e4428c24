import random

import numpy as np
from pmqc.llm.language import CLASSES, SEGMENT, count_phrases, document_languages, identify, learn, phrase_table


def slow_phrases(text, reference):
    total = 0
    for at in range(0, len(text), SEGMENT):
        rest = text[at : at + SEGMENT]
        while rest:
            n = max((n for n in range(1, len(rest) + 1) if rest[:n] in reference), default=1)
            total, rest = total + 1, rest[n:]
    return total


def test_phrases_equal_longest_matches():
    rnd = random.Random(4)
    reference = "".join(rnd.choices("abc ", k=300))
    texts = ["".join(rnd.choices("abcd ", k=n)) for n in (1, 7, 90, SEGMENT, SEGMENT + 1, 1300)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    got = count_phrases(data, offsets, [phrase_table(CLASSES[np.frombuffer(reference.encode(), np.uint8)].tolist())])
    assert got[:, 0].tolist() == [slow_phrases(t, reference) for t in texts]


def test_held_out_accuracy(spark, sf01):
    got = document_languages(spark, sf01)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = [r for r in got.collect() if r.held_out]
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) / len(rows) > 0.97


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    train = [(i, "the cat and the dog ran over the hill " * 3, "en", "") for i in range(9)] + [(20 + i, "der hund und die katze liefen über den berg " * 3, "de", "") for i in range(9)]
    df = spark.createDataFrame([*train, (50, None, "en", ""), (None, "the dog", None, "")], schema)
    tables = learn(df)
    assert list(tables) == ["de", "en"]
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "123 !", 0), (4, "die katze und der hund", 0), (None, "the hill and the cat", 0), (6, "中", 0)], "doc_id long, text string, n int")
    assert [r.lang_pred for r in identify(odd, tables).collect()][:5] == ["und", "und", "und", "de", "en"]
    assert {r.lang_pred for r in identify(odd, {}).collect()} == {"und"}
    assert identify(odd.limit(0), tables).count() == 0 and learn(df.limit(0)) == {}


def test_one_long_labelled_text_is_enough(spark, sf01):
    """Each language but English keeps a single text, as long as the others' sample."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("text is not null and lang is not null")
    truth = {r.doc_id: (r.lang, r.text) for r in docs.collect()}
    texts = {}
    for i, (lang, text) in truth.items():
        if i % 4 != 2:
            texts.setdefault(lang, []).append((i, text))
    train = [(i, t, "en") for i, t in texts["en"]] + [(v[0][0], "\n".join(t for _, t in v[:40]), lang) for lang, v in texts.items() if lang != "en"]
    tables = learn(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    got = identify(docs.select("doc_id", "text").where("doc_id % 4 = 2"), tables).collect()
    for lang in texts:
        mine = [r.lang_pred == lang for r in got if truth[r.doc_id][0] == lang]
        assert len(mine) > 5 and sum(mine) / len(mine) > 0.9, lang


def test_a_thin_sample_does_not_lose_its_language(spark):
    rnd = random.Random(8)
    many, few = "der hund und die katze liefen über den berg zum see".split(), "the cat and the dog ran over the hill to a lake".split()
    write = lambda words, n: " ".join(rnd.choices(words, k=n))
    train = [(i, write(many, 300), "de") for i in range(60)] + [(100, write(few, 60), "en")]
    tables = learn(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(i, write(few if i % 2 else many, 40)) for i in range(40)], "doc_id long, text string")
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in identify(docs, tables).collect())
