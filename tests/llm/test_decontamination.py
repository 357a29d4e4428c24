import hashlib
import random
import re

from pmqc.llm import decontamination
from pmqc.llm.decontamination import benchmark_contamination, contamination, passage_matches, without_benchmark
from tests.llm.tables import rows_by_sql

DOCS = "doc_id long, text string, item_id string, term int"


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(docs, items):
    passages = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            passages.setdefault(tuple(w[i : i + 13]), set()).add(item)
    lengths = {len(p) for p in passages}
    out = []
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i : i + n])) in passages:
                    hit.update(range(i, i + n))
                    found |= passages[key]
        out.append((d, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "TERM_BLOCK", 20)
    rnd = random.Random(5)
    pool = ["the", "of", "a"] * 12 + [f"t{i}" for i in range(60)] + ["É", "ñandú"]
    text = lambda n: " ".join(rnd.choices(pool, k=n))
    items = [(i, text(rnd.choice([1, 4, 12, 13, 14, 40]))) for i in range(25)] + [(90, None), (91, "..."), (92, "of"), (3, text(20)), (4, "The of the OF the of the of the of the of the of the of")]
    docs = [(i, text(rnd.choice([0, 3, 30, 300]))) for i in range(40)]
    for i in range(30):
        w = words(items[i % 25][1])
        part = w[rnd.randrange(3) :] if i % 2 else w
        docs.append((100 + i, text(rnd.choice([0, 20, 400])) + ", " + "-".join(part).upper() + "! " + text(5)))
    docs += [(200, None), (201, ""), (None, items[0][1]), (7, items[5][1]), (7, items[5][1]), (300, "of the " * 40)]
    df = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(df, bench).drop("text_key").collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in got), key=repr) == brute_force(docs, items)
    clean = sorted((d for d, *_, bad in brute_force(docs, items) if not bad), key=repr)
    assert sorted((r.doc_id for r in without_benchmark(df, bench).collect()), key=repr) == clean


def test_whole_table(spark, sf001):
    docs, items = rows_by_sql(sf001, "SELECT doc_id, text FROM documents"), rows_by_sql(sf001, "SELECT item_id, text FROM benchmark")
    want = [(d, n, h, len(i), hashlib.sha256(",".join(sorted(map(str, i))).encode()).hexdigest(), c) for d, n, h, i, c in brute_force(docs, items)]
    assert sorted((tuple(r) for r in benchmark_contamination(spark, sf001).collect()), key=repr) == want


def test_proximity_match_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    df = spark.createDataFrame([(1, item.replace("four", "4our"), "", 0), (2, "three two one", "", 0)], DOCS)
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {(r.doc_id, r.exact) for r in passage_matches(df, bench, near=0.8).collect()} == {(1, False)}
    assert contamination(df.limit(0), bench).count() == 0
    assert contamination(df, bench.limit(0)).where("not contaminated").count() == 2
