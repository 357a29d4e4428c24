import random
import string

from pmqc.llm.licenses import NOTICES, document_licenses, find_licenses
from tests.llm.tables import rows_by_sql


def words_of(text):
    return [w for w in (w.strip(string.punctuation) for w in text.lower().split()) if w]


def notices_in(text):
    """By plain sets: notices with three quarters of their shingles, unless the text sides with another license."""
    w, sets = words_of(text), {}
    for n, t in NOTICES.items():
        k, v = min(5, len(words_of(t))), words_of(t)
        sets[n] = {tuple(v[i : i + k]) for i in range(len(v) - k + 1)}
    held = {tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1)}
    near = {n for n, s in sets.items() if len(s & held) >= 0.75 * len(s)}
    rivals = lambda n: [s for m, s in sets.items() if m.split("/")[0] != n.split("/")[0] and len(s & sets[n]) >= 0.75 * len(sets[n])]
    return {n for n in near if not any((s - sets[n]) & held and not (sets[n] - s) & held for s in rivals(n))}


def test_planted_notices_are_found(spark):
    rnd = random.Random(8)
    filler = lambda n: " ".join(rnd.choices([f"w{i}" for i in range(99)], k=n))
    docs, want = [], set()
    for i in range(120):
        name = rnd.choice(list(NOTICES))
        words = NOTICES[name].split()
        if len(words) > 25 and i % 2:  # an edit costs at most five shingles
            words[rnd.randrange(len(words))] = "EDITED"
        docs.append((i, f"{filler(rnd.choice([0, 3, 500]))} {' '.join(words).upper()} {filler(rnd.choice([0, 7, 90]))}", ""))
        want |= {(i, n) for n in notices_in(docs[-1][1])}
        assert (i, name) in want
    docs += [(200, None, ""), (201, "", ""), (202, filler(900), ""), (203, "Permission is hereby granted, free of charge", ""), (None, NOTICES["MIT/1"], "")]
    got = find_licenses(spark.createDataFrame(docs, "doc_id long, text string, notice string")).collect()
    assert {(r.doc_id, r.notice) for r in got} == want | {(None, "MIT/1")} and len(got) == len(want) + 1
    assert all(0.75 <= r.containment <= 1 for r in got)


def test_short_notices_punctuation_and_versions(spark):
    texts = {
        "Released under the MIT License": {"MIT"},
        "see (released under the MIT License), page 3": {"MIT"},
        "Licensed under the Apache License, Version 2.0, as is": {"Apache-2.0"},
        "some words before. All rights reserved. And after it": {"LicenseRef-All-Rights-Reserved"},
        "all rights are reserved": set(),
        "# " + NOTICES["MPL-2.0/1"].replace(" Public ", "\n# Public “") + "”": {"MPL-2.0"},
        **{"x y z " + NOTICES[n] + " x y z": {n.split("/")[0]} for n in NOTICES},
        NOTICES["GPL-2.0/2"] + " w" * 200 + " " + NOTICES["GPL-3.0/2"].replace("program", "game"): {"GPL-2.0", "GPL-3.0"},
    }
    got = {i: set() for i in range(len(texts))}
    for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got[r.doc_id].add(r.notice.split("/")[0])
    assert {t: got[i] for i, t in enumerate(texts)} == texts


def test_whole_table_and_empty_table(spark, sf01):
    want = rows_by_sql(sf01, "SELECT doc_id FROM documents WHERE text LIKE '%' || 'Released under the MIT License.' || '%'")
    got = document_licenses(spark, sf01)
    assert {r.doc_id for r in got.where("license = 'MIT'").collect()} >= {d for (d,) in want}
    reserved = rows_by_sql(sf01, "SELECT doc_id FROM documents WHERE text LIKE '%All rights reserved.%'")
    assert reserved and {r.doc_id for r in got.where("license LIKE '%Reserved'").collect()} >= {d for (d,) in reserved}
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    assert find_licenses(docs.limit(0)).count() == 0 and find_licenses(docs, {}).count() == 0
