from collections import defaultdict

import pytest

from pmqc.llm.mixing import mix_sources, mixed_documents, source_mix

SCHEMA = "doc_id long, text string, source string, copies string"


def water_filled(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by repeated resharing of what is over the limits."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        left = total - sum(target.values())
        each = left / sum(weight[s] for s in free)
        over = {s for s in free if each * weight[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else each * weight[s]
        free -= over or free
    return target


def made_up(spark, n=3000):
    """Texts of many lengths; one source holds a third of them."""
    rows = [(i, " ".join(["word"] * (i * 7919 % 60)), f"s{i % 7}" if i % 3 else "big", "clash") for i in range(n)]
    rows += [(n + 1, None, "s1", "clash"), (n + 2, "a b c", None, "clash"), (None, "d e", "s2", "clash"), (5, "again", "s5", "clash"), (5, "again", "s5", "clash")]
    return spark.createDataFrame(rows, SCHEMA), rows


@pytest.mark.parametrize("group", [4096, 50])
def test_words_meet_the_targets(spark, monkeypatch, group):
    monkeypatch.setattr("pmqc.llm.mixing.GROUP", group)
    df, rows = made_up(spark)
    got = mix_sources(df).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
    want = water_filled(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 60, s
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(df.repartition(5)).collect()))


def test_small_sources_with_one_long_text_stay_near_their_targets(spark):
    rows = [(i, "w " * (2000 if i < 6 else 20 + i * 37 % 400), f"s{i % 6}", "") for i in range(120)]
    taken, target = defaultdict(int), {}
    for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect():
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] / target[s] - 1) < 0.01 for s in target)


def test_documents_are_repeated_as_decided(spark):
    df, _ = made_up(spark, 60)
    want = {(r.doc_id, r.source, r.size): r.copies for r in mix_sources(df.where("doc_id <> 5")).collect() if r.copies}
    got = defaultdict(int)
    out = mixed_documents(df.where("doc_id <> 5"))
    assert out.columns == [*df.columns, "copy"]
    for r in out.collect():
        got[r.doc_id, r.source, len((r.text or "").split())] += 1
    assert got == want


def test_report_columns_and_empty_table(spark, sf001):
    got = source_mix(spark, sf001)
    assert got.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert all(0 <= r.taken <= 2 * r.size for r in got.collect())
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, "a", ""), (2, "", None, "")], SCHEMA)).where("target = 0 and copies = 0").count() == 2
