import numpy as np

from pmqc.llm import vector_search
from pmqc.llm.vector_search import NEAREST_EMBEDDINGS_SQL, nearest_embeddings, top_k
from tests.llm.tables import plain, rows_by_sql

from pyspark.sql import functions as F


def test_matches_sql(spark, sf001):
    got = nearest_embeddings(spark, sf001)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert plain(got.collect()) == plain(rows_by_sql(sf001, NEAREST_EMBEDDINGS_SQL))


def test_odd_rows_ties_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 7)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rnd = np.random.default_rng(2)
    rows = [(i, [float(x) if x > 0.5 else 0.0 for x in rnd.random(6)]) for i in range(60)]
    rows += [(i, [1.0, 1.0]) for i in range(100, 130)] + [(200, None), (201, []), (202, [1.0, None]), (203, [float("nan")]), (204, [float("inf")]), (None, [9.0]), (110, [1.0, 1.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    good = [(i, np.pad(np.floor(64 * np.array(v)), (0, 6 - len(v)))) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()]
    want = set()
    for q, a in good:
        if q % 10 == 0:
            best = sorted(((-int(a @ b), i) for i, b in good if i != q))[:5]
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    got = top_k(df, F.col("vec_id") % 10 == 0, k=5).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
