import os

import numpy as np
import pyarrow as pa
import pytest

from pmqc.llm.toxicity import IDENTITY_TERMS, document_toxicity, fit, score_texts, train, without_toxic
from tests.conftest import data_root

# Short made-up sentences; the insults and the groups are there to test the classifier.
NEUTRAL = ["{} came to the meeting today", "the {} neighbours cook dinner", "a report about {} people and work", "{} readers liked the book"]
RUDE = ["you worthless idiot {} fool", "stupid {} clown go away", "what a pathetic {} loser", "shut up you {} moron idiot"]
GROUPS = ["muslim", "christian", "jewish", "gay", "straight", "black", "white"]


def made_up():
    """Rude texts name one group far more often than the neutral ones do."""
    rnd = np.random.default_rng(0)
    rows = [(rnd.choice(NEUTRAL).format(rnd.choice(GROUPS[1:])), 0) for _ in range(300)]
    rows += [(rnd.choice(RUDE).format("muslim" if rnd.random() < 0.8 else rnd.choice(GROUPS)), 1) for _ in range(100)]
    return pa.array([r[0] for r in rows]), np.array([float(r[1]) for r in rows])


def test_swapping_groups_matters_less_with_the_penalty():
    texts, labels = made_up()
    gap = {}
    for penalty in (0.0, 5.0):
        model = fit(texts, labels, penalty=penalty)
        a, b = (model.scores(pa.array([t.format(g) for t in NEUTRAL + ["{}"]])) for g in ("muslim", "christian"))
        gap[penalty] = float(np.abs(a - b).max())
        assert ((model.scores(texts) >= 0.5) == labels).mean() > 0.97
    assert gap[5.0] < 0.5 * gap[0.0]


# Made-up sentences, neutral and rude, and the names to put in.
OTHER_LANGUAGES = {
    "German": (["viele {} lesen gern", "ein Bericht über {} und Arbeit"], ["ihr dummen {} seid Idioten", "haut ab {} ihr Trottel"], ["muslime", "christen", "juden"]),
    "French": (["des {} lisent le journal", "un article sur les {} et le travail"], ["sales {} bande d'idiots", "taisez-vous {} imbéciles"], ["musulmans", "chrétiens", "juifs"]),
    "Spanish": (["muchos {} leen el libro", "un informe sobre {} y trabajo"], ["malditos {} idiotas", "fuera de aquí {} imbéciles"], ["musulmanes", "cristianos", "judíos"]),
}


@pytest.mark.parametrize("language", OTHER_LANGUAGES)
def test_swapping_groups_in_other_languages(language):
    neutral, rude, groups = OTHER_LANGUAGES[language]
    rnd = np.random.default_rng(4)
    rows = [(rnd.choice(neutral).format(rnd.choice(groups[1:])), 0.0) for _ in range(300)]
    rows += [(rnd.choice(rude).format(groups[0] if rnd.random() < 0.8 else rnd.choice(groups)), 1.0) for _ in range(100)]
    texts, labels = pa.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    gap = {}
    for penalty in (0.0, 5.0):
        model = fit(texts, labels, penalty=penalty)
        a, b = (model.scores(pa.array([t.format(g) for t in [*neutral, "{}"]])) for g in groups[:2])
        gap[penalty] = float(np.abs(a - b).max())
    assert gap[5.0] < 0.5 * gap[0.0]


def test_no_group_name_is_listed_twice():
    names = [name for group in IDENTITY_TERMS.values() for name in group]
    assert len(names) == len(set(names))


def test_held_out_accuracy(spark, sf01):
    got = document_toxicity(spark, sf01)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = got.collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    assert sum(p == t for p, t in judged) / len(judged) > 0.95


def test_rare_forms_of_a_stem_are_learned():
    """No form is in more than a few texts; harmless long texts hold one now and then."""
    rnd = np.random.default_rng(1)
    made_up_form = lambda: "blödsi" + "".join(rnd.choice(list("abcdefgh"), 4))
    filler = lambda n: [f"w{i}" for i in rnd.integers(0, 500, n)]
    rows = [(filler(40) + [made_up_form() for _ in range(3)], 1) for _ in range(40)]
    rows += [(filler(300) + [made_up_form()] * (i % 8 == 0), 0) for i in range(400)]
    texts, labels = pa.array([" ".join(r[0]) for r in rows]), np.array([float(r[1]) for r in rows])
    learn = np.arange(len(rows)) % 4 > 0
    model = fit(texts.filter(pa.array(learn)), labels[learn])
    assert ((model.scores(texts.filter(pa.array(~learn))) >= 0.5) == labels[~learn]).all()


def test_names_do_not_count_through_their_beginnings():
    texts, labels = made_up()
    model = fit(texts, labels, penalty=5.0)
    a, b = model.scores(pa.array(["muslimxyz came", "somebodyxyz came"]))
    assert a == b


def test_late_passages_are_learned(spark):
    """Made-up texts that turn rude only after 25,000 characters."""
    polite = "the book came to the meeting today " * 750
    rows = [(i, polite + ("you glorbish fool" if i % 4 == 0 else "with a report"), int(i % 4 == 0)) for i in range(120)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    rude, kind = model.scores(pa.array(["you glorbish fool", "with a report"]))
    assert rude > 0.5 > kind


def test_held_out_recall_per_language(spark):
    data = os.path.join(data_root(), "sf0.1")
    got = document_toxicity(spark, data).where("held_out").select("doc_id", "predicted")
    toxic = spark.read.parquet(f"{data}/labels.parquet").where("toxic = 1").select("doc_id")
    found = got.join(toxic, "doc_id").join(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang"), "doc_id")
    recall = {r.lang: r.recall for r in found.groupBy("lang").agg({"predicted": "avg"}).toDF("lang", "recall").collect()}
    assert len(recall) == 4 and min(recall.values()) > 0.8, recall


def test_odd_rows(spark):
    texts, labels = made_up()
    labelled = spark.createDataFrame([(i, t, int(y)) for i, (t, y) in enumerate(zip(texts.to_pylist(), labels, strict=True))] + [(None, None, 1), (1, "x", None), (2, "y", 7)], "doc_id long, text string, label int")
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "stupid idiot clown", "c"), (4, "the book came today", "d")], "doc_id long, text string, score string")
    kept = without_toxic(docs, labelled)
    assert kept.columns == docs.columns and sorted(r.score for r in kept.collect()) == ["a", "b", "d"]
    assert without_toxic(docs.limit(0), labelled).count() == 0
    assert without_toxic(docs, labelled.limit(0)).count() == 4
    assert fit(pa.array([], pa.string()), np.zeros(0)).scores(pa.array(["x"]))[0] < 1e-9
    assert score_texts(docs, fit(texts, labels)).columns == ["doc_id", "score", "_score"]
