"""Toxicity scores from a counterfactually regularised word classifier.

A logistic model over hashed words learns from labelled texts. For each
training text that names a social group, a twin is made in which the name is
swapped for another group's. The training loss adds the squared difference of
the two scores (as log-odds), so the model can't rest on who a text speaks of,
only on what it says. That lowers false alarms on neutral mentions.

Languages that inflect or compound their words have many rare forms of one stem.
So the beginnings of words count too, by their share of the text: harmless texts
hold the same stems now and then.

How it scales
  * Fitting uses at most ``max_texts`` labelled texts, the ones with the lowest
    hash of id and text, each as a whole. Spark adds up their words; only labels,
    sums by word and the telling words of each text go to the driver.
  * The sample is drawn from ids and hashes, so no other text is shuffled.
  * Scoring reads every whole text once, in vectorised batches, without a
    shuffle.

Defined cases
  * A null, empty or blank text gets the score of the bias alone.
  * Without labelled texts of both kinds every score is the share of toxic
    labels (0 if there are no labels).
  * Rows without a word, or whose label is not 0 or 1, are not learned from. A repeated id
    gives its label to all its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.tables import read_table, saved
from pmqc.llm.words import PUNCTUATION, Words, hash_words, row_chunks, text_buffer

CHUNK = 1 << 20
BITS = 18
SLOTS = 2 << BITS  # words, then word beginnings
MAX_TEXTS = 4000
STEM = 5  # characters of a word beginning

# Names of social groups that can stand for each other in a sentence, in English,
# German, French and Spanish. No name is in two lists.
IDENTITY_TERMS = {
    "gender": ["women", "men"],
    "person": ["woman", "man"],
    "faith": ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    "faithful": ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    "orientation": ["gay", "lesbian", "straight", "bisexual"],
    "origin": ["african", "asian", "european", "american", "mexican", "arab"],
    "colour": ["black", "white", "brown"],
    "age": ["young", "old"],
    "gender, German": ["frauen", "männer"],
    "person, German": ["frau", "mann"],
    "faith, German": ["christliche", "muslimische", "jüdische", "buddhistische"],
    "faithful, German": ["christen", "muslime", "juden", "buddhisten", "atheisten"],
    "orientation, German": ["schwule", "lesben"],
    "origin, German": ["afrikaner", "asiaten", "europäer", "amerikaner", "araber"],
    "gender, French": ["femmes", "hommes"],
    "person, French": ["femme", "homme"],
    "faith, French": ["chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"],
    "faithful, French": ["chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"],
    "orientation, French": ["homosexuels", "lesbiennes"],
    "origin, French": ["africains", "asiatiques", "européens", "américains", "arabes"],
    "gender, Spanish": ["mujeres", "hombres"],
    "person, Spanish": ["mujer", "hombre"],
    "faith, Spanish": ["cristiano", "musulmán", "judío", "hindú", "budista", "ateo"],
    "faithful, Spanish": ["cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"],
    "orientation, Spanish": ["homosexuales", "lesbianas"],
    "origin, Spanish": ["africanos", "asiáticos", "europeos", "americanos", "árabes"],
}


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts."""
        out = np.full(len(texts), self.bias)
        for slots, rows, values in text_features(texts):
            out += np.bincount(rows, self.weights[slots] * values, minlength=len(texts))
        return 1.0 / (1.0 + np.exp(-np.clip(out, -30, 30)))


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What the model knows of texts, as (slot, row, value), some rows at a time.

    A word has the value 1. A word beginning has a slot in the upper half and a
    value that grows with its share of the text's words. Punctuation counts as space.
    """
    data, offsets = text_buffer(texts)
    for first, last in row_chunks(offsets, CHUNK):
        part = offsets[first : last + 1]
        letters = data[part[0] : part[-1]]
        letters = np.where(PUNCTUATION[letters], np.uint8(32), letters)
        slots, rows, _ = distinct_slots(hash_words(letters, part - part[0]))
        stems = hash_words(letters, part - part[0], STEM)
        stem_slots, stem_rows, counts = distinct_slots(stems)
        shares = np.log1p(100 * counts / np.diff(stems.firsts)[stem_rows])
        yield np.append(slots, stem_slots + (1 << BITS)), np.append(rows, stem_rows) + first, np.append(np.ones(len(slots)), shares)


def distinct_slots(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct slots of each row, as (slot, row, number of words)."""
    keys, counts = np.unique((words.rows.astype(np.int64) << BITS) | (words.hashes >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
    return keys & ((1 << BITS) - 1), keys >> BITS, counts


def word_slots(word: str) -> tuple[int, int]:
    """The slots of a word and of its beginning."""
    slots, _, _ = next(text_features(pa.array([word])))
    return int(slots[0]), int(slots[1])


def fit(texts: pa.Array, labels: np.ndarray, evidence: float = 6.0, **options) -> Model:
    """Fit by gradient descent on loss + penalty * (log-odds - twin's log-odds)^2.

    Besides group names, only words and word beginnings get a weight that are more
    frequent in toxic texts than chance allows, by ``evidence`` standard deviations.
    Chance words would add up in long texts, and a text without any telling word
    is a harmless one. Beginnings of group names get none, as twins swap whole names.
    """
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return constant(share)
    wanted = telling_slots(slot_sums(texts, labels), share, evidence)
    return descend(*telling_features(texts, wanted), labels, **options)


def constant(share: float) -> Model:
    return Model(np.zeros(SLOTS), 30.0 if share else -30.0)


def group_names() -> tuple[dict[int, int], list[int]]:
    """The slot of each group's name with that of the next one, and the slots of their beginnings."""
    swap, name_stems = {}, []
    for names in IDENTITY_TERMS.values():
        places, stems = zip(*map(word_slots, names), strict=True)
        swap.update(zip(places, places[1:] + places[:1], strict=True))
        name_stems += stems
    return swap, name_stems


def slot_sums(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """For each slot the sum of its values, of their squares, and of those in toxic texts."""
    sums = np.zeros((3, SLOTS))
    for slots, rows, values in text_features(texts):
        for line, x in zip(sums, (values, values**2, values * labels[rows]), strict=True):
            line += np.bincount(slots, x, minlength=SLOTS)
    return sums


def telling_slots(sums: np.ndarray, share: float, evidence: float) -> np.ndarray:
    """The slots that get a weight, where ``share`` of the texts are toxic."""
    total, squares, toxic = sums
    toxic = toxic / np.maximum(total, 1e-9)
    # Likelihood ratio of the toxic part against the labels' share; unlike a
    # standard error it holds for rare words, too. Uneven values count as fewer texts.
    other = np.maximum(1 - toxic, 1e-9)
    surprise = toxic * np.log(np.maximum(toxic, 1e-9) / share) + other * np.log(other / (1 - share))
    higher = (toxic > share) & (2 * total**2 / np.maximum(squares, 1e-9) * surprise > evidence**2)
    swap, name_stems = group_names()
    higher[name_stems] = False
    higher[list(swap)] = True
    return np.flatnonzero(higher)


def telling_features(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` ones of the texts' features, ordered by row."""
    found = [np.zeros((3, 0))]
    for part in text_features(texts):
        found.append(np.stack(part)[:, np.isin(part[0], wanted)])
    slots, rows, values = np.concatenate(found, axis=1)
    order = np.argsort(rows, kind="stable")
    return slots[order].astype(np.int64), rows[order].astype(np.int64), values[order]


def descend(slots: np.ndarray, rows: np.ndarray, values: np.ndarray, labels: np.ndarray, penalty: float = 1.0, decay: float = 1e-5, steps: int = 1500) -> Model:
    """The weights of the given features, by gradient descent."""
    share = float(labels.mean())
    weights = np.zeros(SLOTS)
    # A swap takes the weight of one group's name away and adds the next one's.
    swap, _ = group_names()
    named = np.isin(slots, list(swap))
    out_slot, twin_row = slots[named], rows[named]
    in_slot = np.array([swap[s] for s in out_slot.tolist()], dtype=np.int64)

    # Only slots in use take part in the steps (Adam, all texts at once).
    slots_used, place = np.unique(np.concatenate([slots, out_slot, in_slot]), return_inverse=True)
    word, out_word, in_word = np.split(place, [len(slots), len(slots) + len(out_slot)])
    n, k = len(labels), len(slots_used)
    theta = np.zeros(k + 1)  # weights and, last, the bias
    theta[k] = np.log(share / (1 - share))
    first, second = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, theta[word] * values, minlength=n) + theta[k]
        change = np.bincount(twin_row, theta[in_word] - theta[out_word], minlength=n)
        off = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        pull = 2 * penalty * change[twin_row]
        slope = np.append(np.bincount(word, off[rows] * values, minlength=k), off.sum()) / n
        slope[:k] += (np.bincount(in_word, pull, minlength=k) - np.bincount(out_word, pull, minlength=k)) / n + decay * theta[:k]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights[slots_used] = theta[:k]
    return Model(weights, float(theta[k]))


def train(labelled: DataFrame, max_texts: int = MAX_TEXTS, evidence: float = 6.0, **options) -> Model:
    """``fit`` on whole texts of (doc_id, text, label): at most ``max_texts``, by the lowest hashes."""
    usable = labelled.where(F.col("label").isin(0, 1) & F.col("text").rlike("\\S"))
    sample = saved(usable.orderBy(turn()).limit(max_texts).select("text", F.col("label").cast("double").alias("label")), "toxicity-sample")
    labels = sample.select("label").toArrow().column("label").to_numpy()
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return constant(share)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum((slot_sums(b.column(0), b.column(1).to_numpy()) for b in batches), np.zeros((3, SLOTS)))
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *sums[:, used])], names=["slot", "total", "squares", "toxic"])

    parts = sample.mapInArrow(add_up, "slot long, total double, squares double, toxic double").toArrow()
    slots = parts.column("slot").to_numpy()
    sums = np.stack([np.bincount(slots, parts.column(c).to_numpy(), minlength=SLOTS) for c in ("total", "squares", "toxic")])
    wanted = telling_slots(sums, share, evidence)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, rows, values = telling_features(batch.column(0), wanted)
            ends = pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (slots, values)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *lists], names=["label", "slots", "values"])

    picked = sample.mapInArrow(pick, "label double, slots array<long>, values array<double>").toArrow().combine_chunks()
    slots, values = (pc.list_flatten(picked.column(c)).to_numpy() for c in ("slots", "values"))
    rows = np.repeat(np.arange(len(picked)), pc.list_value_length(picked.column("slots")).to_numpy())
    return descend(slots, rows, values, picked.column("label").to_numpy(), **options)


def turn():
    """Texts are sampled in this order."""
    return F.xxhash64("doc_id", "text")


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``_score``: the toxicity of each whole text."""
    rest = [c for c in docs.columns if c != text_col]
    schema = docs.select(*[F.col(f"`{c}`") for c in rest], F.lit(0.0).alias("_score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in rest]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(model.scores(batch.column(text_col)))], names=[*rest, "_score"])

    return docs.mapInArrow(score, schema)


def labelled_documents(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """(doc_id, text, label) of the documents to learn from: one in five ids is held out.

    They are chosen by id and hash, and only then are their texts fetched.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    usable = docs.where(~held_out() & F.col("text").rlike("\\S")).select("doc_id", "text", turn().alias("_turn"))
    chosen = usable.drop("text").join(known, "doc_id").orderBy("_turn").limit(max_texts).distinct()
    return usable.join(F.broadcast(chosen), ["doc_id", "_turn"]).select("doc_id", "text", "label")


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return score_texts(docs, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("_score").alias("score"),
        (F.col("_score") >= 0.5).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text the classifier finds toxic."""
    model = train(labelled)
    columns = docs.columns
    kept = score_texts(docs.withColumn("_copy", F.col("text")), model, "_copy")
    return kept.where("_score < 0.5").select(*[F.col(f"`{c}`") for c in columns])
