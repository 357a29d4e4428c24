"""Carbon-hour classifiers: relearning the strict carbon verdict from the
eight carbon features (PM10, PM2.5, OC, EC and the four ratios).

Labelled rows are each station's complete carbon hours less its six highest
OC hours; label 1 when a strict carbon rule fires. A reproducible share of
each station's rows is held out for testing (a seeded hash of the row key,
so the split never depends on partitioning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.operators import classify, pooled_svm
from pmqc.plans import carbon
from pmqc.plans.carbon import FEATURE_COLUMNS, TRAINING_ROWS_SQL
from pmqc.plans.ions import holdout, holdout_sql

FEATURES = FEATURE_COLUMNS
SVM_DIMS = 128
SVM_SEED = 7


def labelled(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    return holdout(carbon.training_rows(spark, data_dir), test, seed)


def train_test_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """'train' or 'test' for every labelled carbon hour."""
    rows = labelled(spark, data_dir, test, seed)
    return rows.select("stationcode", "time", F.when(F.col("in_test"), "test").otherwise("train").alias("split"))


LABELLED_SQL = TRAINING_ROWS_SQL + f""",
lab AS (SELECT *, {holdout_sql(0.2, 0)} AS in_test FROM t)"""

TRAIN_TEST_SPLIT_SQL = LABELLED_SQL + "\nSELECT stationcode, time, CASE WHEN in_test THEN 'test' ELSE 'train' END AS split FROM lab"


def naive_bayes_carbon_classifier(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Per-station multinomial naive Bayes trained on the training share;
    predicts every labelled hour."""
    return naive_bayes(labelled(spark, data_dir, test, seed).checkpoint())


def naive_bayes(rows: DataFrame) -> DataFrame:
    """``naive_bayes_carbon_classifier`` on labelled rows that are at hand."""
    model = classify.naive_bayes_fit(rows.where(~F.col("in_test")), FEATURES)
    pred = classify.naive_bayes_predict(rows, model, FEATURES)
    return pred.select("stationcode", "time", "label", "prediction", "in_test")


def _nb_sql(rows: str, train: str, group: str = "stationcode") -> str:
    sums = ", ".join(f"sum({f}) AS s{i}" for i, f in enumerate(FEATURES))
    total = " + ".join(f"s{i}" for i in range(len(FEATURES)))
    thetas = ", ".join(f"ln((s{i} + 1) / ({total} + 8)) AS lt{i}" for i in range(len(FEATURES)))

    def score(c):
        return f"m{c}.lp + " + " + ".join(f"r.{f} * m{c}.lt{i}" for i, f in enumerate(FEATURES))

    return f"""nbs AS (SELECT {group} AS g, label, count(*) AS ny, {sums} FROM {train} GROUP BY ALL),
nbm AS (SELECT g, label, ln(ny / sum(ny) OVER (PARTITION BY g)) AS lp, {thetas} FROM nbs),
nbp AS (SELECT r.*, CASE WHEN m0.lp IS NOT NULL AND m1.lp IS NOT NULL AND ({score(1)}) > ({score(0)}) THEN 1 ELSE 0 END AS prediction
        FROM {rows} r LEFT JOIN nbm m0 ON m0.g = r.{group} AND m0.label = 0 LEFT JOIN nbm m1 ON m1.g = r.{group} AND m1.label = 1)"""


NAIVE_BAYES_CARBON_CLASSIFIER_SQL = LABELLED_SQL + ",\ntr AS (SELECT * FROM lab WHERE NOT in_test),\n" + _nb_sql("lab", "tr") + \
    "\nSELECT stationcode, time, label, prediction::INTEGER AS prediction, in_test FROM nbp"


def knn_carbon_classifier(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0, k: int = 5) -> DataFrame:
    """Majority label of the five nearest training hours of the same station
    (the hour itself excluded); stations with at least k + 1 training rows."""
    return nearest_neighbours(labelled(spark, data_dir, test, seed).checkpoint(), k)


def nearest_neighbours(rows: DataFrame, k: int = 5) -> DataFrame:
    """``knn_carbon_classifier`` on labelled rows that are at hand."""
    train = rows.where(~F.col("in_test"))
    enough = train.groupBy("stationcode").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k + 1)
    rows = rows.join(enough.select("stationcode"), "stationcode", "left_semi")
    train = train.join(enough.select("stationcode"), "stationcode", "left_semi")
    pred = classify.knn_predict(rows, train, FEATURES, k=k)
    return pred.select("stationcode", "time", "label", "prediction", "in_test")


def _dist_sql(a: str, b: str) -> str:
    return "sqrt(" + " + ".join(f"({a}.{f} - {b}.{f}) * ({a}.{f} - {b}.{f})" for f in FEATURES) + ")"


def _knn_cls_sql(rows: str, train: str, group_q: str = "stationcode", group_t: str = "stationcode", exclude_self=True) -> str:
    self_cond = " AND r.time <> t.time" if exclude_self else ""
    return f"""kp AS (SELECT r.stationcode, r.time, t.label AS nl,
          row_number() OVER (PARTITION BY r.stationcode, r.time ORDER BY {_dist_sql('r', 't')}, t.time) AS rk
        FROM {rows} r JOIN {train} t ON r.{group_q} = t.{group_t}{self_cond}),
kv AS (SELECT stationcode, time, CASE WHEN sum(nl) * 2 > count(*) THEN 1 ELSE 0 END AS prediction FROM kp WHERE rk <= 5 GROUP BY ALL)"""


KNN_CARBON_CLASSIFIER_SQL = LABELLED_SQL + """,
tr AS (SELECT * FROM lab WHERE NOT in_test),
ok AS (SELECT stationcode FROM tr GROUP BY stationcode HAVING count(*) >= 6),
rows AS (SELECT * FROM lab WHERE stationcode IN (SELECT stationcode FROM ok)),
""" + _knn_cls_sql("rows", "tr") + """
SELECT rows.stationcode, rows.time, rows.label, kv.prediction::INTEGER AS prediction, rows.in_test
FROM rows LEFT JOIN kv ON rows.stationcode = kv.stationcode AND rows.time = kv.time"""


def svm_carbon_classifier(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Approximate radial-kernel SVM per station (random Fourier features of
    the standardised features, linear squared-hinge model)."""
    return support_vectors(labelled(spark, data_dir, test, seed).checkpoint())


def support_vectors(rows: DataFrame) -> DataFrame:
    """``svm_carbon_classifier`` on labelled rows that are at hand. They are dealt out
    by station before they get their Fourier features, which take far more room."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    feats, _ = classify.fourier_features(rows.repartition(parts, "stationcode"), FEATURES, SVM_DIMS, SVM_SEED)
    model = classify.linear_svm_fit(feats.where(~F.col("in_test")), SVM_DIMS)
    pred = classify.linear_svm_predict(feats, model)
    return pred.select("stationcode", "time", "label", "prediction", "in_test")


def pooled_carbon_classifier(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """One radial-kernel support-vector model for the whole network, so that
    stations with too few hours of their own get predictions too."""
    rows = labelled(spark, data_dir, test, seed).checkpoint()
    model = pooled_svm.fit(rows.where(~F.col("in_test")), FEATURES, dims=SVM_DIMS, seed=SVM_SEED)
    return model.predict(rows).select("stationcode", "time", "label", "prediction", "in_test")


def _evaluated(pred: DataFrame, test: float) -> DataFrame:
    return pred if test == 0 else pred.where("in_test")


def classifier_accuracy(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Hold-out accuracy per station of the naive Bayes and kNN classifiers."""
    rows = labelled(spark, data_dir, test, seed).checkpoint()
    nb = classify.accuracy(_evaluated(naive_bayes(rows), test))
    knn = classify.accuracy(_evaluated(nearest_neighbours(rows), test))
    return nb.select("stationcode", F.lit("nb").alias("model"), "n", "accuracy").unionByName(
        knn.select("stationcode", F.lit("knn").alias("model"), "n", "accuracy"))


CLASSIFIER_ACCURACY_SQL = LABELLED_SQL + """,
tr AS (SELECT * FROM lab WHERE NOT in_test),
ok AS (SELECT stationcode FROM tr GROUP BY stationcode HAVING count(*) >= 6),
rows AS (SELECT * FROM lab WHERE stationcode IN (SELECT stationcode FROM ok)),
""" + _nb_sql("lab", "tr") + ",\n" + _knn_cls_sql("rows", "tr") + """
SELECT stationcode, 'nb' AS model, count(*) AS n, avg((label = prediction)::DOUBLE) AS accuracy FROM nbp WHERE in_test GROUP BY stationcode
UNION ALL
SELECT rows.stationcode, 'knn', count(*), avg((rows.label = kv.prediction)::DOUBLE) FROM rows JOIN kv USING (stationcode, time)
WHERE rows.in_test GROUP BY rows.stationcode"""


def knn_classification_report(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Per station and class: precision, recall, F1 and support of the kNN
    classifier on the evaluated rows, with macro and weighted means."""
    pred = _evaluated(knn_carbon_classifier(spark, data_dir, test, seed), test)
    return classify.classification_report(pred)


KNN_CLASSIFICATION_REPORT_SQL = LABELLED_SQL + """,
tr AS (SELECT * FROM lab WHERE NOT in_test),
ok AS (SELECT stationcode FROM tr GROUP BY stationcode HAVING count(*) >= 6),
rows AS (SELECT * FROM lab WHERE stationcode IN (SELECT stationcode FROM ok)),
""" + _knn_cls_sql("rows", "tr") + """,
e AS (SELECT rows.stationcode, rows.label, kv.prediction FROM rows JOIN kv USING (stationcode, time) WHERE rows.in_test),
cnt AS (SELECT stationcode,
        count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
        count(*) FILTER (WHERE prediction = 0) AS pp0, count(*) FILTER (WHERE prediction = 1) AS pp1,
        count(*) FILTER (WHERE label = 0) AS sup0, count(*) FILTER (WHERE label = 1) AS sup1 FROM e GROUP BY stationcode),
m AS (SELECT *, CASE WHEN pp0 > 0 THEN tp0 / pp0 ELSE 0.0 END AS p0, CASE WHEN pp1 > 0 THEN tp1 / pp1 ELSE 0.0 END AS p1,
        CASE WHEN sup0 > 0 THEN tp0 / sup0 ELSE 0.0 END AS r0, CASE WHEN sup1 > 0 THEN tp1 / sup1 ELSE 0.0 END AS r1 FROM cnt),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
        CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM m)
SELECT stationcode, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, sup0 AS support FROM f UNION ALL
SELECT stationcode, '1', p1, r1, f1, sup1 FROM f UNION ALL
SELECT stationcode, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, sup0 + sup1 FROM f UNION ALL
SELECT stationcode, 'weighted', CASE WHEN sup0 + sup1 > 0 THEN (p0 * sup0 + p1 * sup1) / (sup0 + sup1) ELSE 0.0 END,
  CASE WHEN sup0 + sup1 > 0 THEN (r0 * sup0 + r1 * sup1) / (sup0 + sup1) ELSE 0.0 END,
  CASE WHEN sup0 + sup1 > 0 THEN (f0 * sup0 + f1 * sup1) / (sup0 + sup1) ELSE 0.0 END, sup0 + sup1 FROM f"""

TRAIN_STATION = 610100001
TARGET_STATION = 700000003


def cross_station_carbon_classification(spark: SparkSession, data_dir: str, train_station: int = TRAIN_STATION,
                                        target_station: int = TARGET_STATION, test: float = 0.2,
                                        seed: int = 0) -> DataFrame:
    """Fit naive Bayes, kNN and the approximate SVM on one station's
    training hours and label every complete carbon hour of another station;
    the rule label is given beside each model's prediction."""
    rows = labelled(spark, data_dir, test, seed)
    train = rows.where((F.col("stationcode") == train_station) & ~F.col("in_test")).withColumn("_model", F.lit(train_station))
    target = target_rows(spark, data_dir, target_station).withColumn("_model", F.lit(train_station)).checkpoint()
    group = ("_model",)
    nb = classify.naive_bayes_predict(target, classify.naive_bayes_fit(train, FEATURES, group=group), FEATURES, group=group)
    knn = classify.knn_predict(target, train, FEATURES, group=group, exclude_self=False)
    tf, stats = classify.fourier_features(train, FEATURES, SVM_DIMS, SVM_SEED, group=group)
    model = classify.linear_svm_fit(tf, SVM_DIMS, group=group)
    qf, _ = classify.fourier_features(target, FEATURES, SVM_DIMS, SVM_SEED, group=group, stats=stats)
    svm = classify.linear_svm_predict(qf, model, group=group)
    out = nb.select("stationcode", "time", "label", F.col("prediction").alias("nb"))
    out = out.join(knn.select("stationcode", "time", F.col("prediction").alias("knn")), ["stationcode", "time"], "left")
    out = out.join(svm.select("stationcode", "time", F.col("prediction").alias("svm")), ["stationcode", "time"], "left")
    return out.select("stationcode", "time", "label", "nb", "knn", "svm")


def target_rows(spark: SparkSession, data_dir: str, station: int) -> DataFrame:
    """Every hour of a station with PM10, PM2.5, OC and EC, labelled by the
    strict carbon rules (no top-OC removal)."""
    from pmqc.functions import chemistry as chem
    from pmqc.operators import rules

    s = carbon.carbon_series(spark, data_dir).where(F.col("pm10").isNotNull() & (F.col("stationcode") == station))
    s = rules.strict_carbon(s)
    return s.select(
        "stationcode", "time", "pm10", "pm25", "oc", "ec",
        chem.oc_share().alias("oc_share"), chem.ec_share().alias("ec_share"),
        chem.tc_share().alias("tc_share"), chem.oc_ec_ratio().alias("oc_ec"),
        F.when(F.col("passes"), F.lit(0)).otherwise(F.lit(1)).alias("label"),
    )
