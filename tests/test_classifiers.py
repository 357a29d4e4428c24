"""Classifiers against their SQL statements, plus split and report properties."""

import pytest
from pyspark.sql import functions as F

from pmqc.plans import classifiers as cl
from tests.oracle import assert_same

SK = ["stationcode", "time"]
CASES = [
    (cl.train_test_split, cl.TRAIN_TEST_SPLIT_SQL, SK),
    (cl.naive_bayes_carbon_classifier, cl.NAIVE_BAYES_CARBON_CLASSIFIER_SQL, SK),
    (cl.knn_carbon_classifier, cl.KNN_CARBON_CLASSIFIER_SQL, SK),
    (cl.classifier_accuracy, cl.CLASSIFIER_ACCURACY_SQL, ["stationcode", "model"]),
    (cl.knn_classification_report, cl.KNN_CLASSIFICATION_REPORT_SQL, ["stationcode", "class"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, rel=1e-9, key=key)


def test_split_share_and_zero_test(spark, sf01):
    split = cl.train_test_split(spark, sf01)
    share = split.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.03
    none = cl.train_test_split(spark, sf01, test=0.0)
    assert none.where("split = 'test'").count() == 0


def test_svm_learns_the_rule(spark, sf01):
    """A model that always gives the more frequent class fails both bounds."""
    right = (F.col("label") == F.col("prediction")).cast("double")
    got = cl.svm_carbon_classifier(spark, sf01).where("in_test").agg(
        F.avg(right).alias("accuracy"), F.avg("label").alias("positive"), F.avg(F.when(F.col("label") == 1, right)).alias("recall")).first()
    assert got.accuracy >= max(got.positive, 1 - got.positive) + 0.05
    assert got.recall >= 0.6


def test_cross_station_labels_every_target_hour(spark, sf01):
    out = cl.cross_station_carbon_classification(spark, sf01)
    target = cl.target_rows(spark, sf01, cl.TARGET_STATION)
    assert out.count() == target.count() > 0
    assert out.where(F.col("nb").isNull() | F.col("knn").isNull() | F.col("svm").isNull()).count() == 0
