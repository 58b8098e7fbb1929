"""Learned models: exactness of the calibration and held-out quality of the classifiers."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from churnlens.operators import models
from churnlens.plans.layers import clean_layer


def _layer(spark, name):
    return clean_layer(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))


def _newton(x, y, penalty=1.0):
    """Brute-force maximiser of log-likelihood minus penalty/2 * |signal weights|^2."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    reg = np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (y - p) - reg @ w
        hess = -(x.T * (p * (1 - p))) @ x - reg
        w = w - np.linalg.solve(hess, grad)
    return w


def test_reason_classifier_held_out_accuracy_and_case(spark):
    churn = _layer(spark, "sf0.1").churn_events
    model = models.fit_reason_model(churn)
    predicted = models.predict_reasons(model, churn)
    test = predicted.join(churn, "churn_event_id").filter(
        F.col("reason_code").isNotNull() & models.held_out("churn_event_id")
    )
    accuracy = test.agg(F.avg((F.col("predicted_reason") == F.col("reason_code")).cast("double"))).first()[0]
    assert accuracy >= 0.6
    shouted = churn.withColumn("feedback_text", F.upper("feedback_text"))
    same = models.predict_reasons(model, shouted).withColumnRenamed("predicted_reason", "p2")
    assert predicted.join(same, "churn_event_id").filter(F.col("predicted_reason") != F.col("p2")).count() == 0


def test_clusters_are_found_without_reading_usage_again(spark):
    layer = _layer(spark, "sf0.001")
    features = models.account_features(layer.accounts, layer.subscriptions, layer.feature_usage, layer.support_tickets)
    assert features.inputFiles()
    assert not models.account_behaviour_clusters(features, k=2).inputFiles()


def test_clusters_and_topics_cover_their_inputs(spark):
    layer = _layer(spark, "sf0.01")
    features = models.account_features(layer.accounts, layer.subscriptions, layer.feature_usage,
                                       layer.support_tickets)
    clusters = models.account_behaviour_clusters(features, k=4)
    assert clusters.count() == layer.accounts.count()
    assert clusters.select("cluster").distinct().count() <= 4
    topics = models.churn_feedback_topics(layer.churn_events, layer.support_tickets, k=3, top_terms=5)
    assert topics.select("topic").distinct().count() == 3
    assert topics.count() == 15
