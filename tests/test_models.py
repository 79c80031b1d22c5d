"""Model-based jobs: held-out accuracy for churn risk, stability and separation for clusters."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from tillpoint.plans import models


def _tables(spark, d):
    return spark.read.parquet(f"{d}/purchases.parquet"), spark.read.parquet(f"{d}/members.parquet")


def test_churn_model_beats_chance_on_held_out_members(spark, sf_small):
    purchases, members = _tables(spark, sf_small)
    data = models.churn_training_set(purchases, members, dt.date(2026, 1, 1), 90).cache()
    held_out = F.pmod(F.xxhash64("member_id"), F.lit(5)) == 0
    model = models.churn_model(data.where(~held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(data.where(held_out))
    )
    # About 400 held-out members: chance gives 0.5 with a standard error near 0.03,
    # so 0.58 asks for a clearly better-than-chance ranking.
    assert auc > 0.58


def test_churn_scores_are_probabilities(spark, sf_tiny):
    purchases, members = _tables(spark, sf_tiny)
    rows = models.churn_risk_scores(purchases, members).collect()
    assert rows and all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    assert {r.risk_band for r in rows} <= {"low", "medium", "high"}


def test_behaviour_clusters_are_stable_and_separated(spark, sf_small):
    purchases, members = _tables(spark, sf_small)
    a = {r.member_id: r.cluster for r in models.member_behaviour_clusters(purchases, members, k=4).collect()}
    b = {r.member_id: r.cluster for r in models.member_behaviour_clusters(purchases, members, k=4).collect()}
    assert a == b and set(a.values()) == {0, 1, 2, 3}
    feats = models.member_features(purchases, members)
    assembled = VectorAssembler(inputCols=models.BEHAVIOUR_FEATURES, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    labelled = scaled.transform(assembled).join(
        spark.createDataFrame(list(a.items()), "member_id long, prediction int"), "member_id"
    )
    assert ClusteringEvaluator(featuresCol="features").evaluate(labelled) > 0.15
