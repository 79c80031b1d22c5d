"""Behaviour clusters and churn risk from members' purchase histories.

Per-member features are built with DataFrame aggregations (one row per
member), then fitted with Spark ML: k-means for clusters, logistic regression
for churn risk.  Both models train and score on the executors; only model
coefficients and centres live on the driver.

Churn is defined on history alone: members who bought before a cutoff date
and did not buy in the `horizon_days` after it count as churned.  The model
learns from features as they stood at the cutoff and scores every buying
member with features as they stand on the report date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.rules import REPORT_DATE, brand_label, whole_years_between
from tillpoint.operators.current import approved_current
from tillpoint.session import cut_lineage

BEHAVIOUR_FEATURES = ["recency_days", "log_frequency", "log_monetary", "online_share", "n_brands", "high_class_share"]
CHURN_FEATURES = BEHAVIOUR_FEATURES + ["tenure_days", "age_years", "avg_gap_days", "log_recent_90d", "log_recent_30d"]


def member_features(purchases: DataFrame, members: DataFrame, on: dt.date = REPORT_DATE) -> DataFrame:
    """One row per member with current approved purchases before `on`, with behaviour features."""
    cur = approved_current(purchases).where(
        F.col("member_id").isNotNull() & (F.to_date("purchased_at") < F.lit(on))
    )
    per = cur.groupBy("member_id").agg(
        F.max("purchased_at").alias("_last"),
        F.min("purchased_at").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("cents").alias("monetary_cents"),
        F.avg(F.when(F.col("online_order"), 1.0).when(~F.col("online_order"), 0.0)).alias("_online"),
        F.countDistinct(brand_label("brand")).alias("n_brands"),
        F.avg(F.when(F.lower(F.trim("product_class")) == "high", 1.0).otherwise(0.0)).alias("high_class_share"),
        F.sum(F.when(F.datediff(F.lit(on), F.to_date("purchased_at")) <= 90, 1).otherwise(0)).alias("_recent_90d"),
        F.sum(F.when(F.datediff(F.lit(on), F.to_date("purchased_at")) <= 30, 1).otherwise(0)).alias("_recent_30d"),
    )
    on_lit = F.lit(on)
    span_days = F.datediff(F.to_date("_last"), F.to_date("_first"))
    feats = per.join(members.select("member_id", "created_at", "birth_date"), "member_id").select(
        "member_id",
        F.datediff(on_lit, F.to_date("_last")).cast("double").alias("recency_days"),
        "frequency",
        "monetary_cents",
        F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.col("monetary_cents") / 100.0).alias("log_monetary"),
        F.coalesce("_online", F.lit(0.5)).alias("online_share"),
        F.col("n_brands").cast("double").alias("n_brands"),
        "high_class_share",
        F.greatest(F.datediff(on_lit, F.to_date("created_at")), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(whole_years_between("birth_date", on_lit).cast("double"), F.lit(45.0)).alias("age_years"),
        F.when(F.col("frequency") > 1, span_days / (F.col("frequency") - 1)).otherwise(F.lit(0.0))
        .cast("double").alias("avg_gap_days"),
        F.log1p("_recent_90d").alias("log_recent_90d"),
        F.log1p("_recent_30d").alias("log_recent_30d"),
    )
    return feats


def member_behaviour_clusters(
    purchases: DataFrame, members: DataFrame, k: int = 5, seed: int = 42
) -> DataFrame:
    """Each buying member's behaviour cluster (k-means on standardised features)."""
    # One row per buying member, materialised once so the fitting passes reread it.
    feats = cut_lineage(member_features(purchases, members))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "member_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        F.col("monetary_cents").cast("long").alias("monetary_cents"),
        "online_share",
        F.col("n_brands").cast("long").alias("n_brands"),
        "high_class_share",
    )


def churn_training_set(
    purchases: DataFrame, members: DataFrame, cutoff: dt.date, horizon_days: int
) -> DataFrame:
    """Features at `cutoff` with label 1 for members who made no purchase in the following horizon."""
    feats = member_features(purchases, members, on=cutoff)
    end = cutoff + dt.timedelta(days=horizon_days)
    later = (
        approved_current(purchases)
        .where((F.to_date("purchased_at") >= F.lit(cutoff)) & (F.to_date("purchased_at") < F.lit(end)))
        .select("member_id")
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    return feats.join(later, "member_id", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    ).drop("_active")


def churn_model(training: DataFrame):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    return pipeline.fit(training)


def churn_risk_scores(
    purchases: DataFrame, members: DataFrame, horizon_days: int = 90, on: dt.date = REPORT_DATE
) -> DataFrame:
    """Each buying member's probability of making no purchase in the next `horizon_days`."""
    cutoff = on - dt.timedelta(days=horizon_days)
    # One row per member, materialised once so the fitting passes reread it.
    model = churn_model(cut_lineage(churn_training_set(purchases, members, cutoff, horizon_days)))
    scored = model.transform(member_features(purchases, members, on=on))
    risk = vector_to_array("probability")[1]
    return scored.select(
        "member_id",
        risk.alias("churn_risk"),
        F.when(risk >= 0.66, "high").when(risk >= 0.33, "medium").otherwise("low").alias("risk_band"),
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        F.col("monetary_cents").cast("long").alias("monetary_cents"),
    )
