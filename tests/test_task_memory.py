"""Jobs whose tasks must stay small however many rows there are, seen from their plans."""

import pandas as pd
from compare import diff_rows

from tillpoint.plans import products, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_profile_does_not_copy_rows_per_column(spark, sf_tiny):
    assert "Expand" not in _plan(quality.profile_purchase_columns(spark.read.parquet(f"{sf_tiny}/purchases.parquet")))


def test_recommendations_are_scored_in_tasks_of_bounded_size(spark, sf_tiny, monkeypatch):
    purchases = spark.read.parquet(f"{sf_tiny}/purchases.parquet")
    want: pd.DataFrame = products.recommend_products(purchases).toPandas()
    monkeypatch.setattr(products, "SCORES_PER_TASK", 1_000)
    got = products.recommend_products(purchases)
    assert got.rdd.getNumPartitions() > 10
    assert diff_rows(got.toPandas(), want) == ""
