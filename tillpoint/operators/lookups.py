"""Reference lookups: state codes and postcode areas.

The postcode reference is a fixed national table (a few thousand rows), and
its state list is tiny.  Lookups are broadcast only after their row count has
been checked against a limit; above it the join is left to the planner
(shuffle join, with adaptive execution free to broadcast at runtime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.rules import folded

BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when it holds at most `limit` rows."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def state_keys(postal_areas: DataFrame) -> DataFrame:
    """(state_key, state_code): every state code and name, folded, mapped to its code."""
    codes = postal_areas.select(folded("state_code").alias("state_key"), "state_code")
    names = postal_areas.select(folded("state_name").alias("state_key"), "state_code")
    return codes.unionByName(names).distinct()


def with_state_code(df: DataFrame, postal_areas: DataFrame, state_col: str = "state", out: str = "state_code") -> DataFrame:
    """Attach the state code whose code or name equals `state_col` after trim and case-fold (null if none)."""
    keys = broadcast_if_small(state_keys(postal_areas)).withColumnRenamed("state_code", out)
    return df.join(keys, folded(F.col(state_col)) == keys["state_key"], "left").drop("state_key")


def postcode_states(postal_areas: DataFrame) -> DataFrame:
    """(postcode, postcode_state): one row per postcode."""
    return postal_areas.groupBy("postcode").agg(F.min("state_code").alias("postcode_state"))


def with_postcode_state(df: DataFrame, postal_areas: DataFrame, postcode_col: str = "postcode") -> DataFrame:
    """Attach postcode_state, the state of the postcode in the reference (null if absent)."""
    pcs = broadcast_if_small(postcode_states(postal_areas)).withColumnRenamed("postcode", "_pc")
    return df.join(pcs, F.col(postcode_col) == pcs["_pc"], "left").drop("_pc")
