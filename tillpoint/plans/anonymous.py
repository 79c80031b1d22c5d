"""Publishing members and purchases so that each member hides among others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.rules import canonical_gender
from tillpoint.operators.current import approved_current
from tillpoint.operators.lookups import broadcast_if_small

#: The least number of members that share a published description.
GROUP_SIZE = 10
DESCRIPTION = ("level", "gender", "birth_from", "area")
#: What is published of a purchase.  Its id and time of day would lead back to the buyer.
PUBLISHED_PURCHASE = ("product_id", "brand", "product_line", "product_class", "product_size", "online_order", "list_price")


def _span(years: int) -> Column:
    return (F.floor(F.year("birth_date") / years) * years).cast("int")


def described_members(members: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """(member_id, level, gender, birth_from, area) of the members that can be published.

    Level 1 describes members by gender, five years of birth and two characters of
    the postcode, level 2 by ten years and one character, level 3 by ten years alone.
    A member gets the first level at which at least `size` members not described yet
    share its description; members without one are left out.  Levels are decided on
    counts per finest description, of which there are few however many members there are.
    """
    finest = ["gender", "five", "two"]
    known = members.select(
        "member_id", canonical_gender("gender").alias("gender"), _span(5).alias("five"), F.substring("postcode", 1, 2).alias("two")
    )
    cells = known.groupBy(*finest).agg(F.count("*").alias("n"))
    ten, one = (F.floor(F.col("five") / 10) * 10).cast("int"), F.substring("two", 1, 1)
    cells = cells.select("*", ten.alias("ten"), one.alias("one"), (F.col("n") >= size).alias("at_1"))
    left = F.sum(F.when(~F.col("at_1"), F.col("n"))).over(Window.partitionBy("gender", "ten", "one"))
    cells = cells.withColumn("at_2", ~F.col("at_1") & (left >= size))
    left = F.sum(F.when(~F.col("at_1") & ~F.col("at_2"), F.col("n"))).over(Window.partitionBy("gender", "ten"))
    level = F.when(F.col("at_1"), 1).when(F.col("at_2"), 2).when(left >= size, 3)
    cells = cells.withColumn("level", level).where("level is not null").select(
        *[F.col(c).alias(f"_{c}") for c in finest],
        "level",
        F.when(F.col("level") == 1, F.col("five")).otherwise(F.col("ten")).alias("birth_from"),
        F.when(F.col("level") == 1, F.col("two")).when(F.col("level") == 2, F.col("one")).alias("area"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in finest]
    return known.join(broadcast_if_small(cells), same).select("member_id", *DESCRIPTION)


def with_pseudonyms(described: DataFrame) -> DataFrame:
    """Add a random `pseudonym` to each member.  Write the result before use: each evaluation draws anew."""
    return described.withColumn("pseudonym", F.expr("uuid()"))


def published_purchases(purchases: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """The current approved purchases of published members, under their pseudonyms, by day."""
    known = broadcast_if_small(pseudonyms.select("member_id", "pseudonym"))
    bought = approved_current(purchases).join(known, "member_id")
    return bought.select("pseudonym", F.to_date("purchased_at").alias("purchase_date"), *PUBLISHED_PURCHASE)


def published_groups(described: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per published description: its members, and their current approved purchases and revenue."""
    totals = approved_current(purchases).groupBy("member_id").agg(F.count("*").alias("n"), F.sum("cents").alias("cents"))
    return described.join(totals, "member_id", "left").groupBy(*DESCRIPTION).agg(
        F.count("*").alias("n_members"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_purchases"),
        F.coalesce(F.sum("cents"), F.lit(0)).alias("revenue_cents"),
    )


def check_group_sizes(published: DataFrame, size: int = GROUP_SIZE) -> None:
    """Fail if fewer than `size` members share one of the descriptions."""
    small = published.groupBy(*DESCRIPTION).agg(F.count("*").alias("n")).where(F.col("n") < size)
    if not small.isEmpty():
        raise RuntimeError(f"descriptions with fewer than {size} members: {small.count()}")
