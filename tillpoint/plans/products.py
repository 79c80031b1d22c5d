"""Jobs around products: the catalogue, recommendations, and the sales star schema."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.rules import brand_label, hour_number, is_approved, ntz_micros, to_cents
from tillpoint.operators.current import current_rows
from tillpoint.operators.lookups import broadcast_if_small
from tillpoint.operators.ordered import within_key_prefix
from tillpoint.session import cut_lineage

ATTRIBUTES = ("brand", "product_line", "product_class", "product_size")


def product_catalogue(purchases: DataFrame) -> DataFrame:
    """One row per product with its most frequent attribute values, last price and number of conflicts.

    Attributes come from the current purchases of the product, brands tidied first;
    equally frequent values go to the smallest.  Purchases are first counted per
    combination of values, so a best-seller costs one small aggregate per task.
    """
    # Time and id as one number: Spark then keeps the latest price in a hash aggregate, without a sort.
    latest = ntz_micros("purchased_at").cast("decimal(19, 0)") * F.lit(Decimal(10**19)) + F.col("purchase_id")
    rows = current_rows(purchases).select(
        "product_id", brand_label("brand").alias("brand"), *ATTRIBUTES[1:], to_cents("list_price").alias("cents"), latest.alias("latest")
    )
    combinations = cut_lineage(
        rows.groupBy("product_id", *ATTRIBUTES).agg(
            F.count("*").alias("n"), F.max("latest").alias("latest"), F.max_by("cents", "latest").alias("cents")
        )
    )
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES]))
    counted = combinations.select("product_id", "n", values.alias("v")).where("v.value is not null").groupBy("product_id", "v.attribute", "v.value").agg(F.sum("n").alias("n"))
    chosen = counted.groupBy("product_id").agg(
        *[F.min_by("value", F.when(F.col("attribute") == a, F.struct(-F.col("n"), F.col("value")))).alias(a) for a in ATTRIBUTES],
        sum(F.when(F.count(F.when(F.col("attribute") == a, 1)) > 1, 1).otherwise(0) for a in ATTRIBUTES).cast("int").alias("n_conflicts"),
    )
    products = combinations.groupBy("product_id").agg(F.max_by("cents", "latest").alias("last_price_cents"), F.sum("n").alias("n_purchases"))
    return products.join(chosen, "product_id", "left").select(
        "product_id", *ATTRIBUTES, "last_price_cents", "n_purchases", F.coalesce("n_conflicts", F.lit(0)).alias("n_conflicts")
    )


# --- recommendations ------------------------------------------------------------

#: Products of one member that a task combines with others at once.
PRODUCTS_PER_SLICE = 500
LIKENESS_SCALE = 1_000_000


def bought_products(purchases: DataFrame) -> DataFrame:
    """(member_id, product_id, slice): what each member bought, in slices of bounded size for members with very many products."""
    approved = current_rows(purchases).where(is_approved("status") & F.col("member_id").isNotNull())
    bought = cut_lineage(approved.select("member_id", "product_id").distinct())
    slices = F.ceil(F.count("*") / PRODUCTS_PER_SLICE).cast("int")
    many = bought.groupBy("member_id").agg(slices.alias("slices")).where("slices > 1")
    part = F.pmod(F.hash("product_id"), F.coalesce("slices", F.lit(1)))
    return bought.join(many, "member_id", "left").select("member_id", "product_id", part.alias("slice"), F.coalesce("slices", F.lit(1)).alias("slices"))


def product_likeness(bought: DataFrame) -> DataFrame:
    """(product_id, other, likeness): members who bought both, per million of those who bought either.

    Both directions of every pair that shares a member.
    """
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    # Each slice of a member's products meets all of them; the slices are separate tasks.
    a = bought.select("member_id", "slice", F.col("product_id"))
    b = bought.select("member_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("product_id").alias("other"))
    both = a.join(b, ["member_id", "slice"]).where("product_id < other").groupBy("product_id", "other").agg(F.count("*").alias("both"))
    pairs = both.join(buyers, "product_id").join(buyers.select(F.col("product_id").alias("other"), F.col("buyers").alias("other_buyers")), "other")
    likeness = F.expr(f"both * {LIKENESS_SCALE} div (buyers + other_buyers - both)")
    one_way = cut_lineage(pairs.select("product_id", "other", likeness.alias("likeness")))
    return one_way.union(one_way.select("other", "product_id", "likeness"))


#: Scores of members for products, about 100 bytes each, that one task works out.
SCORES_PER_TASK = 2_000_000


def recommend_products(purchases: DataFrame, k: int = 5) -> DataFrame:
    """The `k` products that best match what each member bought, among those not bought yet.

    A product's score is the sum of its likeness to the member's products.  Scores
    are a product of two sparse tables: what members bought, and how alike products
    are.  A product already bought is also joined with itself, which marks it in the
    same aggregation.
    """
    bought = cut_lineage(bought_products(purchases))
    likeness = product_likeness(bought)
    itself = bought.select("product_id", F.col("product_id").alias("other"), F.lit(None).cast("long").alias("likeness")).distinct()
    likeness = broadcast_if_small(cut_lineage(likeness.union(itself)))

    def best(part: DataFrame) -> DataFrame:
        scored = part.join(likeness, "product_id").groupBy("member_id", "other").agg(
            F.sum("likeness").alias("score"), F.count("*").alias("n"), F.count("likeness").alias("alike")
        )
        order = Window.partitionBy("member_id").orderBy(F.desc("score"), "other")
        ranked = scored.where("n = alike and score > 0").withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= k).select("member_id", "rank", F.col("other").alias("product_id"), "score")

    # Most members are scored where their products lie, in tasks small enough to hold
    # their scores in memory.  Members with very many products are spread by slice,
    # and their scores added up across tasks.
    scores = bought.agg((F.countDistinct("member_id") * itself.count()).alias("most")).first().most
    few = bought.where("slices = 1").repartition(1 + scores // SCORES_PER_TASK, "member_id")
    many = bought.where("slices > 1").repartition("member_id", "slice")
    return best(few).union(best(many))


# --- star schema ----------------------------------------------------------------

def purchase_facts(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """One row per purchase with the number of the member version in force when it was made.

    Versions and purchases are put in one order of time per member, and each
    purchase takes the version last seen, if that hasn't ended.  So a member with
    very many purchases or versions is spread over many tasks, and no purchase
    can match twice.
    """
    facts = current_rows(purchases).select(
        "purchase_id",
        "member_id",
        "product_id",
        F.col("purchased_at").alias("at"),
        F.to_date("purchased_at").alias("purchase_date"),
        F.coalesce(is_approved("status"), F.lit(False)).alias("approved"),
        to_cents("list_price").alias("price_cents"),
        to_cents("standard_cost").alias("cost_cents"),
    )
    # A change dated before the registration leaves that version no time in force.
    versions = history.where("valid_to is null or valid_to > valid_from").select(
        "member_id", F.col("valid_from").alias("at"), "version", "valid_to"
    )
    known = F.col("member_id").isNotNull()
    timeline = facts.where(known).unionByName(versions, allowMissingColumns=True)
    timeline = within_key_prefix(
        timeline.withColumn("is_purchase", F.col("version").isNull()),
        "member_id",
        ["at", "is_purchase", "version", "purchase_id"],
        bucket=hour_number("at"),
        carries={"seen": F.when(F.col("version").isNotNull(), F.struct("version", "valid_to"))},
    )
    valid = F.col("last_seen.valid_to").isNull() | (F.col("last_seen.valid_to") > F.col("at"))
    placed = timeline.where("is_purchase").withColumn("member_version", F.when(valid, F.col("last_seen.version")))
    columns = ["purchase_id", "member_id", "member_version", "product_id", "purchase_date", "approved", "price_cents", "cost_cents"]
    nobody = facts.where(~known).withColumn("member_version", F.lit(None).cast("int"))
    return placed.select(*columns).union(nobody.select(*columns))


def check_references(facts: DataFrame, dimension: DataFrame, **keys: str) -> None:
    """Fail unless every fact finds its dimension row; `keys` maps fact columns to those of the dimension.

    Facts with a null in one of the columns refer to nothing and pass.
    """
    used = facts.select(*[F.col(c).alias(d) for c, d in keys.items()]).dropna().distinct()
    missing = used.join(dimension, list(keys.values()), "left_anti").limit(5).collect()
    if missing:
        raise ValueError(f"facts refer to rows that the dimension lacks, such as {missing}")
