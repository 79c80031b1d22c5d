"""Jobs that change whose data is whose: merging a person's records, and erasing deleted members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.rules import is_approved, to_cents
from tillpoint.operators.current import current_rows
from tillpoint.operators.lookups import broadcast_if_small

PERSON_FIELDS = (
    "first_name", "last_name", "gender", "birth_date", "email", "phone", "address", "postcode", "state", "wealth_segment",
)

#: Parts that the purchases of one member are dealt to.
MEMBER_PARTS = 8


def merged_members(members: DataFrame, persons: DataFrame, purchases: DataFrame) -> DataFrame:
    """One record per person, made of the newest value of each field, with the purchases of all its records.

    `persons` maps each member_id to its person_id.  Blank values count as missing.
    Purchases are added up per member before they meet the members, so a member
    with very many costs no more than others.
    """
    newest = F.struct("created_at", "member_id")

    def latest(field: str):
        given = F.trim(F.col(field).cast("string")) != ""
        return F.max_by(field, F.when(given, newest)).alias(field)

    approved = current_rows(purchases).where(is_approved("status") & F.col("member_id").isNotNull())
    bought = approved.groupBy("member_id").agg(F.count("*").alias("n"), F.sum(to_cents("list_price")).alias("cents"))
    records = members.join(persons.select("member_id", "person_id"), "member_id").join(bought, "member_id", "left")
    return records.groupBy("person_id").agg(
        F.count("*").alias("n_records"),
        *[latest(f) for f in PERSON_FIELDS],
        F.min("created_at").alias("first_created_at"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_purchases"),
        F.coalesce(F.sum("cents"), F.lit(0)).alias("revenue_cents"),
    )


def purchases_of_persons(purchases: DataFrame, persons: DataFrame) -> DataFrame:
    """All purchase rows with person_id in place of member_id; null where the member is unknown.

    The purchases of each member are dealt to MEMBER_PARTS parts, each of which meets
    a copy of the member's person, as one account may have a large share of them.
    """
    columns = ["person_id" if c == "member_id" else c for c in purchases.columns]
    parts = F.array(*[F.lit(i).cast("long") for i in range(MEMBER_PARTS)])
    copies = persons.select("member_id", "person_id", F.explode(parts).alias("_part"))
    dealt = purchases.withColumn("_part", F.pmod(F.xxhash64("purchase_id"), F.lit(MEMBER_PARTS)))
    return dealt.join(broadcast_if_small(copies), ["member_id", "_part"], "left").select(*columns)


# --- erasure --------------------------------------------------------------------

def erased_members(updates: DataFrame, current_members: DataFrame) -> DataFrame:
    """(member_id, deleted_at): members with a delete event who aren't among the current members."""
    deleted = updates.where("op = 'delete'").groupBy("member_id").agg(F.max("changed_at").alias("deleted_at"))
    return deleted.join(current_members.select("member_id"), "member_id", "left_anti")


def without_members(records: DataFrame, erased: DataFrame) -> DataFrame:
    """The records of all members but the erased ones; records without a member stay."""
    return records.join(erased.select("member_id"), "member_id", "left_anti").select(*records.columns)


def without_buyers(purchases: DataFrame, erased: DataFrame) -> DataFrame:
    """All purchases, with the erased members' ids set to null."""
    gone = broadcast_if_small(erased.select(F.col("member_id").alias("_gone")))
    kept = F.when(F.col("_gone").isNull(), F.col("member_id")).alias("member_id")
    joined = purchases.join(gone, F.col("member_id") == F.col("_gone"), "left")
    return joined.select(*[kept if c == "member_id" else F.col(c) for c in purchases.columns])


def erasure_report(erased: DataFrame, **tables: DataFrame) -> DataFrame:
    """The erased members with the number of rows each had in the tables, under the given names."""
    for name, table in tables.items():
        counts = table.where("member_id is not null").groupBy("member_id").agg(F.count("*").alias(name))
        erased = erased.join(counts, "member_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return erased


def check_erased(erased: DataFrame, **tables: DataFrame) -> None:
    """Fail if one of the tables still holds an erased member's id."""
    for name, table in tables.items():
        if not table.select("member_id").join(erased, "member_id", "left_semi").isEmpty():
            raise RuntimeError(f"table {name} still holds ids of erased members")
