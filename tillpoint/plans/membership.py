"""Reports and cleaning jobs over the member master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.rules import (
    REPORT_DATE,
    age_band,
    canonical_gender,
    folded,
    month_start,
    tidy_spaces,
)
from tillpoint.functions.text import casefold_udf, fold_text_udf
from tillpoint.operators.current import approved_current
from tillpoint.operators.lookups import broadcast_if_small, postcode_states, state_keys, with_state_code


def age_band_counts(members: DataFrame, on=REPORT_DATE) -> DataFrame:
    """Living members per age band on the report date, with car owners."""
    living = members.where(F.col("deceased") != "Y")
    return (
        living.groupBy(age_band("birth_date", F.lit(on)).alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.sum(F.when(F.col("owns_car") == "Yes", 1).otherwise(0)).cast("long").alias("n_car_owners"),
        )
    )


def registrations_by_month(members: DataFrame) -> DataFrame:
    """Registrations per month, every month between the first and last, with running totals."""
    per_month = members.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("_new"),
        F.sum(F.when(F.col("owns_car") == "Yes", 1).otherwise(0)).alias("_cars"),
    )
    bounds = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    # One row per calendar month: the running total is a tiny ordered window.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(per_month, "month", "left")
        .select(
            "month",
            F.coalesce("_new", F.lit(0)).cast("long").alias("new_members"),
            F.coalesce("_cars", F.lit(0)).cast("long").alias("new_car_owners"),
        )
        .withColumn("total_members", F.sum("new_members").over(w).cast("long"))
        .select("month", "new_members", "total_members", "new_car_owners")
    )


def time_to_first_purchase(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per registration month: how many members bought, and how long after registering.

    The delay is the number of calendar days from a member's created_at to
    their first current approved transaction; members who never bought count
    in n_members only.  A negative delay (a purchase dated before the
    registration) is kept and counted separately.  Purchases are first
    reduced to one row per member, so the join with members is one-to-one.
    """
    first = (
        approved_current(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.min("purchased_at").alias("_first_at"))
    )
    joined = members.select("member_id", "created_at").join(first, "member_id", "left")
    days = F.datediff(F.to_date("_first_at"), F.to_date("created_at"))
    return (
        joined.select(month_start("created_at").alias("registration_month"), "_first_at", days.alias("_days"))
        .groupBy("registration_month")
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.count("_first_at").alias("n_buyers"),
            F.expr("percentile(_days, 0.5)").cast("double").alias("median_days_to_first"),
            F.avg("_days").cast("double").alias("avg_days_to_first"),
            F.sum(F.when(F.col("_days") < 0, 1).otherwise(0)).cast("long").alias("n_bought_before_registration"),
        )
    )


def email_domain_counts(members: DataFrame) -> DataFrame:
    """Members and distinct emails per email domain, case-insensitively."""
    email = F.lower(F.trim(F.col("email")))
    domain = F.substring_index(email, "@", -1)
    return (
        members.select(email.alias("email"), domain.alias("domain"))
        .where(F.col("email").contains("@") & (F.col("domain") != ""))
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n_members"), F.countDistinct("email").alias("n_distinct_emails"))
    )


def job_title_counts(members: DataFrame) -> DataFrame:
    """Members per tidied and case-folded job title, with a seniority flag and industry count.

    Members are counted per title and industry first, so only the distinct titles
    are folded in Python.
    """
    industry = F.when(F.col("job_industry") != "n/a", F.col("job_industry"))
    counted = (
        members.select(tidy_spaces("job_title").alias("title"), industry.alias("_industry"))
        .where(F.col("title").isNotNull())
        .groupBy("title", "_industry")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counted.withColumn("title", casefold_udf("title"))
        .groupBy("title")
        .agg(F.sum("n").alias("n_members"), F.countDistinct("_industry").alias("industries"))
        .withColumn("senior", F.col("title").startswith("senior"))
        .select("title", "n_members", "senior", "industries")
    )


def segment_mix_by_state(members: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Share of members per wealth segment within each state code."""
    coded = with_state_code(members.select("member_id", "state", "wealth_segment"), postal_areas)
    per = coded.groupBy(F.coalesce("state_code", F.lit("Unknown")).alias("state_code"), "wealth_segment").agg(
        F.count(F.lit(1)).alias("n_members")
    )
    return per.withColumn(
        "share", (F.col("n_members") / F.sum("n_members").over(Window.partitionBy("state_code"))).cast("double")
    )


def member_localities(members: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Each member with the sorted list of localities its postcode covers."""
    localities = postal_areas.groupBy("postcode").agg(
        F.array_sort(F.collect_set("locality")).alias("_localities")
    )
    lookup = broadcast_if_small(localities).withColumnRenamed("postcode", "_pc")
    joined = members.select("member_id", "postcode").join(lookup, F.col("postcode") == F.col("_pc"), "left")
    locs = F.coalesce("_localities", F.array().cast("array<string>"))
    return joined.select(
        "member_id", "postcode", locs.alias("localities"), F.size(locs).cast("int").alias("n_localities")
    )


def state_postcode_mismatch(members: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Members whose declared state differs from the state of their postcode."""
    coded = with_state_code(members.select("member_id", "state", "postcode"), postal_areas, out="declared_state")
    pcs = broadcast_if_small(postcode_states(postal_areas)).withColumnRenamed("postcode", "_pc")
    joined = coded.join(pcs, F.col("postcode") == F.col("_pc"))
    return joined.where(
        F.col("declared_state").isNotNull() & (F.col("declared_state") != F.col("postcode_state"))
    ).select("member_id", "declared_state", "postcode_state", "postcode")


def _yes_no(col: str):
    v = F.col(col)
    return F.when(v.isin("Y", "Yes"), True).when(v.isin("N", "No"), False)


def standardize_members(members: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Cleaned members: tidy names and titles, canonical gender, state code, country, flags."""
    coded = with_state_code(members, postal_areas)
    country = F.when(F.lower(F.trim("country")).isin("avalonia", "avl"), F.lit("Avalonia")).otherwise(
        F.col("country")
    )
    return coded.select(
        "member_id",
        tidy_spaces("first_name").alias("first_name"),
        tidy_spaces("last_name").alias("last_name"),
        canonical_gender("gender").alias("gender"),
        "birth_date",
        tidy_spaces("job_title").alias("job_title"),
        F.when(F.col("job_industry") != "n/a", F.col("job_industry")).alias("job_industry"),
        "wealth_segment",
        _yes_no("deceased").alias("deceased"),
        _yes_no("owns_car").alias("owns_car"),
        F.lower(F.trim("email")).alias("email"),
        "postcode",
        "state_code",
        country.alias("country"),
        "created_at",
    )


# A local part without spaces or @, exactly one @, and a domain containing a dot.
EMAIL_PATTERN = r"^[^ @]+@[^ @]*\.[^ @]*$"


def member_quality_issues(members: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """One row per member and validity rule it breaks."""
    known_pc = broadcast_if_small(postal_areas.select(F.col("postcode").alias("_pc")).distinct())
    keys = broadcast_if_small(state_keys(postal_areas).select("state_key"))
    m = (
        members.join(known_pc, F.col("postcode") == F.col("_pc"), "left")
        .join(keys, folded("state") == F.col("state_key"), "left")
    )
    g = folded("gender")
    email = F.col("email")
    rules = {
        "last_name_missing": F.col("last_name").isNull() | (F.trim("last_name") == ""),
        "gender_unknown": g.isNull() | ~g.isin("female", "male", "f", "m"),
        "birth_date_implausible": F.col("birth_date").isNull()
        | (F.col("birth_date") < F.lit("1900-01-01").cast("date"))
        | (F.col("birth_date") > F.lit(REPORT_DATE)),
        "email_invalid": email.isNotNull() & ~email.rlike(EMAIL_PATTERN),
        "postcode_unknown": F.col("postcode").isNotNull() & F.col("_pc").isNull(),
        "state_unknown": F.col("state_key").isNull(),
        "names_untidy": (F.col("first_name") != F.trim("first_name")) | (F.col("last_name") != F.trim("last_name")),
    }
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return (
        m.select("member_id", F.explode(F.array_compact(flagged)).alias("rule"))
        .dropDuplicates(["member_id", "rule"])
    )


def interest_revenue(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members, buyers and revenue per interest tag."""
    tags = members.select("member_id", F.explode(F.array_distinct("interests")).alias("interest")).where(
        F.col("interest").isNotNull()
    )
    revenue = (
        approved_current(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.sum("cents").alias("_rev"))
    )
    return (
        tags.join(revenue, "member_id", "left")
        .groupBy("interest")
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.count("_rev").alias("n_buyers"),
            F.coalesce(F.sum("_rev"), F.lit(0)).cast("long").alias("revenue_cents"),
        )
    )


def online_share_by_age_band(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Online share of current approved transactions per buyer age band at purchase."""
    per_member_day = (
        approved_current(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id", F.to_date("purchased_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("online_order"), 1).otherwise(0)).alias("online"),
            F.count("online_order").alias("known"),
        )
    )
    joined = per_member_day.join(members.select("member_id", "birth_date"), "member_id")
    return (
        joined.groupBy(age_band("birth_date", "day").alias("age_band"))
        .agg(
            F.sum("n").cast("long").alias("n_purchases"),
            F.sum("online").cast("long").alias("n_online"),
            F.sum("known").cast("long").alias("n_known"),
        )
        .withColumn(
            "online_share",
            F.when(F.col("n_known") > 0, F.col("n_online") / F.col("n_known")).cast("double"),
        )
    )


def find_members_by_name(members: DataFrame, q: str = "ma") -> DataFrame:
    """Members whose first or last name starts with `q`, ignoring case, accents and padding."""
    from tillpoint.functions.text import fold_text

    needle = fold_text(q) or ""
    folded_names = members.select(
        "member_id",
        "first_name",
        "last_name",
        fold_text_udf("first_name").alias("_f"),
        fold_text_udf("last_name").alias("_l"),
    )
    first = F.coalesce(F.col("_f").startswith(F.lit(needle)), F.lit(False))
    last = F.coalesce(F.col("_l").startswith(F.lit(needle)), F.lit(False))
    matched = (
        F.when(first & last, F.lit("both")).when(first, F.lit("first")).when(last, F.lit("last"))
    )
    return (
        folded_names.withColumn("matched_on", matched)
        .where(F.col("matched_on").isNotNull())
        .select("member_id", "first_name", "last_name", "matched_on")
    )
