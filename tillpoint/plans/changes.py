"""Applying the member change feed: current records, dated history, point-in-time views.

Events (insert, update, delete) are applied per member in order of changed_at,
ties broken by change_id; a change_id delivered twice counts once.

The current records (`apply_member_updates`) need only aggregations, so a
member with very many events is reduced map-side.  The dated history needs
the state before and after every event; it expresses the per-member state
machine as ordered scans that carry values forward, instead of a row-by-row
loop:

* existence after an event is the last insert/delete marker so far (falling
  back to whether the member is in the base table);
* an insert while absent is a *creation*: a re-created member keeps none of
  its earlier values;
* an update applies only while the member exists; a field's value is the last
  non-null value set since the latest creation, or, before any creation, the
  last value set or else the base value.

The scans are bucketed by day within a member (`within_key_prefix`), so a
member with an enormous change history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.ordered import within_key_prefix
from tillpoint.session import cut_lineage

FIELDS = [
    "first_name", "last_name", "email", "phone", "address", "postcode", "state", "wealth_segment", "job_title",
]
TRACKED = ["wealth_segment", "address", "postcode", "state"]
ORDER = ["changed_at", "change_id"]
# Bucket of a member's base (registration) version: before every event day.
BASE_BUCKET = "0001-01-01"
# A member's versions are scanned in slices of this many versions.
VERSIONS_PER_BUCKET = 4096


def _order() -> list[Column]:
    return [F.col(c) for c in ORDER]


def _day(ts: str) -> Column:
    return F.to_date(ts)


def annotated_events(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct events with existence before/after, creation, and whether each applies.

    Existence after an event is the last insert/delete marker carried forward
    (falling back to membership of the base table); the scan is bucketed by
    day within a member, so a member with a huge change history is spread over
    many tasks.
    """
    events = updates.dropDuplicates(["change_id"])
    base = members.select("member_id", F.lit(True).alias("_base"))
    ev = events.join(base, "member_id", "left").withColumn("_base", F.coalesce("_base", F.lit(False)))
    marker = F.when(F.col("op") == "insert", True).when(F.col("op") == "delete", False)
    ev = within_key_prefix(ev, "member_id", ORDER, bucket=_day("changed_at"), carries={"marker": marker})
    ev = ev.withColumn("exists_after", F.coalesce(F.col("last_marker"), F.col("_base")))
    ev = ev.withColumn("exists_before", F.coalesce(F.col("last_before_marker"), F.col("_base")))
    ev = ev.withColumn("creation", (F.col("op") == "insert") & ~F.col("exists_before"))
    applied = (F.col("op") == "insert") | (F.col("exists_before") & F.col("op").isin("update", "delete"))
    ev = ev.withColumn("applied", applied).withColumn("valued", applied & (F.col("op") != "delete"))
    return ev.drop("seq", "last_marker", "last_before_marker")


def apply_member_updates(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Current member records after the whole change feed, with the last applied change_id.

    Computed with aggregations only, so a member with a huge number of events
    is reduced map-side instead of being sorted in one task:

    * a member exists at the end when its last insert/delete is an insert (or,
      with neither, when it is in the base table);
    * the surviving generation starts at the first insert after the member's
      last delete; with no delete, a base member keeps its base values and
      every event applies, and a new member starts at its first insert;
    * each field is the last non-null value set from that start on;
    * the last event of a member that exists at the end is always applied, so
      it gives last_change_id.
    """
    events = updates.dropDuplicates(["change_id"])
    order = F.struct(*_order())
    marker = F.col("op").isin("insert", "delete")
    summary = events.groupBy("member_id").agg(
        F.max(F.when(F.col("op") == "delete", order)).alias("_last_delete"),
        F.max_by(F.col("op") == "insert", F.when(marker, order)).alias("_ends_inserted"),
        F.max(order).alias("_last_event"),
    )
    after_delete = events.join(summary.select("member_id", "_last_delete"), "member_id").where(
        (F.col("op") == "insert") & (F.col("_last_delete").isNull() | (order > F.col("_last_delete")))
    )
    starts = after_delete.groupBy("member_id").agg(F.min(order).alias("_first_insert"))
    base = members.select("member_id", *FIELDS, F.lit(True).alias("_in_base"))
    state = (
        summary.join(starts, "member_id", "left")
        .join(base.select("member_id", "_in_base"), "member_id", "left")
        .select(
            "member_id",
            "_ends_inserted",
            "_last_event",
            (F.col("_last_delete").isNull() & F.col("_in_base").isNotNull()).alias("_keep_base"),
            "_first_insert",
        )
    )
    valued = events.join(state.select("member_id", "_keep_base", "_first_insert"), "member_id").where(
        (F.col("op") != "delete") & (F.col("_keep_base") | (order >= F.col("_first_insert")))
    )
    values = valued.groupBy("member_id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f"_new_{f}") for f in FIELDS]
    )
    merged = base.join(state, "member_id", "full").join(values, "member_id", "left")
    keep_base = F.coalesce(F.col("_keep_base"), F.col("_in_base").isNotNull())
    exists = F.coalesce(F.col("_ends_inserted"), F.col("_in_base"), F.lit(False))
    return merged.where(exists).select(
        "member_id",
        *[
            F.when(keep_base, F.coalesce(F.col(f"_new_{f}"), F.col(f))).otherwise(F.col(f"_new_{f}")).alias(f)
            for f in FIELDS
        ],
        F.col("_last_event.change_id").alias("last_change_id"),
    )


def _state(creation: Column, value: Column, base_value: Column, f: str) -> Column:
    """A tracked field given the last creation and the last value set so far.

    Before any creation the member is in its base generation: the last value
    set, else the base value.  After a creation only values set at or after
    it count (a re-created member keeps none of its earlier values).
    """
    set_at = F.struct(value.getField("changed_at"), value.getField("change_id"))
    return F.when(creation.isNull(), F.coalesce(value.getField(f), base_value)).otherwise(
        F.when(set_at >= creation, value.getField(f))
    )


def member_history(members: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of each member's segment and address fields, with validity dates.

    Three day-bucketed ordered scans (`within_key_prefix`), none of which puts
    all of one member's events into a single task: existence markers, then the
    last creation and the last value of every tracked field carried forward
    (state after each event, and before it for change detection), then the
    version boundaries with their running number and the next boundary's time.
    """
    # Each scan joins its rows with per-bucket summaries of the same rows, so
    # every pass is materialised once before the next one builds on it.
    ev = cut_lineage(annotated_events(members, updates))
    base_vals = members.select("member_id", "created_at", *[F.col(f).alias(f"_b_{f}") for f in TRACKED])
    ev = ev.join(base_vals, "member_id", "left")
    at = F.struct("changed_at", "change_id")
    carries = {"create": F.when(F.col("creation"), at)}
    for f in TRACKED:
        carries[f] = F.when(F.col("valued") & F.col(f).isNotNull(), F.struct("changed_at", "change_id", f))
    ev = within_key_prefix(ev, "member_id", ORDER, bucket=_day("changed_at"), carries=carries)
    changed = F.lit(False)
    for f in TRACKED:
        ev = ev.withColumn(
            f"_after_{f}", _state(F.col("last_create"), F.col(f"last_{f}"), F.col(f"_b_{f}"), f)
        )
        before = _state(F.col("last_before_create"), F.col(f"last_before_{f}"), F.col(f"_b_{f}"), f)
        changed = changed | (F.col(f).isNotNull() & ~F.col(f).eqNullSafe(before))
    ev = ev.withColumn(
        "_starts", F.col("creation") | (F.col("valued") & ~F.col("creation") & changed)
    ).withColumn("_ends_only", (F.col("op") == "delete") & F.col("exists_before"))
    ev = cut_lineage(ev.where(F.col("_starts") | F.col("_ends_only")))

    starts = ev.where("_starts").select(
        "member_id",
        F.lit(1).alias("_kind"),
        "changed_at",
        "change_id",
        F.lit(True).alias("_is_start"),
        *[F.col(f"_after_{f}").alias(f) for f in TRACKED],
    )
    ends = ev.where("_ends_only").select(
        "member_id",
        F.lit(1).alias("_kind"),
        "changed_at",
        "change_id",
        F.lit(False).alias("_is_start"),
        *[F.lit(None).cast("string").alias(f) for f in TRACKED],
    )
    first = members.select(
        "member_id",
        F.lit(0).alias("_kind"),
        F.col("created_at").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(True).alias("_is_start"),
        *TRACKED,
    )
    bounds = first.unionByName(starts).unionByName(ends)
    # The base version sorts before every event, so it gets a bucket of its own
    # before all event days.
    bucket = F.when(F.col("_kind") == 0, F.lit(BASE_BUCKET).cast("date")).otherwise(_day("changed_at"))
    bounds = within_key_prefix(
        bounds,
        "member_id",
        ["_kind", "changed_at", "change_id"],
        bucket=bucket,
        sums={"version": F.col("_is_start").cast("int")},
        following=["changed_at"],
    )
    return bounds.where("_is_start").select(
        "member_id",
        F.col("cum_version").cast("int").alias("version"),
        *TRACKED,
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
    )


def members_as_of(history: DataFrame, as_of) -> DataFrame:
    """The version of each member valid at `as_of` (members not existing then give no row)."""
    t = F.lit(as_of).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(valid).select("member_id", "version", *TRACKED)


def member_segment_migration(history: DataFrame) -> DataFrame:
    """Per month, members moving from one wealth segment to another.

    A move is a version whose wealth_segment differs from the member's
    previous version when that previous version ended exactly where this one
    starts (a re-created member's first version after a deletion is not a move).
    """
    steps = within_key_prefix(
        history,
        "member_id",
        ["version"],
        bucket=(F.col("version") / VERSIONS_PER_BUCKET).cast("int"),
        previous=["wealth_segment", "valid_to"],
    ).select(
        "member_id",
        "valid_from",
        F.col("wealth_segment").alias("to_segment"),
        F.col("prev_wealth_segment").alias("from_segment"),
        F.col("prev_valid_to").alias("_prev_end"),
    )
    moves = steps.where(
        (F.col("_prev_end") == F.col("valid_from")) & ~F.col("from_segment").eqNullSafe(F.col("to_segment"))
    )
    return moves.groupBy(
        F.trunc(F.to_date("valid_from"), "month").alias("month"), "from_segment", "to_segment"
    ).agg(F.count(F.lit(1)).alias("n_moves"), F.countDistinct("member_id").alias("n_members"))


# Wealth segments from lowest to highest; other values have no rank.
SEGMENT_ORDER = ["Mass Customer", "Affluent Customer", "High Net Worth"]


def _segment_rank(c: Column) -> Column:
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(SEGMENT_ORDER, start=1))):
        rank = F.when(c == name, F.lit(i)).otherwise(rank)
    return rank


def _quarter_of(c: Column) -> Column:
    return F.trunc(F.to_date(c), "quarter").cast("timestamp_ntz")


def segment_upgrade_rate(history: DataFrame) -> DataFrame:
    """Per quarter and wealth segment, the share of members who moved up.

    The population of a quarter is every member holding a ranked segment at
    the quarter's first instant; a member counts as upgraded when a version
    starting later in the same quarter holds a higher segment.  Quarters run
    up to the last quarter in which any version starts.  Each version is
    expanded to the quarter starts it covers (at most the number of quarters
    in the history), and upgrades are reduced to one peak per member and
    quarter before the join, so the join is one-to-one on (member, quarter).
    """
    ranked = history.select(
        "member_id", "wealth_segment", "valid_from", "valid_to",
        _segment_rank(F.col("wealth_segment")).alias("_rank"),
    ).where(F.col("_rank").isNotNull())
    horizon = F.add_months(_quarter_of(F.col("valid_from")), 3).cast("timestamp_ntz")
    last_end = history.select(F.max(horizon)).scalar()
    end = F.least(F.col("valid_to"), last_end)  # an open version has no valid_to, which least() skips
    first_q = F.when(_quarter_of(F.col("valid_from")) == F.col("valid_from"), F.col("valid_from")).otherwise(
        F.add_months(_quarter_of(F.col("valid_from")), 3).cast("timestamp_ntz")
    )
    last_q = F.when(_quarter_of(end) < end, _quarter_of(end)).otherwise(
        F.add_months(_quarter_of(end), -3).cast("timestamp_ntz")
    )
    starts = ranked.where(first_q <= last_q).select(
        "member_id",
        "wealth_segment",
        F.col("_rank").alias("_start_rank"),
        F.explode(F.sequence(F.to_date(first_q), F.to_date(last_q), F.expr("INTERVAL 3 MONTHS"))).alias("quarter"),
    )
    peaks = (
        ranked.where(_quarter_of(F.col("valid_from")) < F.col("valid_from"))
        .groupBy("member_id", F.to_date(_quarter_of(F.col("valid_from"))).alias("quarter"))
        .agg(F.max("_rank").alias("_peak_rank"))
    )
    joined = starts.join(peaks, ["member_id", "quarter"], "left")
    up = F.coalesce(F.col("_peak_rank") > F.col("_start_rank"), F.lit(False)).cast("long")
    return (
        joined.groupBy("quarter", "wealth_segment")
        .agg(F.count(F.lit(1)).alias("n_members"), F.sum(up).alias("n_upgraded"))
        .withColumn("upgrade_rate", F.col("n_upgraded") / F.col("n_members"))
    )
