"""Finding member records that belong to the same person.

Links come from shared normalised emails and phones.  Pairs are found with an
equi-join on the shared key (never a cross join); persons are the connected
groups of the link graph, found by iterated minimum-label propagation over the
bipartite graph member <-> key, with pointer jumping (each member also takes
its label's label) so that a long chain of links settles in a number of rounds
that grows with the logarithm of its length, not with its length.  Each round
is two aggregations (map-side combined, so a key shared by very many members
costs one partial aggregate per task) and three joins; the labels are
checkpointed every round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.rules import folded, normalized_email, normalized_phone
from tillpoint.session import cut_lineage


def member_keys(members: DataFrame) -> DataFrame:
    """(member_id, kind, key): each non-empty normalised email and phone of a member."""
    email = members.select("member_id", F.lit("email").alias("kind"), normalized_email("email").alias("key"))
    phone = members.select("member_id", F.lit("phone").alias("kind"), normalized_phone("phone").alias("key"))
    return email.unionByName(phone).where(F.col("key").isNotNull()).distinct()


def duplicate_member_pairs(members: DataFrame) -> DataFrame:
    """Pairs of members sharing a normalised email or phone, with what else they share."""
    keys = member_keys(members)
    a = keys.select(F.col("member_id").alias("member_id_a"), "kind", "key")
    b = keys.select(F.col("member_id").alias("member_id_b"), "kind", "key")
    shared = (
        a.join(b, ["kind", "key"])
        .where(F.col("member_id_a") < F.col("member_id_b"))
        .groupBy("member_id_a", "member_id_b")
        .agg(
            F.max(F.col("kind") == "email").alias("same_email"),
            F.max(F.col("kind") == "phone").alias("same_phone"),
        )
    )
    attrs = members.select(
        "member_id", "birth_date", folded("first_name").alias("_f"), folded("last_name").alias("_l")
    )
    pa = attrs.select(*[F.col(c).alias(f"{c}_a") for c in attrs.columns])
    pb = attrs.select(*[F.col(c).alias(f"{c}_b") for c in attrs.columns])
    joined = shared.join(pa, "member_id_a").join(pb, "member_id_b")
    same_name = (
        F.col("_f_a").isNotNull() & F.col("_l_a").isNotNull()
        & (F.col("_f_a") == F.col("_f_b")) & (F.col("_l_a") == F.col("_l_b"))
    )
    return joined.select(
        "member_id_a",
        "member_id_b",
        "same_email",
        "same_phone",
        F.coalesce(F.col("birth_date_a") == F.col("birth_date_b"), F.lit(False)).alias("same_birth_date"),
        F.coalesce(same_name, F.lit(False)).alias("same_name"),
    )


def member_identity_clusters(members: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Each member with the smallest member_id of its linked group and the group size."""
    edges = member_keys(members).select("member_id", F.concat_ws(":", "kind", "key").alias("key"))
    edges = cut_lineage(edges)
    labels = cut_lineage(members.select("member_id", F.col("member_id").alias("label")))
    for _ in range(max_rounds):
        key_label = edges.join(labels, "member_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_label, "key").groupBy("member_id").agg(F.min("key_label").alias("offer"))
        propagated = labels.join(offered, "member_id", "left").select(
            "member_id",
            "label",
            F.least("label", F.coalesce("offer", "label")).alias("_new"),
        )
        propagated = cut_lineage(propagated)
        # Pointer jumping: a member also takes the label of its label, which
        # halves the remaining distance along long chains each round.
        parents = propagated.select(F.col("member_id").alias("_new"), F.col("_new").alias("_grand"))
        updated = propagated.join(parents, "_new").select(
            "member_id",
            F.least("_new", "_grand").alias("label"),
            (F.least("_new", "_grand") < F.col("label")).alias("_changed"),
        )
        updated = cut_lineage(updated)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"member links did not settle within {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "member_id", F.col("label").alias("person_id"), "group_size"
    )


#: Members are compared by name only if these are equal.
BLOCK = ["birth_date", "postcode"]


def full_name(members: DataFrame) -> DataFrame:
    return members.select(
        "member_id",
        "birth_date",
        "postcode",
        F.concat_ws(" ", folded("first_name"), folded("last_name")).alias("full_name"),
        (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias("_named"),
    )


def _segment_len(length: str, i: str, parts: int) -> str:
    return f"(({length}) div {parts} + CASE WHEN {i} >= {parts} - ({length}) % {parts} THEN 1 ELSE 0 END)"


def _segment_pos(length: str, i: str, parts: int) -> str:
    return f"({i} * (({length}) div {parts}) + greatest(0, {i} - ({parts} - ({length}) % {parts})))"


def similar_name_members(members: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs with equal birth date and postcode whose full names are within `max_distance` edits.

    Candidate pairs come from an exact equi-join, never from all pairs of a
    block.  Each name of length L is cut into max_distance + 1 segments; by
    the pigeonhole principle a name within max_distance edits of it contains
    one of those segments, starting at most max_distance characters away from
    the segment's own position (the segment filter of PassJoin, Li, Deng and
    Feng, 2011).  So the index side emits (block, L, i, segment i) and the
    probe side emits, for every length L within max_distance of its own and
    every segment i, the substrings at the possible shifted positions; equal
    keys give the candidates, and the edit distance is computed only for them.
    Names shorter than max_distance + 1 characters are matched on length alone.

    Only different names are compared, each once per block, and only in blocks
    with more than one; members meet once their names are known to be close.
    The segments are many times the size of the member table, which Spark's
    size estimate does not see, so their join is always a shuffled one.
    """
    tau, parts = max_distance, max_distance + 1
    names = full_name(members).where(
        F.col("_named") & F.col("birth_date").isNotNull() & F.col("postcode").isNotNull()
    ).select("member_id", *BLOCK, "full_name")
    texts = names.select(*BLOCK, "full_name").distinct()
    crowded = texts.groupBy(*BLOCK).count().where("count > 1")
    texts = texts.join(crowded, BLOCK, "left_semi").withColumn("len", F.length("full_name"))

    seg_len, seg_pos = _segment_len("len", "i", parts), _segment_pos("len", "i", parts)
    index = texts.select(
        *BLOCK, "full_name", "len",
        F.explode(
            F.expr(
                f"CASE WHEN len < {parts} THEN array(named_struct('i', -1, 'seg', '')) "
                f"ELSE transform(sequence(0, {tau}), i -> named_struct('i', i, "
                f"'seg', substring(full_name, {seg_pos} + 1, {seg_len}))) END"
            )
        ).alias("k"),
    ).select(*BLOCK, F.col("full_name").alias("name_a"), F.col("len").alias("target_len"), "k.i", "k.seg")

    probe_len, probe_pos = _segment_len("l", "i", parts), _segment_pos("l", "i", parts)
    probe_keys = (
        f"flatten(transform(filter(sequence(len - {tau}, len + {tau}), l -> l >= 0), l -> "
        f"CASE WHEN l < {parts} THEN array(named_struct('l', l, 'i', -1, 'seg', '')) "
        f"ELSE flatten(transform(sequence(0, {tau}), i -> "
        f"transform(filter(sequence({probe_pos} - {tau}, {probe_pos} + {tau}), "
        f"q -> q >= 0 AND q <= len - {probe_len}), "
        f"q -> named_struct('l', l, 'i', i, 'seg', substring(full_name, q + 1, {probe_len}))))) END))"
    )
    probe = texts.select(*BLOCK, "full_name", F.explode(F.expr(probe_keys)).alias("k")).select(
        *BLOCK, F.col("full_name").alias("name_b"), F.col("k.l").alias("target_len"), "k.i", "k.seg"
    )

    candidates = (
        index.hint("merge").join(probe, [*BLOCK, "target_len", "i", "seg"])
        .where(F.col("name_a") < F.col("name_b"))
        .select(*BLOCK, "name_a", "name_b")
        .distinct()
    )
    close = candidates.withColumn("distance", F.levenshtein("name_a", "name_b", max_distance).cast("int")).where("distance >= 0")

    a = names.select(F.col("member_id").alias("id_a"), *BLOCK, F.col("full_name").alias("name_a"))
    b = names.select(F.col("member_id").alias("id_b"), *BLOCK, F.col("full_name").alias("name_b"))
    alike = close.join(a, [*BLOCK, "name_a"]).join(b, [*BLOCK, "name_b"]).where("id_a != id_b")
    same = a.join(b.withColumn("name_a", F.col("name_b")), [*BLOCK, "name_a"]).where("id_a < id_b").withColumn("distance", F.lit(0))
    columns = [F.least("id_a", "id_b").alias("member_id_a"), F.greatest("id_a", "id_b").alias("member_id_b"), "name_a", "name_b", "distance"]
    return alike.select(*columns).unionByName(same.select(*columns)).distinct().select("member_id_a", "member_id_b", "distance")
