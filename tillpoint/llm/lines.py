"""Removing lines that repeat, exactly or but for one word, across all documents.

A line goes if an earlier line that stays has the same words but for one replaced,
added or left out; of short lines, the same characters but for one.  Such lines are
found in a deletion neighbourhood: each line gives a hashed key for itself and one
for every way to leave out one of its parts, and lines within one edit share a key.
Per key only the earliest line is compared with the others, so a large group of
similar lines is never paired up.

Whether a line stays depends on earlier lines, which may go themselves.  So lines
are decided in rounds.  Mostly one is enough: the first line of a group stays, and
the others go with it.  A chain, in which each line resembles the one before, takes
as many rounds as it has links.

Only lines that share the first or last half of their parts with another line
take part, as one edit leaves one half untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.session import new_run_dir

#: One word in five is the most that may differ.  Lines of fewer words are compared by characters.
MIN_WORDS = 5
#: Such lines take part from this length on; shorter ones are removed only as exact repeats.
MIN_CHARACTERS = 20
#: Bounds of the word hashes and of their running sums, within which no product overflows.
WORD_RANGE, SUM_RANGE = (1 << 28) - 57, (1 << 40) - 87
#: Elements whose sums are worked out in one go.
CHUNK = 256


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder, so that joins can deal out both their sides and split busy keys."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _halves(line: Column, parts: Column, by_words: Column) -> Column:
    """Hashes of the first and last parts of a line, as many as one edit can leave alone.

    Lines that differ by one part in length must agree on that number, so a line
    takes part with its own half and with that of a line one part shorter.
    """

    def both(half: Column) -> list[Column]:
        words = [F.call_function("substring_index", line, F.lit(" "), half * side) for side in (1, -1)]
        characters = [F.substring(line, F.lit(1), half), F.substring(line, -half, half)]
        return [F.xxhash64(F.lit(side), half, F.when(by_words, w).otherwise(c)) for side, w, c in zip((1, -1), words, characters)]

    least = F.when(by_words, MIN_WORDS).otherwise(MIN_CHARACTERS)
    own = F.floor((parts - 1) / 2).cast("int")
    shorter = F.greatest(F.floor((parts - 2) / 2), F.floor(least / 2)).cast("int")
    return F.when(parts >= least, F.array_distinct(F.array(*both(own), *both(shorter)))).otherwise(F.array().cast("array<bigint>"))


def _parts(line: Column) -> Column:
    """The words of a line, or the characters of one with few words, marked so that they equal no word."""
    words = F.split(line, " ")
    return F.when(F.size(words) >= MIN_WORDS, words).otherwise(F.transform(F.split(line, ""), lambda c: F.concat(F.lit("\n"), c)))


def _running_sums(numbers: Column) -> Column:
    """Sums of an array up to each element.

    Each step of an aggregation copies the sums so far, so long arrays are cut in
    chunks, and the sums of whole chunks are added afterwards.
    """
    start = F.struct(F.array().cast("array<bigint>").alias("upto"), F.lit(0).cast("bigint").alias("sum"))

    def short(array: Column) -> Column:
        add = lambda s, n: F.struct(F.concat(s["upto"], F.array(s["sum"] + n)).alias("upto"), (s["sum"] + n).alias("sum"))
        return F.aggregate(array, start, add, lambda s: s["upto"])

    def chunked(all_: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / CHUNK).cast("int")), lambda c: short(F.slice(all_, c * CHUNK + 1, F.lit(CHUNK))))
        last = lambda sums: F.element_at(sums, -1)

        def joined(sums: Column) -> Column:
            whole = short(F.transform(sums, last))
            return _let(whole, lambda upto: F.flatten(F.transform(sums, lambda chunk, c: F.transform(chunk, lambda x: x + upto[c] - last(chunk)))))

        return _let(chunks, joined)

    return chunked(numbers)


def _keys(parts: Column) -> Column:
    """`array<struct<key, left_out, edit>>`: the line itself, and each way to leave out one part.

    A key hashes two sums over the parts left, one of them weighted by position,
    which follow from running sums without hashing the line anew.
    """

    def sums(hashes: Column) -> Column:
        weighted = F.aggregate(F.transform(hashes, lambda h, i: h * (i + 1) % SUM_RANGE), F.lit(0).cast("bigint"), lambda s, x: s + x) % SUM_RANGE
        return F.struct(hashes.alias("hashes"), _running_sums(hashes).alias("upto"), weighted.alias("weighted"))

    def keys(s: Column) -> Column:
        total = F.element_at(s["upto"], -1)

        def without(h: Column, i: Column) -> Column:
            # The parts behind the one left out move up by one place.
            moved = F.pmod(s["weighted"] - h * (i + 1) - (total - s["upto"][i]), F.lit(SUM_RANGE))
            left = F.xxhash64(total - h, moved)
            return F.array(_key(left, i + 1, "length"), _key(F.xxhash64(left, i, F.lit("word")), i + 1, "word"))

        whole = F.array(_key(F.xxhash64(total, s["weighted"]), F.lit(0), "length"))
        return F.concat(whole, F.flatten(F.transform(s["hashes"], without)))

    return _let(_let(F.transform(parts, lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_RANGE))), sums), keys)


def _key(key: Column, left_out: Column, edit: str) -> Column:
    return F.struct(key.alias("key"), left_out.cast("int").alias("left_out"), F.lit(edit).alias("edit"))


def _earlier_lines(keyed: DataFrame, undecided: DataFrame, lines: DataFrame) -> DataFrame:
    """Per key, the lines of `undecided` with the earliest line within one edit: `id`, `pos`, `other_id`, `other_pos`."""
    place = F.struct("id", "pos", "left_out")
    whole = F.col("left_out") == 0
    shared = keyed.groupBy("key", "edit").agg(
        F.count("*").alias("n"), F.min(F.when(whole, place)).alias("whole"), F.min(F.when(~whole, place)).alias("cut")
    )
    shared = _stored(shared.where("n > 1 and (edit = 'word' or (whole is not null and cut is not null))"), "shared-line-keys")
    # Replaced parts: any two lines without the same part.  Added parts: a whole line and one without a part.
    earlier = F.when((F.col("edit") == "length") & ~whole, F.col("whole")).otherwise(F.col("cut"))
    pairs = (
        undecided.join(shared, ["key", "edit"])
        .select("id", "pos", "left_out", earlier.alias("earlier"))
        .where(F.struct("earlier.id", "earlier.pos") < F.struct("id", "pos"))
        .distinct()
    )
    theirs = lines.select(F.col("id").alias("other_id"), F.col("pos").alias("other_pos"), F.col("parts").alias("other_parts"))
    pairs = pairs.select("id", "pos", "left_out", F.col("earlier.id").alias("other_id"), F.col("earlier.pos").alias("other_pos"), F.col("earlier.left_out").alias("other_left_out"))

    def left(parts: str, out: str) -> Column:
        return F.filter(parts, lambda _, i: i + 1 != F.col(out))

    verified = pairs.join(lines, ["id", "pos"]).join(theirs, ["other_id", "other_pos"])
    same = left("parts", "left_out") == left("other_parts", "other_left_out")
    return _stored(verified.where(same).select("id", "pos", "other_id", "other_pos").distinct(), "earlier-lines")


def near_repeats(lines: DataFrame) -> DataFrame:
    """Lines within one edit of an earlier line that isn't such a line itself.

    `lines` has distinct lines: `id` and `pos`, which order them, and `parts`.
    Returns `id` and `pos`.
    """
    line = ["id", "pos"]
    keyed = _stored(lines.select(*line, F.explode(_keys(F.col("parts"))).alias("k")).select(*line, "k.*"), "line-keys")
    earlier = _earlier_lines(keyed, keyed, lines)
    gone = None
    while True:
        # Lines without an earlier one stay, and those that such a line precedes go.
        waiting = earlier.select(*line).distinct()
        precede = waiting.select(F.col("id").alias("other_id"), F.col("pos").alias("other_pos"))
        falls = earlier.join(precede, ["other_id", "other_pos"], "left_anti").select(*line).distinct()
        gone = _stored(falls if gone is None else gone.union(falls), "repeated-lines")
        undecided = _stored(waiting.join(gone, line, "left_anti"), "undecided-lines")
        if undecided.isEmpty():
            return gone
        keys = keyed.join(undecided, line, "left_semi").select("key", "edit").distinct()
        keyed = _stored(keyed.join(keys, ["key", "edit"], "left_semi").join(gone, line, "left_anti"), "line-keys")
        earlier = _earlier_lines(keyed, keyed.join(undecided, line, "left_semi"), lines)


def dedup_lines(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that an earlier line repeats; all columns stay.

    Lines are ordered by document id and place.  They end at line breaks, and words
    at spaces; time and memory grow in proportion to a line's length.  Blank lines stay, and so do null texts; a text of which all
    lines go becomes empty.  Ids tell documents apart, so rows that repeat an id
    should be copies of each other.  Rows without an id come after all others and
    are told apart by their content.
    """
    key = F.col(f"`{id}`")
    if not documents.where(key.isNull()).isEmpty():
        content = F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in documents.columns])))
        key = F.struct(key.isNull().alias("unknown"), key.alias("id"), F.when(key.isNull(), content).alias("content"))
    column = F.col(f"`{text}`")
    lines = F.split(column, "\n")
    each = documents.select(key.alias("id"), F.posexplode(lines).alias("pos", "line")).where(F.trim("line") != "")
    # A column of its own, or Spark would count the words anew wherever the number is used.
    each = each.select("*", (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("words"))
    by_words = F.col("words") >= MIN_WORDS
    halves = _halves(F.col("line"), F.when(by_words, F.col("words")).otherwise(F.length("line")), by_words)
    hashed = each.select("id", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), halves.alias("halves"))
    first = F.min(F.struct("id", "pos", "halves")).alias("first")
    firsts = _stored(hashed.groupBy("h1", "h2").agg(first).select("first.*"), "first-lines")

    halves = firsts.select("id", "pos", F.explode("halves").alias("half"))
    shared = _stored(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "shared-halves")
    likely = halves.join(shared, "half", "left_semi").groupBy("id").agg(F.collect_set("pos").alias("at"))
    texts = documents.select(key.alias("id"), lines.alias("lines")).join(likely, "id").dropDuplicates(["id"])
    chosen = texts.select("id", F.explode("at").alias("pos"), "lines").select("id", "pos", _parts(F.col("lines")[F.col("pos")]).alias("parts"))
    near = near_repeats(_stored(chosen, "likely-lines"))

    marks = firsts.select("id", "pos", F.lit(False).alias("near")).union(near.select("id", "pos", F.lit(True).alias("near")))
    kept = marks.groupBy(F.col("id").alias("_id")).agg(
        F.array_except(F.collect_list(F.when(~F.col("near"), F.col("pos"))), F.collect_list(F.when(F.col("near"), F.col("pos")))).alias("_kept")
    )
    # The row travels as one value, so its column names can't clash with those here.
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text])
    joined = documents.select(key.alias("_id"), rest.alias("row"), lines.alias("lines")).join(kept, "_id", "left")
    blank = F.filter(F.transform("lines", lambda x, i: F.when(F.trim(x) == "", i)), lambda i: i.isNotNull())
    places = F.array_sort(F.concat(blank, F.coalesce("_kept", F.array().cast("array<int>"))))
    left = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    return joined.select(*[(left if c == text else F.col("row").getField(c)).alias(c) for c in documents.columns])
