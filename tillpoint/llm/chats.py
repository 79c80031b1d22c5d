"""Formatting conversations as training texts of bounded length.

A conversation that exceeds the token budget becomes several windows.  Prefix
sums of the turns' tokens cut it between turns into spans of new turns.  Each
later window first repeats the conversation's system turn and as much recent
history as its share of the budget allows; what is repeated carries no loss, so
every assistant turn is a target exactly once.

A turn reads `<|im_start|>role`, a line break, its text, `<|im_end|>` and a line
break.  Where a role or text holds `<|`, the escaped form has `<!|`, and one more
`!` for each that was there, so nothing inside a text can pass for a control
string and every text can be restored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*n?)\|", r"<!$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*n?)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """As a role ends at the line break, its own become `<n|`."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<n|"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<n|"), F.lit("\n")))


def word_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: its words and punctuation marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def format_chats(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = word_tokens,
) -> DataFrame:
    """One row per window: `conversation`, `window`, `formatted`, `repeated` and `loss`.

    New turns and repeated history together stay within `budget` tokens, of
    which history takes at most `history`; a system turn and a single turn that
    is longer than that are still kept whole.  `repeated` counts the window's
    leading turns that earlier windows already had.  `loss` has the spans
    (`start`, `end`: code points, end exclusive) of the targets' texts.

    Turns are ordered by turn number, null first, then by role and text; a
    repeated row is a turn of its own.  A null role or text counts as empty.  A
    conversation is put together as one row, as its formatted text must be.
    """
    one = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        count_tokens(F.coalesce(F.col(text), F.lit(""))).cast("bigint").alias("tokens"),
    )
    grouped = turns.select(F.col(conversation).alias("_id"), one.alias("t")).groupBy("_id")
    chats = grouped.agg(F.array_sort(F.collect_list("t")).alias("turns"))

    # Prefix sums: each turn gets the tokens before it, and its window with the tokens before that.
    room = F.lit(budget - history).cast("bigint")
    empty = F.lit([]).cast("array<struct<at: int, before: bigint, window: int, base: bigint>>")
    first = F.struct(empty.alias("placed"), F.lit(0).cast("bigint").alias("sum"), F.lit(0).cast("bigint").alias("base"), F.lit(0).alias("window"))

    def place(state: Column, t: Column) -> Column:
        full = (state["sum"] + t["tokens"] - state["base"] > room) & (state["sum"] > state["base"])
        window, base = state["window"] + full.cast("int"), F.when(full, state["sum"]).otherwise(state["base"])
        placed = F.struct(F.size(state["placed"]).alias("at"), state["sum"].alias("before"), window.alias("window"), base.alias("base"))
        return F.struct(
            F.concat(state["placed"], F.array(placed)).alias("placed"),
            (state["sum"] + t["tokens"]).alias("sum"),
            base.alias("base"),
            window.alias("window"),
        )

    placed = chats.select("_id", "turns", F.aggregate("turns", first, place, lambda s: s["placed"]).alias("placed"))

    # A window is a span of turns: those new in it, and the recent ones before them.
    # Spans are found on the turns' numbers alone, and each takes only its own texts along.
    def span_of(p: Column, i: Column) -> Column:
        begins = (i == 0) | (p["window"] > F.get("placed", i - 1)["window"])
        return F.when(begins, F.struct(p["window"].alias("window"), p["at"].alias("new"), p["base"].alias("base")))

    starts = F.filter(F.transform("placed", span_of), lambda s: s.isNotNull())
    spans_of_turns = placed.select("_id", "turns", "placed", starts.alias("starts"))

    def with_turns(s: Column) -> Column:
        recent = F.filter("placed", lambda p: (p["at"] < s["new"]) & (s["base"] - p["before"] <= history))
        begin = F.coalesce(F.get(recent, F.lit(0))["at"], s["new"])
        end = F.coalesce(F.get("starts", s["window"] + 1)["new"], F.size("turns"))
        system = F.filter(F.slice("turns", 1, 1), lambda t: (begin > 0) & (t["role"] == SYSTEM_ROLE))
        turns = F.concat(system, F.slice("turns", begin + 1, end - begin))
        return F.struct(s["window"].alias("window"), (F.size(system) + s["new"] - begin).alias("repeated"), turns.alias("turns"))

    windows = spans_of_turns.select("_id", F.explode(F.transform("starts", with_turns)).alias("w")).select("_id", "w.*")

    def render(t: Column, i: Column) -> Column:
        target = (i >= F.col("repeated")) & (t["role"] == TARGET_ROLE)
        head = F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))
        return F.struct(head.alias("head"), escape(t["text"]).alias("text"), target.alias("target"))

    rendered = windows.select("_id", "window", "repeated", F.transform("turns", render).alias("parts"))
    spans = F.struct(F.lit([]).cast("array<struct<start: int, end: int>>").alias("spans"), F.lit(0).alias("at"))
    tail = len(END) + 1

    def span(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        end = start + F.length(p["text"])
        own = F.when(p["target"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.lit([]).cast("array<struct<start: int, end: int>>"))
        return F.struct(F.concat(state["spans"], own).alias("spans"), (end + tail).alias("at"))

    return rendered.select(
        F.col("_id").alias(conversation),
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), "").alias("formatted"),
        "repeated",
        F.aggregate("parts", spans, span, lambda s: s["spans"]).alias("loss"),
    )


def read_chats(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Restore conversations from the windows that format_chats made.

    One row per conversation: `turns` (array of `role` and `text`, each turn
    once), `targets` (the texts under the loss mask, in order) and
    `formatted_chars` (code points of all its windows).
    """
    marked = F.slice(F.split("formatted", r"<\|im_start\|>"), F.col("repeated") + 2, F.length("formatted"))

    def parse(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - (len(END) + 2))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    under_loss = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    parsed = windows.select(
        F.col(conversation).alias("_id"),
        F.struct("window", F.transform(marked, parse).alias("turns"), under_loss.alias("targets")).alias("w"),
        F.length("formatted").cast("bigint").alias("chars"),
    )
    whole = parsed.groupBy("_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select(
        F.col("_id").alias(conversation), F.flatten("w.turns").alias("turns"), F.flatten("w.targets").alias("targets"), "formatted_chars"
    )
