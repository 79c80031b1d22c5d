"""Very long words and conversations, and the odds of sampled segmentations."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from test_texts import _file
from tillpoint.llm import pieces
from tillpoint.llm.chats import format_chats, read_chats
from tillpoint.llm.pieces import Vocabulary, joined_pieces, sampled_pieces

SAMPLES = 20_000


def _segmentations(text, vocabulary):
    """All ways to spell a text in pieces, with their weights."""
    if not text:
        return {(): 1.0}
    found = {}
    for end in range(1, len(text) + 1):
        piece = vocabulary.ids.get(text[:end])
        if piece is not None:
            for rest, weight in _segmentations(text[end:], vocabulary).items():
                found[piece, *rest] = vocabulary.weights[piece] * weight
    return found


@pytest.mark.parametrize("long_word", [0, 1000])
def test_segmentations_come_up_by_their_weight(spark, monkeypatch, long_word):
    monkeypatch.setattr(pieces, "LONG_WORD", long_word)
    model = _file("piece_bpe_32k.model", "rb")
    ways = _segmentations(" later", Vocabulary(model))
    rows = spark.range(SAMPLES).select(sampled_pieces(F.lit("later"), "id", model).alias("ids")).collect()
    counts = Counter(tuple(r.ids) for r in rows)
    assert counts.keys() <= ways.keys() and len(ways) > 3
    for way, weight in ways.items():
        assert counts[way] / SAMPLES == pytest.approx(weight / sum(ways.values()), abs=0.02)


def test_a_long_text_without_spaces_is_restored(spark):
    model = _file("piece_bpe_32k.model", "rb")
    text = "".join(chr(0x4E00 + i * i % 20_000) for i in range(100_000)) + "🙂 end"
    docs = spark.createDataFrame([(1, text), (2, "short " + text[:5000])], "id long, text string")
    ids = docs.select("text", sampled_pieces("text", "id", model).alias("ids"))
    assert all(r.text == r.back for r in ids.select("text", joined_pieces("ids", model).alias("back")).collect())


@pytest.mark.parametrize("system", [True, False])
def test_windows_of_a_long_conversation(spark, system):
    """Made-up turns of 1 to 7 words, cut by a loop over them."""
    budget, history, n = 40, 12, 3000
    sizes = [i * i % 7 + 1 for i in range(n)]
    role = F.when((F.col("id") == 0) & F.lit(system), "system").when(F.col("id") % 2 == 1, "user").otherwise("assistant")
    turns = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), F.expr("trim(repeat('word ', cast(id * id % 7 + 1 as int)))").alias("text"))
    starts, used = [0], 0
    for i, size in enumerate(sizes):
        if used and used + size > budget - history:
            starts.append(i)
            used = 0
        used += size
    repeated = []
    for start in starts:
        begin = start
        while begin and sum(sizes[begin - 1 : start]) <= history:
            begin -= 1
        repeated.append(start - begin + (system and begin > 0))
    windows = format_chats(turns, budget=budget, history=history)
    assert [r.repeated for r in windows.orderBy("window").collect()] == repeated
    (back,) = read_chats(windows).collect()
    assert [len(t.text.split()) for t in back.turns] == sizes
