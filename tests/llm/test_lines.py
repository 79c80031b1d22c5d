"""Line dedup against a pass over the lines in their order. All texts are made up for the tests."""

import random
import time

import pytest

from tillpoint.llm.lines import MIN_CHARACTERS, MIN_WORDS, dedup_lines


def _one_edit(a, b):
    """Whether two lists are the same but for one element replaced, added or left out."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[start + 1 :] == b[start + 1 :]
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return longer[start + 1 :] == shorter[start:]


def _parts(line):
    words = line.split(" ")
    if len(words) >= MIN_WORDS:
        return "words", words
    return "characters", list(line) if len(line) >= MIN_CHARACTERS else None


def _expected(texts):
    kept, left = [], []
    for text in texts:
        lines = []
        for line in text.split("\n"):
            kind, parts = _parts(line)
            near = any(line == k or kind == other and parts and p and _one_edit(parts, p) for k, other, p in kept)
            if line.strip(" ") and near:
                continue
            lines.append(line)
            kept.append((line, kind, parts))
        left.append("\n".join(lines))
    return left


def _texts(seed):
    draw, lines = random.Random(seed), []
    for _ in range(150):
        line = " ".join(draw.choice("abcd") for _ in range(draw.randint(4, 12))) if draw.random() < 0.6 else "".join(draw.choice("xy z") for _ in range(draw.randint(18, 24))).strip()
        for _ in range(draw.randint(1, 5)):  # a chain: each line one edit from the one before
            lines.append(line)
            parts = line.split(" ") if line.count(" ") >= MIN_WORDS - 1 else list(line)
            parts[draw.randrange(len(parts))] = draw.choice("mnop")
            line = (" " if line.count(" ") >= MIN_WORDS - 1 else "").join(parts)
    draw.shuffle(lines)
    return ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_kept_are_those_of_a_pass_in_order(spark, seed):
    texts = _texts(seed)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert [r["text"] for r in dedup_lines(rows).orderBy("doc_id").collect()] == _expected(texts)


def test_a_chain_loses_only_lines_that_resemble_a_kept_one(spark):
    words = [f"w{i}" for i in range(8)]
    chain = [" ".join([f"v{i}" for i in range(n)] + words[n:]) for n in range(9)]
    rows = spark.createDataFrame([(i, line, None) for i, line in enumerate(chain)], "id long, text string, parts string")
    kept = dedup_lines(rows, id="id").orderBy("id").collect()
    assert [i for i, r in enumerate(kept) if r["text"]] == [0, 2, 4, 6, 8]
    assert dedup_lines(rows.limit(0), id="id").collect() == []


def test_time_grows_with_the_length_of_a_line(spark):
    def seconds(n):
        words = [f"w{i}" for i in range(n)]
        rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:-5], *words[-4:]]))], "doc_id long, text string")
        began = time.monotonic()
        assert [bool(r["text"]) for r in dedup_lines(rows).orderBy("doc_id").collect()] == [True, False]
        return time.monotonic() - began

    seconds(10)
    assert seconds(60_000) < 3 * seconds(10) + 10
