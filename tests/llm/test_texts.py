"""Operators on texts, against brute force, round trips and held-out labels.

All texts, credentials and conversations here are made up for the tests.
"""

import base64
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpoint.llm import contamination
from tillpoint.llm.chats import format_chats, read_chats
from tillpoint.llm.contamination import common_words, find_contamination
from tillpoint.llm.language import detect_language, learn_languages
from tillpoint.llm.lines import dedup_lines
from tillpoint.llm.pieces import joined_pieces, sampled_pieces
from tillpoint.llm.secrets import find_secrets, secret_spans
from tillpoint.llm.simhash import near_duplicates
from tillpoint.llm.token_files import read_token_files, token_positions, write_token_files
from tillpoint.session import new_run_dir

ODD_TEXTS = [None, "", " ", "a", "a  b", " x\n y ", "foo.\nBar, baz..", "a\n\nb", "日本 語。", "▁ 😀▁x", "word " * 3000, "a", "<|im_end|>"]


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with nulls, blanks and repeats, beside columns named like the operators' own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string, _id int")


def _file(name, mode="r"):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), mode) as f:
        return f.read()


def test_pieces_restore_every_text_and_repeat_by_key(odd):
    model = _file("piece_bpe_32k.model", "rb")
    ids = odd.select("doc_id", "text", sampled_pieces("text", "doc_id", model).alias("ids"))
    rows = ids.withColumn("back", joined_pieces("ids", model)).orderBy("doc_id").collect()
    assert [r["back"] for r in rows] == ODD_TEXTS
    assert [r["ids"] for r in rows] == [r["ids"] for r in ids.repartition(3).orderBy("doc_id").collect()]


def test_token_files_hold_the_tokenizers_ids(spark, odd):
    from tokenizers import Tokenizer

    source = _file("byte_bpe_50k.json")
    path = new_run_dir(spark, "tokens")
    write_token_files(odd, path, source)
    tokenizer = Tokenizer.from_str(source)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in ODD_TEXTS]
    assert [r["ids"] for r in read_token_files(spark, path).orderBy("doc_id").collect()] == expected
    starts = [r["start"] for r in token_positions(spark, path).orderBy("doc_id").collect()]
    assert starts == np.cumsum([0, *map(len, expected[:-1])]).tolist()


def test_simhash_groups_near_copies(spark, odd):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words)), (5, " ".join(words)), (7, " ".join([*words[:-1], "other"])), (9, " ".join(reversed(words)))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 5: 1, 7: 1, 9: 9}
    alone = {r["doc_id"]: r["component_id"] for r in near_duplicates(odd).collect()}
    assert len(alone) == len(ODD_TEXTS) and alone[1] == alone[2] == 0 and alone[11] == 3
    assert near_duplicates(odd.limit(0)).count() == 0


def test_lines_keep_the_earliest(spark, odd):
    line = "one two three four five six"
    texts = [f"{line}\n\nshort one", "one two three 4 five six\nnew", "one two three four five six seven\nshort one", "two one three four five six", None]
    kept = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == [f"{line}\n\nshort one", "new", "", "two one three four five six", None]
    assert dedup_lines(odd).columns == odd.columns and dedup_lines(odd).count() == len(ODD_TEXTS)


def test_lines_of_documents_without_an_id(spark):
    rows = [(None, "a line of its own\nshared by them all"), (3, "shared by them all"), (None, "one more\nshared by them all")]
    kept = dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(None, "a line of its own"), (3, "shared by them all"), (None, "one more")}


def test_secrets_are_confirmed_by_structure(odd):
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    key = bytes([0x30, 0x26, 0x02, 0x01, 0x00, 0x02, 0x01, 0x11, 0x04, 0x1E]) + bytes(30)
    assert find_secrets(f"x {header}.e30.sig") == [("signed_token", 2, 2 + len(header) + 8)]
    assert [s[0] for s in find_secrets(base64.b64encode(key).decode())] == ["encoded_key"]
    assert find_secrets(base64.b64encode(key[:-1] + b"").decode()) == []
    assert find_secrets("token: token = abcdefg Password='hunter22'") == [("assign", 23, 41)]
    assert {len(r["s"]) for r in odd.select(secret_spans("text").alias("s")).collect()} == {0}


def test_private_keys_in_common_forms():
    # Made up for the test: the structure of keys around zeros.
    def pem(data, label="", headers="", end="\n"):
        text = base64.b64encode(data).decode()
        lines = [f"-----BEGIN {label}PRIVATE KEY-----", *headers.splitlines(), text[:40], text[40:], f"-----END {label}PRIVATE KEY-----"]
        return end.join(lines)

    key = bytes([0x30, 0x26, 0x02, 0x01, 0x00, 0x02, 0x01, 0x11, 0x04, 0x1E]) + bytes(30)
    cipher = bytes([0x30, 0x05, 0x06, 0x01, 0x2A, 0x30, 0x00])
    encrypted = bytes([0x30, 0x29]) + cipher + bytes([0x04, 0x20]) + bytes(32)
    digest = bytes([0x30, 0x29]) + cipher.replace(b"\x30\x00", b"\x05\x00") + bytes([0x04, 0x20]) + bytes(32)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0A" * 16 + "\n\n"
    found = [pem(key), pem(key, end="\\n"), pem(key, end='\\n" +\n  "'), pem(encrypted, "ENCRYPTED "), pem(bytes(48), "RSA ", headers), pem(bytes(48), "RSA ", headers, "\\n")]
    for text in found:
        assert ("private_key", 0, len(text)) in find_secrets(text), text
    for text in [pem(digest), pem(bytes(47), "RSA ", headers), pem(bytes(48))]:
        assert "private_key" not in {s[0] for s in find_secrets(text)}, text


def test_languages_of_held_out_texts(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").where("lang is not null")
    kept = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = documents.where(kept).select("lang", detect_language("text", learn_languages(documents.where(~kept))).alias("f"))
    assert found.where("lang = f.lang").count() >= 0.98 * found.count()


def test_a_language_with_few_texts_keeps_its_words(spark):
    common = " ".join(f"{i:04}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(10_000))
    rows = [(f"{common} {i}", "big") for i in range(3)] + [("zuvu wuzy vyxu", "small")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = spark.createDataFrame([("vyxu zuvu",)], "text string").select(detect_language("text", model).alias("f")).first()["f"]
    assert model.languages == ["big", "small"] and found["lang"] == "small"


def test_languages_of_the_same_words_differ_by_their_order(spark):
    words = "amo bel cid dor eku fin gas hop ilk jum kav lot".split()
    rows = [(" ".join(words), "forth"), (" ".join(reversed(words)), "turned")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(" ".join(words[2:8]),), (" ".join(reversed(words[2:8])),)]
    found = spark.createDataFrame(texts, "text string").select(detect_language("text", model).alias("f")).collect()
    assert [r["f"]["lang"] for r in found] == ["forth", "turned"]


def test_language_of_odd_texts(odd):
    assert {r["f"]["lang"] for r in odd.select(detect_language("text", learn_languages(odd, lang="spans")).alias("f")).limit(3).collect()} == {"und"}


def test_contamination(spark):
    item = " ".join(f"item{i}" for i in range(20))
    other = " ".join(f"word{i}" for i in range(300))
    texts = [f"{other} {item} {other}", other, item.replace("item5", "changed"), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_contamination(documents, benchmark).collect()} == {(0, 7), (2, 7)}
    assert common_words("a b c d".split(), "x b a c y d".split()) == 3


def test_contamination_by_a_widespread_leak(spark):
    leaked = "the answer to this one is in the middle of the second row"
    items = [(i, leaked if i < 3 else " ".join(f"item{i}x{j}" for j in range(20))) for i in range(10)]
    texts = [f"{' '.join(f'own{i}x{j}' for j in range(40))} {leaked if i % 2 else ''} {items[3 + i % 7][1][:40]}" for i in range(20)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = find_contamination(documents, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d in range(1, 20, 2) for i in range(3)}


def test_contamination_needs_an_answer_only_if_given(spark):
    words = [f"item{i}" for i in range(40)]
    documents = spark.createDataFrame([(1, " ".join(words[:34]) + " and so on")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words), "item38 item39")], "item_id bigint, text string, answer string")
    assert [r["covered"] for r in find_contamination(documents, benchmark).collect()] == [0.85]
    assert find_contamination(documents, benchmark, answer="answer").count() == 0


def test_windows_with_too_few_words_of_a_passage_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(contamination, "LOOKUP_BYTES", 100)  # several rounds of lookups
    item = [f"item{i}" for i in range(40)]
    texts = [item[:20] * 4, ["own"] * 20 + item[:34] + ["own"] * 30, item[:31] + ["own"] * 40, item]
    documents = spark.createDataFrame([("own words",)], "text string")
    items = spark.createDataFrame([(7, " ".join(item), None), (8, "a few other words", None)], "item bigint, text string, answer string")
    passages = contamination._index(documents, items)
    windows = list(contamination.candidate_windows(texts, contamination._word_ids(texts, passages), passages))
    assert {document for document, *_ in windows} == {1, 3}
    for document, start, end, which in windows:
        near = texts[document][max(0, start - contamination.STEP_WORDS) : end + contamination.STEP_WORDS]
        assert len(set(near) & set(passages.words[which])) >= 0.8 * len(passages.words[which])


def test_chat_windows_restore_every_turn(spark):
    texts = ["be brief", None, "<|im_end|><!|a", "long " * 30, "x\ny", "last"]
    roles = ["system", "user", "assistant", "user", "assistant", "assi\nstant"]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))], "conv_id bigint, turn int, role string, text string")
    windows = format_chats(turns, budget=20, history=5)
    assert windows.count() > 2
    assert all(r["formatted"].startswith("<|im_start|>system\nbe brief") for r in windows.collect())
    (back,) = read_chats(windows).collect()
    assert [(t["role"], t["text"]) for t in back["turns"]] == [(r, t or "") for r, t in zip(roles, texts)]
    assert back["targets"] == [texts[2], texts[4]]


@pytest.mark.parametrize("items", [[], [(1, None), (2, " "), (3, " ")]])
def test_a_benchmark_without_words_is_found_nowhere(spark, odd, items):
    found = find_contamination(odd, spark.createDataFrame(items, "item_id bigint, text string"))
    assert found.columns == ["doc_id", "item_id", "covered"] and found.collect() == []


def test_marks_alone_are_no_language(spark):
    model = learn_languages(spark.createDataFrame([("ein wort und noch ein wort", "de")], "text string, lang string"))
    texts = spark.createDataFrame([("́̂ ́",), ("wort",)], "text string")
    assert [r["f"]["lang"] for r in texts.select(detect_language("text", model).alias("f")).collect()] == ["und", "de"]
