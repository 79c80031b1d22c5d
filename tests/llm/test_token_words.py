"""Words of letters alone are given to the token model directly."""

import pyarrow as pa
import tokenizers

from test_texts import _file
from tillpoint.llm import token_files

#: Made-up texts of words that are letters with or without marks behind them.
TEXTS = ["Grüße aus Zürich, naïve señora...", "Ελλάδα Москва the end!?", "one\nTwo three&&& a", ""]


class _Recorder:
    """A tokenizer that notes what it is given to cut into words itself."""

    def __init__(self, source):
        self.tokenizer, self.given = tokenizers.Tokenizer.from_str(source), []

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.given += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_of_letters_skip_the_word_pattern(monkeypatch):
    source = _file("byte_bpe_50k.json")
    recorder = _Recorder(source)
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Made", (), {"from_str": staticmethod(lambda _: recorder)}))
    ids = token_files._encoder(source, 0)(pa.array(TEXTS)).to_pylist()
    assert ids == [recorder.tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in TEXTS]
    assert not any(map(str.isalpha, "".join(recorder.given)))


class _Counted:
    """A tokenizer, or its model, that counts how often it is given text."""

    calls = 0

    def __init__(self, inner):
        vars(self)["inner"] = inner

    def __getattr__(self, name):
        value = getattr(self.inner, name)
        if name == "model":
            return _Counted(value)
        if name == "from_str":
            return lambda source: _Counted(value(source))
        if name not in ("encode", "encode_batch_fast", "tokenize"):
            return value

        def counted(*given, **options):
            _Counted.calls += 1
            return value(*given, **options)

        return counted

    def __setattr__(self, name, value):
        setattr(self.inner, name, value)


def test_new_words_are_encoded_together(monkeypatch):
    source = _file("byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_str(source)
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Made", (), {"from_str": staticmethod(lambda s: _Counted(tokenizer.from_str(s)))}))
    encode = token_files._encoder(source, 0)
    # Made-up words: any three of these parts.
    parts = ["ba", "cé", "du", "fi", "go", "ha", "je", "ki", "lo", "mü"]
    text = " ".join(a + b + c for a in parts for b in parts for c in parts)
    monkeypatch.setattr(_Counted, "calls", 0)
    assert encode(pa.array([text])).to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids + [0]]
    assert _Counted.calls < 10


def test_pieces_end_where_words_do():
    """Made-up texts in which white space, marks and added tokens meet letters in unusual ways."""
    source = _file("byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_str(source)
    texts = ["it's 'so, ''ll", "a\n\n b\n c\t\td \n", "x\u00a0 y\u3000z \u0301e", "5½a²_-b.'s", "a<|endoftext|>b <| endoftext|>", None, " ", "中文, 中 🙂'd", "\nA\n\nB"]
    ids = token_files._encoder(source, None)(pa.array(["left out", *texts]).slice(1)).to_pylist()
    assert ids == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
