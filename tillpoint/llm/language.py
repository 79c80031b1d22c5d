"""Language identification by cross-parsing entropy.

Random excerpts of each language's labelled texts are joined into one training
string, and a suffix automaton recognises all its substrings.  A text is cut
greedily into phrases, each the longest match with the training string, across
words: the fewer phrases a language needs, the better it explains the text.
Counts are normalised by the bits that name a position in the training string,
and the language with the smallest normalised count wins.

Texts are read in stretches of STRETCH characters, and all stretches of a batch
take their next step together, in all languages at once.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.columns import batch_column
from tillpoint.session import ship_by_value

ship_by_value(__name__)

UNDETERMINED = "und"
#: A phrase ends at the latest with its stretch, which adds less than one phrase per stretch.
STRETCH = 1000
#: Codes of characters: all between words are one space, and letters of no training string are alike.
SPACE, UNSEEN = 0, 1


@dataclass(frozen=True)
class LanguageModel:
    """The automata of all languages, with their states numbered together.

    State 0 goes nowhere.  The move from a state with a character is in slot
    `base[state] + code`, if that slot's `owner` is the state.
    """

    languages: list[str]
    #: Letters of the training strings; their codes follow UNSEEN.
    letters: str
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    #: For each language and code, the state in which a new phrase begins.
    begin: np.ndarray
    #: For each language, the bits that one phrase costs.
    phrase_bits: np.ndarray


def learn_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 600,
    characters_per_language: int = 60_000,
) -> LanguageModel:
    """Fit a model on a bounded sample of labelled texts.

    About `texts_per_language` random texts of each language (all of a language
    that has fewer) give an excerpt each, of equal lengths that make up
    `characters_per_language`.  Rows without a label or a letter are ignored;
    without any others, the model knows no language and every text is
    undetermined.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(r"lang is not null and text rlike '\\p{L}'")
    # Copies of a text are sampled together, so they count once.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return _model([], [])

    def by_language(value: Callable[[int], float]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, value(max(1, counts[k])))]), F.col("lang"))

    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    size = by_language(lambda n: -(-characters_per_language // min(n, texts_per_language)))
    start = F.pmod(F.xxhash64(F.lit(1), "words"), F.greatest(F.length("words") - size, F.lit(0)) + 1) + 1
    excerpts = (
        rows.where(chance < by_language(lambda n: min(1.0, texts_per_language / n)))
        .select("lang", F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}]+", " ")).alias("words"))
        .select("lang", F.substring("words", start.cast("int"), size).alias("excerpt"))
        .distinct()
        .orderBy("lang", "excerpt")
        .collect()
    )
    training: dict[str, list[str]] = {k: [] for k in languages}
    for r in excerpts:
        training[r["lang"]].append(r["excerpt"])
    return _model(languages, [f" {' '.join(' '.join(training[k]).split())} " for k in languages])


def _model(languages: list[str], training: list[str]) -> LanguageModel:
    letters = "".join(sorted(set().union(*training) - {" "}))
    codes = {" ": SPACE} | {c: i for i, c in enumerate(letters, UNSEEN + 1)}
    moves: list[dict[int, int]] = [{}]
    begin = np.zeros((len(languages), len(letters) + 2), np.int32)
    for i, string in enumerate(training):
        first = len(moves)
        moves += [{codes[c]: to + first for c, to in out.items()} for out in suffix_automaton(string)]
        begin[i, list(moves[first])] = list(moves[first].values())
    bits = np.array([math.log2(len(t) + 1) for t in training])
    return LanguageModel(languages, letters, *_packed(moves, begin.shape[1]), begin, bits)


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Moves from each state of the smallest automaton that accepts every substring of `text` from state 0."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and char not in moves[at]:
            moves[at][char] = new
            at = link[at]
        if at >= 0:
            target = moves[at][char]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(char) == target:
                    moves[at][char] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


def _packed(moves: list[dict[int, int]], codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`base`, `owner` and `target` of a LanguageModel: rows of moves laid into each other's gaps."""
    base, taken = np.zeros(len(moves), np.int32), {}
    at = free = codes
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        out = moves[state]
        if len(out) > 1:
            while any(at + c in taken for c in out):
                at += 1
            base[state] = at
        elif out:
            # A single move fits into any gap.
            while free in taken:
                free += 1
            base[state] = free - next(iter(out))
        for code, to in out.items():
            taken[int(base[state]) + code] = state, to
    owner, target = np.full((2, max(taken, default=0) + codes + 1), -1, np.int32)
    slots = np.fromiter(taken, np.int64, len(taken))
    owner[slots], target[slots] = np.array(list(taken.values()), np.int32).reshape(-1, 2).T
    # Every base leaves room for all codes.
    room = int(base.max()) + codes - len(owner)
    return base, np.pad(owner, (0, max(0, room)), constant_values=-1), np.pad(target, (0, max(0, room)))


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """`struct<lang, score>` of a text, from all its words.

    `lang` is a language of the model, or `und` for a null text, one without a
    letter, or a model without languages.  `score` is how much fewer normalised
    phrases the winner needs than the next language, from 0 (a tie, which goes
    to the first language by name) to 1.
    """
    return batch_column(lambda: _detector(model), "struct<lang: string, score: double>", text)


def _detector(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    code_of = np.array([UNSEEN if unicodedata.category(chr(i))[0] in "LM" else SPACE for i in range(0x110000)], np.int32)
    code_of[[ord(c) for c in model.letters]] = np.arange(len(model.letters)) + UNSEEN + 1
    names = np.array([*model.languages, UNDETERMINED], object)

    def detect(texts: pa.Array) -> pa.Array:
        # Marks belong to words too, but don't make a text without any letter one in some language.
        lettered = [t if t and any(map(str.isalpha, t)) else "" for t in texts.to_pylist()]
        phrases = count_phrases(lettered, model, code_of)
        costs = phrases * model.phrase_bits[:, None]
        best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
        told = np.flatnonzero(phrases.any(axis=0))
        if len(told):
            best[told] = costs[:, told].argmin(axis=0)
            lowest = np.sort(costs[:, told], axis=0)
            score[told] = 1 - lowest[0] / lowest[1] if len(lowest) > 1 else 1.0
        return pa.StructArray.from_arrays([pa.array(names[best], type=pa.string()), pa.array(score)], ["lang", "score"])

    return detect


def count_phrases(texts: list[str], model: LanguageModel, code_of: np.ndarray) -> np.ndarray:
    """Greedy longest matches that make up each text, by language and text; 0 for texts without letters."""
    lowered = [f" {t.lower()} " for t in texts]
    codes = code_of[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    # One space between words, and one at either end of a text.
    kept = (codes != SPACE) | (np.diff(codes, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)
    codes, sizes = codes[kept], np.bincount(owner[kept], minlength=len(texts))
    sizes_told = np.where(sizes > 1, sizes, 0)
    codes = codes[np.repeat(sizes > 1, sizes)]

    stretches = -(-sizes_told // STRETCH)
    text_of = np.repeat(np.arange(len(texts)), stretches)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start = (np.cumsum(sizes_told) - sizes_told)[text_of] + nth * STRETCH
    length = np.minimum(STRETCH, sizes_told[text_of] - nth * STRETCH)
    longest_first = np.argsort(-length, kind="stable")
    text_of, start, length = text_of[longest_first], start[longest_first], length[longest_first]

    state = np.zeros((len(model.languages), len(start)), np.int32)
    phrases = np.zeros(state.shape, np.int32)
    for step in range(length.max(initial=0)):
        n = np.searchsorted(-length, -step, "left")
        code, at = codes[start[:n] + step], state[:, :n]
        slot = model.base[at] + code
        goes_on = model.owner[slot] == at
        phrases[:, :n] += ~goes_on
        state[:, :n] = np.where(goes_on, model.target[slot], model.begin[:, code])
    return np.array([np.bincount(text_of, p, len(texts)) for p in phrases]).reshape(len(model.languages), len(texts))
