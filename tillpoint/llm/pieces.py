"""Sampled segmentations of text into SentencePiece pieces, and back.

The pieces that can make up a text form a lattice.  A forward pass gives each
position the total weight of all ways to reach it; a backward pass then samples
a path from the end, choosing each piece by its share of that weight.  Every
segmentation so comes up with its probability under the piece weights, and as
the random numbers follow from the row's key, a row always gets the same one.

No piece continues over a space, so the lattice falls apart at spaces: the
forward pass runs once for each distinct word, and the backward pass takes one
step for many words at once.  Very long words, such as texts of scripts without
spaces, are gone through block by block, which takes little memory.
"""

from __future__ import annotations

import math
import random
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.llm.columns import batch_column
from tillpoint.session import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
#: Words with more characters than this are sampled on their own.
LONG_WORD = 1000
#: Characters of a long word whose pieces are looked up at a time.
BLOCK = 1 << 14
#: Bytes of text whose lattices are held at once.
SLICE_BYTES = 1_000_000


class Vocabulary:
    """Pieces of a SentencePiece model with byte fallback, and their weights.

    The pieces of a byte-pair model are ranked but have no probabilities; by
    Zipf's law these fall with the rank, and `smoothing` flattens them further.
    """

    def __init__(self, model: bytes, smoothing: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.weights: list[float] = []
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(processor.get_piece_size()):
            piece, weight, data = processor.id_to_piece(i), 0.0, b""
            if processor.is_byte(i):
                data = bytes([int(piece[3:5], 16)])
                self.byte_ids[data[0]] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                text = piece.replace(SPACE, " ")
                data = text.encode()
                self.ids[text] = i
                weight = (1.0 - processor.get_score(i)) ** -smoothing
            self.weights.append(weight)
            self.bytes_of.append(data)
        self.longest = max(map(len, self.ids), default=1)
        # Pieces by a 64-bit hash of their characters, with a table that rules out most other strings.
        hashes = []
        for piece in self.ids:
            one = np.zeros(1, np.uint64)
            for character in piece:
                one = _extended(one, np.array([ord(character)], np.uint64))
            hashes.append(one)
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        self._hashes, self._found = hashes[order], np.array(list(self.ids.values()))[order]
        self._known = np.zeros(1 << 20, bool)
        self._known[hashes >> np.uint64(44)] = True
        # The last entry is for no piece, the one before for a character spelt in bytes.
        self._weights = np.array([*self.weights, min(w for w in self.weights if w) / 10, 0.0])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Pieces with these hashes, -1 where there is none."""
        flat = hashes.ravel()
        pieces = np.full(len(flat), -1, np.int64)
        maybe = np.flatnonzero(self._known[flat >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self._hashes, flat[maybe]), len(self._hashes) - 1)
        same = self._hashes[at] == flat[maybe]
        pieces[maybe[same]] = self._found[at[same]]
        return pieces.reshape(hashes.shape)

    def weight_of(self, pieces: np.ndarray) -> np.ndarray:
        return self._weights[np.minimum(pieces, len(self.weights))]


def _lattices(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lattices of words sorted by length, side by side: first nodes, and where edges come from, their pieces and shares.

    A word has a node before each character and one after the last, numbered on
    from its first node.  The edges into a node are the pieces that end there;
    their running shares of the weight that arrives are added to its number.
    """
    firsts, edges, node = [np.zeros(0, np.int64)], [], 0
    for size, group in groupby(words, len):
        units = [" " + w for w in group]
        size += 1
        longest = min(size, vocabulary.longest)
        characters = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").reshape(-1, size).T.astype(np.uint64)
        # by_length[n - 1][a]: the pieces of n characters from position a on, one for each word.
        by_length, hashes = [], np.zeros((size + 1, len(units)), np.uint64)
        for length in range(1, longest + 1):
            hashes = _extended(hashes[: size - length + 1], characters[length - 1 :])
            by_length.append(vocabulary.find(hashes))
        # A character that is no piece becomes its bytes; until then its code point stands for them.
        by_length[0] = np.where(by_length[0] < 0, len(vocabulary.weights) + characters.astype(np.int64), by_length[0])
        spans = [(a, b) for b in range(1, size + 1) for a in range(max(0, b - longest), b)]
        pieces = np.stack([by_length[b - a - 1][a] for a, b in spans])
        reach, shares, at = np.ones((size + 1, len(units))), vocabulary.weight_of(pieces), 0
        for end in range(1, size + 1):
            begin = max(0, end - longest)
            into = shares[at : at + end - begin]
            at += end - begin
            np.cumsum(reach[begin:end] * into, axis=0, out=into)
            reach[end] = into[-1]
            into /= reach[end]
            if size > 50:  # keeps the weights of a long word in range; only their ratios matter
                reach[begin : end + 1] /= reach[end].copy()
        starts, ends = np.array(spans).T
        first = node + (size + 1) * np.arange(len(units))
        word, edge = np.nonzero(pieces.T >= 0)
        edges.append(((first[word] + starts[edge]).astype(np.int32), pieces[edge, word].astype(np.int32), first[word] + ends[edge] + shares[edge, word]))
        firsts.append(first)
        node += (size + 1) * len(units)
    columns = zip(*edges) if edges else [[np.zeros(0, np.int64)]] * 3
    return np.concatenate(firsts), *map(np.concatenate, columns)


def _edges_into(characters: np.ndarray, begin: int, stop: int, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """The pieces that end after character begin + 1, ..., stop of a word: starts, ends, pieces and log weights by end."""
    low = max(0, begin + 1 - vocabulary.longest)
    part = characters[low:stop].astype(np.uint64)
    hashes, edges = np.zeros(len(part) + 1, np.uint64), []
    for length in range(1, min(len(part), vocabulary.longest) + 1):
        hashes = _extended(hashes[: len(part) - length + 1], part[length - 1 :])
        pieces = vocabulary.find(hashes)
        if length == 1:
            pieces = np.where(pieces < 0, len(vocabulary.weights) + part.astype(np.int64), pieces)
        starts = low + np.flatnonzero(pieces >= 0)
        edges.append(np.stack([starts, starts + length, pieces[starts - low]])[:, starts + length > begin])
    starts, ends, pieces = np.concatenate(edges, axis=1)
    order = np.argsort(ends, kind="stable")
    return starts[order], ends[order], pieces[order], np.log(vocabulary.weight_of(pieces[order]))


def _long_word_pieces(word: str, key: int, vocabulary: Vocabulary) -> np.ndarray:
    """Pieces sampled for one long word.  Only the log weight of each position is kept from the forward pass."""
    characters = np.frombuffer((" " + word).encode("utf-32-le"), "<u4")
    size = len(characters)
    reach = array("d", [0.0])
    for begin in range(0, size, BLOCK):
        starts, ends, _, weights = _edges_into(characters, begin, min(begin + BLOCK, size), vocabulary)
        total = 0.0
        # Every position is the end of a piece or of a character spelt in bytes.
        for start, end, weight in zip(starts.tolist(), ends.tolist(), weights.tolist()):
            if end > len(reach):
                reach.append(reach[-1] + math.log(total))
                total = 0.0
            total += math.exp(reach[start] - reach[-1] + weight)
        reach.append(reach[-1] + math.log(total))
    draw, at, chosen = random.Random(key).random, size, array("q")
    for begin in reversed(range(0, size, BLOCK)):
        starts, ends, pieces, weights = _edges_into(characters, begin, min(begin + BLOCK, size), vocabulary)
        bounds = np.searchsorted(ends, np.arange(begin + 1, begin + BLOCK + 2)).tolist()
        starts, pieces, weights = starts.tolist(), pieces.tolist(), weights.tolist()
        while at > begin:
            left, edge = draw(), bounds[at - begin - 1]
            for edge in range(edge, bounds[at - begin]):
                left -= math.exp(reach[starts[edge]] - reach[at] + weights[edge])
                if left < 0:
                    break
            chosen.append(pieces[edge])
            at = starts[edge]
    return np.array(chosen, np.int64)[::-1]


def _extended(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one character longer."""
    mixed = (hashes ^ (characters + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def sampled_pieces(text: Column | str, key: Column | str, model: bytes, seed: int = 42, smoothing: float = 1.0) -> Column:
    """Piece ids (`array<int>`) of a segmentation sampled for the whole text.

    `model` is the content of a SentencePiece model file with byte fallback.  The
    sample depends on the text, `key`, `seed` and `smoothing` alone.  A null text
    gives null and an empty one no pieces.
    """
    key = F.xxhash64(F.lit(seed), key)
    return batch_column(lambda: _sampler(model, smoothing), "array<int>", text, key, slice_bytes=SLICE_BYTES)


def _units(text: str) -> list[str]:
    """The words of a text, each with one space before it that isn't shown; further spaces belong to the next word."""
    if "  " in text:
        return [unit[1:] for unit in re.findall(r" +[^ ]*", " " + text)]
    return text.split(" ")


def _random(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 up to 1 that follow from keys and step (the SplitMix64 generator)."""
    x = keys + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52


def _sampler(model: bytes, smoothing: float) -> Callable[[pa.Array, pa.Array], pa.Array]:
    vocabulary = Vocabulary(model, smoothing)

    def batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
        texts, keys = texts.to_pylist(), keys.to_numpy(zero_copy_only=False).view(np.uint64)
        words = [_units(t) if t else [] for t in texts]
        distinct = sorted(set().union(*words), key=len)
        n_short = bisect_right(distinct, LONG_WORD, key=len)
        index = dict(zip(distinct, range(n_short))) | dict.fromkeys(distinct[n_short:], -1)
        distinct = distinct[:n_short]
        first, came_from, piece, share = _lattices(distinct, vocabulary)
        last = first + np.array([len(w) + 1 for w in distinct], np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        which = np.fromiter(map(index.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        number = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        random_keys = _mixed(np.repeat(keys, sizes), number)
        active = np.argsort(which, kind="stable")  # neighbours then look up neighbouring edges
        active = active[which[active] >= 0]
        at, steps, taken = last[which[active]], np.zeros(len(which), np.int64), []
        long_words = (w for ws in words for w in ws if len(w) > LONG_WORD)
        apart = {i: _long_word_pieces(w, int(random_keys[i]), vocabulary) for i, w in zip(np.flatnonzero(which < 0).tolist(), long_words)}
        for i, pieces in apart.items():
            steps[i] = len(pieces)
        while len(active):
            edge = np.searchsorted(share, at + _random(random_keys[active], len(taken)), "right")
            taken.append((active, piece[edge]))
            steps[active] += 1
            at = came_from[edge]
            going = at > first[which[active]]
            active, at = active[going], at[going]
        ends = np.cumsum(steps)
        ids = np.zeros(ends[-1] if len(ends) else 0, np.int64)
        for step, (words_at, chosen) in enumerate(taken):
            ids[ends[words_at] - 1 - step] = chosen
        for i, pieces in apart.items():
            ids[ends[i] - len(pieces) : ends[i]] = pieces
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        ids, bounds = _with_bytes(ids, bounds, vocabulary)
        missing = pa.array([t is None for t in texts], type=pa.bool_())
        return pa.ListArray.from_arrays(pa.array(bounds.astype("i4")), pa.array(ids.astype("i4")), mask=missing)

    return batch


def _with_bytes(ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Put byte pieces where characters without a piece stand."""
    points, which = np.unique(ids[ids >= len(vocabulary.weights)] - len(vocabulary.weights), return_inverse=True)
    encoded = [[vocabulary.byte_ids[b] for b in chr(p).encode()] for p in points.tolist()]
    sizes = np.ones(len(ids), np.int64)
    at = np.flatnonzero(ids >= len(vocabulary.weights))
    sizes[at] = np.array([len(e) for e in encoded], np.int64)[which]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.repeat(ids, sizes)
    table = np.array([e + [0] * (4 - len(e)) for e in encoded], np.int64).reshape(-1, 4)
    for byte in range(4):
        long = at[sizes[at] > byte]
        out[starts[long] + byte] = table[which[sizes[at] > byte], byte]
    return out, starts[bounds]


def _mixed(keys: np.ndarray, number: np.ndarray) -> np.ndarray:
    x = keys ^ (number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def joined_pieces(ids: Column | str, model: bytes) -> Column:
    """The text that piece ids stand for: exactly the text that sampled_pieces was given."""

    def make() -> Callable[[pa.Array], pa.Array]:
        bytes_of = Vocabulary(model).bytes_of

        def batch(lists: pa.Array) -> pa.Array:
            texts = []
            for one in lists:
                ids = one.values
                # The first word has a space before it that the text has not.
                texts.append(None if ids is None else b"".join(map(bytes_of.__getitem__, ids.to_numpy().tolist()))[1:].decode("utf-8", "replace"))
            return pa.array(texts, type=pa.string())

        return batch

    return batch_column(make, "string", ids)
