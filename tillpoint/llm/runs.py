"""Stretches of words that repeat with a fixed period, found by block convolution.

A run is a stretch in which words one period apart are the same, at least twice
the period long, and as long as it can be.  At every dyadic scale the words are
cut into blocks.  A run's period sets the scale at which some block lies in it and
comes again exactly one period later.  Such places are those where the squared
differences between the block's words and the following window add up to zero,
and a number-theoretic transform gives these sums for all places of a window at
once, in integers.  Each place found is then extended in both directions.

Blocks are left out if one of their words doesn't come again soon enough, or if
a run already found explains all places in their window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillpoint.llm.columns import batch_column
from tillpoint.session import ship_by_value

ship_by_value(__name__)

#: A prime below 2^32 with roots of unity for transforms of up to 2^30 numbers, and a generator.
MODULUS, GENERATOR = 3 * 2**30 + 1, 5
#: Numbers that are transformed at once.
TRANSFORM_SIZE = 1 << 18
#: Primes and bases of the fingerprints that compare stretches of words.
PRIMES = ((2**31 - 1, 1_103_515_245), (2**31 - 19, 1_566_083_941))


def word_runs(text: Column | str, min_words: int = 12) -> Column:
    """The runs in a text, and the text with each run cut down to its first period.

    Gives `struct<runs: array<struct<start, length, period>>, text>`: all runs of at
    least `min_words` words (5 or more) and two periods, by start, then period,
    counted in words from 0; and the words that no run repeats, joined by spaces.
    Words end at ASCII white space.  A text without words has no runs and becomes
    empty; a null text has none and stays null.  Memory grows in proportion to a
    batch of texts or to a single longer one.
    """
    return batch_column(lambda: _finder(min_words), "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>", text)


def _finder(min_words: int) -> Callable[[pa.Array], pa.Array]:
    def batch(texts: pa.Array) -> pa.Array:
        split = [t.encode().split() if t else [] for t in texts.to_pylist()]
        # Each text ends in a word of its own, its number, so no run leaves its text.
        numbers: dict = defaultdict(count(1).__next__)
        ends = np.cumsum([len(w) + 1 for w in split], dtype=np.int64)
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable((*w, i) for i, w in enumerate(split))), np.int64, ends[-1] if len(ends) else 0)
        runs = find_runs(words, max(map(len, split), default=0), min_words)
        start, length, period = runs.T
        repeats = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeats, start + period, 1)
        np.add.at(repeats, start + length, -1)
        kept = np.cumsum(repeats)[:-1] == 0
        bounds = np.searchsorted(start, [0, *ends]).astype(np.int32)
        first = np.concatenate([[0], ends])[np.searchsorted(ends, start, "right")]
        entries = pa.StructArray.from_arrays([pa.array(c) for c in (start - first, length, period)], names=["start", "length", "period"])
        left = [
            None if not valid else b" ".join(compress(w, kept[end - len(w) - 1 : end - 1].tolist()) if b > a else w).decode()
            for w, end, a, b, valid in zip(split, ends, bounds, bounds[1:], texts.is_valid().to_pylist())
        ]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), entries), pa.array(left, pa.string())], names=["runs", "text"])

    return batch


def find_runs(words: np.ndarray, longest: int, min_words: int = 12) -> np.ndarray:
    """Rows of start, length and period of all runs in numbered words, none of them longer than `longest`."""
    n, size = len(words), 2
    order = np.argsort(words, kind="stable")
    next_same = np.full(n, n)
    same = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    next_same[order[same]] = order[same + 1] - order[same]
    stretches = _Stretches(words)
    runs = np.zeros((0, 3), np.int64)
    while True:
        # A run with a period from `near` to `far` has a whole block before its last period.
        near, far = (2 * size - 1 if size > 2 else 1), 4 * size - 2
        if 2 * near > longest:
            return runs
        blocks = n // size
        open_ = next_same[: blocks * size].reshape(blocks, size).max(1, initial=0) <= far
        open_ &= ~_explained(runs, blocks, size, far)
        starts = np.flatnonzero(open_) * size
        rows = max(1, TRANSFORM_SIZE // (4 * size))
        for at in range(0, len(starts), rows):
            block, distance = _repeats(words, starts[at : at + rows], size, near, far)
            left, right = stretches.around(block, distance)
            length = right - left + distance
            long = length >= np.maximum(2 * distance, min_words)
            runs = _distinct(np.concatenate([runs, np.stack([left, length, distance], 1)[long]]))
        size *= 2


def _explained(runs: np.ndarray, blocks: int, size: int, far: int) -> np.ndarray:
    """Blocks that lie in a run of short period together with their window: they repeat at its multiples only."""
    start, length, period = runs[(runs[:, 2] <= size) & (runs[:, 1] >= far + 2 * size)].T
    change = np.zeros(blocks + 1, np.int64)
    np.add.at(change, -(-start // size), 1)
    np.add.at(change, (start + length - far - size) // size + 1, -1)
    return np.cumsum(change)[:-1] > 0


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Runs by start, then period; of the periods of one stretch only the smallest, as the others are its multiples."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats(words: np.ndarray, starts: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks come again `near` to `far` words later: their starts, and the distances.

    The sums are known up to a multiple of the modulus, so a few of the places may be wrong.
    """
    width, places = 4 * size, far - near + 1
    at = starts[:, None] + near + np.arange(places + size - 1)
    window, block = np.zeros((2, len(starts), width), np.uint64)
    window[:, : places + size - 1] = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], 0)
    # Turned around, so that the product of the transforms compares instead of convolving.
    block[:, -np.arange(size) % width] = words[starts[:, None] + np.arange(size)]
    products = _transformed(_transformed(block) * _transformed(window) % MODULUS, inverse=True)[:, :places]
    squares = np.cumsum(window * window % MODULUS, axis=1)
    squares = np.concatenate([np.zeros((len(starts), 1), np.uint64), squares], axis=1)
    ours = (block * block % MODULUS).sum(1, keepdims=True)
    differences = ours + squares[:, size : size + places] - squares[:, :places] + 2 * (MODULUS - products)
    row, place = np.nonzero(differences % MODULUS == 0)
    return starts[row], place + near


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * half."""
    root = pow(GENERATOR, (MODULUS - 1) // (2 * half) * (-1 if inverse else 1), MODULUS)
    return _powers(root, half, MODULUS)


def _powers(base: int, n: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), modulus)) % np.uint64(modulus)])
    return powers[:n]


def _transformed(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transforms of the rows, in the order in which the inverse takes them."""
    n, width = rows.shape
    halves = [1 << k for k in range(width.bit_length() - 1)]
    for half in halves if inverse else reversed(halves):
        roots = _roots(half, inverse)
        pairs = rows.reshape(n, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        if inverse:
            b = b * roots % MODULUS
            rows = np.stack([(a + b) % MODULUS, (a + MODULUS - b) % MODULUS], 2)
        else:
            rows = np.stack([(a + b) % MODULUS, (a + MODULUS - b) % MODULUS * roots % MODULUS], 2)
    rows = rows.reshape(n, width)
    return rows * np.uint64(pow(width, -1, MODULUS)) % MODULUS if inverse else rows


class _Stretches:
    """Fingerprints of 62 bits for every stretch of the words, to find how far two places agree."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.tables = []
        for prime, base in PRIMES:
            powers = _powers(base, self.size + 1, prime).astype(np.int64)
            self.tables.append((prime, powers, np.concatenate([[0], np.cumsum(words % prime * powers[:-1] % prime) % prime])))

    def same(self, a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the words from a to b are also those from a + distance to b + distance."""
        equal = np.ones(len(a), bool)
        for prime, powers, sums in self.tables:
            moved = (sums[b] - sums[a]) % prime * powers[distance] % prime
            equal &= moved == (sums[b + distance] - sums[a + distance]) % prime
        return equal

    def around(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest stretch around each place whose words all come again at the distance."""
        left, right = at.copy(), at.copy()
        for step in [1 << k for k in reversed(range(self.size.bit_length()))]:
            to = np.minimum(right + step, self.size - distance)
            right = np.where((to == right + step) & self.same(right, to, distance), to, right)
            to = np.maximum(left - step, 0)
            left = np.where((to == left - step) & self.same(to, left, distance), to, left)
        return left, right
