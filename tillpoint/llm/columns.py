"""Turning a per-batch Python function into a Spark column expression."""

from __future__ import annotations

import ctypes
import gc
import sys
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.session import ship_by_value

ship_by_value(__name__)

#: Bytes of text (or of list values) that a function gets at once, save for a single longer row.
SLICE_BYTES = 2_500_000
#: Seconds without a task after which a process gives up its models and what it remembers.
IDLE_SECONDS = 3


def batch_column(make: Callable[[], Callable[..., pa.Array]], returns: str, *inputs: Column | str, slice_bytes: int | None = None) -> Column:
    """A column computed from Arrow arrays, in Python processes on the executors.

    `make` runs once per process and gives the function for the rows, which so
    keeps its model and what it remembers from one task to the next, but not for
    later stages, which need the memory.  Rows come in slices whose first column
    has about `slice_bytes` (SLICE_BYTES by default), and each slice's results go back to Spark before the next
    one starts, so memory doesn't depend on how long the rows of a batch are.  The
    expression counts as non-deterministic, so that Spark never evaluates it a
    second time for a filter on its result.
    """

    column = uuid.uuid4().hex
    slice_bytes = slice_bytes or SLICE_BYTES

    if len(inputs) == 1:

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _kept(column, make) as one:
                for batch in batches:
                    yield from _sliced(one, (batch,), slice_bytes)

    else:

        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            with _kept(column, make) as one:
                for batch in batches:
                    yield from _sliced(one, batch, slice_bytes)

    return F.arrow_udf(run, returns).asNondeterministic()(*inputs)


def _sliced(one: Callable[..., pa.Array], columns: tuple[pa.Array, ...], slice_bytes: int) -> Iterator[pa.Array]:
    """The results for each slice of the rows, worked out as they are asked for."""
    for a, b in _bounds(columns[0], slice_bytes):
        yield one(*[c.slice(a, b - a) for c in columns])


@contextmanager
def _kept(key: str, make: Callable[[], Callable[..., pa.Array]]) -> Iterator[Callable[..., pa.Array]]:
    """The function made for a column earlier in this process, or a new one; only those of the last two columns stay.

    All of them go once the process has been idle for IDLE_SECONDS.
    """
    state = vars(sys)
    kept = state.setdefault("_tillpoint_batch_functions", {})
    if "_tillpoint_idle_timer" in state:
        state["_tillpoint_idle_timer"].cancel()
    function = kept.pop(key, None)
    if function is None:
        function = make()
        release_memory()  # loading a model takes several times its size
    while len(kept) > 1:
        kept.pop(next(iter(kept)), None)
    kept[key] = function
    try:
        yield function
    finally:
        timer = state["_tillpoint_idle_timer"] = threading.Timer(IDLE_SECONDS, _give_up, [kept])
        timer.daemon = True
        timer.start()


def _give_up(kept: dict[str, Callable[..., pa.Array]]) -> None:
    """Forget the functions and hand their memory back to the system, which a waiting process would hold on to."""
    kept.clear()
    release_memory()


def release_memory() -> None:
    """Return what this process no longer uses to the system; allocators keep most of it otherwise."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def _bounds(rows: pa.Array, slice_bytes: int) -> list[tuple[int, int]]:
    """Where to cut rows into slices of about `slice_bytes`."""
    if pa.types.is_list(rows.type):
        sizes = pc.multiply(pc.list_value_length(rows), 8)
    elif pa.types.is_string(rows.type) or pa.types.is_binary(rows.type):
        sizes = pc.binary_length(rows)
    else:
        return [(0, len(rows))]
    at = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(rows)]
    return list(zip(cuts, cuts[1:]))
