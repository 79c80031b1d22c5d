"""Python processes keep models between tasks, but not while they wait, and little besides."""

import sys
import time

import pyarrow as pa

from tillpoint.llm import columns


def test_idle_process_gives_up_what_it_remembers(monkeypatch):
    monkeypatch.setattr(columns, "IDLE_SECONDS", 0.2)
    made = []
    make = lambda: made.append(1) or (lambda rows: rows)
    for _ in range(2):
        with columns._kept("some column", make):
            pass
    assert len(made) == 1 and vars(sys)["_tillpoint_batch_functions"]
    time.sleep(1)
    assert not vars(sys)["_tillpoint_batch_functions"]


def test_memory_for_loading_a_model_is_returned_before_its_first_rows(monkeypatch):
    done = []
    monkeypatch.setattr(columns, "release_memory", lambda: done.append("released"), raising=False)
    with columns._kept("another column", lambda: done.append("loaded") or (lambda rows: rows)):
        assert done == ["loaded", "released"]


def test_results_of_a_slice_are_passed_on_before_the_next_slice():
    seen = []
    results = columns._sliced(lambda rows: seen.append(len(rows)) or rows, (pa.array(["abcd"] * 10),), 20)
    assert len(next(results)) == seen[0] < 10 and len(seen) == 1
    assert seen[0] + sum(map(len, results)) == 10
