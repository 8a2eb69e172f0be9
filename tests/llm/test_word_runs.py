"""Periodic runs against a brute-force search. The looping texts are made up for the test."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.word_runs import find_runs, run_digests, word_runs


def brute_runs(words, min_words):
    """All maximal stretches by trying every period, the smallest first."""
    n, found, taken = len(words), [], set()
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, 2 * period):
                smallest = min(q for q in range(1, period + 1) if all(words[i] == words[i + q] for i in range(start, start + length - q)))
                if smallest == period and (start, length) not in taken:
                    taken.add((start, length))
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


def brute_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 6)), max_size=8), st.integers(2, 12))
def test_runs_of_looping_sequences(blocks, min_words):
    words = [w for block, times in blocks for w in block * times]
    got = find_runs(np.array([*words, 99], dtype=np.int64), min_words)
    assert sorted(got) == brute_runs(words, min_words)


TEXTS = [
    None,
    "",
    " \n\t",
    "one two three",
    "ha " * 12,
    "ha " * 11,
    "Ha ha " * 6 + "ha",
    "start a b c d e f g a b c d e f g a b c d e f g stop",
    "é x y " * 7 + "\x0b\x0c end",
    ("x y z " * 4 + "w ") * 3,
    "x y z w v u " * 1000,
]


def test_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(7, TEXTS[7], "x"), (None, TEXTS[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = word_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (TEXTS[4 if row.doc_id is None else row.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        want = brute_runs(words, 12) if len(words) < 1000 else [(0, 6000, 6)]
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == brute_collapse(words, want)
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert digests[3].start is None and digests[3].n_runs == 0 and digests[3].exponent_milli is None
    assert (digests[9].start, digests[9].length, digests[9].period, digests[9].exponent_milli) == (0, 39, 13, 3000)
    assert word_runs(docs.limit(0)).count() == 0
