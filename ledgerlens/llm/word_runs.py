"""Texts that loop: maximal periodic runs of words, and texts without their repeats.

A run is a stretch of words that repeats with a period at least twice over, such
as a menu scraped three times or a generator stuck in a loop. Suffixes of a text
are joined into classes by decreasing length of what they share; a class keeps
its positions in order. Two positions that become neighbours in a class, no
further apart than the words they share, are the start and first repeat of a run.

Only texts in which some stretch of words recurs at all reach that search. Words
are maximal runs of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix64

# A shorter stretch isn't a run, however often it repeats.
MIN_WORDS = 12
# Words searched together; a longer text is searched on its own.
SLICE_WORDS = 1 << 18

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _recurring(ids: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts in which some ``size`` consecutive words recur."""
    n = len(ids) - size + 1
    if n < 2:
        return text[:0]
    codes = mix64(ids.astype(np.uint64) + np.uint64(1))
    grams = mix64(text[:n].astype(np.uint64) + np.uint64(1 << 40))
    for j in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[j : j + n]
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    order = whole[np.argsort(grams[whole])]
    return np.unique(text[order[1:][grams[order[1:]] == grams[order[:-1]]]])


def _suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the next one.

    ``ids`` must end with a value found nowhere else.
    """
    levels, width = [np.unique(ids, return_inverse=True)[1].astype(np.int32)], 1
    while levels[-1].max() + 1 < len(ids):
        key = levels[-1].astype(np.int64) * (len(ids) + 1)
        key[:-width] += levels[-1][width:] + 1
        levels.append(np.unique(key, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(levels.pop())
    first, second = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(levels))):
        shared = (levels[k][first] == levels[k][second]).astype(np.int64) << k
        first += shared
        second += shared
    return order, first - order[:-1]


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``min_words`` words.

    ``ids`` holds one or several texts, each followed by a value found nowhere
    else, so no run crosses texts.
    """
    if len(ids) < 2:
        return []
    order, shared = _suffix_order(ids)
    links = np.flatnonzero(shared >= (min_words + 1) // 2)
    links = links[np.argsort(-shared[links], kind="stable")]
    words, found = ids.tolist(), []
    classes: list[list[int] | None] = [None] * len(ids)

    def seed(i: int, j: int, common: int) -> None:
        if j - i <= common and common + j - i >= min_words and words[i - 1] != words[j - 1]:
            found.append((i, common + j - i, j - i))

    for a, b, common in zip(order[links].tolist(), order[links + 1].tolist(), shared[links].tolist()):
        large, small = classes[a] or [a], classes[b] or [b]
        if len(large) < len(small):
            large, small = small, large
        elif len(large) == 1:
            classes[large[0]] = large
        # From the last position down, so a position's successor is final when it is put in.
        # Two positions of the small class were neighbours before and seed nothing.
        following = None
        for k in range(len(small) - 1, -1, -1):
            position = small[k]
            place = bisect_left(large, position)
            if place < len(large) and large[place] != following:
                seed(position, large[place], common)
            if place and (k == 0 or small[k - 1] < large[place - 1]):
                seed(large[place - 1], position, common)
            large.insert(place, position)
            classes[position] = large
            following = position
    return found


def _slices(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        words = text.split() if text else []
        if held and size + len(words) > SLICE_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def _search(texts: list[list[bytes]], min_words: int) -> tuple[pa.Array, pa.Array]:
    """Runs and shortened texts of one slice."""
    flat = list(chain.from_iterable(texts))
    known = {word: i for i, word in enumerate(dict.fromkeys(flat))}
    ids = np.fromiter(map(known.__getitem__, flat), dtype=np.int64, count=len(flat))
    sizes = np.array([len(words) for words in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    looping = _recurring(ids, np.repeat(np.arange(len(texts)), sizes), (min_words + 1) // 2).tolist()
    parts, starts, at = [], [], 0
    for k, text in enumerate(looping):
        parts += [ids[bounds[text] : bounds[text + 1]], np.array([len(known) + k])]
        starts.append(at)
        at += sizes[text] + 1
    runs = np.array(find_runs(np.concatenate(parts), min_words) if parts else [], dtype=np.int64).reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    # Each run covers all its words but the first period.
    cover = np.zeros(at + 1, dtype=np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(cover) == 0
    for start, text in zip(starts, looping):
        texts[text] = list(compress(texts[text], keep[start : start + sizes[text]].tolist()))
    place = np.searchsorted(starts, runs[:, 0], side="right") - 1
    counts = np.zeros(len(texts), dtype=np.int64)
    if looping:
        np.add.at(counts, np.array(looping)[place], 1)
        runs[:, 0] -= np.array(starts)[place]
    fields = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], fields=list(_RUN))
    listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), fields)
    return listed, pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())


def word_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every document.

    ``runs`` lists the ``start`` (word number from 0), ``length`` and smallest
    ``period`` in words of every maximal run, by start and then period.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces. Null and empty texts have no runs and collapse to an
    empty text. Every row gives a row, also rows that repeat an id or lack one;
    other columns are ignored. A task holds one Arrow batch and about 200 bytes a
    word of its longest text.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in _slices(batch.column(1).cast(pa.binary()).to_pylist()):
                runs, collapsed = _search(part, min_words)
                ids = batch.column(0).slice(row, len(part))
                yield pa.RecordBatch.from_arrays([ids, runs, collapsed], names=["doc_id", "runs", "collapsed"])
                row += len(part)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = word_runs(docs).select("*", longest.alias("_longest"))
    length, period = F.col("_longest.length"), -F.col("_longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
