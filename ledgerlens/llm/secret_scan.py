"""Secrets in texts: fixed patterns, and guess cost of values in credential contexts.

Patterns find assignments to credential names, cloud access keys and long
hexadecimal strings. Beyond them, every value that stands where a credential is
expected ("pwd: ...", "passphrase is ...") is priced by the number of guesses an
attacker needs: the cheapest way to cut it into corpus words, dates, repeats,
keyboard walks and brute-force spans. Values above ``MIN_GUESSES`` are secrets;
prose after "password is" is cheap to guess and isn't reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log10 of the guesses from which a value counts as a secret.
MIN_GUESSES = 8.0
# The most frequent corpus words that a guesser tries.
RANKED_WORDS = 20_000
_LONGEST_WORD = 16

# Kinds in the order of their spans, with pattern, tested group and its least length.
_ASCII = re.ASCII | re.IGNORECASE
BASE = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|secret|token|auth|(?:api|access|private)[_ -]?key)["']?\s*(?:[:=]|\bis\b)\s*["']?([^\s"',;]+)""",
    _ASCII,
)
_HINTS = ("pass", "pwd", "secret", "token", "auth", "key", "credential")

_KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_DATE = re.compile(r"(?:19|20)\d\d(?:(?:0[1-9]|1[0-2])(?:[0-2]\d|3[01]))?|(?:[0-2]\d|3[01])(?:0[1-9]|1[0-2])(?:(?:19|20)\d\d|\d\d)")


def _next_keys() -> set[tuple[str, str]]:
    """Pairs of keys that touch, on one row or on neighbouring rows."""
    place = {key: (row, col) for row, keys in enumerate(_KEYBOARD) for col, key in enumerate(keys)}
    near = lambda a, b: a != b and abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
    return {(x, y) for x, a in place.items() for y, b in place.items() if near(a, b)}


_NEXT_KEYS = _next_keys()


def _letter_cost(letter: str) -> float:
    """log10 of the size of the letter's class."""
    if letter.isdigit():
        return 1.0
    return math.log10(26) if letter.isalpha() and letter.isascii() else math.log10(33 if letter.isascii() else 1000)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs.

    ``ranks`` gives corpus words by frequency, from 1. Linear in the value's
    length, since words, dates and repeated blocks have bounded lengths.
    """
    low = value.lower()
    n = len(value)
    best = [0.0] + [math.inf] * n
    walk, same = 1, 1
    for end in range(1, n + 1):
        new_segment = math.log10(2)
        options = [best[end - 1] + _letter_cost(value[end - 1])]
        walk = walk + 1 if end > 1 and (low[end - 2], low[end - 1]) in _NEXT_KEYS else 1
        same = same + 1 if end > 1 and value[end - 2] == value[end - 1] else 1
        if walk >= 4:
            options.append(best[end - walk] + math.log10(47 * 4 * walk) + new_segment)
        if same >= 3:
            options.append(best[end - same] + _letter_cost(value[end - 1]) + math.log10(same) + new_segment)
        for size in range(2, 9):
            if end >= 2 * size and value[end - size : end] == value[end - 2 * size : end - size]:
                options.append(best[end - size] + math.log10(2))
        for size in range(3, min(_LONGEST_WORD, end) + 1):
            word = low[end - size : end]
            rank = ranks.get(word)
            if rank:
                plain = value[end - size : end] == word
                options.append(best[end - size] + math.log10(rank + 1) + (0 if plain else 0.5) + new_segment)
            if size <= 8 and word.isdigit() and _DATE.fullmatch(word):
                options.append(best[end - size] + math.log10(365 * 100) + new_segment)
        best[end] = min(options)
    return best[n]


def find_secrets(text: str, ranks: dict[str, int]) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets in code points, by start and kind."""
    found = []
    low = text.lower()
    hinted = any(h in low for h in _HINTS)
    for order, (kind, (pattern, group, least)) in enumerate(BASE.items()):
        if kind == "assign" and not hinted or kind == "access" and "AKIA" not in text:
            continue
        if kind == "hex" and not _LONG_HEX.search(text):
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    if hinted:
        for m in CONTEXT.finditer(text):
            if len(m[1]) > 3 and guess_cost(m[1], ranks) >= MIN_GUESSES:
                found.append((m.start(1), len(BASE), m.end(1), "guess"))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def frequent_words(docs: DataFrame, limit: int = RANKED_WORDS) -> dict[str, int]:
    """The corpus's most frequent words of 3 to 16 letters with their rank from 1."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
    words = words.where(F.length("word").between(3, _LONGEST_WORD))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit)
    return {r["word"]: rank for rank, r in enumerate(top.select("word").toLocalIterator(), 1)}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind, start, end``, for every document.

    Guess costs use the word frequencies of ``docs`` itself. Null and empty
    texts have no secrets. Every row gives a row, also rows that repeat an id or
    lack one; columns other than ``doc_id`` and ``text`` are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(frequent_words(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                found = [
                    [{"kind": kind, "start": start, "end": end} for start, end, kind in find_secrets(text or "", ranks.value)]
                    for text in part.column(1).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Counts, a digest and the list of the secrets of every document."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return scan_secrets(docs).select(
        "doc_id", *map(count, BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def run_secret_spans(spark, root: str) -> DataFrame:
    """Secrets in every document of the document table."""
    return secret_spans(spark.read.parquet(f"{root}/documents.parquet"))
