"""Personal data in texts, found from its anchors.

One pass of an Aho-Corasick automaton finds the characters that personal data
can't do without: at-signs, schemes, dots and plus signs before digits, dense
digits, and cues such as "IBAN". From each anchor a small parser expands to the
value's borders and validates it, so text without anchors costs one scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed; the first four have fixed patterns.
BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "login", "iban", "account")

# The automaton reads texts in which all digits are 0, spaces are hyphens and letters are lower-case.
_SHAPE = bytes.maketrans(b"123456789 ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"000000000-abcdefghijklmnopqrstuvwxyz")
# Digits, each after at most one space or hyphen: every card number holds eight of them.
_DENSE = ["0".join(gaps) for gaps in product(("", "-"), repeat=7)]
ANCHORS = {
    "email": ["@"],
    "ip": [".0"],
    "card": [f"0{gaps}0" for gaps in _DENSE],
    "phone": ["+0"],
    "login": ["://"],
    "iban": ["iban"],
    "account": ["account", "acct"],
}

_DIGITS = b"0123456789"
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_MAILBOX = _LETTERS + _DIGITS + b"._%+-"
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_QUAD = re.compile(rb"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(rb"://([^\x00-\x20/?#@:\"'<>]++:[^\x00-\x20/?#@\"'<>]++)@")
_IBAN = re.compile(rb"iban[\s:#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})", re.IGNORECASE)
_ACCOUNT = re.compile(rb"acc(?:oun)?t(?: (?:number|no\.?|nr\.?))?[ :#]{1,4}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)


def _number(digits: bytes) -> int:
    """A digit run's value, or 1000 where it is larger."""
    digits = digits.lstrip(b"0")
    return int(digits or b"0") if len(digits) < 4 else 1000


def _luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * (d - 48), 10)) for d in digits[-2::-2])
    return (doubled + sum(d - 48 for d in digits[-1::-2])) % 10 == 0


def _checked_iban(text: bytes) -> int:
    """Length of the longest start of ``text`` that is a valid IBAN, or 0."""
    for end in range(len(text), 14, -1):
        plain = text[:end].replace(b" ", b"").decode().upper()
        if text[end - 1 : end] != b" " and len(plain) > 14 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
    return 0


# Each parser takes the text, the anchor's place and the first byte it may use. It
# returns the span, whether that is valid, and where the next value may begin.
_Parsed = tuple[int, int, bool, int]


def _email(raw: bytes, at: int, low: int) -> _Parsed:
    start = low + len(raw[low:at].rstrip(_MAILBOX))
    m = _DOMAIN.match(raw, at) if start < at else None
    return (start, m.end(), True, m.end()) if m else (at, at, False, at + 1)


def _ip(raw: bytes, at: int, low: int) -> _Parsed:
    start = low + len(raw[low:at].rstrip(_DIGITS))
    m = _QUAD.match(raw, start) if start < at else None
    return (start, m.end(), all(_number(part) < 256 for part in m.groups()), m.end()) if m else (at, at, False, at + 1)


def _card(raw: bytes, at: int, low: int) -> _Parsed:
    end = _CARD.match(raw, at).end()
    digits = raw[at : min(end, at + 40)].translate(None, b" -")
    return at, end, 16 <= len(digits) <= 19 and end - at < 40 and _luhn(digits), end


def _phone(raw: bytes, at: int, low: int) -> _Parsed:
    m = _PHONE.match(raw, at)
    if not m:
        return at, at, False, at + 1
    return at, m.end(), 8 <= len(m[0].translate(None, b"+ ().-")) <= 15, m.end()


def _login(raw: bytes, at: int, low: int) -> _Parsed:
    m = _LOGIN.match(raw, at)
    return (*m.span(1), True, m.end()) if m else (at, at, False, at + 3)


def _iban(raw: bytes, at: int, low: int) -> _Parsed:
    m = _IBAN.match(raw, at)
    length = _checked_iban(m[1]) if m else 0
    return (m.start(1), m.start(1) + length, True, m.start(1) + length) if length else (at, at, False, at + 4)


def _account(raw: bytes, at: int, low: int) -> _Parsed:
    m = _ACCOUNT.match(raw, at)
    return (*m.span(1), True, m.end()) if m else (at, at, False, at + 4)


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "iban": _iban, "account": _account}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in ANCHORS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


_AUTOMATON = _automaton()


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind as in ``KINDS`` and start.

    The spans of one kind never overlap and are found from left to right; a value
    that fails its check isn't tried again from a later character.
    """
    raw = text.encode()
    free = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kind, width) in _AUTOMATON.iter(raw.translate(_SHAPE).decode("latin-1")):
        at = last + 1 - width
        if at >= free[kind]:
            start, end, valid, free[kind] = _PARSERS[kind](raw, at, free[kind])
            if valid:
                found.append((start, end, kind))
    if len(raw) > len(text):
        found.sort()
        spans, byte, point = [], 0, 0
        for start, end, kind in found:
            point += len(raw[byte:start].decode())
            byte = start
            spans.append((point, point + end - start, kind))
        found = spans
    return sorted(((kind, start, end) for start, end, kind in found), key=lambda s: (KINDS.index(s[0]), s[1]))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, an array of ``kind, start, end``, for every document.

    Null and empty texts hold nothing. Every row gives a row, also rows that repeat
    an id or lack one; columns other than ``doc_id`` and ``text`` are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                found = [
                    [{"kind": kind, "start": start, "end": end} for kind, start, end in find_personal_data(text)] if text else []
                    for text in part.column(1).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, span)], names=["doc_id", "found"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Counts, a digest and the list of the personal data of every document."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return scan_personal_data(docs).select(
        "doc_id", *map(count, BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )


def run_personal_data(spark, root: str) -> DataFrame:
    """Personal data in every document of the document table."""
    return personal_data_spans(spark.read.parquet(f"{root}/documents.parquet"))
