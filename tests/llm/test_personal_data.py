"""Personal data against plain patterns over the whole text. All people, addresses and numbers are made up for the test."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.personal_data import BASE, find_personal_data, personal_data_spans, scan_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


VALID = {
    "email": lambda s: True,
    "ip": lambda s: all(int(part) < 256 for part in s.split(".")),
    "card": lambda s: 16 <= len(re.sub("[^0-9]", "", s)) <= 19 and luhn(re.sub("[^0-9]", "", s)),
    "phone": lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15,
}


def base_spans(text):
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if VALID[kind](m[0])]


PIECES = ["@", ".", "..", "+", "-", " ", "  ", "(", "a", "B7", "é", "x.y", "1", "25", "256", "0001", "4111111111111111", "4111 1111-1111 1111", "+49 30 1234567", "10.0.0.1", "me@example.com", "/"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_equals_patterns(text):
    assert [s for s in find_personal_data(text) if s[0] in BASE] == base_spans(text)


def test_added_kinds():
    text = "ö see https://ann:s3cret@host.example/x, IBAN: DE89 3704 0044 0532 0130 00 AND account no. 12-345678; iban DE88370400440532013000"
    found = {kind: text[start:end] for kind, start, end in find_personal_data(text) if kind not in BASE}
    assert found == {"login": "ann:s3cret", "iban": "DE89 3704 0044 0532 0130 00", "account": "12-345678"}


TEXTS = [None, "", "nothing here", "ö me@example.com, 10.0.0.1 and 4111 1111 1111 1111 or +49 (30) 123-4567.", "1" * 2_000 + "." + "2" * 2_000 + ".3.4", "a@" * 5_000]


def test_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = personal_data_spans(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        want = base_spans(TEXTS[3 if row.doc_id is None else row.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in want)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans == listed
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, *_ in want) for kind in BASE]
    assert scan_personal_data(docs.limit(0)).count() == 0
