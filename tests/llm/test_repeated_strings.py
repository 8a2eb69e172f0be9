"""Suffix order against sorting, and removed bytes against a full window count."""

import hashlib
import random
from collections import Counter

from ledgerlens.llm import repeated_strings
from ledgerlens.llm.repeated_strings import remove_repeated_strings, run_repeated_strings, suffix_array


def test_suffix_array():
    rng = random.Random(1)
    texts = [b"", b"a", b"banana", b"aaaaaaa", b"abababab", b"mississippi\0mississippi"]
    texts += [bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=rng.randrange(40))) for _ in range(3000)]
    for text in texts:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:]), text


def brute_force(texts, n=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(n))
    shared = [prose(70) for _ in range(4)]
    texts = [None, "", "short", "For " * 400, "ab" * 150, "x" * 199, "x" * 200, "x" * 201, "A " * 99 + "B"]
    for _ in range(60):
        parts = [prose(rng.choice([3, 60]))] + [p for s in rng.sample(shared, 2) for p in (s[rng.randrange(60) : rng.randrange(150, 420)], prose(rng.choice([0, 20])))]
        texts.append("".join(parts))
        if rng.random() < 0.4:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    return texts


def test_removed_bytes(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string, place string")).collect()
    want = brute_force(texts)
    assert len(got) == len(texts)
    for r in got:
        assert (len(r.text.encode()), r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) == want[r.doc_id], texts[r.doc_id]
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_line_of_many_texts_reaches_no_single_task(spark, monkeypatch):
    rng = random.Random(7)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line, shared = prose(100), prose(130)
    texts = [prose(150) + line + (shared if i % 9 == 0 else "") + prose(150) for i in range(90)]
    # With the sort taken away, only counting can find the repeats of the crowded hashes.
    monkeypatch.setattr(repeated_strings, "GROUP_LIMIT", 1)
    monkeypatch.setattr(repeated_strings, "_repeats", lambda batches: iter(()))
    got = remove_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = brute_force(texts)
    assert sum(w[1] for w in want) > 0
    for r in got:
        assert (len(r.text), r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) == want[r.doc_id]


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {d.doc_id: w for d, w in zip(docs, brute_force([d.text for d in docs]))}
    assert {r[0]: tuple(r[1:]) for r in run_repeated_strings(spark, sf001).collect()} == want
