"""Token ids and decoded texts against the reference tokenizer library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import Vocabulary, encode_documents, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts with odd characters, deliberately corrupted words and control marks.
ODD = [
    "",
    " \t\n",
    "Hello WORLD's don't we'LL I'd 1234 x2y ½² ...!!!",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|endof",
    "İstanbul ΑΣ ΟΔΟΣ Σ ﬁ ﬀ é ẞ ß",
    "aaaaaaaaaaaaaaaaaaa bababababab hahahahahaha",
    "x\x1cy\x1d z\x85w v​q\x00r",
    "中文字符 데이터 🙂🙃 ﻿ ñandú</w> w</w>",
    "antidisestablishmentarianism" * 40,
]


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as f:
        return Vocabulary(f.read()), Tokenizer.from_file(PATH)


def check(pair, text):
    own, library = pair
    ids = own.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids, text
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(pair, text):
    check(pair, text)


def test_random_words(pair):
    rng = random.Random(5)
    for letters in ("aeinorst", "abcdefghijklmnopqrstuvwxyz'.,-0123456789", "éüßñaœ th"):
        for _ in range(3000):
            check(pair, " ".join("".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(4)))


def test_documents(spark, pair, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for r in token_digests(docs).collect():
        ids = pair[1].encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(pair[1].decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_nulls_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, None, "x"), (1, "a b", "y"), (1, "a b", "y")], "doc_id long, text string, ids string")
    got = encode_documents(rows).collect()
    assert sorted((r.ids, r.decoded) for r in got) == [([], ""), ([320, 321], "a</w> b</w>"), ([320, 321], "a</w> b</w>")]
    assert encode_documents(rows.where("doc_id > 5")).count() == 0
