"""Exact byte-pair encoding by dynamic programming over prefixes.

Merging pairs by priority gives every text one encoding, and every prefix of
that encoding is the encoding of its own text. So each prefix of a word has one
last token: a vocabulary entry that ends there, whose start is a prefix with a
last token of its own, and which that token tolerates as its right neighbour.
An automaton over the vocabulary finds the entries that end at each position,
:meth:`Vocabulary.compatible` tests the neighbours, and back-pointers from the
word's end give the ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries of a generation of a task's word caches; memory stays bounded however
# many distinct words the texts hold.
CACHED_WORDS = 200_000
_END = "\0"
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Recent(dict):
    """A cache of two generations: a full one becomes the older and drops its predecessor."""

    older: dict = {}

    def keep(self, key: str, ids: tuple[int, ...]) -> None:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[key] = ids


class Vocabulary:
    """Tokens and merges of one tokenizer file with word-end marks."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.letters = str.maketrans({chr(b): c for b, c in enumerate(_byte_letters())})
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, reverse=True))) + ")")
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            whole = self.ids[left + right]
            self.merged.setdefault(pair, rank)
            if whole not in self.rank:
                self.rank[whole], self.parts[whole] = rank, pair
        self.entries = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if i not in self.parts or self.compatible(*self.parts[i], self.rank[i]):
                text = token.removesuffix(suffix) + _END if token.endswith(suffix) else token
                self.entries.add_word(text, (len(text), i))
        self.entries.make_automaton()
        self.neighbours = lru_cache(1 << 17)(self.compatible)
        self.words, self.chunks = Recent(), Recent()

    def compatible(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge joins two adjacent tokens across their border.

        Undoes the merges next to the border from the latest to the earliest. A
        border pair existed until the merge undone last, so it must not have a
        merge of its own with a higher priority. Of equal merges the leftmost
        comes first.
        """
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            made_left, made_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if made_left > made_right:
                before, left = made_left, self.parts[left][1]
            elif made_right >= 0:
                before, right = made_right + 1, self.parts[right][0]
            else:
                return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one pre-split word, from the unique last token of each prefix."""
        if not word.isascii() or not word.isalnum():
            word = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        text = word + _END
        starts, tokens = [0] * (len(text) + 1), [-1] * (len(text) + 1)
        for end, (size, token) in self.entries.iter(text):
            end += 1
            if tokens[end] < 0:
                start = end - size
                if not start or (tokens[start] >= 0 and self.neighbours(tokens[start], token)):
                    starts[end], tokens[end] = start, token
        ids, end = [], len(text)
        while end:
            ids.append(tokens[end])
            end = starts[end]
        return tuple(reversed(ids))

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of one run of text without white space, kept for its next use."""
        known = self.chunks.older.get(chunk)
        if known is None:
            if chunk.isascii():
                lower = chunk.lower()
            else:
                lower = "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))
            known = ()
            for word in self.split.findall(lower):
                ids = self.words.get(word) or self.words.older.get(word) or self.encode_word(word)
                self.words.keep(word, ids)
                known += ids
        self.chunks.keep(chunk, known)
        return known

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the strings of special tokens become those tokens."""
        if any(s in text for s in self.special):
            pieces = self.special_split.split(text)
            return [i for p in pieces for i in ([self.special[p]] if p in self.special else self.encode(p))]
        # str.split also parts text at four control characters that are not white space in Unicode.
        chunks = regex.split(r"\s+", text) if _SEPARATORS.search(text) else text.split()
        known = self.chunks
        return list(chain.from_iterable([known.get(c) or self.encode_chunk(c) for c in chunks]))

    def decode(self, ids: list[int]) -> str:
        """The tokens' own strings, joined by spaces, special tokens included."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``ids`` (array of token ids) and ``decoded`` (their text) to ``docs``.

    ``tokenizer`` is a tokenizer definition file with word-end marks, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; Spark ships
    its few megabytes to the executors. A null text counts as empty, and an
    empty text has no ids and an empty decoded text. Columns named ``ids`` and
    ``decoded`` are replaced and all others are kept.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("ids", "decoded")
    at = docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = [vocabulary.encode(text or "") for text in part.column(at).to_pylist()]
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int32, bounds[-1]))
                decoded = pa.array([vocabulary.decode(i) for i in ids], pa.string())
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(bounds), flat), decoded]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "ids", "decoded"])

    schema = docs.withColumn("ids", F.lit(None).cast("array<int>")).withColumn("decoded", F.lit(None).cast("string")).schema
    return docs.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text per document."""
    encoded = encode_documents(docs.select("doc_id", "text"), tokenizer)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_token_digests(spark, root: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"))
