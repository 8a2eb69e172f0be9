"""Benchmark decontamination: rare n-gram seeds, then local alignment.

1. Every four-word run of a test item is a seed when it is rare: by the
   frequency of its words in the benchmark, fewer than ``COMMON`` runs like it
   would be expected by chance. Runs of mere function words thus seed nothing.
2. One pass over the corpus cuts out the passages around runs whose hash is
   marked in a seed bitmap of fixed size, so only passages leave the scan and
   the documents are never shuffled.
3. The marked runs join the seeds exactly, which pairs passages with items.
4. Smith-Waterman alignment over words scores each pair. Edited, cut and
   paraphrased copies keep most of their score, chance overlaps do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import shingles, text_slices, words
from ledgerlens.session import shared_dir

SEED_WORDS = 4
COMMON = 0.01
# Share of an item's best possible alignment score from which a passage counts as a copy.
MIN_SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
_BITMAP_BITS = 24


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every seed-length run of each item with the hashes of its words."""
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(1)):
            _, hashes, first = words(data, bounds)
            for i in range(len(bounds) - 1):
                own = hashes[first[i] : first[i + 1]]
                runs = shingles(own, SEED_WORDS).view(np.int64)
                width = min(SEED_WORDS, len(own))
                members = [own[k : k + width].view(np.int64).tolist() for k in range(len(runs))]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column(0)[row + i], len(runs)), pa.array(runs), pa.array(members, pa.list_(pa.int64()))],
                    names=["item_id", "seed", "members"],
                )


def rare_seeds(items: DataFrame) -> DataFrame:
    """``item_id, seed`` for every rare run of words of the benchmark."""
    runs = items.mapInArrow(_runs, "item_id long, seed long, members array<long>")
    members = runs.select("item_id", "seed", F.explode("members").alias("word"))
    counts = members.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    distinct = runs.dropDuplicates(["seed"]).select("seed", F.explode("members").alias("word"))
    expected = (
        distinct.join(counts, "word")
        .crossJoin(F.broadcast(total))
        .groupBy("seed")
        .agg((F.sum(F.log(F.col("n") / F.col("total"))) + F.log(F.max("total"))).alias("expected"))
    )
    rare = expected.where(F.col("expected") < F.log(F.lit(COMMON))).select("seed")
    return runs.select("item_id", "seed").distinct().join(rare, "seed")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """A bit per hash prefix that some seed has: two megabytes, whatever the benchmark's size."""
    slot = F.shiftrightunsigned("seed", 64 - _BITMAP_BITS)
    marks = seeds.groupBy(F.shiftright(slot, 5).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - _BITMAP_BITS}) & 31 as int))")).alias("bits")
    )
    found = marks.toPandas()
    bitmap = np.zeros(1 << (_BITMAP_BITS - 5), np.uint32)
    bitmap[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return bitmap


def _passages(bitmap, reach: int):
    """Cut out the text within ``reach`` words of marked runs, with those runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                spans, hashes, first = words(data, bounds)
                found = []
                for i in range(len(bounds) - 1):
                    low, high = int(first[i]), int(first[i + 1])
                    runs = shingles(hashes[low:high], SEED_WORDS)
                    slot = runs >> np.uint64(64 - _BITMAP_BITS)
                    marked = np.flatnonzero(bits[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32) & 1)
                    if not len(marked):
                        continue
                    for group in np.split(marked, np.flatnonzero(np.diff(marked) > 2 * reach) + 1):
                        begin = max(low, low + int(group[0]) - reach)
                        end = min(high, low + int(group[-1]) + SEED_WORDS + reach)
                        text = data[spans[begin, 0] : spans[end - 1, 1]].tobytes().decode("utf-8", "replace")
                        seeds = np.unique(runs[group]).view(np.int64).tolist()
                        found.append((batch.column(0)[row + i].as_py(), begin - low, text, seeds))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([f[0] for f in found], pa.int64()),
                            pa.array([f[1] for f in found], pa.int32()),
                            pa.array([f[2] for f in found], pa.string()),
                            pa.array([f[3] for f in found], pa.list_(pa.int64())),
                        ],
                        names=["doc_id", "start_word", "passage", "seeds"],
                    )

    return cut


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences and its end in ``passage``.

    One row of the Smith-Waterman table at a time. A gap costs the same at every
    step, so the best gap along a row is a running maximum.
    """
    slope = -GAP * np.arange(1, len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item if len(passage) else ():
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum.accumulate(np.maximum(row, 0) + slope) - slope
        above[1:] = row
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at + 1
    return best, end


def _column_words(column: pa.Array) -> list[np.ndarray]:
    found = []
    for _, data, bounds in text_slices(column):
        _, hashes, first = words(data, bounds)
        found += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    return found


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(_column_words(batch.column("item_text")), _column_words(batch.column("passage")))
        scored = [(*align(item, passage), max(1, len(item))) for item, passage in pairs]
        score, end, length = (np.array(x, np.int64) for x in zip(*scored)) if scored else np.zeros((3, 0), np.int64)
        end = end + batch.column("start_word").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(score / (MATCH * np.maximum(length, 1))), pa.array(end)],
            names=["doc_id", "item_id", "similarity", "end_word"],
        )


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Documents that hold a copy of a benchmark item, one row per document and item.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``;
    other columns are ignored. Returns ``doc_id, item_id, similarity, end_word``:
    the alignment score over the item's best possible one, and the word of the
    document after which the best copy ends. Null and empty texts match nothing,
    items of fewer than four words only where the whole item is rare, and rows
    without an id are left out. Rows that repeat an id count as one document.
    """
    shared_dir(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("item_text"))
    items = items.where(F.col("item_id").isNotNull()).dropDuplicates(["item_id", "item_text"])
    seeds = rare_seeds(items).checkpoint()
    longest = items.agg(F.max(F.size(F.split("item_text", r"\s+")))).first()[0] or 0
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(seeds))
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    passages = texts.mapInArrow(
        _passages(bitmap, longest), "doc_id long, start_word int, passage string, seeds array<long>"
    )
    pairs = (
        passages.withColumn("seed", F.explode("seeds"))
        .join(seeds, "seed")
        .groupBy("doc_id", "item_id", "start_word")
        .agg(F.first("passage").alias("passage"))
        .join(items, "item_id")
    )
    scored = pairs.mapInArrow(_aligned, "doc_id long, item_id long, similarity double, end_word long")
    best = scored.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id")
    return best.agg(F.max(F.struct("similarity", "end_word")).alias("best")).select("doc_id", "item_id", "best.*")


def run_contaminated_passages(spark, root: str) -> DataFrame:
    """Benchmark items found in the document table."""
    return contaminated_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
