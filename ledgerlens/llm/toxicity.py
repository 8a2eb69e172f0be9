"""Toxic passages by maximum-scoring segment search.

Every word carries the log-odds of its stems between toxic and clean texts,
under Dirichlet priors that follow the stems' frequency in the whole corpus and
shrunk to the near end of their confidence interval, less ``DRIFT``. A
linear-time scan finds all maximal segments of positive total in a text. For
random text the best segment follows an extreme-value law: a segment of score
``S`` is expected about ``n * exp(-rate * S)`` times in ``n`` words. A text's
evidence adds up how far its segments exceed that, and a logistic curve turns
evidence into a probability.

Stems are counted in ``BUCKETS`` hash buckets, so the model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import FOLDED_CODE, prefix_hashes, span_hashes, text_slices, words

BUCKETS = 1 << 18
STEM_BYTES = (4, 6)
DRIFT = 0.2
# Standard errors by which log-odds are drawn towards zero.
CAUTION = 2.58
# At most about this many labelled rows are learnt from, chosen by a hash of their id.
MAX_LABELLED = 200_000
THRESHOLD = 0.7
_BIN = 0.25


@dataclass
class ToxicityModel:
    """Stem weights, the extreme-value rate and the logistic curve over evidence."""

    weights: np.ndarray
    rate: float
    slope: float = 1.0
    intercept: float = 0.0


def _stems(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each stem (one row per stem length) of all words, and the texts' first words."""
    spans, _, first = words(data, bounds)
    prefix = prefix_hashes(data, FOLDED_CODE)
    cut = [span_hashes(prefix, spans[:, 0], np.minimum(spans[:, 1], spans[:, 0] + n)) + np.uint64(n) for n in STEM_BYTES]
    return (np.stack(cut) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 18)).astype(np.int64), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stem counts of one task: in clean, toxic and unlabelled texts."""
    total = np.zeros(3 * BUCKETS, np.int64)
    for batch in batches:
        label = batch.column(1).fill_null(2).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, data, bounds in text_slices(batch.column(0)):
            stems, first = _stems(data, bounds)
            kind = np.repeat(label[row : row + len(first) - 1], np.diff(first)) * BUCKETS
            total += np.bincount((stems + kind).ravel(), minlength=3 * BUCKETS)
    total = total.reshape(3, BUCKETS)
    held = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(t[held]) for t in total)], names=["bucket", "clean", "toxic", "rest"])


def log_odds(clean: np.ndarray, toxic: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket, toxic against clean, shrunk by ``CAUTION`` standard errors."""
    share = (corpus + 1) / (corpus.sum() + len(corpus))
    odds, variance = np.zeros(len(corpus)), np.zeros(len(corpus))
    for sign, counts in ((1, toxic), (-1, clean)):
        prior = (counts.sum() + 1) * share
        odds += sign * np.log((counts + prior) / (2 * counts.sum() + 1))
        variance += 1 / (counts + prior)
    return np.sign(odds) * np.maximum(0, np.abs(odds) - CAUTION * np.sqrt(variance))


def extreme_value_rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(rate * score)) == 1``."""
    low, high = 0.0, 1.0
    scores = scores.astype(np.float64)
    excess = lambda r: float(share @ np.exp(np.minimum(r * scores, 500))) - 1
    if not (share[scores > 0] > 0).any():
        return high
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(high, 0.05)


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)``, in linear time.

    Each kept candidate remembers the running total before and after it and the
    nearest earlier candidate that starts from a lower total, so a new positive
    score finds its place without walking over the candidates in between.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start = i
        while True:
            k = len(kept) - 1
            while k >= 0 and kept[k][2] >= before:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= total:
                kept.append((start, i + 1, before, total, k))
                break
            start, before = kept[k][0], kept[k][2]
            del kept[k:]
    return [(start, end, after - before) for start, end, before, after, _ in kept]


def _passages(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray):
    """Per text: its evidence and its significant segments in word positions."""
    stems, first = _stems(data, bounds)
    scores = model.weights[stems].sum(axis=0) - DRIFT
    found = np.flatnonzero(scores > 0)
    ends = np.searchsorted(found, first)
    for i in range(len(bounds) - 1):
        n = max(1, int(first[i + 1] - first[i]))
        own = found[ends[i] : ends[i + 1]]
        if not len(own):
            yield -np.log(n), []
            continue
        # Between positive words only the sum matters: fold each stretch into one score.
        folded = np.zeros(2 * len(own) - 1)
        folded[::2] = scores[own]
        running = np.concatenate([[0.0], np.cumsum(scores[own[0] : own[-1] + 1])])
        at = own - own[0]
        folded[1::2] = running[at[1:]] - running[at[:-1] + 1]
        segments = maximal_segments(folded.tolist())
        excess = [model.rate * s - np.log(n) for _, _, s in segments]
        places = [
            {"start_word": int(own[a // 2] - first[i]), "end_word": int(own[(b - 1) // 2] - first[i]) + 1, "score": float(s)}
            for (a, b, s), e in zip(segments, excess)
            if e > 0
        ]
        yield (sum(e for e in excess if e > 0) if places else max(excess)), places


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text")):
                results = list(_passages(model, data, bounds))
                evidence = np.array([e for e, _ in results])
                chance = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.intercept, -500, 500)))
                part = batch.slice(row, len(results))
                columns = [*part.columns, pa.array(chance), pa.array(evidence), pa.array([p for _, p in results], kind)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, *ADDED])

    return score


ADDED = {"score": "double", "evidence": "double", "passages": "array<struct<start_word:int,end_word:int,score:double>>"}


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``evidence`` and significant ``passages`` to ``docs``.

    Only ``text`` decides. A null or empty text has no passages and the score of
    a text without evidence. Columns with the added names are replaced.
    """
    docs = docs.drop(*ADDED)
    schema = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in ADDED.items()}).schema
    return docs.mapInArrow(_score(model), schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and all texts of ``docs``.

    Stem frequencies come from all documents; labelled counts from at most about
    ``MAX_LABELLED`` labelled rows. Rows with another or no label are left out,
    and of repeated labels of a document the larger counts. Without toxic or
    without clean examples every text scores alike.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("_toxic")
    )
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    known = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    counts = docs.join(known, "doc_id", "left").select("text", "_toxic").mapInArrow(
        _count, "bucket long, clean long, toxic long, rest long"
    )
    table = np.zeros((3, BUCKETS))
    sums = counts.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "rest"))).toPandas()
    table[:, sums["bucket"]] = sums[["clean", "toxic", "rest"]].to_numpy().T
    clean, toxic, corpus = table[0], table[1], table.sum(axis=0)
    weights = log_odds(clean, toxic, corpus).astype(np.float32) if clean.any() and toxic.any() else np.zeros(BUCKETS, np.float32)
    model = ToxicityModel(weights, extreme_value_rate(weights - DRIFT, clean / max(1, clean.sum())))
    seen = score_documents(docs.join(known, "doc_id").select("text", "_toxic"), model)
    bins = seen.groupBy("_toxic", F.round(F.col("evidence") / _BIN).alias("bin")).count().toPandas()
    if bins["_toxic"].nunique() == 2:
        model.slope, model.intercept = fit_logistic(bins["bin"].to_numpy() * _BIN, bins["_toxic"].to_numpy(), bins["count"].to_numpy())
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton steps."""
    design, beta = np.stack([np.clip(x, -20, 20), np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - ridge * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for evaluation: a third, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt without the labels of held-out ones."""
    model = fit_toxicity(docs, labels.where(~held_out("doc_id")))
    scored = score_documents(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages"
    )


def run_toxicity_scores(spark, root: str) -> DataFrame:
    """Toxicity of every document of the document table."""
    return toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
