"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else, in the same or another document, is removed. How repeats are found:

1. Each ``LENGTH``-byte window is dealt by the least hash among its short grams,
   so equal windows always meet. Neighbouring windows with the same least hash
   form one segment, about 100 windows long.
2. Segments that equal another one are repeated whole, which settles copies and
   shared passages by counting narrow hashes.
3. Where different segments share a least hash, they may still overlap. Each
   distinct segment's text goes, once, to a task that sorts the suffixes of the
   texts that share the hash; suffixes next to each other with equal first
   ``LENGTH`` bytes are repeats.
4. A hash that more than ``GROUP_LIMIT`` different segments share (that of a line
   which many texts hold) has no such task. The windows of these segments are
   hashed and counted instead, so no task holds the whole group.

:func:`suffix_array` sorts by linear grouping construction. Suffixes are grouped
by their first byte and groups are refined from the highest down until each
holds the suffixes with one Lyndon prefix. Then one pass from the least suffix up
emits every group's order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.groups import whole_groups
from ledgerlens.llm.words import prefix_hashes, span_hashes, text_slices
from ledgerlens.session import shared_dir

LENGTH = 200
GRAM = 32
GROUP_LIMIT = 2000

# Bits that hold a gram's position while the least hash of a window is sought.
_POSITION = np.uint64((1 << 28) - 1)

SEGMENT = "place long, least long, content long, start int, size int, looped boolean"


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order."""
    n = len(text)
    codes = np.frombuffer(text, np.uint8)
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    starts = np.searchsorted(ranked, ranked)
    group_of = np.empty(n, np.int64)
    group_of[order] = starts
    slot = np.empty(n, np.int64)
    slot[order] = np.arange(n)
    # ``order`` holds the groups side by side; a group is known by its first slot.
    order, slot, group = order.tolist(), slot.tolist(), group_of.tolist()
    size = np.bincount(starts, minlength=n).tolist()
    smaller = [-1] * n
    high = n
    while high:
        low = group[order[high - 1]]
        if high - low == 1:
            p = order[low] - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[order[low]] = p
            high = low
            if p >= 0:
                g = group[p]
                last = g + size[g] - 1
                if last > g:
                    size[g] -= 1
                    other, at = order[last], slot[p]
                    order[at], order[last] = other, p
                    slot[other], slot[p] = at, last
                    group[p], size[last] = last, 1
            continue
        # The nearest earlier suffix of a lower group, over those known to be higher.
        times: dict[int, int] = {}
        for i in sorted(order[low:high]) if high - low > 1 else order[low:high]:
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        high = low
        # What precedes this group more often in a row is higher within its own group.
        if len(times) > 1:
            levels: dict[int, list[int]] = {}
            for p, k in times.items():
                levels.setdefault(k, []).append(p)
            rounds = [levels[k] for k in sorted(levels, reverse=True)]
        else:
            rounds = [list(times)]
        for moved in rounds:
            taken: dict[int, int] = {}
            for p in moved:
                g = group[p]
                size[g] -= 1
                last = g + size[g]
                other, at = order[last], slot[p]
                order[at], order[last] = other, p
                slot[other], slot[p] = at, last
                taken[g] = taken.get(g, 0) + 1
            for g, k in taken.items():
                first = g + size[g]
                if first != g:
                    for p in order[first : first + k]:
                        group[p] = first
                size[first] = k
    # The end of the text is the least suffix; each suffix places those it bounds.
    result, free, i = [-1] * n, list(range(n)), n
    for at in range(-1, n):
        i = result[at] if at >= 0 else n
        p = i - 1
        while p >= 0 and group[p] >= 0:
            g = group[p]
            result[free[g]] = p
            free[g] += 1
            group[p] = -1
            p = smaller[p]
    return result


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        hashes = np.minimum(hashes[:-reach], hashes[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:]) if rest else hashes


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SEGMENT.split(", ")]
    for batch in batches:
        places = batch.column(0).to_numpy()
        for row, data, bounds in text_slices(batch.column(1)):
            if len(data) < LENGTH:
                continue
            prefix = prefix_hashes(data)
            at = np.arange(len(data) - GRAM + 1, dtype=np.uint64)
            grams = span_hashes(prefix, np.arange(len(at)), np.arange(GRAM, len(data) + 1))
            # Where each window's least gram stands, by its first and by its last occurrence.
            ranked = grams & ~_POSITION
            leftmost = (_least(ranked | at, LENGTH - GRAM + 1) & _POSITION).astype(np.int64)
            rightmost = _POSITION - (_least(ranked | (_POSITION - at), LENGTH - GRAM + 1) & _POSITION)
            least = grams[leftmost]
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
            inside = np.arange(LENGTH, len(data) + 1) <= np.repeat(bounds[1:], np.diff(bounds))[: len(least)]
            change = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
            first = np.concatenate([[0], np.flatnonzero(change) + 1])
            last = np.concatenate([first[1:], [len(least)]]) - 1
            first, last = first[inside[first]], last[inside[first]]
            end = last + LENGTH
            looped = leftmost[first] != rightmost[last].astype(np.int64)
            columns = [
                places[row + text[first]],
                least[first].view(np.int64),
                span_hashes(prefix, first, end).view(np.int64),
                (first - bounds[text[first]]).astype(np.int32),
                (end - first).astype(np.int32),
                looped,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def _reach(parts: list[bytes]) -> list[int]:
    """The longest prefix that each part shares with another one."""
    order, reach = sorted(range(len(parts)), key=parts.__getitem__), [0] * len(parts)
    for i, j in zip(order, order[1:]):
        n = _shared(parts[i], parts[j])
        reach[i], reach[j] = max(reach[i], n), max(reach[j], n)
    return reach


def _comparable(texts: list[bytes], least: int) -> list[tuple[int, int, bytes]]:
    """The part of each text that repeats could lie in: ``(index, offset, part)``.

    A window holds the group's least gram, so it reaches no further to either
    side of it than the text agrees with some other one. Texts that hold the
    gram more than once are left whole, and all others with them.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    at = np.arange(len(joined) - GRAM + 1)
    grams = span_hashes(prefix_hashes(joined), at, at + GRAM)
    ends = np.cumsum([len(t) for t in texts])
    found = np.flatnonzero(grams.view(np.int64) == least)
    found = found[found + GRAM <= ends[np.searchsorted(ends, found, side="right")]]
    if len(found) != len(texts):
        return [(i, 0, t) for i, t in enumerate(texts)]
    places = (found - np.concatenate([[0], ends[:-1]])).tolist()
    before = _reach([t[:p][::-1] for t, p in zip(texts, places)])
    after = _reach([t[p:] for t, p in zip(texts, places)])
    return [
        (i, p - b, t[p - b : p + a]) for i, (t, p, b, a) in enumerate(zip(texts, places, before, after)) if a + b >= LENGTH
    ]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of segment texts that share a least hash, as spans of their documents."""
    for table, bounds in whole_groups(batches, "least"):
        places, starts = table.column("place").to_numpy(), table.column("start").to_numpy()
        texts = table.column("bytes").to_pylist()
        found = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            parts = _comparable(texts[a:b], table.column("least")[a].as_py())
            if not parts:
                continue
            # Equal parts are sorted once; their strings count as often as the part occurs.
            members: dict[bytes, list[tuple[int, int]]] = {}
            for i, offset, part in parts:
                members.setdefault(part, []).append((i, offset))
            times = np.array([len(m) for m in members.values()])
            joined = b"\0".join(members)
            order = np.array(suffix_array(joined))
            begins = np.cumsum([0, *(len(p) + 1 for p in members)])
            owner = np.searchsorted(begins, order, side="right") - 1
            whole = order + LENGTH < begins[owner + 1]
            order, owner = order[whole], owner[whole]
            prefix = prefix_hashes(np.frombuffer(joined, np.uint8))
            windows = span_hashes(prefix, order, order + LENGTH)
            same = np.flatnonzero(windows[1:] == windows[:-1])
            repeated = np.unique(np.concatenate([order[same], order[same + 1], order[times[owner] > 1]]))
            if len(repeated):
                runs = np.flatnonzero(np.diff(repeated) > 1) + 1
                low = repeated[np.concatenate([[0], runs])]
                high = repeated[np.concatenate([runs, [len(repeated)]]) - 1] + LENGTH
                held = np.searchsorted(begins, low, side="right") - 1
                copies = list(members.values())
                member, offset = np.array([m for h in held.tolist() for m in copies[h]]).T
                low, high, held = (np.repeat(v, times[held]) for v in (low, high, held))
                shift = starts[a + member] + offset - begins[held]
                found.append((places[a + member], low + shift, high + shift))
        if found:
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["place", "start", "end"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the segment texts: its document, start and hash."""
    for batch in batches:
        places, starts = batch.column("place").to_numpy(), batch.column("start").to_numpy()
        for row, data, bounds in text_slices(batch.column("bytes")):
            counts = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
            text = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = bounds[text] + offset
            hashes = span_hashes(prefix_hashes(data), at, at + LENGTH).view(np.int64)
            columns = [places[row + text], starts[row + text].astype(np.int64) + offset, hashes]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "start", "window"])


def _counted_repeats(pieces: DataFrame) -> DataFrame:
    """Repeated strings of segment texts, found by counting their windows."""
    windows = _stored(pieces.select("place", "start", "bytes").mapInArrow(_windows, "place long, start long, window long"))
    repeated = _stored(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window"))
    found = windows.join(repeated.hint("merge"), "window").select("place", "start").distinct()
    # Neighbouring windows become one span: their start less their rank is the same.
    rank = F.row_number().over(Window.partitionBy("place").orderBy("start"))
    runs = found.withColumn("run", F.col("start") - rank).groupBy("place", "run")
    return runs.agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")).drop("run")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, written once to the shared folder and read back."""
    path = f"{shared_dir(rows.sparkSession)}/repeated-strings-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (``place, start, end``) of repeated strings; ``texts`` has ``place, text``.

    Most segments share their least hash with no other one. A narrow count finds
    the hashes that recur, and only segments with one of these go on. The joins
    are merge joins of stored tables, whose hot hashes adaptive execution splits.
    """
    segments = _stored(texts.mapInArrow(_segments, SEGMENT))
    hashes = segments.groupBy("least").agg(
        F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("looped").alias("looped")
    )
    mixed = (F.col("low") != F.col("high")) | F.col("looped")
    recurring = _stored(hashes.where((F.col("n") > 1) | F.col("looped")).select("least", mixed.alias("mixed")))
    met = _stored(segments.drop("looped").join(recurring.hint("merge"), "least"))
    contents = _stored(
        met.where("mixed").groupBy("least", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "start", "size")).alias("first"))
    )
    copied = met.where("mixed").join(contents.where("n > 1").select("least", "content").hint("merge"), ["least", "content"])
    equal = met.where("not mixed").unionByName(copied)
    whole = equal.select("place", F.col("start").cast("long"), (F.col("start") + F.col("size")).cast("long").alias("end"))
    sizes = contents.groupBy("least").agg(F.count(F.lit(1)).alias("n"))
    hot = _stored(sizes.where(F.col("n") > GROUP_LIMIT).select("least", F.lit(True).alias("hot")))
    cuts = F.collect_list(F.struct("least", "first.start", "first.size", F.coalesce("hot", F.lit(False)).alias("hot")))
    wanted = contents.join(hot, "least", "left").groupBy("first.place").agg(cuts.alias("cuts"))
    cut = F.expr("transform(cuts, c -> struct(c.least, c.start, c.hot, substring(all, c.start + 1, c.size) AS bytes))")
    found = texts.select("place", F.col("text").cast("binary").alias("all")).join(wanted, "place")
    pieces = _stored(found.select("place", F.explode(cut).alias("cut")).select("place", "cut.*"))
    overlaps = pieces.where("not hot").drop("hot").repartition("least").sortWithinPartitions("least").mapInArrow(_repeats, "place long, start long, end long")
    return whole.unionByName(overlaps).unionByName(_counted_repeats(pieces.where("hot")))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column("text"), batch.column("spans")):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                np.add.at(edge, found.values.field("start").to_numpy(), 1)
                np.add.at(edge, found.values.field("end").to_numpy(), -1)
            gone = np.cumsum(edge)[:-1] > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        rest = [batch.column(i) for i in range(batch.num_columns - 1)]
        columns = [*rest, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "kept", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, text, kept, n_removed, n_spans`` of every document.

    ``kept`` holds the remaining bytes, which may begin or end inside a
    character. Null texts count as empty. Rows that repeat another are copies of
    it and lose the same bytes. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("place", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("place", "text")).groupBy("place").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, "place", "left").select("doc_id", "text", "spans")
    schema = joined.drop("spans").withColumns({"kept": F.lit(b""), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(_cut_out, schema)


def run_repeated_strings(spark, root: str) -> DataFrame:
    """Sizes and digests of the document table without repeated strings."""
    kept = remove_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
