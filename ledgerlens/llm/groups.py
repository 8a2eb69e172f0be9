"""Streaming over key groups inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables that hold only whole groups of equal ``key``, and their bounds.

    The input must be sorted by the non-null column ``key``. Rows of the last
    key of a batch are held back until a later batch shows that the group has
    ended, so a task holds one batch and one group at a time. Group ``i`` of a
    table is its rows ``bounds[i]:bounds[i + 1]``.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys == keys[-1], True))
        if last == 0 and held and held[-1].column(key)[-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        if last == 0:
            if held:
                yield _bounded(held, key)
            held = [batch]
            continue
        yield _bounded([*held, batch.slice(0, last)], key)
        held = [batch.slice(last)]
    if held:
        yield _bounded(held, key)


def _bounded(parts: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    keys = table.column(key).to_numpy()
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return table, np.concatenate([[0], cuts, [len(keys)]])
