"""Vectorised word, shingle and byte-window hashing of Arrow text columns.

Texts are hashed straight from the Arrow buffers: one table lookup and one
running sum per byte give every substring's 64-bit polynomial hash as a
difference, so words and shingles need no Python object each. A batch is cut
into slices of about ``SLICE_BYTES``; a longer text is a slice of its own, so
memory follows the longest single text and never the batch.

All hashes are the same in every process and for every way of cutting the
input. Words are maximal runs of bytes other than ``WHITE`` and A-Z counts as
a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


_BYTE_CODE = mix64(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODE = _BYTE_CODE.copy()
FOLDED_CODE[65:91] = _BYTE_CODE[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE)] = False
_WORD_WEIGHT = mix64(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(radix: int, n: int) -> np.ndarray:
    """``radix ** i`` modulo 2**64 for ``i < n``, kept between calls."""
    kept = _powers.get(radix)
    if kept is None or len(kept) < n:
        size = max(n, SLICE_BYTES + 1)
        kept = np.full(size, radix, dtype=np.uint64)
        kept[0] = 1
        kept = np.cumprod(kept, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            _powers[radix] = kept
    return kept[:n]


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _BYTE_CODE) -> np.ndarray:
    """Running polynomial sums: entry ``i`` covers ``data[:i]``."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(_RADIX, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, the same wherever the span stands."""
    return mix64((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, bytes, bounds)`` per slice of a string column.

    Text ``first_row + i`` is ``bytes[bounds[i]:bounds[i + 1]]``; a null text
    is empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and hashes of all words, and how texts divide them.

    Returns ``(spans, hashes, first)``: ``spans`` has a row (start, end) per
    word; text ``i`` holds words ``first[i]:first[i + 1]``. Words never run
    across a text's end.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _IS_WORD[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edge = bounds[:-1][bounds[:-1] < len(data)]
    begins[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    stops = ~inside[1:]
    stops[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(stops & inside[:-1]) + 1
    prefix = prefix_hashes(data, FOLDED_CODE)
    return np.stack([starts, ends], axis=1), span_hashes(prefix, starts, ends), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words of one text.

    A text with fewer words gives its whole word sequence as one shingle, and
    a text without words gives none.
    """
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    total = np.zeros(n - width + 1, dtype=np.uint64)
    for j in range(width):
        total += hashes[j : n - width + 1 + j] * _WORD_WEIGHT[j % len(_WORD_WEIGHT)]
    return mix64(total)
