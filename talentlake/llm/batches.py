"""Arrow batches of texts as flat arrays of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a longer text stands alone."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts one after the other, and where each text's words start and end.

    Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return. A null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    full = pc.greater(pc.binary_length(words), 0)
    ends = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
    if not pc.all(full, min_count=0).as_py():
        kept = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)))
        words, ends = words.filter(full), kept[ends]
    return words, ends


def byte_grams(texts: pa.Array, sizes: tuple[int, ...], buckets: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of every text: bucket numbers (``buckets`` is a power of two), and the text of each."""
    row = np.repeat(np.arange(len(texts)), pc.binary_length(texts).to_numpy(zero_copy_only=False))
    flat = np.frombuffer("".join(texts.to_pylist()).encode("utf-8"), np.uint8).astype(np.uint64)
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    found, rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for n in sizes:
        if len(flat) >= n:
            value = np.full(len(flat) - n + 1, salt * 31 + n, np.uint64)
            for i in range(n):
                value = value * np.uint64(0x100000001B3) + flat[i:len(flat) - n + 1 + i]
            inside = row[:len(value)] == row[n - 1:]
            value = value[inside]
            found.append(((value ^ value >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64))
            rows.append(row[:len(row) - n + 1][inside])
    return np.concatenate(found), np.concatenate(rows)
