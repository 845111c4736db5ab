"""Vectorised word and n-gram hashing over Arrow text columns.

Words are runs of bytes other than blank and the control characters 0x09-0x0D.
All work is done on the UTF-8 buffers with numpy, in pieces of about a
megabyte, so memory stays bounded whatever the batch size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Words(NamedTuple):
    """Words of some consecutive texts: byte spans, 64-bit codes, and the first word of each text."""
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer that spreads every input bit over the whole word."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def free_memory() -> None:
    """Gives back what finished work holds, since the allocator and the worker would keep it through later tasks."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # what numpy has freed


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of consecutive whole texts; nulls are empty.

    Memory that earlier batches and these pieces no longer use is given back at the end."""
    column = pc.fill_null(pc.cast(column, pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + piece_bytes, "right")) - 1)
        high = min(high, len(column))
        yield low, data[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low]
        low = high
    del column, data, offsets
    free_memory()


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit code of the bytes in each span."""
    n = len(data)
    power, inverse = _powers(1 << max(16, (n + 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_codes(fold_case)[data] * power[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


NOT_BLANK = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool, word_bytes: np.ndarray = NOT_BLANK) -> Words:
    """The runs of ``word_bytes`` in the texts between ``offsets``; ``fold_case`` lower-cases A-Z."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True  # a text's end also ends its last word
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    code = span_codes(data, start, end, fold_case)
    return Words(start, end, code, np.searchsorted(start, offsets))


def ngram_codes(code: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` consecutive words, crossing texts; callers drop those."""
    count = max(0, len(code) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + code[i: i + count]
    return mix(total)


def list_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow list column of the given list sizes over flat values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))
