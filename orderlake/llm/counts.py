"""Corpus-wide counts in tables of fixed size, summed over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = 64
SCHEMA = "block int, counts binary"


def as_blocks(counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """A task's table as BLOCKS rows of (block, counts)."""
    return pa.array(range(BLOCKS), pa.int32()), pa.array([x.astype(np.int32).tobytes() for x in counts.reshape(BLOCKS, -1)], pa.binary())


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the counts of each block; a task holds one running sum a block."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
    if total:
        yield pa.record_batch([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["block", "counts"])


def collect_counts(blocks: DataFrame, slots: int) -> np.ndarray:
    """The sum of all tasks' tables: ``slots`` numbers, whatever the input."""
    total = np.zeros((BLOCKS, slots // BLOCKS), np.int64)
    for row in blocks.repartition("block").mapInArrow(_add, SCHEMA).collect():
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return total.ravel()
