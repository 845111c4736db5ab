"""Packs tokenized documents into sequences of a fixed length with little padding.

Best-fit decreasing: documents longer than a sequence are first cut into full
sequences and a rest. Then the pieces go, longest first, each into the open
sequence with the least room that still holds it, which a segment tree over the
possible amounts of room finds in logarithmic time."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import encoding
from orderlake.llm.tables import read

END_OF_TEXT = 1
# Pieces packed together: enough that the last open sequences hardly count, few
# enough for any task's memory.
BATCH_PIECES = 8_000


class OpenSequences:
    """Open sequences by their room, in a segment tree: a node is set if a leaf below it has sequences."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, sequence) with the least room of at least ``size``."""
        node = size + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        while node and not (self.by_room[room] if node >= self.leaves else self.used[2 * node] or self.used[2 * node + 1]):
            self.used[node] = 0
            node >>= 1
        return room, sequence


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; sizes are from 1 to ``length``."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened, count = OpenSequences(length), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        room, target = opened.take(size) or (length, count)
        count += target == count
        sequence[i], offset[i] = target, length - room
        if room > size:
            opened.add(room - size, target)
    return sequence, offset


def _cut(length: int):
    """Each text's token ids and an end mark, cut into pieces of at most ``length``."""
    def use(doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray, _) -> pa.RecordBatch:
        ids = np.insert(ids, first[1:], END_OF_TEXT).astype("<u4")
        tokens = np.diff(first) + 1
        pieces = -(-tokens // length)
        text = np.repeat(np.arange(len(tokens)), pieces)
        start = (np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]) * length
        size = np.minimum(tokens[text] - start, length)
        ends = pa.array(4 * np.concatenate([[0], np.cumsum(size)]), pa.int32())
        binary = pa.Array.from_buffers(pa.binary(), len(size), [None, ends.buffers()[1], pa.py_buffer(ids.tobytes())])
        return pa.record_batch([doc_ids.take(pa.array(text)), pa.array(start), pa.array(size), pa.array(tokens[text]), binary],
                               ["doc_id", "start", "length", "doc_tokens", "ids"])
    return use


def _pack(length: int):
    """Packs the pieces of each partition, so many at a time; sequences are numbered within the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, first = [], 0, 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            table = pa.Table.from_batches(held).combine_chunks()
            sequence, offset = best_fit_decreasing(table["length"].to_numpy(), length)
            table = table.append_column("sequence", pa.array(sequence + first)).append_column("offset", pa.array(offset))
            first += int(sequence.max()) + 1
            return table.to_batches()[0]
        for batch in batches:
            for low in range(0, len(batch), BATCH_PIECES):
                part = batch.slice(low, BATCH_PIECES)
                if held and count + len(part) > BATCH_PIECES:
                    yield packed()
                    held, count = [], 0
                held.append(part)
                count += len(part)
        if count:
            yield packed()
    return run


def pack_documents(documents: DataFrame, vocabulary_path: str, length: int = 2048) -> DataFrame:
    """The pieces of all tokenized texts of ``documents`` (doc_id, text, ...) and their places in sequences of ``length``.

    One row a piece: doc_id, start (its text's ids before it), length, doc_tokens
    (its text's ids with the end mark), ids (32-bit little-endian), sequence_id and
    offset. Pieces of a sequence lie one behind the other from 0. A null or empty
    text has only its end mark; rows that repeat are packed each time. Documents
    are packed with others of their partition, so nothing is shuffled."""
    encode = encoding(documents.sparkSession, vocabulary_path, _cut(length))
    pack = _pack(length)
    packed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: pack(encode(batches)),
        "doc_id long, start long, length long, doc_tokens long, ids binary, sequence long, offset long")
    partition = F.shiftleft(F.spark_partition_id().cast("long"), 40)
    return packed.select("doc_id", "start", "length", "doc_tokens", "ids", (partition + F.col("sequence")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (pack_documents(read(spark, data_dir, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
