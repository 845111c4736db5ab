"""Byte-level BPE encoding and decoding of whole text columns with numpy.

Texts are cut into parts by the usual split pattern, and each distinct part is
encoded once. Parts of similar length form a padded matrix of token ids, one row
a part. In every round each row merges its leftmost pair of the lowest rank,
found in a hash table of pairs, and closes the gap; finished rows leave. Parts that are
too long for a matrix merge in the same order through a heap of their pairs."""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import words
from orderlake.llm.tables import read

# Parts of a text that are encoded separately: contractions, letters, digits or
# other signs with at most one blank before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE = range(4)
NO_RANK = np.int32(1 << 30)
# Bytes of the longest parts in matrices, where a part's work grows with the square of its length.
LONGEST_ROW = 256


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point, as the split pattern tells them apart."""
    import regex

    points = np.delete(np.arange(0x110000, dtype=np.uint32), slice(0xD800, 0xE000))
    every = points.tobytes().decode("utf-32-le")
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for match in regex.finditer(pattern, every):
            classes[points[match.start(): match.end()]] = kind
    return classes


def split_parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which parts begin in the texts between ``offsets``, each cut as SPLIT_PATTERN cuts it."""
    point = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(point)
    if not n:
        return np.empty(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    head = np.zeros(n + 1, bool)
    head[np.searchsorted(at, offsets)] = True
    kind = _classes()[point]
    begins = head[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    blank = (kind == SPACE) & np.append(~head[1:-1] & (kind[1:] != SPACE), False)  # the last white space before a sign
    part = begins | blank
    part[1:] &= ~(blank[:-1] & (point[:-1] == 32))  # joins the sign after it
    # An apostrophe that begins a part, alone before letters, takes its ending along.
    mark = np.flatnonzero((point == 39) & part & begins)
    letter = np.concatenate([np.where(kind == LETTER, point, 0), [0, 0]])
    one, two = letter[mark + 1], letter[mark + 2]
    one = np.where(head[mark + 1], 0, one)
    two = np.where((one == 0) | head[np.minimum(mark + 2, n)], 0, two)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
    taken = short | long
    part[mark[taken] + 1] = False
    after = mark[taken] + np.where(short[taken], 2, 3)
    part[after[after < n]] |= ~((kind[after[after < n]] != SPACE) & (point[after[after < n] - 1] == 32))
    return at[part]


class ByteBPE:
    """Merges of token pairs by rank, over the tokens of single bytes."""

    def __init__(self, tokens: dict[int, bytes], merges: Iterator[tuple[int, int, int, int]]):
        """tokens: bytes by id; merges: (left id, right id, rank, merged id)."""
        self.tokens = tokens
        ids = {v: k for k, v in tokens.items()}
        self.of_byte = np.array([ids[bytes([i])] for i in range(256)], np.int32)
        left, right, rank, merged = np.array(list(merges), np.int64).T
        self.merged = np.zeros(rank.max() + 1, np.int32)
        self.merged[rank] = merged
        self.bits = (4 * len(rank)).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, slot = (left << 32) | right, self._slots(left, right)
        left_over = np.arange(len(keys))
        while len(left_over):  # open addressing: those that find their slot taken try the next one
            free = left_over[self.keys[slot[left_over]] == -1]
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.ranks[slot[put]] = keys[put], rank[put]
            left_over = np.setdiff1d(left_over, put)
            slot[left_over] = (slot[left_over] + 1) & (len(self.keys) - 1)

    @classmethod
    def from_ranks(cls, text: str) -> ByteBPE:
        """From lines of a base64 token and its rank, which is also its id."""
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, text.splitlines()))}
        pairs = ((ranks[t[:i]], ranks[t[i:]], rank, rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        return cls({v: k for k, v in ranks.items()}, pairs)

    @classmethod
    def from_tokenizer_json(cls, text: str) -> ByteBPE:
        """From a byte-level BPE tokenizer.json, whose vocabulary writes each byte as a visible character."""
        model = json.loads(text)["model"]
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        vocabulary = model["vocab"]
        tokens = {i: bytes(map(byte.__getitem__, t)) for t, i in vocabulary.items() if all(c in byte for c in t)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls(tokens, ((vocabulary[a], vocabulary[b], rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)))

    def _slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_RANK if it doesn't merge or a side is padding (-1)."""
        key, slot = (left.astype(np.int64) << 32) | right, self._slots(left, right)
        found = self.keys[slot]
        rank = np.where((found == key) & (left >= 0) & (right >= 0), self.ranks[slot], NO_RANK)
        open_ = np.flatnonzero((found != key) & (found != -1) & (left >= 0) & (right >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[open_]]
            hit = found == key[open_]
            rank[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return rank

    def _merge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the rows of a matrix padded with -1; returns it and the lengths."""
        out = np.full_like(ids, -1)
        row = np.arange(len(ids))
        rank = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while True:
            best = rank.argmin(1)
            lowest = rank[np.arange(len(rank)), best]
            done = lowest == NO_RANK
            if done.any():
                out[row[done], : ids.shape[1]] = ids[done]
                row, ids, rank, best, lowest = (x[~done] for x in (row, ids, rank, best, lowest))
            if not len(row):
                return out, (out >= 0).sum(1)
            # The merged id stands where the pair began; all behind it moves up.
            each = np.arange(len(ids))
            column = np.arange(ids.shape[1] - 1)
            ids = np.where(column > best[:, None], ids[:, 1:], ids[:, :-1])
            ids[each, best] = self.merged[lowest]
            if ids.shape[1] == 1:
                out[row, 0] = ids[:, 0]
                return out, (out >= 0).sum(1)
            rank = np.where(column[:-1] >= best[:, None], rank[:, 1:], rank[:, :-1])
            has = best > 0
            rank[each[has], best[has] - 1] = self.pair_ranks(ids[each[has], best[has] - 1], ids[each[has], best[has]])
            has = best < ids.shape[1] - 1
            rank[each[has], best[has]] = self.pair_ranks(ids[each[has], best[has]], ids[each[has], best[has] + 1])

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """Rank by pair, for single lookups."""
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), self.ranks[used].tolist(), strict=True))

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The merged ids of one long part, whose tokens form a linked list."""
        none, end = int(NO_RANK), len(ids)
        rank = [*self.pair_ranks(ids[:-1], ids[1:]).tolist(), none]  # of the pair that begins at each place
        ids, before, after = ids.tolist(), list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(r << 32) | at for at, r in enumerate(rank) if r != none]
        heapify(heap)
        while heap:
            lowest, at = divmod(heappop(heap), 1 << 32)
            if rank[at] != lowest:
                continue  # one side has merged with another token since
            gone = after[at]
            ids[at], ids[gone], rank[gone] = int(self.merged[lowest]), -1, none
            after[at] = following = after[gone]
            rank[at] = none
            if following < end:
                before[following] = at
            for left, right in ((before[at], at), (at, following)):
                if left >= 0 and right < end:
                    rank[left] = new = self.rank_of.get((ids[left] << 32) | ids[right], none)
                    if new != none:
                        heappush(heap, (new << 32) | left)
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, index of each text's first id and the end)."""
        start = split_parts(data, offsets)
        length = np.diff(np.append(start, len(data)))
        _, one, part = np.unique(words.span_codes(data, start, start + length), return_index=True, return_inverse=True)
        size, begin = length[one], start[one]
        counts, flat, position = np.ones(len(one), np.int64), [], np.zeros(len(one), np.int64)
        total, width = 0, 1
        while width < 2 * min(size.max(initial=0), LONGEST_ROW):  # lengths of 1, 2, 3-4, 5-8 and so on
            rows = np.flatnonzero((size > width // 2) & (size <= width))
            step = max(1, (1 << 18) // width)
            for some in (rows[i: i + step] for i in range(0, len(rows), step)):
                column = np.arange(width)
                inside = column < size[some, None]
                ids = np.where(inside, self.of_byte[data[np.minimum(begin[some, None] + column, len(data) - 1)]], np.int32(-1))
                if width > 1:
                    ids, counts[some] = self._merge(ids)
                position[some] = total + np.cumsum(counts[some]) - counts[some]
                flat.append(ids[ids >= 0])
                total += len(flat[-1])
            width *= 2
        for one in np.flatnonzero(size > LONGEST_ROW).tolist():
            flat.append(self._merge_long(self.of_byte[data[begin[one]: begin[one] + size[one]]]))
            position[one], counts[one] = total, len(flat[-1])
            total += len(flat[-1])
        flat = np.concatenate(flat) if flat else np.empty(0, np.int32)
        counts, position = counts[part], position[part]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(position - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(start, offsets)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def load(path_kind: str, text: str) -> ByteBPE:
    """The tokenizer a worker keeps between tasks."""
    return (ByteBPE.from_tokenizer_json if path_kind == "json" else ByteBPE.from_ranks)(text)


def read_vocabulary(path: str) -> tuple[str, str]:
    """The kind and text of a vocabulary file, read once by the driver; a few megabytes at most."""
    with open(path, encoding="utf-8") as file:
        return path.rpartition(".")[2], file.read()


def encoding(spark: SparkSession, vocabulary_path: str, use: Callable) -> Callable:
    """A function for mapInArrow over (doc_id, text): ``use(doc_ids, ids, first, bpe)`` of the encoded texts, some at a time.

    ``first`` has the index in ``ids`` of each text's first id, and the end. A null text is empty and has no ids."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(*vocabulary.value)
        for batch in batches:
            for low, data, offsets in words.pieces(batch.column(1), PIECE_BYTES):
                ids, first = bpe.encode(data, offsets)
                yield use(batch.column(0).slice(low, len(offsets) - 1), ids, first, bpe)
    return run


# Larger pieces hold more repeated parts; a piece takes about 100 times its size in memory.
PIECE_BYTES = 2 << 20


def _digests(doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray, bpe: ByteBPE) -> pa.RecordBatch:
    ids, rows = ids.tolist(), []
    number = lru_cache(None)(str)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        one = ids[a:b]
        rows.append((hashlib.sha256(" ".join(map(number, one)).encode()).hexdigest(), hashlib.sha256(bpe.decode(one)).hexdigest()))
    return pa.record_batch([doc_ids, pa.array(np.diff(first), pa.int64()), *(pa.array(x, pa.string()) for x in zip(*rows, strict=True))],
                           ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts per document, and digests of its token ids and of the text decoded from them."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = read(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encoding(spark, path, _digests), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
