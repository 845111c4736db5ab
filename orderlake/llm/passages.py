"""Removes passages that an earlier document has already.

Any window of so many words contains the word group with the least hash among
its groups of five. That anchor is the same wherever the window stands, so equal
windows meet through equal anchors. Anchors found in one document only are
dropped. Around the others the words are sent to shards by anchor; each shard
builds an FM-index of its distinct stretches of words and searches all windows in
it for the earliest document that has them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm import words
from orderlake.llm.fm_index import FMIndex
from orderlake.llm.tables import Workspace, read, unused_name

WINDOW = 13
ANCHOR = 5
# Anchors in more places than this are too many for one shard: their windows are
# sent one by one, by the hash of the whole window.
CROWDED = 2_000
SHARD_ROWS = 20_000
SEEN = 500_000  # stretches a task remembers having sent


class Windows:
    """Windows of some texts and the anchor of each, in runs that share an anchor."""

    def __init__(self, found: words.Words, window: int):
        self.window = window
        groups = window - ANCHOR + 1
        hashes = words.ngram_codes(found.code, ANCHOR)
        count = max(0, len(found.code) - window + 1)
        best, self.anchor = np.zeros(count, np.int64), np.array(hashes[:count])
        for i in range(1, groups):
            other = hashes[i: i + count]
            best = np.where(other < self.anchor, i, best)
            self.anchor = np.minimum(other, self.anchor)
        text = found.text_of()
        place = best + np.arange(count)
        self.start = np.flatnonzero(np.arange(count) + window <= found.first[1:][text[:count]])
        place, text = place[self.start], text[self.start]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
        self.run = np.flatnonzero(new)  # first window of each run
        self.text = text[self.run]
        self.length = np.diff(np.append(self.run, len(place)))
        self.first = self.start[self.run]
        self.hash = self.anchor[self.first]


def _anchors(window: int):
    """One row for each run of windows: its anchor, text, first word, and whether it is the text's first with this anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in words.pieces(batch.column(2)):
                found = words.split_words(data, offsets, fold_case=False)
                runs = Windows(found, window)
                row = pa.array(low + runs.text)
                new = np.zeros(len(runs.hash), bool)
                new[np.unique(np.rec.fromarrays([runs.text, runs.hash]), return_index=True)[1]] = True
                yield pa.record_batch([pa.array(runs.hash.view(np.int64)), batch.column(0).take(row), batch.column(1).take(row),
                                       pa.array((runs.first - found.first[runs.text]).astype(np.int32)), pa.array(new)], ["anchor", "id", "text_hash", "at", "new"])
    return run


STRETCH = "id long, text_hash long, at int, route long, stretch long, words binary"


def _stretches(window: int):
    """The stretch of words of each wanted run of windows, of (id, text_hash, text, runs: array of (at, crowded)).

    A task sends the words and the route of equal stretches once; the other rows have null there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            wanted = batch.column(3)
            ends = wanted.offsets.to_numpy()
            places = wanted.flatten()
            places_at, places_crowded = places.field(0).to_numpy(), places.field(1).to_numpy(zero_copy_only=False)
            for low, data, offsets in words.pieces(batch.column(2)):
                found = words.split_words(data, offsets, fold_case=False)
                runs = Windows(found, window)
                rows = len(offsets) - 1
                some = slice(ends[low] - ends[0], ends[low + rows] - ends[0])
                text = np.repeat(np.arange(rows), np.diff(ends[low: low + rows + 1]))
                first = found.first[text] + places_at[some]
                which = np.searchsorted(runs.first, first)
                crowded, length, route = places_crowded[some], runs.length[which], runs.hash[which]
                # A crowded run falls apart into its windows.
                parts = np.where(crowded, length, 1)
                index = np.repeat(np.arange(len(first)), parts)
                begin = first[index] + np.arange(len(index)) - np.repeat(np.cumsum(parts) - parts, parts)
                size = np.where(crowded[index], 1, length[index]) + window - 1
                code = found.code
                sums = _sequence_codes(code, begin, size)
                fresh = np.zeros(len(sums), bool)
                fresh[np.unique(sums, return_index=True)[1]] = True
                fresh &= ~np.isin(sums, seen)
                seen = np.concatenate([seen if len(seen) < SEEN else seen[:0], sums[fresh]])
                start, length = begin[fresh], size[fresh]
                flat = code.astype(np.uint32)[np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]
                bounds = pa.array(4 * np.concatenate([[0], np.cumsum(length)]), pa.int32())
                binary = pa.Array.from_buffers(pa.binary(), len(length), [None, bounds.buffers()[1], pa.py_buffer(flat.tobytes())])
                row = pa.array(low + text[index])
                yield pa.record_batch([batch.column(0).take(row), batch.column(1).take(row), pa.array((begin - found.first[text[index]]).astype(np.int32)),
                                       pa.array(np.where(crowded[index], sums, route[index]).view(np.int64), mask=~fresh), pa.array(sums.view(np.int64)),
                                       binary.take(pa.array(np.cumsum(fresh) - 1, mask=~fresh))],
                                      ["id", "text_hash", "at", "route", "stretch", "words"])
    return run


def _sequence_codes(code: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit code of each stretch of words."""
    total = size.astype(np.uint64)
    for i in range(int(size.max(initial=0))):
        inside = i < size
        total[inside] = words.mix(total[inside] * np.uint64(31) + code[begin[inside] + i])
    return total


def _earliest(window: int):
    """For each window of a shard's distinct stretches, the least doc_id that has it."""
    def run(shard: pa.Table) -> pa.Table:
        owner = shard["id"].to_numpy()
        sizes = np.array([len(x) for x in shard["words"].to_pylist()]) // 4
        codes = np.frombuffer(b"".join(shard["words"].to_pylist()), np.uint32)
        symbols = np.unique(codes, return_inverse=True)[1] + 1
        ends = np.cumsum(sizes)
        text = np.insert(symbols, ends, 0)  # a border behind each stretch
        stretch = np.repeat(np.arange(len(sizes)), sizes + 1)
        index = FMIndex(text, window)
        count = sizes - window + 1
        begin = np.repeat(ends - sizes + np.arange(len(sizes)), count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        low, high = index.search(text[begin[:, None] + np.arange(window)])
        first = np.append(owner[stretch[index.suffixes]], np.iinfo(np.int64).max)
        least = owner[np.repeat(np.arange(len(sizes)), count)]
        more = high - low > 1
        if more.any():
            spans, back = np.unique(np.column_stack([low[more], high[more]]), axis=0, return_inverse=True)
            least[more] = np.minimum.reduceat(first, spans.ravel())[::2][back.ravel()]
        return pa.table({"stretch": shard["stretch"], "earliest": words.list_column(least, count)})
    return run


def _cut(window: int, text_column: int):
    """Removes the words of the windows that start at ``starts``, the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            starts = pa.compute.fill_null(pa.compute.list_value_length(batch.column(-1 + batch.num_columns)), 0).to_numpy()
            lists = batch.column(-1 + batch.num_columns)
            for low, data, offsets in words.pieces(batch.column(text_column)):
                found = words.split_words(data, offsets, fold_case=False)
                counts.append(np.diff(found.first))
                for i in range(len(offsets) - 1):
                    gone = 0
                    if starts[low + i]:
                        a, b = found.first[i], found.first[i + 1]
                        covered = np.zeros(b - a + 1, np.int64)
                        at = lists[low + i].values.to_numpy()
                        np.add.at(covered, at, 1)
                        np.add.at(covered, at + window, -1)
                        drop = np.cumsum(covered)[:-1] > 0
                        edges = np.append(found.start[a:b], offsets[i + 1])
                        keep = np.ones(offsets[i + 1] - offsets[i], bool)
                        for x in np.flatnonzero(drop):
                            keep[edges[x] - offsets[i]: edges[x + 1] - offsets[i]] = False
                        texts.append(data[offsets[i]: offsets[i + 1]][keep].tobytes().decode())
                        gone = int(drop.sum())
                    else:
                        texts.append(batch.column(text_column)[low + i].as_py())
                    removed.append(gone)
            if len(batch):
                columns = [*batch.columns[:-1]]
                columns[text_column] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(counts), pa.int64()), pa.array(removed, pa.int64())],
                                                 [*batch.schema.names[:-1], "n_words", "n_removed"])
    return run


def remove_repeated_passages(documents: DataFrame, work: Workspace, window: int = WINDOW) -> DataFrame:
    """``documents`` (doc_id, text, ...) without the words of every ``window`` that also starts in a document with a smaller doc_id.

    Adds n_words (before) and n_removed; columns of these names are replaced. What is
    left keeps its spacing. Windows are judged on the input. Texts that are null,
    empty or shorter than a window are left alone, and so are rows without a doc_id,
    which also make no other text lose words. Rows that repeat a doc_id don't affect each other."""
    documents = documents.drop("n_words", "n_removed").withColumn("text", F.col("text").cast("string"))
    key, helper = ["id", "text_hash"], unused_name(documents)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    anchors = texts.mapInArrow(_anchors(window), "anchor long, id long, text_hash long, at int, new boolean")
    shared = anchors.where("new").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    # A stored step lets go of its shuffles: anchors, stretches and texts don't take up disk at the same time.
    runs = work.keep(anchors.join(shared.select("anchor", (F.col("n") > CROWDED).alias("crowded")), "anchor").groupBy(*key)
                     .agg(F.sort_array(F.collect_set(F.struct("at", "crowded"))).alias("runs")))
    stretches = work.keep(texts.dropDuplicates(key).join(runs, key).select(*key, "text", "runs").mapInArrow(_stretches(window), STRETCH))

    distinct = stretches.groupBy("stretch").agg(F.min("id").alias("id"), F.first("route", True).alias("route"), F.first("words", True).alias("words"))
    shards = max(1, stretches.count() // SHARD_ROWS)
    earliest = distinct.groupBy(F.pmod("route", F.lit(shards)).alias("shard")).applyInArrow(_earliest(window), "stretch long, earliest array<long>")
    starts = F.expr("filter(transform(earliest, (x, i) -> if(x < id, at + i, null)), x -> x is not null)")
    found = work.keep(stretches.select(*key, "at", "stretch").join(earliest, "stretch").select(*key, starts.alias("starts"))
                      .where("size(starts) > 0").groupBy(*key).agg(F.flatten(F.collect_list("starts")).alias("starts")))
    found = found.select(F.struct(*key, "starts").alias(helper))
    joined = (documents.join(found, (F.col("doc_id") == F.col(f"{helper}.id")) & (F.xxhash64("text") == F.col(f"{helper}.text_hash")), "left")
              .withColumn(helper, F.col(f"{helper}.starts")))
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut(window, documents.columns.index("text")), schema)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 13 words or more that an earlier document has: word counts and a digest of the rest."""
    left = remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"), Workspace(spark, "passages"))
    kept = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != ""), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
