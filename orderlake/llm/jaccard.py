"""Documents whose sets of word n-grams are alike: an exact Jaccard similarity join.

Two sets with similarity of at least t share an n-gram among their first
n - ceil(t n) + 1 members in any common order. With the order from rare to
frequent, few documents meet there by chance. Pairs that do are held against
bounds from their sizes, from the positions of the shared n-gram and from how
the rest of their n-grams is spread, and the survivors are compared exactly,
once each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import words
from orderlake.llm.components import connected_components
from orderlake.llm.counts import BLOCKS, as_blocks, collect_counts
from orderlake.llm.tables import Workspace, read, unused_name

# The n-gram frequencies that set the order are counted in so many hash slots,
# 8 MB for a corpus of any size. N-grams that share a slot only lose some order,
# never a pair.
SLOTS = 1 << 20
# Ranges of n-gram codes whose counts bound the overlap of two sets.
RANGES = 32


class NgramSets:
    """The distinct n-grams of some consecutive texts, by text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, n: int):
        found = words.split_words(data, offsets, fold_case=True)
        lengths = np.diff(found.first)
        texts = found.text_of()
        codes = words.ngram_codes(found.code, n)
        whole = np.arange(len(codes)) + n <= np.repeat(found.first[1:], lengths)[: len(codes)]
        text, code = texts[: len(codes)][whole], codes[whole]
        for short in np.flatnonzero((lengths > 0) & (lengths < n)):
            run = found.code[found.first[short]: found.first[short + 1]]
            text, code = np.append(text, short), np.append(code, words.ngram_codes(run, len(run)) + np.uint64(len(run)))
        order = np.lexsort((code, text))
        text, code = text[order], code[order]
        new = np.ones(len(code), bool)
        new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
        self.text, self.code = text[new], code[new]
        self.size = np.bincount(self.text, minlength=len(lengths))

    def digests(self) -> list[np.ndarray]:
        """Two 64-bit codes of each whole set; equal sets have equal codes."""
        ends = np.concatenate([[0], np.cumsum(self.size)])
        out = []
        for values in (self.code, words.mix(self.code + np.uint64(1))):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
            out.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
        return out


def _profiles(n: int):
    """Per text its id, set size and set digests; per task its n-gram counts by slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for low, data, offsets in words.pieces(batch.column(1)):
                sets = NgramSets(data, offsets, n)
                counts += np.bincount((sets.code >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
                rows = len(sets.size)
                empty = pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())
                yield pa.record_batch([batch.column(0).slice(low, rows), pa.array(sets.size, pa.int64()),
                                       *map(pa.array, sets.digests()), *empty], PROFILE_NAMES)
        if counts.any():
            yield pa.record_batch([*[pa.nulls(BLOCKS, pa.int64())] * 4, *as_blocks(counts)], PROFILE_NAMES)
    return run


PROFILE = "doc_id long, n_shingles long, digest_a long, digest_b long, block int, counts binary"
PROFILE_NAMES = ["doc_id", "n_shingles", "digest_a", "digest_b", "block", "counts"]


def _prefixes(n: int, percent: int, frequency):
    """Per text its set's digests, the rarest n-grams that any similar set must share, and its counts by range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in words.pieces(batch.column(1)):
                sets = NgramSets(data, offsets, n)
                rows, size = len(sets.size), sets.size
                order = np.lexsort((sets.code, frequency.value[(sets.code >> np.uint64(44)).astype(np.int64)], sets.text))
                keep = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
                rank = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
                prefix = sets.code[order][rank < np.repeat(keep, size)].view(np.int64)
                spread = np.bincount(sets.text * RANGES + (sets.code >> np.uint64(59)).astype(np.int64), minlength=rows * RANGES)
                yield pa.record_batch([batch.column(0).slice(low, rows), pa.array(size, pa.int64()), *map(pa.array, sets.digests()),
                                       words.list_column(prefix, keep), words.list_column(spread.astype(np.int32), np.full(rows, RANGES))],
                                      ["doc_id", "n_shingles", "digest_a", "digest_b", "prefix", "spread"])
    return run


def _verify(n: int, percent: int):
    """Keeps the pairs of texts whose n-gram sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (pa.compute.fill_null(batch.column(i), "") for i in (2, 3))
            alike = []
            for x, y in zip(left, right, strict=True):
                texts = [np.frombuffer(t.as_buffer() or b"", np.uint8) for t in (x, y)]
                sizes = np.cumsum([0, *map(len, texts)])
                sets = NgramSets(np.concatenate(texts), sizes, n)
                first = sets.size[0]
                both = len(np.intersect1d(sets.code[:first], sets.code[first:], assume_unique=True))
                alike.append(100 * both >= percent * (len(sets.code) - both))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return run


def similar_documents(documents: DataFrame, work: Workspace, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text, ...).

    Words are compared with A-Z in lower case. A text of fewer than ``n`` words
    counts as one n-gram; a null text or one without words has none and links
    with nothing. Documents link when their sets' Jaccard similarity is at least
    ``percent`` per cent; component_id is the smallest doc_id reachable by links.
    Rows that repeat a doc_id are one document with several texts. A row without
    a doc_id gets no component_id and links nothing. Other columns are ignored."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = work.keep(texts.mapInArrow(_profiles(n), PROFILE))
    frequency = spark.sparkContext.broadcast(collect_counts(profiles.where("block is not null").select("block", "counts"), SLOTS))
    rows = profiles.where("block is null").select("doc_id", "n_shingles", "digest_a", "digest_b")
    digest = ["digest_a", "digest_b", "n_shingles"]

    # Equal sets are one node from here on, so a group of copies costs one row.
    sets = work.keep(
        texts.where("doc_id is not null").mapInArrow(_prefixes(n, percent, frequency), "doc_id long, n_shingles long, digest_a long, digest_b long, prefix array<long>, spread array<int>")
        .where("n_shingles > 0").groupBy(*digest)
        .agg(F.min("doc_id").alias("node"), F.first("prefix").alias("prefix"), F.first("spread").alias("spread")))
    posts = sets.select("node", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("position", "ngram"))
    lists = posts.groupBy("ngram").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1")
    posts = work.keep(posts.join(lists, "ngram"))

    def matches(pairs: DataFrame) -> DataFrame:
        """The similar ones among (a, b), after the bounds from sizes and from the spread of n-grams."""
        side = sets.select("node", F.col("n_shingles").alias("size"), "spread")
        pairs = (pairs.join(side.toDF("a", "size_a", "spread_a"), "a").join(side.toDF("b", "size_b", "spread_b"), "b")
                 .where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
                 .where("aggregate(zip_with(spread_a, spread_b, (x, y) -> abs(x - y)), 0, (s, x) -> s + x)"
                        f" <= size_a + size_b - 2 * ceil({percent} * (size_a + size_b) / {100 + percent})")
                 .select("a", "b").distinct())
        text = texts.where("doc_id is not null")
        return work.keep(pairs.join(text.toDF("b", "text_b"), "b").join(text.toDF("a", "text_a"), "a")
                         .select("a", "b", "text_a", "text_b").mapInArrow(_verify(n, percent), "a long, b long"))

    # First each member of a list against one leader. That settles a group of
    # near copies in as many pairs as it has members.
    links = matches(posts.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())
    found = connected_components(links, work)
    # Then every pair in a list that is not yet connected: at least one of the
    # two lies outside the leader's component.
    known = posts.join(found, posts.node == found.node, "left").select(posts["*"], F.coalesce("component", posts.node).alias("component"))
    leaders = known.where("node = leader").select("ngram", F.col("component").alias("main")).distinct()
    known = known.where("members > 2 and node <> leader")
    outside = known.join(leaders, "ngram").where("component <> main").select(
        "ngram", F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("position").alias("at_a"), F.col("component").alias("of_a"))
    inside = known.select("ngram", F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("position").alias("at_b"), F.col("component").alias("of_b"))
    rest = outside.join(inside, "ngram").where(
        f"of_a <> of_b and 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
        f" and {100 + percent} * (least(size_a - at_a, size_b - at_b)) >= {percent} * (size_a + size_b)")
    more = matches(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    # A doc_id that repeats with different texts joins the nodes of its texts.
    nodes = sets.select(*digest, "node")
    member = rows.join(nodes, digest, "left")
    repeated = rows.where("n_shingles > 0").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null")
    own = member.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.unionByName(more).unionByName(own), work)
    return (member.join(found, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id")))


def one_of_each_group(documents: DataFrame, work: Workspace, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, ...) that stay when of each group of similar ones only the smallest doc_id does.

    Of rows that repeat a doc_id one stays; rows without a doc_id and texts without words all stay."""
    groups = work.keep(similar_documents(documents, work, n, percent))
    helper = unused_name(documents)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")).select(F.struct("doc_id", "rows").alias(helper))
    found = documents.join(kept, F.col("doc_id") == F.col(f"{helper}.doc_id"))
    return (found.where(f"{helper}.rows = 1").drop(helper)
            .unionByName(found.where(f"{helper}.rows > 1").drop(helper).dropDuplicates(["doc_id"]))
            .unionByName(documents.where("doc_id is null")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: five-word shingles, similarity of 0.8 or more."""
    return similar_documents(read(spark, data_dir, "documents"), Workspace(spark, "similar-documents"))
