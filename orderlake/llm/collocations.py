"""Phrases whose words belong together, the best of each language.

A phrase's score compares its count with those of its parts. No phrase that
starts with a given one can be more frequent than that, so counts of prefixes
bound the scores of all longer phrases. The search grows the phrases of the
best bounds first, and ends when no open bound reaches the last place of the list.

Frequent words and word pairs are found first, by codes. Only stretches of text
in which every pair of neighbours is frequent can hold longer frequent phrases,
so the growth reads those, with equal stretches counted as one."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import words
from orderlake.llm.codefilter import CodeFilter
from orderlake.llm.tables import Workspace, read

PIECE_BYTES = 4_000_000
RANGE_BYTES = 1 << 24  # of text, per range of codes
LONGEST = 4
STRETCH = 0  # the size under which stretches are stored; other sizes are numbers of words
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORD_BYTES = ~BREAKS & ~np.isin(np.arange(256), [0x09, 0x20])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
COUNTED = "lang string, size int, phrase string, n long"


class Phrases:
    """The words of some consecutive texts, and codes of their phrases by language."""

    def __init__(self, langs: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.data = LOWER[data]
        self.words = words.split_words(self.data, offsets, fold_case=False, word_bytes=WORD_BYTES)
        self.text = self.words.text_of()
        self.langs = pc.fill_null(langs, "und").to_pylist()
        seeds = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(self.langs)}
        self.seed = np.array([seeds[x] for x in self.langs], np.uint64)[self.text]
        breaks = np.concatenate([[0], np.cumsum(BREAKS[self.data])])
        start, end = self.words.start, self.words.end
        self.joined = (breaks[start[1:]] == breaks[end[:-1]]) & (self.text[1:] == self.text[:-1])

    def codes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(code of the phrase of ``size`` words at each word, whether there is one)."""
        codes = words.ngram_codes(self.words.code, size)
        whole = np.ones(len(codes), bool)
        for i in range(size - 1):
            whole &= self.joined[i: i + len(codes)]
        return words.mix(codes + self.seed[: len(codes)] + np.uint64(size)), whole

    def spell(self, first: np.ndarray, size: np.ndarray | int) -> list[str]:
        """The phrases of ``size`` words from the given words on, with one blank between words."""
        spans = zip(self.words.start[first].tolist(), self.words.end[first + size - 1].tolist(), strict=True)
        return [b" ".join(self.data[a:b].tobytes().split()).decode("utf-8", "replace") for a, b in spans]

    def counted(self, first: np.ndarray, codes: np.ndarray, size: int, times: np.ndarray | None = None) -> pa.RecordBatch:
        """Counts of the phrases at the given words; ``times`` has how often each text occurs."""
        _, at, phrase = np.unique(codes, return_index=True, return_inverse=True)
        weights = None if times is None else times[self.text[first]]
        n = np.bincount(phrase, weights, len(at)).astype(np.int64)
        return self.rows([self.langs[i] for i in self.text[first[at]]], size, self.spell(first[at], size), n)

    @staticmethod
    def rows(langs: list[str], size: int, phrases: list[str | None], n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(langs, pa.string()), pa.array([size] * len(langs), pa.int32()), pa.array(phrases, pa.string()), pa.array(n, pa.int64())],
                               ["lang", "size", "phrase", "n"])


def _code_counts(bits: int):
    """Codes of words and word pairs with their counts, by range of codes."""
    bounds = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in words.pieces(batch.column(1), PIECE_BYTES):
                found = Phrases(batch.column(0).slice(low, len(offsets) - 1), data, offsets)
                codes = np.concatenate([code[whole] for code, whole in map(found.codes, (1, 2))])
                codes, n = np.unique(codes, return_counts=True)
                cuts = [0, *np.searchsorted(codes, bounds), len(codes)]
                out = [(i, codes[a:b].tobytes(), n[a:b].astype(np.uint32).tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                if out:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["range", "codes", "counts"])
    return run


def _frequent(least: int):
    def run(group: pa.Table) -> pa.Table:
        codes, n = (np.frombuffer(b"".join(group[c].to_pylist()), t) for c, t in (("codes", np.uint64), ("counts", np.uint32)))
        codes, at = np.unique(codes, return_inverse=True)
        return pa.table({"code": codes[np.bincount(at, n) >= least].view(np.int64)})
    return run


def _spelled(frequent: CodeFilter):
    """Counts of frequent words and pairs, of all words of a language (without a phrase), and the stretches that longer phrases may lie in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in words.pieces(batch.column(1), PIECE_BYTES):
                found = Phrases(batch.column(0).slice(low, len(offsets) - 1), data, offsets)
                totals: dict[str, int] = {}
                for lang, n in zip(found.langs, np.diff(found.words.first).tolist(), strict=True):
                    totals[lang] = totals.get(lang, 0) + n
                yield Phrases.rows(list(totals), 1, [None] * len(totals), np.array(list(totals.values()), np.int64))
                for size in (1, 2):
                    codes, whole = found.codes(size)
                    first = np.flatnonzero(whole & frequent.holds(codes))
                    yield found.counted(first, codes[first], size)
                linked = np.zeros(len(codes) + 2, np.int8)
                linked[1:-1][first] = 1
                edge = np.diff(linked)
                first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                long = last - first > 1
                first, size = first[long], (last - first)[long] + 1
                yield Phrases.rows([found.langs[i] for i in found.text[first]], STRETCH, found.spell(first, size), np.ones(len(first), np.int64))
    return run


def _longer(wanted: CodeFilter):
    """Counts of the phrases of three words or more that are wanted, or are a wanted one with one more word at either end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in words.pieces(batch.column(1), PIECE_BYTES):
                found = Phrases(batch.column(0).slice(low, len(offsets) - 1), data, offsets)
                times = batch.column(2).slice(low, len(offsets) - 1).to_numpy()
                parts = wanted.holds(found.codes(2)[0])
                for size in range(3, LONGEST + 1):
                    codes, whole = found.codes(size)
                    same = wanted.holds(codes)
                    first = np.flatnonzero(whole & (same | parts[: len(codes)] | parts[1: len(codes) + 1]))
                    yield found.counted(first, codes[first], size, times)
                    parts = same
    return run


def _phrase_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, data, offsets in words.pieces(batch.column(1), PIECE_BYTES):
            found = Phrases(batch.column(0).slice(low, len(offsets) - 1), data, offsets)
            size, out = np.diff(found.words.first), np.zeros(len(offsets) - 1, np.uint64)
            for n in range(2, LONGEST):
                out[size == n] = found.codes(n)[0][found.words.first[:-1][size == n]]
            yield pa.record_batch([pa.array(out.view(np.int64))], ["code"])


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _graded(counts: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut (null while a part is uncounted), its bound, and the count of its best extension."""
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = counts.where("size > 1").select("lang", "phrase", "size", "n", "grown", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    left, right = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - size)")
    cuts = (cuts.withColumn("part", left).join(part, ["lang", "part"], "left").withColumnRenamed("part_n", "l")
            .withColumn("part", right).join(part, ["lang", "part"], "left").withColumnRenamed("part_n", "r"))

    def score(rest: str) -> Column:
        return F.expr(f"cast(n as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + {rest})")
    graded = cuts.groupBy("lang", "phrase", "size", "n", "grown").agg(
        F.min(F.struct(score("r").alias("score"), "k", "l", "r")).alias("cut"), F.count_if(F.col("r").isNull()).alias("uncounted"), F.min(score("n")).alias("bound"))
    longer = counts.where("size > 2").select("lang", "n", F.expr(
        "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) phrase"))
    return graded.join(longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer_n")), ["lang", "phrase"], "left").select(
        "lang", "phrase", "size", "n", "grown", F.when(F.col("uncounted") == 0, F.col("cut")).alias("cut"), "bound", "longer_n")


def _place(values: DataFrame, place: int) -> DataFrame:
    """(lang, last): the value at the given place of each language's ``value`` in descending order, if it has so many. Values are scores, so they are few."""
    down = Window.partitionBy("lang").orderBy(F.desc("value"))
    counted = values.groupBy("lang", "value").count().withColumn("so_far", F.sum("count").over(down))
    return counted.where(F.col("so_far") >= place).groupBy("lang").agg(F.max("value").alias("last"))


def collocations(documents: DataFrame, work: Workspace, top: int = 2000, least: int = 30, inside: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language in ``documents`` (lang, text, ...).

    Phrases are 2 to 4 words that follow each other without ``.,;:!?`` or a line
    break between them, with A-Z in lower case, and occur ``least`` times or more. A phrase
    cut in two scores 2,000,000 times its count a over the sum of its parts' counts l and r,
    rounded down; the lowest-scoring cut counts, the first of equal ones. Phrases that
    occur inside one longer phrase in ``inside`` per cent of cases or more are left out. n counts the
    language's words. Equal scores are ranked by count, then by phrase. Texts without a language
    are grouped as ``und``; null and empty texts have no words, and repeated rows count each time."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, (size // RANGE_BYTES).bit_length())
    codes = work.keep(texts.mapInArrow(_code_counts(bits), "range int, codes binary, counts binary").groupBy("range").applyInArrow(_frequent(least), "code long"))
    spelled = work.keep(_summed(texts.mapInArrow(_spelled(CodeFilter(codes, codes.count())), COUNTED)))
    stretches = spelled.where(F.col("size") == STRETCH).select("lang", "phrase", "n")
    totals = spelled.where("phrase is null").select("lang", F.col("n").alias("total"))
    counts = spelled.where((F.col("size") > 0) & F.col("phrase").isNotNull() & (F.col("n") >= least)).withColumn("grown", F.lit(False))

    batch = 2 * top
    while True:
        graded = work.keep(_graded(counts))
        done = (F.col("grown") | (F.col("size") == LONGEST)) & F.col("cut").isNotNull()
        apart = F.col("longer_n").isNull() | (F.col("longer_n") * 100 < F.col("n") * inside)
        settled = graded.where(done & apart)
        last = _place(settled.select("lang", F.col("cut.score").alias("value")), top)
        reached = F.col("value") >= F.coalesce("last", F.lit(0))
        still = graded.where(~done).withColumn("value", F.col("bound")).join(F.broadcast(last), "lang", "left").where(reached).drop("last")
        still = work.keep(still.join(F.broadcast(_place(still, batch)), "lang", "left").where(reached).select("lang", "phrase", "size"))
        expected = still.count()
        if not expected:
            break
        batch *= 8
        # A phrase of the greatest length lacks only the count of its last words.
        wanted = still.select("lang", F.when(F.col("size") == LONGEST, F.substring_index("phrase", " ", 1 - LONGEST)).otherwise(F.col("phrase")).alias("phrase"))
        found = stretches.mapInArrow(_longer(CodeFilter(wanted.mapInArrow(_phrase_codes, "code long"), expected)), COUNTED)
        grown = counts.join(still.select("lang", "phrase", F.lit(True).alias("now")), ["lang", "phrase"], "left").select(
            "lang", "size", "phrase", "n", (F.col("grown") | F.col("now").isNotNull()).alias("grown"))
        counts = work.keep(grown.unionByName(_summed(found).where(F.col("n") >= least).withColumn("grown", F.lit(False)))
                           .groupBy("lang", "size", "phrase").agg(F.max("n").alias("n"), F.max("grown").alias("grown")))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    listed = settled.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score").join(F.broadcast(last), "lang", "left").where("score >= coalesce(last, 0)")
    # Many phrases may share the last score: each part of them is ranked first.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    listed = listed.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    listed = listed.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return listed.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in the table ``documents``; null and empty texts have none,
    repeated texts count each time, and other columns are ignored."""
    return collocations(read(spark, data_dir, "documents"), Workspace(spark, "collocations"))
