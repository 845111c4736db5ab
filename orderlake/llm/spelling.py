"""Groups the spelling variants of a corpus around its frequent words.

Letters are hashed to a few symbols. Words one edit apart then have reduced
words at most one edit apart, so each word's neighbours are among the words
whose reduced form lies in the full one-edit neighbourhood of its own. Those are
found by an equality join on codes of reduced words and checked on the original
spelling. Very long words would have very large neighbourhoods; two of them
that are one edit apart agree in their first or second half, which is joined
instead."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.codefilter import CodeFilter
from orderlake.llm.tables import Workspace, read
from orderlake.llm.words import mix

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LONG_WORD = 40  # letters; pairs with a longer word are joined on halves
KEYS_AT_ONCE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def misspelled(doc_id: Column, run: Column, one_in: int = 31) -> Column:
    """``run``, without one letter in about one of ``one_in`` documents that hold it.

    The unsigned CRC-32 of ``doc_id:run`` picks both the documents and the letter."""
    crc = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    place = (crc % F.length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.length(run)))
    return F.when(crc % one_in == 0, shorter).otherwise(run)


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = 2) -> DataFrame:
    """(word, n) of all words in ``documents`` with typing slips, long and frequent enough."""
    run = F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0)))
    word = misspelled(F.col("doc_id"), F.translate("run", UPPER, LOWER))
    return (documents.select("doc_id", run.alias("run")).select(word.alias("word"))
            .where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def symbols_for(words: int, letters: int = LEAST_LETTERS) -> int:
    """So few symbols that the shortest words still have about eight reduced forms for each word."""
    return max(4, math.ceil((8 * max(words, 1)) ** (1 / letters)))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _code(total: np.ndarray, letters: int) -> np.ndarray:
    """A code of a reduced word from its polynomial and its length."""
    return mix(total + np.uint64(letters))


def _reduced(words: pa.Array, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indexes, matrix of their symbols, from 1) of the words of each length, in pieces of bounded size."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, KEYS_AT_ONCE // int(2 * size * symbols))
        for low in range(0, len(rows), step):
            some = rows[low: low + step]
            yield some, mix(letters[starts[some][:, None] + np.arange(size)]) % np.uint64(symbols) + np.uint64(1)


def _polynomials(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(powers of the base, sums of the first 0, 1, ... terms of each row)."""
    power = _powers(matrix.shape[1] + 2)
    sums = np.zeros((len(matrix), matrix.shape[1] + 1), np.uint64)
    np.cumsum(matrix * power[: matrix.shape[1]], axis=1, dtype=np.uint64, out=sums[:, 1:])
    return power, sums


def _reduced_codes(symbols: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(len(batch), np.uint64)
            for rows, matrix in _reduced(batch.column(0), symbols):
                codes[rows] = _code(_polynomials(matrix)[1][:, -1], matrix.shape[1])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(codes.view(np.int64))], ["word", "n", "code"])
    return run


def neighbourhood(matrix: np.ndarray, symbols: int) -> np.ndarray:
    """Per row the codes of the reduced word itself and of all words one edit from it."""
    rows, size = matrix.shape
    power, sums = _polynomials(matrix)
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    whole = sums[:, -1:]
    before, after = sums, whole - sums  # an edit before letter i keeps the first i terms
    signs = np.arange(1, symbols + 1, dtype=np.uint64)
    deleted = before[:, :-1] + after[:, 1:] * inverse
    replaced = (before[:, :-1] + after[:, 1:])[:, :, None] + power[:size, None] * signs
    inserted = (before + after * np.uint64(_BASE))[:, :, None] + power[: size + 1, None] * signs
    return np.concatenate([_code(whole, size), _code(deleted, size - 1), _code(replaced.reshape(rows, -1), size),
                           _code(inserted.reshape(rows, -1), size + 1)], axis=1)


def _neighbourhoods(symbols: int, present: CodeFilter):
    """(word, code) for each word and each code of its neighbourhood that some reduced word may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _reduced(batch.column(0), symbols):
                codes = neighbourhood(matrix, symbols)
                row, column = np.nonzero(present.holds(codes))
                found = codes[row, column]
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                yield pa.record_batch([batch.column(0).take(pa.array(rows[row[new]])), pa.array(found[new].view(np.int64))], ["word", "code"])
    return run


def _halves(longer: Column) -> Column:
    """Codes of the halves of a word that stay as they are when one letter changes, for pairs whose longer word has ``longer`` letters."""
    half = F.floor(longer / 2).cast("int")
    tail = (longer - half).cast("int")
    same = longer == F.length("word")
    return F.array(F.struct(longer.alias("longer"), F.lit("first").alias("half"), F.xxhash64(F.substring("word", F.lit(1), half)).alias("code"), same.alias("is_longer")),
                   F.struct(longer.alias("longer"), F.lit("last").alias("half"), F.xxhash64(F.substring("word", F.length("word") - tail + 1, tail)).alias("code"), same.alias("is_longer")))


def _long_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n) candidates of which the longer word has more than LONG_WORD letters."""
    size = F.length("word")
    halves = words.where(size >= LONG_WORD).select("word", "n", F.explode(F.concat(_halves(size), _halves(size + 1))).alias("half"))
    halves = halves.where(F.col("half.longer") > LONG_WORD).select("word", "n", "half.longer", "half.half", "half.code", "half.is_longer")
    other = halves.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "longer", "half", "code", F.col("is_longer").alias("near_longer"))
    return halves.join(other, ["longer", "half", "code"]).where("is_longer or near_longer").select("word", "near", "near_n").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): each word of the stored table ``words`` (word, n) with every other one edit from it."""
    total = words.count()
    symbols = symbols_for(total)
    short = words.where(F.length("word") <= LONG_WORD)
    reduced = short.mapInArrow(_reduced_codes(symbols), "word string, n long, code long")
    present = CodeFilter(reduced.select("code"), total)
    candidates = (short.select("word").mapInArrow(_neighbourhoods(symbols, present), "word string, code long")
                  .join(reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "code"), "code")
                  .select("word", "near", "near_n").unionByName(_long_pairs(words)))
    return candidates.where("word <> near").where(F.levenshtein("word", "near", 1) == 1)


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """(word, root) for each word of ``forms`` (word, form): the last form reached. Doubles the steps taken in each pass."""
    roots = work.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = work.keep(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, work: Workspace, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n; each word once).

    Two words are near if they differ by one inserted, deleted or replaced letter;
    n_near counts the near words. A word's form is its most frequent near word (the
    smallest of equally frequent ones) if that is at least ``times`` as frequent as
    the word, else null. root follows the forms to the last one; a word without a
    form is its own root. No words give no rows."""
    words = work.keep(words.select("word", "n"))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best_n = -F.col("best.order")
    linked = work.keep(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(best_n >= F.col("n") * times, F.struct(F.col("best.near").alias("form"), best_n.alias("form_n"))).alias("best")))
    roots = _roots(linked.where("best is not null").select("word", "best.form"), work)
    return linked.join(roots, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "best.form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants among the words of the table ``documents``.

    Words are runs of letters with A-Z in lower case, at least seven letters long
    and used twice or more. One letter is left out of about one word in 31, as typing slips do. Null and
    empty texts have no words; repeated texts count each time; other columns are ignored."""
    return spelling_variants(count_words(read(spark, data_dir, "documents")), Workspace(spark, "spelling"))
