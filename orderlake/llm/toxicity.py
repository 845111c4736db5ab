"""Scores texts for toxicity after undoing disguised spelling.

Insults are often written with digits for letters, letters drawn out or blanks
between them ("1d10t", "idiiiot", "i d i o t"). Such words span a lattice of
possible letters; the Viterbi path through it that a character model of the
whole corpus finds likeliest is the restored word. Letters with blanks between
them may be several words; a second Viterbi path, over the words of the labelled
texts, places the breaks. Restored texts are scored by the beginnings of their
words, which also catch inflected and compound forms, and by short words as a
whole: each has the share of toxic texts among the labelled ones that hold it, and
a logistic regression weighs the strongest of a text."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm import counts, words
from orderlake.llm.tables import Workspace, read

# Letters that each sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SIGN = "[" + re.escape("".join(SIGNS)) + "]"
LETTER = r"[^\W\d_]"
DISGUISED = re.compile(
    rf"(?<![^\W_])(?:[^\W_][ .*_-]){{2,}}[^\W_](?![^\W_])"  # single letters with something between them
    rf"|(?<!\w){LETTER}*+{SIGN}++{LETTER}(?:{LETTER}|{SIGN})*+"
    rf"|(?<!{LETTER}){LETTER}*?({LETTER})\1\1{LETTER}*+"
    # Long runs of signs before no letter, which are taken whole so that no search starts at each of their signs.
    rf"|(?P<signs>(?={SIGN}{{16,}}+(?!{LETTER})){SIGN}+(?={SIGN}))")
COUNTED_WORDS = 500_000  # distinct words that a task counts before it passes them on
LONGEST_CACHED = 64  # letters of a disguised word that is worth remembering
BETWEEN = re.compile(r"[ .*_-]")
ALPHABET = 64  # the border, a to z, and classes of other letters
UNKNOWN_LETTER = -math.log(10)  # log probability of each letter of an unknown word
SUBSTITUTED = -1.0  # log probability that a sign stands for a letter

BEGINNINGS = (4, 5, 6)  # bytes; shorter words count whole
EVIDENCE = 3  # toxic texts that hold a beginning, at least
RAREST = 2e-7  # share of all words or texts below which one is unknown, so that what a task holds stays bounded
PRIOR = 6.0  # weight of the overall toxic share in each beginning's own, in texts
STRONGEST = 3
WORD_BYTES = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def letter_class(letter: str) -> int:
    code = ord(letter)
    return code - 96 if 97 <= code <= 122 else 27 + code % (ALPHABET - 27)


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three letter classes in a row, over all words."""
    is_letter = np.array([chr(i).isalpha() for i in range(0x3000)])
    total = np.zeros(ALPHABET ** 3, np.int64)
    for batch in batches:
        for _, data, _ in words.pieces(batch.column(0)):
            point = np.frombuffer((" " + data.tobytes().decode().lower() + " ").encode("utf-32-le"), np.uint32)
            other = 27 + point % (ALPHABET - 27)
            kind = np.where((point >= 97) & (point <= 122), point - 96, np.where(is_letter[np.minimum(point, 0x2FFF)] , other, 0)).astype(np.int64)
            before = np.concatenate([[0], kind[:-2]]) * (kind[:-1] > 0)  # a border hides what stands before it
            total += np.bincount((before * ALPHABET + kind[:-1]) * ALPHABET + kind[1:], minlength=ALPHABET ** 3)
    yield pa.record_batch([*counts.as_blocks(total)], ["block", "counts"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log probability of a letter class after two others, from all texts (text)."""
    total = counts.collect_counts(texts.mapInArrow(_count_letters, counts.SCHEMA), ALPHABET ** 3).reshape((ALPHABET,) * 3)
    return np.log((total + 0.1) / (total + 0.1).sum(2, keepdims=True)).astype(np.float32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(total, pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column(0):
            total.update(re.findall(f"{LETTER}+", (text.as_py() or "").lower()))
        if len(total) > COUNTED_WORDS:
            yield counted()
            total.clear()
    yield counted()


def _fewest(total: int) -> int:
    """Occurrences among ``total`` from which on a word or a beginning is known."""
    return max(EVIDENCE, math.ceil(RAREST * total))


class Spelling(NamedTuple):
    """Log probabilities of letter classes after two others, and of words."""
    letters: np.ndarray
    words: dict[str, float]
    unknown: float  # log probability of an unknown word, before its letters
    lengths: list[int]  # that words have

    @classmethod
    def learn(cls, texts: DataFrame, labelled: DataFrame, work: Workspace) -> Spelling:
        """Letters come from all ``texts``, words from the ``labelled``; a word rarer than EVIDENCE can't be evidence."""
        found = work.keep(labelled.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
        total = found.agg(F.sum("n")).first()[0] or 1
        known = found.where(F.col("n") >= _fewest(total)).toArrow()
        count = dict(zip(known["word"].to_pylist(), known["n"].to_pylist(), strict=True))
        return cls(letter_model(texts), {w: math.log(n / total) for w, n in count.items()}, -math.log(total), sorted(set(map(len, count))))

    def split(self, letters: str) -> str:
        """Letters with the likeliest word breaks."""
        best, unknown = [(0.0, 0)], (-math.inf, 0)
        for end in range(1, len(letters) + 1):
            # An unknown word grows by a letter or begins with this one.
            unknown = max((unknown[0] + UNKNOWN_LETTER, unknown[1]), (best[-1][0] + self.unknown + UNKNOWN_LETTER, end - 1))
            known = ((best[end - n][0] + self.words[letters[end - n: end]], end - n)
                     for n in self.lengths if n <= end and letters[end - n: end] in self.words)
            best.append(max([unknown, *known]))
        found, end = [], len(letters)
        while end:
            start = best[end][1]
            found.append(letters[start:end])
            end = start
        return " ".join(reversed(found))


def restore_word(word: str, spelling: Spelling) -> str:
    """The likeliest text behind a disguised word: the Viterbi path over (last two letters), with signs read as
    letters and drawn-out letters once or twice. Letters with something between them are split into words."""
    letters = BETWEEN.sub("", word.lower())
    spaced = len(letters) < len(word)
    units = [(m[1], len(m[0])) for m in re.finditer(r"(.)\1*", letters, re.DOTALL)]
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for sign, count in [*units, ("", 1)]:
        best: dict[tuple[int, int], tuple[float, tuple]] = {}
        for letter in SIGNS.get(sign, sign) or [""]:
            # Of two equal letters that stand apart, one may end a word and one begin the next.
            for times in (1,) if count == 1 else (2,) if spaced and count == 2 else (1, 2):
                for (a, b), (score, before) in paths.items():
                    score += SUBSTITUTED if sign in SIGNS else 0.0
                    for _ in range(times):
                        code = letter_class(letter) if letter else 0
                        score += float(spelling.letters[a, b, code])
                        a, b = b, code
                    if (a, b) not in best or score > best[a, b][0]:
                        best[a, b] = score, (letter * times, before)
        paths = best
    _, path = max(paths.values(), key=lambda x: x[0])
    found = []
    while path:
        letter, path = path
        found.append(letter)
    text = "".join(reversed(found))
    return spelling.split(text) if spaced else text


def _suspect(data: np.ndarray) -> bool:
    """Whether the bytes of a text may hold a disguised word: a sign before a letter, a byte three times or letters standing alone."""
    letter, sign = WORD_BYTES[data], np.isin(data, SIGN_BYTES)
    either = letter | sign
    return bool((sign[:-1] & letter[1:]).any() or (letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])).any()
                or (either[:-4] & ~either[1:-3] & either[2:-2] & ~either[3:-1] & either[4:]).any())


SIGN_BYTES = np.frombuffer("".join(SIGNS).encode(), np.uint8)


def restorer(spelling: Spelling):
    """A function that restores all disguised words of a text."""
    cached = lru_cache(100_000)(lambda word: restore_word(word, spelling))

    def restore_match(match: re.Match) -> str:
        word = match[0]
        return word if match["signs"] else cached(word) if len(word) <= LONGEST_CACHED else restore_word(word, spelling)

    def restore(text: str) -> str:
        return DISGUISED.sub(restore_match, text)
    return restore


def _beginnings(column: pa.Array, restore) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, texts, text index, code) of the word beginnings and short words in restored texts."""
    for low, data, offsets in words.pieces(column):
        texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        if any(changed := [_suspect(t) for t in texts]):
            texts = [np.frombuffer(restore(t.tobytes().decode()).encode(), np.uint8) if c else t for t, c in zip(texts, changed, strict=True)]
            data, offsets = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = words.split_words(data, offsets, True, WORD_BYTES)
        word, size = np.nonzero((found.end - found.start)[:, None] >= np.array(BEGINNINGS))
        start, text = found.start[word], found.text_of()
        short = found.end - found.start < min(BEGINNINGS)
        code = words.span_codes(data, start, start + np.array(BEGINNINGS)[size], True)
        yield low, len(texts), np.concatenate([text[word], text[short]]), np.concatenate([code, found.code[short]])


class Classifier(NamedTuple):
    """Toxic and all labelled texts by word beginning, and the weights of the strongest shares."""
    spelling: Spelling
    code: np.ndarray
    toxic: np.ndarray
    texts: np.ndarray
    share: float
    weights: np.ndarray

    def strongest(self, rows: int, text: np.ndarray, code: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
        """Log odds of each text's STRONGEST highest toxic shares. With a ``label``, the text's own vote is left out."""
        out = np.full((rows, STRONGEST), self.share)
        if len(self.code):
            known = np.zeros(1 << 16, bool)  # most beginnings are told apart by 16 bits already
            known[self.code >> np.uint64(48)] = True
            maybe = known[code >> np.uint64(48)]
            text, code = text[maybe], code[maybe]
            at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
            hit = self.code[at] == code
            text, at = text[hit], at[hit]
            toxic, texts = self.toxic[at].astype(float), self.texts[at].astype(float)
            if label is not None:
                toxic, texts = toxic - label[text], texts - 1
            share = (toxic + PRIOR * self.share) / (texts + PRIOR)
            pair = np.unique(np.rec.fromarrays([text, -share, at]))
            rank = np.arange(len(pair)) - np.searchsorted(pair.f0, pair.f0)
            keep = rank < STRONGEST
            out[pair.f0[keep], rank[keep]] = np.maximum(self.share, -pair.f1[keep])
        out = np.clip(out, 1e-4, 1 - 1e-4)
        return np.log(out / (1 - out))

    def score(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(strongest @ self.weights[:-1] + self.weights[-1])))


def _count_beginnings(spelling):
    """Toxic and all texts by word beginning, of (text, toxic)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(spelling.value)
        for batch in batches:
            label = batch.column(1).to_numpy()
            for low, rows, text, code in _beginnings(batch.column(0), restore):
                code, at = np.unique(code, return_inverse=True)
                at, text = np.divmod(np.unique(at * rows + text), rows)  # a text counts once for each of its beginnings
                toxic = np.bincount(at, weights=label[low + text]).astype(np.int64)
                yield pa.record_batch([pa.array(code.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at))], ["code", "toxic", "texts"])
    return run


def _evidence(classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(classifier.value.spelling)
        for batch in batches:
            label = batch.column(1).to_numpy()
            for low, rows, text, code in _beginnings(batch.column(0), restore):
                found = classifier.value.strongest(rows, text, code, label[low: low + rows])
                yield pa.record_batch([words.list_column(found.ravel(), np.full(rows, STRONGEST)), pa.array(label[low: low + rows])], ["evidence", "toxic"])
    return run


def _logistic(rows: DataFrame) -> np.ndarray:
    """Weights and intercept of a slightly regularised logistic regression over (evidence, toxic), by Newton's method.

    Each step sums the slope and the curvature over all rows; only these sums reach the driver."""
    x = [*(F.col("evidence")[i] for i in range(STRONGEST)), F.lit(1.0)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    weights = np.zeros(len(x))
    for _ in range(25):
        odds = sum(float(w) * value for w, value in zip(weights, x, strict=True))
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))
        sums = np.array(rows.agg(*(F.sum(value * (F.col("toxic") - p)) for value in x), *(F.sum(x[i] * x[j] * p * (1 - p)) for i, j in pairs)).first())
        curvature = 0.1 * np.eye(len(x))
        for (i, j), value in zip(pairs, sums[len(x):], strict=True):
            curvature[i, j] += value
            curvature[j, i] = curvature[i, j]
        step = np.linalg.solve(curvature, sums[:len(x)] - 0.1 * weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights.round(12)  # the order of summation shows in later digits only


def fit(texts: DataFrame, labelled: DataFrame, work: Workspace) -> Classifier:
    """Learns from all ``labelled`` (text, toxic); the letter probabilities cover all ``texts`` (text)."""
    spark = texts.sparkSession
    spelling = Spelling.learn(texts, labelled, work)
    shared = spark.sparkContext.broadcast(spelling)
    total = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    found = (labelled.mapInArrow(_count_beginnings(shared), "code long, toxic long, texts long").groupBy("code")
             .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")))
    # Only beginnings that lean towards toxic texts are evidence.
    best = found.where((F.col("toxic") >= _fewest(total.n)) & (2 * F.col("toxic") >= F.col("texts"))).toArrow()
    code = best["code"].to_numpy().view(np.uint64)
    order = np.argsort(code)
    share = (total.toxic or 0) / max(total.n, 1)
    classifier = Classifier(spelling, code[order], best["toxic"].to_numpy()[order], best["texts"].to_numpy()[order], share, np.zeros(STRONGEST + 1))
    if total.n:
        rows = work.keep(labelled.mapInArrow(_evidence(spark.sparkContext.broadcast(classifier)), "evidence array<double>, toxic int"))
        classifier = classifier._replace(weights=_logistic(rows))
    return classifier


def _score(classifier, column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(classifier.value.spelling)
        for batch in batches:
            found = [classifier.value.score(classifier.value.strongest(rows, text, code)) for _, rows, text, code in _beginnings(batch.column(column), restore)]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, "score"])
    return run


def score_toxicity(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``documents`` (text, ...) with a column ``score`` from 0 to 1, higher for likelier toxic; one of that name is replaced.

    A null or empty text gets the score of a text without evidence. Equal texts get equal scores."""
    documents = documents.drop("score").withColumn("text", F.col("text").cast("string"))
    shared = documents.sparkSession.sparkContext.broadcast(classifier)
    return documents.mapInArrow(_score(shared, documents.columns.index("text")), T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_labelled(documents: DataFrame, labels: DataFrame, work: Workspace) -> Classifier:
    """The classifier for ``documents`` (doc_id, text, ...), from all ``labels`` (doc_id, toxic, ...) that aren't held out.

    A doc_id labelled twice counts as toxic if one label says so; null labels are left out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The labels grow with the corpus, so they are merged with the texts and not sent to every executor.
    labelled = work.keep(texts.where(~held_out(F.col("doc_id"))).join(known.hint("merge"), "doc_id").select("text", "toxic"))
    return fit(texts.select("text"), labelled, work)


TOXIC = 0.7


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents, learned from the labels of two thirds of them."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    classifier = fit_labelled(documents, read(spark, data_dir, "labels"), Workspace(spark, "toxicity"))
    return score_toxicity(documents, classifier).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
