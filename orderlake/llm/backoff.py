"""A Katz backoff language model, counted over a corpus and applied to its documents.

An n-gram seen in training has its Good-Turing discounted share of its context's
count. What the discounts leave goes to the words never seen in that context, in
proportion to the model of the next lower order, by a backoff weight that makes
each context's probabilities add up to exactly one. One extra count per context
is held for unseen words, so that contexts of frequent n-grams alone have
something to leave too.

Texts are stored as blocks of tokens. Each block asks the n-gram counts, a table
partitioned by ranges of n-gram codes, once for each distinct n-gram, so a word
that makes up a third of the corpus costs one entry per block. A text's
log-probability is then a sum over its tokens, in which each step back to a lower order adds the
weight of the context that it leaves."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import words
from orderlake.llm.tables import Workspace, read

BLOCK_TOKENS = 1 << 19
RANGE_TOKENS = 1 << 20  # of the corpus, per range of codes
DISCOUNTED = 5  # counts above this are taken as they are
END = words.mix(np.array([0x656E64], np.uint64))  # the token that ends every text

BLOCK = "block long, doc_id array<long>, held_out array<boolean>, sizes binary, ids binary, codes binary"
QUESTION = pa.schema({"order": pa.int32(), "range": pa.int32(), "block": pa.int64(), "codes": pa.binary(), "counts": pa.binary()})
ANSWER = "order int, range int, block long, answers binary, spectrum array<long>"
PART = ("block long, position int, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, seen_score double, "
        "context long, times long, seen double, lower double")


def pack(values: np.ndarray) -> bytes:
    """The bytes of an array, all first bytes first; sorted and small numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpack(data: bytes, dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


class Grams(NamedTuple):
    """The distinct n-grams of a block: codes, the shorter n-grams without the last and without the first word, and the one that ends at each token (-1: none)."""
    code: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    at: np.ndarray

    def sorted(self) -> np.ndarray:
        return np.argsort(self.code, kind="stable")


def all_grams(ids: np.ndarray, codes: np.ndarray, sizes: np.ndarray, order: int) -> list[Grams]:
    """The n-grams of 1 to ``order`` tokens; none crosses texts."""
    levels = [Grams(codes, codes[:0], codes[:0], ids)]
    opening = np.zeros(len(ids), bool)
    opening[np.cumsum(sizes) - sizes] = True
    for _ in range(1, order):
        before = levels[-1]
        here = np.flatnonzero(~opening[1:] & (before.at[:-1] >= 0)) + 1
        pair, first, found = np.unique(before.at[here - 1].astype(np.int64) * len(codes) + ids[here], return_index=True, return_inverse=True)
        at = np.full(len(ids), -1, np.int32)
        at[here] = found
        prefix, last = np.divmod(pair, max(1, len(codes)))
        code = words.mix(before.code[prefix] * np.uint64(0x9E3779B97F4A7C15) + codes[last])
        levels.append(Grams(code, prefix, before.at[here[first]], at))
    return levels


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenized texts (doc_id, held_out, text) in blocks of about BLOCK_TOKENS tokens, and longer texts in blocks of their own."""
    made, waiting, tokens = 0, [], 0

    def block() -> pa.RecordBatch:
        nonlocal made, waiting, tokens
        codes, ids = np.unique(np.concatenate([x[3] for x in waiting]), return_inverse=True)
        ids_of, held = (pa.concat_arrays([x[i] for x in waiting]) for i in (0, 1))
        ends = pa.array([0, len(ids_of)], pa.int32())
        row = [pa.array([(TaskContext.get().partitionId() << 24) + made]), pa.ListArray.from_arrays(ends, ids_of), pa.ListArray.from_arrays(ends, held),
               *(pa.array([pack(x)], pa.binary()) for x in (np.concatenate([x[2] for x in waiting]), ids.astype(np.int32), codes))]
        made, waiting, tokens = made + 1, [], 0
        return pa.record_batch(row, ["block", "doc_id", "held_out", "sizes", "ids", "codes"])

    for batch in batches:
        for low, data, offsets in words.pieces(batch.column(2), 1 << 19):
            found = words.split_words(data, offsets, fold_case=True)
            rows = len(offsets) - 1
            code = np.insert(found.code, found.first[1:], END[0])
            waiting.append((batch.column(0).slice(low, rows), batch.column(1).slice(low, rows), np.diff(found.first) + 1, code))
            tokens += len(code)
            if tokens >= BLOCK_TOKENS:
                yield block()
    if waiting:
        yield block()
    words.free_memory()


def _levels(row: dict, order: int) -> tuple[np.ndarray, np.ndarray, list[Grams]]:
    """(per token its text, per text whether it is held out, n-grams) of a stored block."""
    sizes = unpack(row["sizes"], np.int64)
    return np.repeat(np.arange(len(sizes)), sizes), np.array(row["held_out"], bool), all_grams(unpack(row["ids"], np.int32), unpack(row["codes"], np.uint64), sizes, order)


def _questions(order: int, bits: int):
    """Per block, order and range of codes: the distinct n-grams, how often training texts have them, and whether held-out texts do."""
    bounds = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                text, held, levels = _levels(row, order)
                for n, grams in enumerate(levels, 1):
                    some = grams.at >= 0
                    held_out = held[text[some]]
                    counts = np.bincount(grams.at[some][~held_out], minlength=len(grams.code)) * 2
                    counts[grams.at[some][held_out]] |= 1
                    by_code = grams.sorted()
                    codes, counts = grams.code[by_code], counts[by_code].astype(np.int64)
                    cuts = [0, *np.searchsorted(codes, bounds), len(codes)]
                    out = [{"order": n, "range": i, "block": row["block"], "codes": pack(codes[a:b]), "counts": pack(counts[a:b])} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                    yield pa.RecordBatch.from_pylist(out, QUESTION)
        words.free_memory()
    return run


def _answers(group: pa.Table) -> pa.Table:
    """Totals of one range of codes, for each block in the order of its question.

    An answer is 4 * count in training, plus 2 if held-out texts have the n-gram,
    plus 1 for the first block that has it in training. The first row also has the numbers of
    n-grams by count (0: seen at all, 1, 2, ...) and their total count."""
    codes = [unpack(x, np.uint64) for x in group["codes"].to_pylist()]
    asked = np.concatenate([unpack(x, np.int64) for x in group["counts"].to_pylist()])
    ends = np.cumsum([len(x) for x in codes])
    distinct, gram = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, gram, asked >> 1)
    held = np.zeros(len(distinct), bool)
    held[gram[asked & 1 == 1]] = True
    trained = np.flatnonzero(asked > 1)
    first = trained[np.unique(gram[trained], return_index=True)[1]]
    answers = (total * 4 + held * 2)[gram]
    answers[first] += 1
    spectrum = [int((total > 0).sum()), *(int((total == r).sum()) for r in range(1, DISCOUNTED + 2)), int(total.sum())]
    return pa.table({"order": group["order"], "range": group["range"], "block": group["block"],
                     "answers": pa.array([pack(x) for x in np.split(answers, ends[:-1])], pa.binary()),
                     "spectrum": pa.array([spectrum] + [None] * (len(codes) - 1), pa.list_(pa.int64()))})


class Discounts:
    """Good-Turing discounted counts of one order, from how many n-grams occur once, twice, ..."""

    def __init__(self, spectrum: list[int]):
        self.types, *times, self.tokens = spectrum
        self.kept = np.arange(DISCOUNTED + 1, dtype=float)
        if all(times):
            common = (DISCOUNTED + 1) * times[DISCOUNTED] / times[0]
            for r in range(1, DISCOUNTED + 1):
                ratio = ((r + 1) * times[r] / (r * times[r - 1]) - common) / (1 - common) if common < 1 else 1
                self.kept[r] = r * ratio if 0 < ratio < 1 else r
        self.left = self.tokens - sum(n * (r - self.kept[r]) for r, n in enumerate(times[:DISCOUNTED], 1))

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= DISCOUNTED, self.kept[np.minimum(counts, DISCOUNTED)], counts)


def _parts(order: int, discounts: list[Discounts]):
    """What a block knows: per text its scores as far as n-grams are seen, the contexts whose backoff weights it needs too,
    and per context the probabilities of the words seen in it, under this order and the next lower one."""
    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        words.free_memory()
        row = block.to_pylist()[0]
        text, held, levels = _levels(row, order)
        found = found.sort_by([("order", "ascending"), ("range", "ascending")])
        counts, needed, own = [], [], []
        for n, grams in enumerate(levels, 1):
            sorted_answers = [unpack(x, np.int64) for x in found.filter(pa.compute.equal(found["order"], n))["answers"].to_pylist()]
            answers = np.zeros(len(grams.code), np.int64)
            answers[grams.sorted()] = np.concatenate([*sorted_answers, answers[:0]])
            counts.append(answers >> 2)
            needed.append(answers & 2 > 0)
            own.append(answers & 1 > 0)

        total = discounts[0].tokens
        unseen = 1 - discounts[0].left / (total + 1)
        chance = [discounts[0].of(counts[0]) / (total + 1)]
        for n in range(1, order):
            chance.append(discounts[n].of(counts[n]) / (counts[n - 1][levels[n].prefix] + 1))

        texts = len(held)
        contexts, needs = [], []
        for n in range(1, order):
            grams, some = levels[n], own[n] & needed[n - 1][levels[n].prefix]
            at = grams.prefix[some]
            sums = [np.bincount(at, x, len(needed[n - 1])).astype(float) for x in (chance[n][some], chance[n - 1][grams.suffix[some]])]
            known = np.unique(at)
            contexts.append((levels[n - 1].code[known], *(x[known] for x in sums)))

        score = np.zeros(len(text))
        tokens = np.arange(len(text))
        for n in reversed(range(1, order)):
            gram = levels[n].at[tokens]
            seen = (gram >= 0) & (counts[n][gram] > 0) if len(counts[n]) else np.zeros(len(gram), bool)
            score[tokens[seen]] = np.log10(chance[n][gram[seen]])
            back = (gram >= 0) & ~seen
            context = levels[n].prefix[gram[back]]
            trained = counts[n - 1][context] > 0
            contexts_of_text, times = np.unique(text[tokens[back][trained]] * len(counts[n - 1]) + context[trained], return_counts=True)
            where, context = np.divmod(contexts_of_text, max(1, len(counts[n - 1])))
            needs.append({"position": where.astype(np.int32), "context": levels[n - 1].code[context].view(np.int64), "times": times})
            tokens = tokens[~seen]
        word = levels[0].at[tokens]
        score[tokens] = np.log10(np.where(counts[0][word] > 0, chance[0][word], unseen))

        count = counts[0][levels[0].at]
        base = np.log10((count + 1) / (total + discounts[0].types + 1))
        by_text = [np.bincount(text, x, texts) for x in (np.ones(len(text)), count > 0, base, score)]
        position = pa.array(range(texts), pa.int32())
        tables = [pa.table({"position": position, "doc_id": pa.array(row["doc_id"], pa.int64()), "held_out": pa.array(held),
                            "n_tokens": by_text[0].astype(np.int64), "n_known": by_text[1].astype(np.int64), "base_score": by_text[2], "seen_score": by_text[3],
                            **{x: pa.nulls(texts, t) for x, t in (("context", pa.int64()), ("times", pa.int64()), ("seen", pa.float64()), ("lower", pa.float64()))}})]
        tables += map(pa.table, needs)
        for code, seen, lower in contexts:
            tables.append(pa.table({"context": code.view(np.int64), "seen": seen, "lower": lower}))
        out = pa.concat_tables(tables, promote_options="default")
        return out.append_column("block", pa.array(np.full(len(out), row["block"]))).select([x.split()[0] for x in PART.split(", ")])
    return run


def score_documents(documents: DataFrame, held_out: Column, work: Workspace, order: int = 2) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row of ``documents`` (doc_id, text, ...).

    The model of n-grams of up to ``order`` tokens learns from the rows where
    ``held_out`` isn't true. Tokens are the words, with A-Z in lower case, and one end per text; a null or
    empty text has only that. n_known counts the tokens seen in training, which has
    train_tokens. score is the base-10 logarithm of the text's probability,
    base_score that of a model of single words with one added to each count. All words never seen share
    one probability. Repeated rows count and are scored each on its own; other columns are ignored."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    blocks = work.keep(texts.mapInArrow(_blocks, BLOCK))
    tokens = blocks.select(F.sum(F.octet_length("ids") / 4)).first()[0] or 0
    bits = max(3, int(tokens // RANGE_TOKENS).bit_length())
    questions = blocks.mapInArrow(_questions(order, bits), "order int, range int, block long, codes binary, counts binary")
    answers = work.keep(questions.groupBy("order", "range").applyInArrow(_answers, ANSWER))
    width = DISCOUNTED + 3
    spectra = {r[0]: r[1:] for r in answers.where("spectrum is not null").groupBy("order").agg(*[F.sum(F.col("spectrum")[i]) for i in range(width)]).collect()}
    discounts = [Discounts(spectra.get(n, [0] * width)) for n in range(1, order + 1)]

    parts = work.keep(blocks.groupBy("block").cogroup(answers.select("order", "range", "block", "answers").groupBy("block")).applyInArrow(_parts(order, discounts), PART))
    weights = parts.where("seen is not null").groupBy("context").agg(F.log10((1 - F.sum("seen")) / (1 - F.sum("lower"))).alias("weight"))
    backed = (parts.where("times is not null").select("block", "position", "context", "times").join(weights, "context")
              .groupBy("block", "position").agg(F.sum(F.col("times") * F.col("weight")).alias("backed")))
    return parts.where("n_tokens is not null").join(backed, ["block", "position"], "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(discounts[0].tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("seen_score") + F.coalesce("backed", F.lit(0.0))).alias("score"))


def one_in_seven(doc_id: Column) -> Column:
    """Whether a document is held out: its id's CRC-32 leaves 2 when divided by 7; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each text of the table ``documents`` under a model of word pairs learned from six sevenths of them.

    Null and empty texts are scored as an end alone, repeated rows each on their own, and other columns are ignored."""
    documents = read(spark, data_dir, "documents")
    return score_documents(documents, one_in_seven(F.col("doc_id")), Workspace(spark, "backoff"))
