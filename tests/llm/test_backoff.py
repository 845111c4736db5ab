"""The backoff model against a plain recursive one, and its probabilities against one."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm import backoff
from orderlake.llm.tables import Workspace


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return (*re.findall(r"[^\x20\x09-\x0D]+", lower), None)


class Katz:
    """The model written down directly, with all counts in memory."""

    def __init__(self, texts, order):
        self.counts = [Counter() for _ in range(order + 1)]
        for t in map(tokens_of, texts):
            for n in range(1, order + 1):
                self.counts[n].update(t[i: i + n] for i in range(len(t) - n + 1))
        self.total = sum(self.counts[1].values())
        self.vocabulary = [w for w, in self.counts[1]]

    def kept(self, n, r):
        times = Counter(self.counts[n].values())
        if r > 5 or not all(times[i] for i in range(1, 7)):
            return r
        common = 6 * times[6] / times[1]
        ratio = ((r + 1) * times[r + 1] / (r * times[r]) - common) / (1 - common) if common < 1 else 1
        return r * ratio if 0 < ratio < 1 else r

    def chance(self, gram):
        """P(last word | words before); an unseen word stands for all of them."""
        n, count = len(gram), self.counts[len(gram)][gram]
        if n == 1:
            if count:
                return self.kept(1, count) / (self.total + 1)
            return 1 - sum(self.kept(1, c) for c in self.counts[1].values()) / (self.total + 1)
        context = self.counts[n - 1][gram[:-1]]
        if not context:
            return self.chance(gram[1:])
        if count:
            return self.kept(n, count) / (context + 1)
        seen = [gram[:-1] + (w,) for w in self.vocabulary if self.counts[n][gram[:-1] + (w,)]]
        return self.chance(gram[1:]) * (1 - sum(map(self.chance, seen))) / (1 - sum(self.chance(g[1:]) for g in seen))

    def score(self, text, order):
        t = tokens_of(text)
        return sum(math.log10(self.chance(t[max(0, i + 1 - order): i + 1])) for i in range(len(t)))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with frequent and rare words, copies, odd blanks, a null id, nulls and empty texts."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdé", k=4)) for _ in range(60)]
    texts = [" ".join(vocabulary[int(60 * pick.random() ** 3)] for _ in range(pick.randrange(1, 40))) for _ in range(60)]
    return [*enumerate(texts), (60, texts[0].upper()), (61, None), (62, ""), (63, " \t\n"), (64, "never seen"), (None, texts[1]), (5, texts[5]), (65, "a\x0bb\x1cc")]


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("small", [False, True])
def test_scores_match_a_plain_model(spark, rows, order, small, monkeypatch):
    documents = spark.createDataFrame([(i, t, "x", 0.0, 1) for i, t in rows], "doc_id long, text string, held_out string, score double, block int").repartition(3)
    held = {i for i in range(70) if zlib.crc32(str(i).encode()) % 7 == 2}
    assert held & {i for i, _ in rows}
    if small:
        held |= {i for i, _ in rows if i is not None and i > 2}  # so little is left that there are no discounts
    model = Katz([t for i, t in rows if i not in held], order)
    found = backoff.score_documents(documents, F.col("doc_id").isin(held), Workspace(spark, "test"), order).collect()
    texts = dict(rows)
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in rows)
    for r in found:
        t = tokens_of(texts[r.doc_id])
        c = [model.counts[1][w,] for w in t]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(t), sum(x > 0 for x in c), model.total, r.doc_id in held)
        assert r.base_score == pytest.approx(sum(math.log10((x + 1) / (model.total + len(model.vocabulary) + 1)) for x in c))
        assert r.score == pytest.approx(model.score(texts[r.doc_id], order))


def test_probabilities_add_up_to_one(rows):
    model = Katz([t for _, t in rows], 2)
    for context in [*model.vocabulary[:20], "never"]:
        assert sum(model.chance((context, w)) for w in [*model.vocabulary, "unseen"]) == pytest.approx(1)


def test_blocks_of_any_size_give_the_same_scores(spark, rows, scratch):
    """Texts of a million words and one word of a million letters, over many partitions."""
    long = [(100, "a b " * 500_000), (101, "z" * 1_000_000)]
    documents = spark.createDataFrame([*rows, *long], "doc_id long, text string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    results = [backoff.score_documents(d, backoff.one_in_seven(F.col("doc_id")), Workspace(spark, "test")) for d in (documents.coalesce(1), documents.repartition(9))]
    one, many, stored = (sorted((str(r.doc_id), r.n_known, round(r.score, 5)) for r in x.collect()) for x in [*results, backoff.document_probabilities(spark, scratch)])
    assert one == many == stored


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert backoff.score_documents(none, F.lit(False), Workspace(spark, "test")).count() == 0
